"""Tip tokenization and heuristic part-of-speech tagging for out-of-lexicon words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NOUN_TAG = "NN"
PROPER_NOUN_TAG = "NNP"
SYMBOL_TAG = "SYM"

# Suffix rules for part-of-speech tags. The first match takes precedence.
SUFFIX_TAGS = (
    ("ly", "RB"),
    ("ing", "VBG"),
    ("ed", "VBD"),
    ("ble", "JJ"),
    ("ss", NOUN_TAG),
    ("s", "NNS"),
)


def split_on_spaces(text: Column | str) -> Column:
    """Split text on single spaces only. Elements may be empty or contain tabs and newlines."""
    return F.split(text, " ")


def has_no_tabs_or_newlines(text: Column) -> Column:
    """Check that text has no tabs or newlines, so it can be tokenized on spaces alone."""
    return ~(text.contains("\t") | text.contains("\r") | text.contains("\n"))


def split_tokens(text: Column) -> Column:
    """Tokenize text on spaces, tabs and newlines, preserving case and punctuation."""
    regex_tokens = F.regexp_extract_all(text, F.lit(r"[^ \t\r\n]+"), 0)
    return F.when(
        has_no_tabs_or_newlines(text), F.array_remove(split_on_spaces(text), "")
    ).otherwise(regex_tokens)


def first_word(token: Column | str) -> Column:
    """Extract a token's first sequence of Unicode letters, or an empty string if there is none."""
    return F.regexp_extract(token, r"\p{L}+", 0)


def is_capitalised(word: Column) -> Column:
    """Check whether a word starts with a Unicode uppercase letter."""
    return word.rlike(r"^\p{Lu}")


def guess_tag(word: Column) -> Column:
    """Infer a part-of-speech tag from capitalization and suffix, defaulting to singular noun."""
    tag = F.when(is_capitalised(word), PROPER_NOUN_TAG)
    for suffix, suffix_tag in SUFFIX_TAGS:
        tag = tag.when(word.endswith(suffix), suffix_tag)
    return tag.otherwise(NOUN_TAG)
