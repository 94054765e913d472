"""Token counts by section or field, from a single encoding of the whole document.

Encoding sections separately produces different tokens from those a model sees, and counts that do
not sum to the document total. Instead, each text is encoded once and its token spans are
interval-joined to its section spans. A token that crosses a boundary is assigned by `rule`:

- `largest`: to the section with the largest character overlap, with ties going to the earlier one;
- `first` or `last`: to the first or last section it overlaps.

The output has one row per section: the key, `section` (index within the document), `name`, `start`
and `end` (zero-based code point offsets), `n_tokens` (assigned by the rule), `n_crossing` (partially
overlapping tokens), `token_share` (token count with crossing tokens weighted by overlap) and
`doc_tokens`. Tokens outside all sections are counted in a row with a null `section`, so `n_tokens`
always sums to `doc_tokens`.

A text without sections, such as a null or empty one, produces only that row. Spans are clipped to
the text, a span with a null bound is empty, and overlaps go to the span that starts first. Long
texts are not truncated. Duplicate rows and null keys are preserved, and other columns are ignored.
The join runs within each row, so there is no shuffle.
"""

import re
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm import batches

RULES = ("largest", "first", "last")

# Matches the opening sentence and then each line, including trailing whitespace.
LEAD_AND_PARAGRAPHS = r"(?P<lead>\A[^\n.!?]*+[.!?]+\s*)|(?P<paragraph>[^\n]+\n*)"

SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
SECTION_TYPE = (
    "struct<section: int, name: string, start: bigint, end: bigint, "
    "n_tokens: bigint, n_crossing: bigint, token_share: double>"
)
COUNTS_SCHEMA = f"doc_tokens bigint, n_outside bigint, sections array<{SECTION_TYPE}>"


class OffsetTokenizer(Protocol):
    """A tokenizer that reports character offsets for its tokens, such as `pieces.PieceModel`."""

    def token_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count and each token's start and end character offsets."""


class JsonTokenizer:
    """Wrapper for a `tokenizers` JSON file that treats special tokens as ordinary text."""

    def __init__(self, path: str):
        self._tokenizer = tokenizers.Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Post-processors trim whitespace from offsets, which would leave some tokens with empty spans.
        self._tokenizer.post_processor = tokenizers.processors.Sequence([])

    def token_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's token count and each token's start and end character offsets."""
        self._tokenizer.encode_special_tokens = True
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        spans = [encode(text or "").offsets for text in texts.to_pylist()]
        flat_spans = np.array(
            [span for text_spans in spans for span in text_spans], np.int64
        ).reshape(-1, 2)
        return np.array(list(map(len, spans))), flat_spans[:, 0], flat_spans[:, 1]


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> dict[str, np.ndarray]:
    """Join sorted token spans to disjoint sections, materialising only boundary-crossing tokens."""
    first = np.searchsorted(token_ends, section_starts, "right")
    stop = np.where(
        section_ends > section_starts,
        np.searchsorted(token_starts, section_ends),
        first,
    )
    first_inside = np.clip(np.searchsorted(token_starts, section_starts), first, stop)
    stop_inside = np.clip(
        np.searchsorted(token_ends, section_ends, "right"), first_inside, stop
    )
    n_inside = stop_inside - first_inside

    crossing_counts = np.r_[first_inside - first, stop - stop_inside]
    token_indices = batches.concat_ranges(np.r_[first, stop_inside], crossing_counts)
    section_indices = np.repeat(
        np.tile(np.arange(len(section_starts)), 2), crossing_counts
    )
    overlap = np.minimum(
        token_ends[token_indices], section_ends[section_indices]
    ) - np.maximum(token_starts[token_indices], section_starts[section_indices])
    sort_key = {
        "largest": -overlap,
        "first": section_starts[section_indices],
        "last": -section_starts[section_indices],
    }[rule]
    order = np.lexsort((section_starts[section_indices], sort_key, token_indices))
    assigned_sections = section_indices[order][batches.run_starts(token_indices[order])]
    fractions = overlap / (token_ends[token_indices] - token_starts[token_indices])
    return {
        "n_tokens": n_inside
        + np.bincount(assigned_sections, minlength=len(section_starts)),
        "n_crossing": np.bincount(section_indices, minlength=len(section_starts)),
        "token_share": n_inside.astype(float)
        + np.bincount(section_indices, fractions, len(section_starts)),
    }


@dataclass(frozen=True)
class _TokenCounter:
    tokenizer: OffsetTokenizer
    rule: str

    def __post_init__(self):
        if self.rule not in RULES:
            raise ValueError(f"a rule is one of {RULES}, not {self.rule!r}")

    def by_pattern(self, pattern: re.Pattern, texts: pa.Array) -> pa.Array:
        spans = [
            [(match.lastgroup, *match.span()) for match in pattern.finditer(text or "")]
            for text in texts.to_pylist()
        ]
        return self.by_spans(texts, pa.array(spans, SPANS_TYPE))

    def by_spans(self, texts: pa.Array, spans: pa.Array) -> pa.Array:
        # Shift offsets as if the texts were concatenated, so one interval join covers the batch.
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
        text_offsets = batches.lengths_to_offsets(lengths)[:-1]
        doc_tokens, token_starts, token_ends = self.tokenizer.token_spans(texts)
        shift = np.repeat(text_offsets, doc_tokens)

        n_spans = spans.value_lengths().fill_null(0).to_numpy()
        text_indices = batches.lengths_to_parent_indices(n_spans)
        names, starts, ends = spans.flatten().flatten()
        ends = pc.if_else(starts.is_valid(), ends, 0).fill_null(0).to_numpy()
        starts = (
            np.clip(starts.fill_null(0).to_numpy(), 0, lengths[text_indices])
            + text_offsets[text_indices]
        )
        ends = np.maximum(
            np.minimum(ends, lengths[text_indices]) + text_offsets[text_indices], starts
        )
        order = np.argsort(starts, kind="stable")
        running_max_end = np.maximum.accumulate(np.r_[0, ends[order]])
        starts[order], ends[order] = (
            np.maximum(starts[order], running_max_end[:-1]),
            running_max_end[1:],
        )

        counts = _assign_tokens_to_sections(
            token_starts + shift, token_ends + shift, starts, ends, self.rule
        )
        sections = batches.struct_array(
            section=batches.concat_ranges(0, n_spans).astype(np.int32),
            name=names,
            start=starts - text_offsets[text_indices],
            end=ends - text_offsets[text_indices],
            **counts,
        )
        n_assigned = np.bincount(text_indices, counts["n_tokens"], len(texts)).astype(
            np.int64
        )
        return batches.struct_array(
            doc_tokens=doc_tokens.astype(np.int64),
            n_outside=doc_tokens - n_assigned,
            sections=batches.list_array(batches.lengths_to_offsets(n_spans), sections),
        )


def _section_rows(docs: DataFrame, key: str, counts: Column) -> DataFrame:
    doc_counts = docs.select(key, counts.alias("_counts"))
    sections = F.col("_counts.sections")
    n_outside = F.col("_counts.n_outside")
    remainder = F.struct(*[F.lit(None)] * 4, n_outside, F.lit(0), n_outside).cast(
        SECTION_TYPE
    )
    has_remainder = (n_outside > 0) | (F.array_size(sections) == 0)
    rows = F.when(has_remainder, F.array_append(sections, remainder)).otherwise(
        sections
    )
    # A plain `inline` would make Catalyst add a filter that encodes every text a second time.
    return doc_counts.select(key, rows.alias("_rows"), "_counts.doc_tokens").select(
        key, F.inline_outer("_rows"), "doc_tokens"
    )


def tokens_by_section(
    docs: DataFrame,
    tokenizer: OffsetTokenizer,
    pattern: str = LEAD_AND_PARAGRAPHS,
    rule: str = "largest",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Count tokens per regex match, naming each section after its matched capture group."""
    kernel = partial(_TokenCounter(tokenizer, rule).by_pattern, re.compile(pattern))
    return _section_rows(
        docs, key, batches.make_text_udf(docs.sparkSession, kernel, COUNTS_SCHEMA)(text)
    )


def tokens_by_span(
    docs: DataFrame,
    tokenizer: OffsetTokenizer,
    spans: Column,
    rule: str = "largest",
    key: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Count tokens per span, where `spans` is an array column of (name, start, end) structs."""
    count_udf = batches.make_text_udf(
        docs.sparkSession, _TokenCounter(tokenizer, rule).by_spans, COUNTS_SCHEMA
    )
    typed_spans = spans.cast("array<struct<name: string, start: bigint, end: bigint>>")
    return _section_rows(docs, key, count_udf(text, typed_spans))


def tokens_by_field(
    docs: DataFrame,
    tokenizer: OffsetTokenizer,
    fields: list[str],
    separator: str = "\n\n",
    rule: str = "largest",
    key: str = "doc_id",
) -> DataFrame:
    """Concatenate and encode text columns, then count tokens per field. Nulls are treated as empty."""
    parts = [F.coalesce(field, F.lit("")) for field in fields]
    spans, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        end = start + F.length(part)
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *parts)
    return tokens_by_span(docs, tokenizer, F.array(*spans), rule, key, text)
