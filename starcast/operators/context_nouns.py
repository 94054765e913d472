"""Extract singular common nouns by rule-based part-of-speech tagging, without a lexicon table.

This is a shallow parser for English based on a finite-state cascade (Abney, 1996). Each token is
encoded as two characters: its word class tag and the following delimiter (`.`, `,` or a space).
Contextual rules then rewrite the tags, so that *order* is a noun in "the order was late" and a verb
in "we order". A word that only modifies another noun counts as a noun unless it is mostly used as
an adjective across the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.evaluation import with_pushdown_barrier
from starcast.functions.text import first_word, split_tokens
from starcast.operators.joins import lookup_join
from starcast.session import checkpoint

NOUN, ADJECTIVE = "N", "J"

# English words by class. Unlisted words with no recognized suffix are initially tagged as nouns.
WORD_CLASSES = {
    # Determiners, and words that can be determiners or pronouns.
    "D": "a an another any each every few his its many my no our several some the their your",
    "Q": "all both her that these this those",
    "#": "one two three four five six seven eight nine ten twenty thirty hundred",
    # Prepositions, `to`, conjunctions, and words that introduce a clause.
    "P": """about above across after against along around as at before behind below beside between
        by during for from in inside into near of on outside over past per than through under until
        with without worth""",
    "T": "to",
    "C": "and but nor or",
    "S": """although because how if since then though unless what when where whether which while
        why""",
    # Subject pronouns, pronouns that can be subjects or objects, and other pronouns.
    "I": "he i she they we who",
    "Y": "it you",
    "O": """anybody anyone anything everybody everyone everything him me mine myself nobody none
        nothing ours somebody someone something them us yours yourself""",
    # Modals and other words that take a bare infinitive, linking verbs, and forms of `have`.
    "M": "can cannot could did do does may might must please shall should will would",
    "B": """am are be became been being feels felt is looked looks seem seemed seems smelled smells
        tasted tastes was were""",
    "H": "had has have",
    # Adverbs of degree, other adverbs, and superlatives.
    "G": "less more most much pretty quite rather so super too very",
    "R": """again ago ahead almost alone already also always anyway anywhere away back down else
        elsewhere enough even ever everywhere far here however instead just later maybe never not
        now off often once only out perhaps sometimes soon still together twice up upstairs well
        yes yet""",
    "F": "there",
    "K": "best first last least next other same worst",
    # Common adjectives.
    ADJECTIVE: """amazing average awesome bad better big bitter black bland blue boring bright
        broken brown busy calm casual cheap clean clear close cold cool cozy crazy creamy crisp
        crispy crunchy cute daily dark decent deep different dirty dry dull easy empty entire
        excellent extra fair fancy fast favorite favourite fine free fresh friendly frozen full
        funny gentle good greasy great green happy hard healthy heavy high honest hot huge hungry
        important juicy large late little lively local long loud lovely low main mediocre messy mild
        modern narrow new nice noisy odd ok okay old open outstanding own perfect plain pleasant
        polite poor popular quick quiet rare raw ready real red regular rich right rude sad safe
        salty sharp short simple slow small smooth soft soggy solid sorry sour special spicy stale
        sticky strange strong superb sure sweet tall tasty tender thick thin tidy tiny tough true
        ugly unfriendly usual warm weak weird wet white whole wide worse wrong yellow young""",
    # Verbs of motion, after which `to` introduces a destination, and other common verbs.
    "L": "came come comes coming drove flew go goes going gone moved ran returned walked went",
    "V": """add arrive ask ate avoid began believe bought bring broke brought built buy caught
        choose chose done drank eat eaten enjoy expect feel fell find forget forgot found gave get
        give given got grab heard held hope keep kept knew know learn leave left let like lost love
        made make meet met need paid pay prefer put read recommend remember said sang sat saw say
        see seen sell send sent serve sit skip sold speak spend spent spoke stay stood suggest take
        taken tell thank think thought threw told took try understand visit wait want wish won wore
        write wrote""",
    # Nouns that the suffix rules would misclassify.
    NOUN: """building cable ceiling clinic dressing evening fabric family garlic jelly mechanic
        morning music olive picnic pudding speed spring string topic traffic vegetable wedding""",
}

# Suffix patterns and their word classes: E is a past form, Z an -ing form, X an -s form.
SUFFIX_CLASSES = (
    (r"^(is|are|was|were)n't$|^(it|that|he|she|there|here|what)'s$|'(m|re)$", "B"),
    (r"'(t|ll|d)$|^let's$", "M"),
    (r"'ve$", "H"),
    (r"'s$", NOUN),
    (r"..ly$", "R"),
    (r"..ed$", "E"),
    (r"...ing$", "Z"),
    (r"...(ous|ful|less|ive|able|ible|ic|ical|iest)$", ADJECTIVE),
    (r"..[^isu]s$", "X"),
)
NAME, SIGN = "U", "_"

CLAUSE_START = r"(?:\.|[CS] |,)"
ADVERBS = r"(?:[RG] ){0,4}"
OBJECT = r" [DQOY]"
PHRASE_END = r"(?:[.,]| [^NXZJU])"

# Rewrite rules, applied in order: (left context, classes to match, right context, new class).
RULES = (
    # Verbs after a subject or auxiliary, imperatives, and infinitives after `to`.
    (rf"(?:[IM] |M Y |{CLAUSE_START}Y ){ADVERBS}", "NJX", "", "V"),
    (rf"{CLAUSE_START}{ADVERBS}", "J", OBJECT, "V"),
    (rf"\.{ADVERBS}", "N", rf"{OBJECT}| [RF][.,]| (?:[RF] )?P[^.BHVELM]*\.", "V"),
    (r"(?<![LR] )(?<!P N )T ", "NJ", rf"{OBJECT}|[.,]| [PRFCS]", "V"),
    (r"T ", "NJ", OBJECT, "V"),
    (r"[VEHJS] T ", "N", "", "V"),
    (r"C ", "N", OBJECT, "V"),
    # Verbs after a noun subject.
    (rf"[NUO] {ADVERBS}", "X", r" [DQOYNJU#]", "V"),
    (rf"X {ADVERBS}", "N", "", "V"),
    (r"N ", "N", r" [DO]", "V"),
    # Other words that head a noun phrase.
    (r"D (?:[GJKE] ){0,4}", "V", PHRASE_END, NOUN),
    (r"(?:D (?:[GK] ){0,4}|(?<!B )J )", "Z", "", NOUN),
    (r"\.", "Z", " B", NOUN),
    (r"D (?:J ){0,4}", "J", r" [BH]|\.", NOUN),
    # Adjectives after a degree adverb or linking verb, or coordinated with a predicate adjective.
    (rf"(?:B |\.){ADVERBS}G ", "N", "", ADJECTIVE),
    (rf"(?<!F )B {ADVERBS}", "N", PHRASE_END, ADJECTIVE),
    (
        rf"B {ADVERBS}(?:[JE](?:,|[ ,]C ){ADVERBS}){{1,4}}",
        "N",
        r"[.,]| [CPR]",
        ADJECTIVE,
    ),
)


def _word_class(word: Column) -> Column:
    word_class = F.when(word == "", SIGN)
    for tag, words in WORD_CLASSES.items():
        word_class = word_class.when(word.isin(words.split()), tag)
    for suffix_pattern, tag in SUFFIX_CLASSES:
        word_class = word_class.when(word.rlike(suffix_pattern), tag)
    return word_class.otherwise(NOUN)


def _encode_word_classes(tokens: Column) -> Column:
    """Encode tokens as a leading `.` followed by each token's word class and trailing delimiter."""

    def normalize_token(token: Column) -> Column:
        return F.lower(
            F.regexp_extract(F.translate(token, "’", "'"), r"\p{L}+('\p{L}+)?", 0)
        )

    def encode_token(word_class: Column, pos: Column) -> Column:
        token = F.get(tokens, pos)
        prev_token = F.get(tokens, pos - 1)
        is_proper_noun = token.rlike(r"^\P{L}*\p{Lu}\p{Ll}") & prev_token.rlike(
            r"[\p{L}\p{N},]$"
        )
        tag = F.when(token.rlike(r"^\P{L}*[0-9]"), "#")
        tag = tag.when(word_class.isin(NOUN, "X") & is_proper_noun, NAME).otherwise(
            word_class
        )
        delimiter = F.when(token.rlike(r"[.!?;:]\p{P}*$"), ".").when(
            token.endswith(","), ","
        )
        return F.concat(tag, delimiter.otherwise(" "))

    classes = F.transform(F.transform(tokens, normalize_token), _word_class)
    encoded = F.array_join(F.transform(classes, encode_token), "")
    return F.concat(F.lit("."), F.left(encoded, F.length(encoded) - 1), F.lit("."))


def _parse_tokens(tokens: Column) -> Column:
    encoded = _encode_word_classes(tokens)
    for left, classes, right, new_class in RULES:
        encoded = F.regexp_replace(
            encoded, f"({left})[{classes}](?={right})", f"$1{new_class}"
        )
    return encoded


def parse_nouns_in_context(tips: DataFrame) -> DataFrame:
    """Return (business_id, tip_id, pos, token) for each token used as a singular common noun."""
    output_cols = ["business_id", "tip_id", "pos", "token"]
    tokens = F.col("tokens")
    # Each role holds a token's class, its trailing delimiter and the next token's class.
    roles = F.regexp_extract_all(_parse_tokens(tokens), F.lit(r"[., ](?=(...?))"), 1)
    tagged = checkpoint(
        tips.withColumn("tokens", with_pushdown_barrier(split_tokens(F.col("text"))))
        .select(
            "business_id", "tip_id", tokens, F.posexplode(roles).alias("pos", "role")
        )
        .filter(F.substring("role", 1, 1).isin(NOUN, ADJECTIVE))
        .withColumn("token", F.get(tokens, F.col("pos")))
        .select(
            *output_cols,
            F.lower(first_word("token")).alias("word"),
            F.col("role").startswith(NOUN).alias("is_noun"),
            F.col("role").rlike(" [NXJ]").alias("modifies"),
        )
    )
    noun_ratios = (
        tagged.filter(~F.col("modifies"))
        .groupBy("word")
        .agg(F.avg(F.col("is_noun").cast("int")))
    )
    adjectives = checkpoint(
        noun_ratios.toDF("word", "noun_share").filter(F.col("noun_share") < 0.5)
    )
    return (
        lookup_join(tagged.filter("is_noun"), adjectives, "word", "left")
        .filter(~F.col("modifies") | F.isnull("noun_share"))
        .select(output_cols)
    )
