"""Extract and count nouns using a (word, tag) lexicon, falling back to spelling heuristics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.text import (
    NOUN_TAG,
    SYMBOL_TAG,
    first_word,
    guess_tag,
    has_no_tabs_or_newlines,
    split_on_spaces,
    split_tokens,
)
from starcast.operators.hot_keys import is_hot_key
from starcast.operators.joins import lookup_join
from starcast.operators.listings import business_ids_in_state
from starcast.operators.numbering import with_position
from starcast.operators.tips import tips_in_state, tokenize_tips


def explode_tokens(tips: DataFrame) -> DataFrame:
    """Replace `text` with one (pos, token) row per token, split on spaces, tabs and newlines."""
    tokens = F.posexplode(split_tokens(F.col("text")))
    return tips.select("*", tokens.alias("pos", "token")).drop("text")


def tag_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add each token's lowercase `word`, part-of-speech `tag` and lexicon match flag `listed`."""
    raw_word = F.col("written")
    known_tag = F.col("known_tag")
    words = tokens.withColumn("written", first_word("token")).withColumn(
        "word", F.lower(raw_word)
    )
    entries = lexicon.select("word", F.col("tag").alias("known_tag"))
    tag = F.when(raw_word == "", SYMBOL_TAG).otherwise(
        F.coalesce(known_tag, guess_tag(raw_word))
    )
    return lookup_join(words, entries, "word", "left").select(
        *tokens.columns, "word", tag.alias("tag"), known_tag.isNotNull().alias("listed")
    )


def filter_nouns(
    tokens: DataFrame, lexicon: DataFrame, tags: Sequence[str] = (NOUN_TAG,)
) -> DataFrame:
    """Return rows whose `token` is tagged with one of `tags` (singular common nouns by default)."""
    return (
        tag_tokens(tokens, lexicon)
        .filter(F.col("tag").isin(*tags))
        .select(tokens.columns)
    )


def extract_nouns(
    tips: DataFrame, lexicon: DataFrame, tags: Sequence[str] = (NOUN_TAG,)
) -> DataFrame:
    """Return every noun occurrence, unnormalized, as (business_id, tip_id, pos, token)."""
    return filter_nouns(
        explode_tokens(tips.select("business_id", "tip_id", "text")), lexicon, tags
    )


def extract_nouns_by_piece(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return every noun occurrence with the `pos` of the space-delimited piece containing it.

    `is_piece` is false when a tab or newline splits the piece, so the noun is only part of it.
    """
    piece = F.col("piece")
    pieces = tokenize_tips(tips.select("business_id", "tip_id", "text"))
    subtokens = F.when(has_no_tabs_or_newlines(piece), F.array(piece)).otherwise(
        split_tokens(piece)
    )
    tokens = pieces.withColumnRenamed("token", "piece").withColumn(
        "token", F.explode(subtokens)
    )
    return filter_nouns(
        tokens.withColumn("is_piece", F.col("token") == piece).drop("piece"), lexicon
    )


def extract_noun_pieces(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the space-delimited pieces that appear in the noun vocabulary of these tips.

    A piece is in that vocabulary if and only if it is itself a noun token of its tip. This avoids
    building and joining the vocabulary, which grows with the corpus.
    """
    return extract_nouns_by_piece(tips, lexicon).filter("is_piece").drop("is_piece")


def noun_counts(tips: DataFrame, lexicon: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count occurrences of each noun token, returning (token, n) plus any `extra_aggs`.

    Aggregation runs first so that only distinct tokens need to be tagged.
    """
    counts = (
        explode_tokens(tips).groupBy("token").agg(F.count("*").alias("n"), *extra_aggs)
    )
    return filter_nouns(counts, lexicon)


def count_nouns_by_group(
    tips: DataFrame, lexicon: DataFrame, *group_cols: str, gather: bool = False
) -> DataFrame:
    """Count nouns per group, returning (*group_cols, token, n).

    Few (group, token) pairs repeat, so non-nouns are filtered out before aggregating. With
    `gather`, rows are partitioned by group, so later per-group operations need no shuffle. Do not
    use `gather` for hot keys, as each group is processed in a single task.
    """
    nouns = filter_nouns(explode_tokens(tips), lexicon)
    if gather:
        return _sort_based_count(nouns, group_cols)
    return nouns.groupBy(*group_cols, "token").agg(F.count("*").alias("n"))


def _sort_based_count(nouns: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute (*group_cols, token, n) with a single shuffle on `group_cols`.

    Sorting uses less memory here than `groupBy`, whose partial and final aggregations would share a
    task. That task also runs the caller's per-group operations, so the partition count is doubled.
    """
    num_partitions = 2 * int(
        nouns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    window = Window.partitionBy(*group_cols, "token").orderBy("token")
    n = F.count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        nouns.repartition(num_partitions, *group_cols)
        .select(
            *group_cols, "token", n.alias("n"), F.row_number().over(window).alias("use")
        )
        .filter(F.col("use") == 1)
        .drop("use")
    )


def noun_vocabulary(nouns: DataFrame) -> DataFrame:
    """Return the distinct non-empty noun tokens, with no minimum frequency."""
    return nouns.filter(F.col("token") != "").select("token").distinct()


def nouns_by_frequency(counts: DataFrame) -> DataFrame:
    """Add a one-based `rank`, ordered by descending count and then by token."""
    return with_position(counts, [F.desc("n"), "token"], "rank", start=1)


def top_nouns_by_business(
    tips: DataFrame, lexicon: DataFrame, top: int = 10, is_hot: Column | None = None
) -> DataFrame:
    """Return each business's most frequent nouns as (business_id, rank, token, n).

    Nouns for non-hot keys are shuffled once, then counted and ranked in the same task. Hot keys are
    counted across many tasks, each emitting only `top` rows per key. `is_hot` is a predicate from
    `is_hot_key`, computed from `tips` by default. `tips` is scanned more than once.
    """
    if is_hot is None:
        is_hot = is_hot_key(tips, "business_id")
    window = Window.partitionBy("business_id").orderBy(F.desc("n"), "token")
    rank = F.row_number().over(window).alias("rank")

    def select_top_nouns(counts: DataFrame) -> DataFrame:
        return counts.select("business_id", rank, "token", "n").filter(
            F.col("rank") <= top
        )

    non_hot_counts = count_nouns_by_group(
        tips.filter(~is_hot), lexicon, "business_id", gather=True
    )
    hot_counts = count_nouns_by_group(tips.filter(is_hot), lexicon, "business_id")
    return select_top_nouns(non_hot_counts).union(select_top_nouns(hot_counts))


def vocabulary_coverage(
    listings: DataFrame, tips: DataFrame, lexicon: DataFrame, state: str | None
) -> DataFrame:
    """Compute the fraction of tip tokens used by the tip embedding for each business in `state`."""
    token = F.col("token")
    pieces = tips_in_state(tips, listings, state).select(
        "business_id", F.posexplode_outer(split_on_spaces("text")).alias("pos", "token")
    )
    noun = F.when(
        (F.col("tag") == NOUN_TAG) & has_no_tabs_or_newlines(token), token
    ).alias("kept")
    totals = (
        tag_tokens(pieces, lexicon)
        .groupBy("business_id", noun)
        .agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("n_tips"),
            F.count_if(token != "").alias("n_pieces"),
        )
        .groupBy("business_id")
        .agg(
            F.sum("n_tips").alias("n_tips"),
            F.sum("n_pieces").alias("n_pieces"),
            F.sum(F.when(F.col("kept").isNotNull(), F.col("n_pieces"))).alias("n_kept"),
            F.count("kept").alias("n_distinct_kept"),
        )
    )
    return (
        business_ids_in_state(listings, state)
        .join(totals, "business_id", "left")
        .fillna(0)
        .withColumn("coverage", F.try_divide("n_kept", "n_pieces"))
    )


def unlisted_words(tips: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return out-of-lexicon words and their inferred tags as (word, tag, n, n_businesses)."""
    return (
        tag_tokens(explode_tokens(tips), lexicon)
        .filter(~F.col("listed") & (F.col("tag") != SYMBOL_TAG))
        .groupBy("word", "tag")
        .agg(
            F.count("*").alias("n"),
            F.count_distinct("business_id").alias("n_businesses"),
        )
    )
