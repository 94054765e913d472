"""Approximate vocabulary statistics using mergeable sketches to avoid shuffling rare tokens."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import lookup_join
from starcast.operators.nouns import explode_tokens, filter_nouns

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
REGISTER_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 100


def approx_vocabulary_size(
    listings: DataFrame, tips: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return the total and approximate distinct noun counts per state."""
    approx_distinct = F.hll_sketch_estimate(F.hll_sketch_agg("token", REGISTER_BITS))
    tips_with_state = lookup_join(
        tips, listings.select("business_id", "state"), "business_id"
    )
    return (
        filter_nouns(explode_tokens(tips_with_state.select("state", "text")), lexicon)
        .groupBy("state")
        .agg(F.count("*").alias("n_nouns"), approx_distinct.alias("approx_distinct"))
    )


def approx_frequent_nouns(nouns: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the most frequent tokens with approximate counts: (token, approx_n, n_total).

    Includes every token with a relative frequency of at least `min_support`, and none below half
    of that. The sketch error is below 3.5 / max_items_tracked of the total, which is less than a
    quarter of `min_support`.
    """
    max_items_tracked = math.ceil(20 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = nouns.groupBy(
        (F.spark_partition_id() % MERGE_GROUPS).alias("group")
    ).agg(
        F.expr(f"approx_top_k_accumulate(token, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    estimates = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged_sketch.select(estimates.alias("token", "approx_n"), "n_total").filter(
        F.col("approx_n") >= F.col("n_total") * (0.75 * min_support)
    )
