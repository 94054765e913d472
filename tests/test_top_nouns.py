"""Tests for per-business noun ranking and its shuffle behavior, using synthetic tips."""

import re

import pytest
from pyspark.sql import functions as F

from starcast.operators.hot_keys import is_hot_key
from starcast.operators.nouns import top_nouns_by_business
from tests.helpers import assert_same_rows, physical_plan, table

NUM_TIPS = 60_000


@pytest.fixture
def lexicon(spark):
    return table(spark, "lexicon", [("soup", "NN"), ("the", "DT")])


@pytest.fixture
def even_tips(spark):
    """Every business has three tips."""
    return spark.range(0, NUM_TIPS, numPartitions=4).select(
        F.col("id").alias("tip_id"),
        F.hex(F.col("id") % (NUM_TIPS // 3)).alias("business_id"),
        F.lit("the soup").alias("text"),
    )


@pytest.fixture
def skewed_tips(even_tips):
    """One business has 20% of the tips, and another 20% have a null business_id."""
    bucket = F.col("tip_id") % 5
    business_id = F.when(bucket == 0, "hot").when(bucket > 1, F.col("business_id"))
    return even_tips.withColumn("business_id", business_id)


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by an executed plan."""
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_nouns_are_shuffled_once_without_skew(configure, even_tips, lexicon):
    configure({"spark.sql.adaptive.enabled": "false"})
    top_nouns_df = top_nouns_by_business(even_tips, lexicon)
    assert [row[1:] for row in top_nouns_df.collect()] == [(1, "soup", 3)] * (
        NUM_TIPS // 3
    )
    assert (
        count_shuffled_rows(top_nouns_df._jdf.queryExecution().executedPlan())
        == NUM_TIPS
    )


def test_only_high_frequency_keys_are_hot(skewed_tips):
    is_hot = is_hot_key(skewed_tips, "business_id")
    hot_counts_df = skewed_tips.filter(is_hot).groupBy("business_id").count()
    assert dict(hot_counts_df.collect()) == {"hot": NUM_TIPS // 5, None: NUM_TIPS // 5}
    assert skewed_tips.filter(~is_hot).count() == 3 * NUM_TIPS // 5


def test_hot_key_noun_counts_are_distributed_across_tasks(skewed_tips, lexicon):
    top_nouns_df = top_nouns_by_business(skewed_tips, lexicon)
    assert re.search(
        r"hashpartitioning\(business_id#\d+, token#", physical_plan(top_nouns_df)
    )
    assert "row_number(), 10, Partial" in physical_plan(top_nouns_df)
    counts = dict(top_nouns_df.select("business_id", "n").collect())
    assert (counts["hot"], counts[None], sum(counts.values())) == (
        NUM_TIPS // 5,
        NUM_TIPS // 5,
        NUM_TIPS,
    )


@pytest.mark.parametrize(
    "hot", [None, "false", "true", "business_id <=> 'a'", "business_id IS NULL"]
)
def test_edge_case_ranking_is_independent_of_hot_keys(spark, lexicon, hot):
    rows = [
        (1, "a", "the soup  tea", None),
        (1, "a", "the soup  tea", None),
        (2, "a", "tea\tbun\nSoup!", None),
        (3, "a", None, None),
        (4, None, "soup Soup bun", None),
        (5, "", "tea", None),
        (6, "silent", None, None),
        (7, "silent", "", None),
        (8, "silent", " the 42 ", None),
    ]
    options = {"is_hot": F.expr(hot)} if hot else {}
    top_nouns_df = top_nouns_by_business(
        table(spark, "tips", rows), lexicon, top=2, **options
    )
    expected = [
        ("a", 1, "tea", 3),
        ("a", 2, "soup", 2),
        (None, 1, "Soup", 1),
        (None, 2, "bun", 1),
        ("", 1, "tea", 1),
    ]
    assert_same_rows(top_nouns_df.collect(), expected)


def test_empty_input_returns_no_nouns(spark, lexicon):
    assert top_nouns_by_business(table(spark, "tips", []), lexicon).collect() == []
