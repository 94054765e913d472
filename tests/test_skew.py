"""Test that hot keys and duplicate rows are spread across tasks without changing results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcast.operators import numbering, sizing
from starcast.operators.joins import lookup_join
from starcast.operators.partial_sums import sum_over_partitions
from tests.helpers import physical_plan

NUM_ROWS = 24_000


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame where a third of the keys are 0 and a third are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(0, NUM_ROWS, numPartitions=32).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, at_scale, facts, how):
    lookup = spark.range(0, NUM_ROWS, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    salted = lookup_join(facts, lookup, "key", how)
    plain = facts.join(lookup, "key", how)
    assert "_salt" in physical_plan(salted)
    assert salted.columns == plain.columns
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()


def test_salted_lookup_distributes_hot_and_null_keys(spark, at_scale, configure, facts):
    configure({"spark.sql.shuffle.partitions": "32"})
    lookup = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert largest_partition_fraction(facts.join(lookup, "key", "left")) > 1 / 3
    assert largest_partition_fraction(lookup_join(facts, lookup, "key", "left")) < 0.1


def test_broadcast_check_uses_measured_size(spark, configure):
    configure({sizing.BROADCAST_CONF_KEY: "50000"})
    assert sizing.fits_broadcast(spark.range(100).withColumn("text", F.lit("x")))
    assert not sizing.fits_broadcast(
        spark.range(100).withColumn("text", F.lit("x" * 1000))
    )
    assert not sizing.fits_broadcast(
        spark.range(100).withColumn("all", F.array_repeat("id", 100))
    )


def test_row_numbers_follow_global_sort_order(spark, at_scale):
    df = spark.range(0, NUM_ROWS, numPartitions=5).withColumn("score", F.col("id") % 7)
    numbered = numbering.with_position(df, [F.desc("score"), "id"], "rank", start=1)
    expected = sorted(range(NUM_ROWS), key=lambda row_id: (-(row_id % 7), row_id))
    assert sorted(numbered.select("rank", "id").collect()) == list(
        enumerate(expected, 1)
    )
    assert largest_partition_fraction(numbered) < 0.25


def test_row_numbering_distributes_duplicates_across_partitions(at_scale, facts):
    numbered = numbering.with_position(facts, ["key"])
    assert sorted(row.position for row in numbered.collect()) == list(range(NUM_ROWS))
    assert largest_partition_fraction(numbered) < 0.25


def test_chunking_skewed_group_preserves_values_and_order(spark, at_scale):
    group = F.when(F.col("id") % 2 == 0, 5).otherwise(F.col("id") % 11)
    df = spark.range(0, NUM_ROWS, numPartitions=16).select(
        group.alias("group"), F.greatest("id", F.lit(9000)).alias("order")
    )
    df = df.withColumn("value", -F.col("order"))
    values_by_group = {}
    for row in sorted(df.collect()):
        values_by_group.setdefault(row.group, []).append(row.value)
    expected = [
        (group, start // 100, values[start : start + 100])
        for group, values in values_by_group.items()
        for start in range(0, len(values), 100)
    ]
    chunks = numbering.collect_in_chunks(df, "group", ["order"], "value", 100)
    assert sorted(chunks.collect()) == expected


def test_partition_sums_are_tree_aggregated(spark):
    def count_and_sum(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return np.array([len(ids), ids.sum()], dtype=float)

    df = spark.range(0, 1000, numPartitions=11).filter("id >= 200")
    expected = [800, sum(range(200, 1000))]
    assert sum_over_partitions(df, count_and_sum, fan_in=3).tolist() == expected
    assert sum_over_partitions(df.filter("id < 0"), count_and_sum) is None


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, tmp_path):
    spark.range(3000).selectExpr("repeat('x', 100000) AS text").write.parquet(
        f"{tmp_path}/t"
    )
    df = spark.read.parquet(f"{tmp_path}/t")
    assert sizing.estimate_size_bytes(df) < 4 * 2**20 and not sizing.fits_broadcast(df)
