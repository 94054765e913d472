"""Assign ordered row numbers without moving a whole table or group into a single partition.

Rows are range-partitioned, sorted and numbered within each partition. Offsets derived from the
partition sizes then convert local row numbers into global ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.literals import array_literal
from starcast.operators.joins import lookup_join
from starcast.session import checkpoint

# Maximum group size for a window function, which processes each group in a single task.
MAX_WINDOW_ROWS = 50_000


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort, adding partition ID `_range` and a `_row` ID consecutive within it.

    The input partition ID breaks ties, so heavily duplicated sort keys span several partitions.
    Range boundaries are sampled; the checkpoint keeps them stable if an executor is lost.
    """
    return checkpoint(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order, "_source")
        .drop("_source")
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )


def _run_sizes(partitioned: DataFrame, *group_cols: str) -> DataFrame:
    grouped = partitioned.groupBy(*group_cols, "_range")
    return grouped.agg(F.min("_row").alias("first_row"), F.count("*").alias("size"))


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", start: int = 0
) -> DataFrame:
    """Add unique, consecutive row numbers in the given sort order."""
    partitioned = _range_partition_and_sort(df, order)
    partition_stats = sorted(_run_sizes(partitioned).collect())
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    for partition_id, first_row, size in partition_stats:
        offsets[partition_id] = start - first_row
        start += size
    offset = array_literal(offsets, "bigint")[F.col("_range")]
    return partitioned.withColumn(name, F.col("_row") + offset).drop("_range", "_row")


def _number_large_groups(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    partitioned = _range_partition_and_sort(df, [key, *order])
    preceding_rows = F.sum("size").over(
        Window.partitionBy(key).orderBy("_range")
    ) - F.col("size")
    offsets = _run_sizes(partitioned, key).select(
        key, "_range", (preceding_rows - F.col("first_row")).alias("_shift")
    )
    with_offsets = lookup_join(partitioned, checkpoint(offsets), [key, "_range"])
    return with_offsets.withColumn("position", F.col("_row") + F.col("_shift"))


def _number_small_groups(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("position", F.row_number().over(window) - 1)


def collect_in_chunks(
    df: DataFrame, key: str, order: Sequence[str], value_col: str, size: int
) -> DataFrame:
    """Collect each group's ordered values into arrays of `size`, returning (key, chunk, values).

    Only a group's last chunk can be shorter, and no values are dropped. Group sizes are computed
    first: small groups need a single shuffle, and each large group is spread across tasks.
    """

    def build_chunks(numbered: DataFrame) -> DataFrame:
        chunk = F.expr(f"cast(position div {size} as int)").alias("chunk")
        sorted_values = F.sort_array(F.collect_list(F.struct("position", value_col)))
        return numbered.groupBy(key, chunk).agg(
            sorted_values[value_col].alias("values")
        )

    df = df.select(key, *order, value_col)
    group_sizes = df.groupBy(key).count()
    hot_keys = checkpoint(
        group_sizes.filter(F.col("count") > MAX_WINDOW_ROWS).select(key)
    )
    if hot_keys.isEmpty():
        return build_chunks(_number_small_groups(df, key, order))
    small_groups = _number_small_groups(
        lookup_join(df, hot_keys, key, "left_anti"), key, order
    )
    large_groups = _number_large_groups(
        lookup_join(df, hot_keys, key, "left_semi"), key, order
    )
    return build_chunks(small_groups).union(build_chunks(large_groups))
