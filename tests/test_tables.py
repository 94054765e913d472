"""Tests for repartitioning small tables and detecting input file changes."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starcast.jobs.run import files_fingerprint
from starcast.sources import tables


def test_repartition_preserves_user_defined_metadata_column(spark, tmp_path):
    values = np.random.default_rng(0).random(tables.MIN_REPARTITION_BYTES // 4)
    pq.write_table(pa.table({"_metadata": values}), tmp_path / "table.parquet")
    repartitioned_df = tables.repartition_small_table(spark.read.parquet(str(tmp_path)))
    actual = repartitioned_df.select(
        "*", F.spark_partition_id().alias("task")
    ).toArrow()
    assert actual.column_names == ["_metadata", "task"]
    assert np.array_equal(np.sort(actual["_metadata"]), np.sort(values))
    assert len(actual["task"].unique()) >= min(2, spark.sparkContext.defaultParallelism)


def test_stream_can_be_repartitioned(spark, large_tables):
    stream = tables.read_repartitioned_stream(spark, large_tables, "tips")
    assert (
        stream.isStreaming
        and stream.schema == tables.scan(spark, large_tables, "tips").schema
    )


def test_fingerprint_changes_when_file_is_added_or_modified(spark, tmp_path):
    (tmp_path / "day=1").mkdir()
    fingerprints = []
    for path, content in (("a", "x"), ("day=1/b", "x"), ("a", "xy")):
        (tmp_path / path).write_text(content)
        fingerprints.append(files_fingerprint(spark, str(tmp_path)))
    assert (
        len(set(fingerprints)) == 3
        and files_fingerprint(spark, str(tmp_path)) == fingerprints[-1]
    )
