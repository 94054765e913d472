"""Deduplicate rows across batches at a cost that scales with batch size rather than history."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.literals import empty_table
from starcast.operators.joins import lookup_join
from starcast.session import checkpoint
from starcast.sources import files

# Nearby IDs share a bucket, so a batch of new IDs touches few buckets.
ID_SPAN_BITS = 16
NUM_BUCKETS = 256

COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class DeduplicationLog:
    """A log of rows from batches 0, 1, 2, ..., in `<first>-<end>` runs partitioned by ID bucket.

    Every COMPACTION_FAN_IN runs of equal length are compacted into one run holding only their keys,
    so write and read amplification grow logarithmically with the number of batches. The first key
    column must be an integer ID. Runs superseded by compaction are no longer read but never deleted.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def _run(self, first: int, length: int = 1) -> str:
        return f"{self.path}/{first:010d}-{first + length:010d}"

    def _bucket(self) -> Column:
        return F.pmod(F.shiftright(self.keys[0], ID_SPAN_BITS), NUM_BUCKETS).alias(
            "bucket"
        )

    def _scan(self, *folders: str) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _publish(self, df: DataFrame, run_path: str) -> None:
        bucketed = df.select("*", self._bucket()).hint("rebalance", "bucket")
        writer = bucketed.sortWithinPartitions("bucket", *self.keys).write.partitionBy(
            "bucket"
        )
        files.write_atomically(self.spark, run_path, writer.parquet)

    def _compacted(self, first: int, length: int) -> str:
        run_path = self._run(first, length)
        step = length // COMPACTION_FAN_IN
        if step and not files.exists(self.spark, run_path):
            input_paths = [
                self._compacted(start, step)
                for start in range(first, first + length, step)
            ]
            self._publish(self._scan(*input_paths).select(*self.keys), run_path)
        return run_path

    def _runs_before(self, batch_id: int) -> list[str]:
        run_paths, length = [], 1
        while batch_id:
            while batch_id % (length * COMPACTION_FAN_IN) == 0:
                length *= COMPACTION_FAN_IN
            batch_id -= length
            run_paths.append(self._compacted(batch_id, length))
        return run_paths

    def candidates(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the keys from earlier batches, pruned to the buckets and ID ranges of `df`."""
        key = self.keys[0]
        id_ranges = (
            df.groupBy(self._bucket()).agg(F.min(key), F.max(key)).dropna().collect()
        )
        partitions = {f"bucket={id_range.bucket}" for id_range in id_ranges}
        folders = [
            f"{run_path}/{partition}"
            for run_path in self._runs_before(batch_id)
            for partition in partitions.intersection(
                files.children(self.spark, run_path)
            )
        ]
        range_filter = " OR ".join(
            f"{key} BETWEEN {low}L AND {high}L" for _, low, high in id_ranges
        )
        return self._scan(*folders).filter(range_filter or "false").select(*self.keys)

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return files.exists(self.spark, self._run(batch_id))

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit the distinct rows with previously unseen keys as this batch and return them.

        If the batch is already committed, as on a replay, return its stored rows.
        """
        if not self.has(batch_id):
            new_rows = df.distinct()
            if batch_id:
                incoming = checkpoint(new_rows)
                keys = incoming.select(*self.keys)
                seen_keys = lookup_join(
                    self.candidates(incoming, batch_id), keys, self.keys, "left_semi"
                )
                new_rows = lookup_join(
                    incoming, checkpoint(seen_keys), self.keys, "left_anti"
                )
            self._publish(new_rows, self._run(batch_id))
        return self._scan(self._run(batch_id))
