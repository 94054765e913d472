"""A keyed, merge-on-read Parquet table that stores changes in append-only folders."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.functions.literals import empty_table
from starcast.operators.joins import lookup_join
from starcast.operators.sizing import fits_broadcast
from starcast.sources import files

SNAPSHOT, CHANGES = "snapshot", "changes"

# Entries per folder. Versions are nested two levels deep to keep listings small as history grows.
FOLDER_SIZE = 100

MergeFunction = Callable[[DataFrame], DataFrame]


def aggregate_by(keys: Sequence[str], **columns: Column) -> MergeFunction:
    """Return a merge function that applies associative aggregates, such as sums, per key."""
    aggregates = [column.alias(name) for name, column in columns.items()]
    return lambda df: df.groupBy(*keys).agg(*aggregates)


def keep_latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the most recently added row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        latest = df.groupBy(*keys).agg(F.max_by(values, "version").alias("newest"))
        return latest.select(*keys, "newest.*")

    return merge


class _Version(NamedTuple):
    """A table version stored in one folder. `batches` counts batches applied up to and including it."""

    number: int
    kind: str
    batches: int

    def folder(self, table_path: str) -> str:
        outer, inner = divmod(self.number // FOLDER_SIZE, FOLDER_SIZE)
        return f"{table_path}/{outer:06d}/{inner:02d}/{self.number:010d}-{self.kind}-{self.batches}"


@dataclass(frozen=True)
class MergeTable:
    """A merge-on-read table: a snapshot and subsequent change sets, each in a versioned folder.

    Appending a change set is atomic and its cost depends only on its size. On read, `merge`
    reduces the rows to one per key; its input has a `version` column that sorts oldest to newest.
    After `max_changes` change sets, the next write first compacts them into a new snapshot.

    The table never deletes data; `superseded` lists the folders a retention policy may delete.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge: MergeFunction
    max_changes: int = 16

    def _newest_first(self, folder: str, depth: int = 2) -> Iterator[_Version]:
        for name in reversed(files.children(self.spark, folder)):
            if depth:
                yield from self._newest_first(f"{folder}/{name}", depth - 1)
            else:
                number, kind, batches = name.split("-")
                yield _Version(int(number), kind, int(batches))

    def _live_versions(self) -> list[_Version]:
        live_versions = []
        for version in self._newest_first(self.path):
            live_versions.insert(0, version)
            if version.kind == SNAPSHOT:
                break
        return live_versions

    def _newest(self) -> _Version:
        return next(self._newest_first(self.path), _Version(0, SNAPSHOT, 0))

    def _scan(self, *versions: _Version) -> DataFrame:
        if not versions:
            return empty_table(self.spark, f"{self.schema}, version string")
        folders = (version.folder(self.path) for version in versions)
        df = self.spark.read.schema(self.schema).parquet(*folders)
        return df.withColumn("version", F.col("_metadata.file_path"))

    def _append(self, df: DataFrame, kind: str, batches: int = 0) -> DataFrame:
        latest = self._newest()
        version = _Version(latest.number + 1, kind, max(latest.batches, batches))
        conformed = df.to(StructType.fromDDL(self.schema))
        files.write_atomically(
            self.spark, version.folder(self.path), conformed.write.parquet
        )
        return self._scan(version).drop("version")

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(StructType.fromDDL(self.schema).names)

    def exists(self) -> bool:
        """Return whether any version has been written."""
        return self._newest().number > 0

    def next_batch(self) -> int:
        """Return the high-water mark: every batch with a lower ID has been applied."""
        return self._newest().batches

    def superseded(self) -> list[str]:
        """List the folders older than the latest snapshot, which new readers no longer need."""
        old_versions = islice(
            self._newest_first(self.path), len(self._live_versions()), None
        )
        return sorted(version.folder(self.path) for version in old_versions)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a new snapshot. `df` must have one row per key."""
        self._append(df, SNAPSHOT)

    def add(self, changes: DataFrame, batch: int | None = None) -> DataFrame:
        """Append a change set with one row per key and return the stored rows.

        Idempotent if `batch` is given: a batch that was already applied is skipped and returns no rows.
        """
        live_versions = self._live_versions()
        if batch is not None and live_versions and batch < live_versions[-1].batches:
            return empty_table(self.spark, self.schema)
        if len(live_versions) > self.max_changes:
            self.replace(self.read())
        return self._append(changes, CHANGES, 0 if batch is None else batch + 1)

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_keys`, without shuffling the other rows."""
        stored = self._scan(*self._live_versions())
        return self._merged(
            lookup_join(stored, lookup_keys, lookup_keys.columns, "left_semi")
        )

    def read(self) -> DataFrame:
        """Return the current rows. If few keys changed, the unchanged rows are not shuffled."""
        live_versions = self._live_versions()
        if len(live_versions) <= 1:
            return self._scan(*live_versions).drop("version")
        base = self._scan(live_versions[0])
        changes = self._scan(*live_versions[1:])
        # Join on the key hash so that null keys also match.
        key_hash = F.xxhash64(*self.keys)
        changed_hashes = changes.select(key_hash.alias("_changed"))
        if not fits_broadcast(changed_hashes):
            return self._merged(base.union(changes))
        affected, unaffected = (
            base.join(F.broadcast(changed_hashes), key_hash == F.col("_changed"), how)
            for how in ("left_semi", "left_anti")
        )
        return unaffected.drop("version").union(self._merged(affected.union(changes)))
