"""Write streams to tables with exactly-once semantics.

Running aggregates are stored in those tables rather than in executor state. Arbitrarily late rows
must be counted, so no watermark could bound such state. This also lets each micro-batch use the
skew-safe batch operators. Writes are atomic and keyed by batch ID, so replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.sources import arrivals, files


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams, each in its own struct column, so that they share one checkpoint."""
    packed = (
        stream.select(F.struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), packed)


def demultiplex_batch(batch: DataFrame, batch_id: int, name: str) -> DataFrame:
    """Extract the rows of stream `name` from a micro-batch of `multiplex_streams` output."""
    return arrivals.keyed(batch.filter(F.isnotnull(name)).select(f"{name}.*"), batch_id)


def append_batch(
    spark: SparkSession, folder: str, batch_id: int, write: Callable[[str], Any]
) -> str:
    """Atomically create `<folder>/batch=<id>` with `write` unless it exists, and return the path."""
    path = f"{folder}/batch={batch_id}"
    files.write_atomically(spark, path, write)
    return path


@dataclass(frozen=True)
class StreamJob:
    """A job that runs `process` on each micro-batch of `source` and reads `output` with `reader`."""

    source: DataFrame
    output: str
    process: Callable[[DataFrame, int], None]
    reader: Callable[[SparkSession, str], DataFrame]

    def read(self) -> DataFrame:
        """Read the output written so far."""
        return self.reader(self.source.sparkSession, self.output)

    def _process_keyed(self, batch: DataFrame, batch_id: int) -> None:
        self.process(arrivals.keyed(batch, batch_id), batch_id)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as `5 minutes`, or `availableNow` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.source.writeStream.foreachBatch(self._process_keyed)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start().awaitTermination()
        return self.read()
