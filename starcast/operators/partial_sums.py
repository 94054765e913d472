"""Sum per-partition vectors in a deterministic order.

Training amplifies floating-point rounding differences. A fixed summation order ensures that a
restarted run produces the same model as an uninterrupted one.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 128
PARTIAL_SCHEMA = "part bigint, total binary"


def sum_over_partitions(
    df: DataFrame,
    reduce_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    fan_in: int = FAN_IN,
) -> np.ndarray | None:
    """Reduce each non-empty partition to a vector and return the sum, or None for empty input.

    Uses tree aggregation, so no process receives more than `fan_in` partial sums.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            total = reduce_fn(chain([first_batch], batches))
            partition_id = TaskContext.get().partitionId()
            yield pa.record_batch({"part": [partition_id], "total": [total.tobytes()]})

    def merge_group(group: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, group.sort_by("part")["total"].to_pylist()))
        return pa.table({"part": group["group"][:1], "total": [total.tobytes()]})

    partials = df.mapInArrow(reduce_partition, PARTIAL_SCHEMA)
    num_partials = df.rdd.getNumPartitions()
    while num_partials > fan_in:
        grouped = partials.withColumn("group", F.expr(f"part div {fan_in}")).groupBy(
            "group"
        )
        partials = grouped.applyInArrow(merge_group, PARTIAL_SCHEMA)
        num_partials = math.ceil(num_partials / fan_in)
    totals = [np.frombuffer(row.total) for row in sorted(partials.collect())]
    return sum(totals) if totals else None
