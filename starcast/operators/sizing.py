"""Size checks for broadcasting and collecting DataFrames, and for sharding training data."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

BROADCAST_CONF_KEY = "spark.starcast.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 128 * 2**20

ROW_OVERHEAD_BYTES = 32
WORD_BYTES = 8

# Small training sets are split into at most this many shards before the shard size increases.
SMALL_SHARDS = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _field_bytes(field: StructField) -> Column:
    column = F.col(field.name)
    data_type = field.dataType
    if isinstance(data_type, NumericType):
        return F.lit(WORD_BYTES)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = F.array_size(column) * WORD_BYTES
    else:
        payload_bytes = F.octet_length(column.cast("string"))
    return F.coalesce(payload_bytes, F.lit(0)) + WORD_BYTES


def measure_size_bytes(df: DataFrame) -> int:
    """Compute the approximate in-memory size of a DataFrame in a single scan."""
    row_bytes = sum(map(_field_bytes, df.schema), F.lit(ROW_OVERHEAD_BYTES))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    The size is always measured, because compressed file size does not bound in-memory size.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_CONF_KEY, str(MAX_BROADCAST_BYTES))
    )
    return max_bytes > 0 and measure_size_bytes(df) < max_bytes


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise rather than truncate if `max_rows` is exceeded."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"found more than {max_rows:,} {description}")
    return rows


def shard_count(total_size: int, max_shard_size: int, min_shard_size: int = 1) -> int:
    """Return a shard count for training data such that no shard exceeds `max_shard_size`.

    The count depends only on the data, so models are reproducible across cluster sizes. Large
    counts are powers of two, so tasks run in full waves on most clusters.
    """
    if total_size <= SMALL_SHARDS * max_shard_size:
        return max(
            1,
            min(SMALL_SHARDS, total_size // min_shard_size),
            math.ceil(total_size / max_shard_size),
        )
    return 2 ** math.ceil(math.log2(total_size / max_shard_size))
