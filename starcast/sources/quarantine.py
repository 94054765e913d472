"""Store accepted rows and rejected lines as partitions of one table.

Parsers assign every line a `status`. A single write sends the typed rows to `outcome=accepted` and
the rejected lines, with their raw text, to `outcome=quarantined`, so both are committed together.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

STATUS_OK = "ok"


def is_accepted() -> Column:
    """Return a predicate that is true for lines that passed validation."""
    return F.col("status") == STATUS_OK


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid rows, without the `status` and `line` columns."""
    return parsed.filter(is_accepted()).drop("status", "line")


def quarantined(parsed: DataFrame, *keys: str) -> DataFrame:
    """Return the lines that failed validation as (*keys, status, line)."""
    return parsed.filter(~is_accepted()).select(*keys, "status", "line")


def require_accepted(parsed: DataFrame, key: str) -> DataFrame:
    """Return the rows unchanged, with a lazy assertion that fails on the first invalid line."""
    error_message = F.format_string("bad line %s: %s", key, "status")
    return parsed.filter(F.assert_true(is_accepted(), error_message).isNull())


def write_with_quarantine(parsed: DataFrame, path: str) -> None:
    """Write accepted rows and quarantined lines to a new path, partitioned by `outcome`."""
    outcome = F.when(is_accepted(), "accepted").otherwise("quarantined")
    df = parsed.withColumns(
        {"line": F.when(~is_accepted(), F.col("line")), "outcome": outcome}
    )
    df.write.partitionBy("outcome").parquet(path)


def read_with_quarantine(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read both partitions back as one DataFrame with the original schema."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def summarize_line_statuses(parsed: DataFrame) -> dict[str, Any]:
    """Return report metrics: the rejected line count (`n_left_out`) and counts by status (`lines`)."""
    counts = dict(sorted(parsed.groupBy("status").count().collect()))
    return {
        "n_left_out": sum(counts.values()) - counts.get(STATUS_OK, 0),
        "lines": counts,
    }
