"""Helpers for embedding a model's small arrays and tables as literals in a query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from literal rows.

    Unlike with `createDataFrame`, the result has a known size and needs no Python worker.
    """
    field_names = StructType.fromDDL(schema).names
    records = array_literal(
        (dict(zip(field_names, row)) for row in rows), f"struct<{schema}>"
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(records))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Build a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return literal_table(spark, [], schema).filter(F.lit(False))
