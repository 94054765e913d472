"""I/O for feature tables, prediction files and noun lists. All writers fail if the path exists."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starcast.defaults import EXAMPLE_KEY
from starcast.functions.literals import empty_table
from starcast.sources import files
from starcast.sources.file_positions import with_file_position


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet and return the stored table, so later steps do not recompute it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet folder with the given schema, returning no rows if it is missing or empty."""
    if not files.children(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(StructType.fromDDL(schema).names)
    )


def write_vector_table(examples: DataFrame, path: str) -> None:
    """Write examples with `features` as dense MLlib vectors, for other MLlib programs."""
    examples.withColumn("features", array_to_vector(F.col("features"))).write.parquet(
        path
    )


def read_examples(spark: SparkSession, path: str, key: str = EXAMPLE_KEY) -> DataFrame:
    """Read a Parquet training table as (key, label, features).

    Features may be stored as arrays or as MLlib vectors. With the default key, a missing
    `example_id` column is generated from row positions.
    """
    examples = spark.read.parquet(path)
    if key == EXAMPLE_KEY and key not in examples.columns:
        examples = with_file_position(key, examples)
    features = F.col("features")
    if isinstance(examples.schema["features"].dataType, VectorUDT):
        features = F.when(features.isNotNull(), vector_to_array(features))
    return examples.select(
        key,
        F.col("label").cast("double"),
        features.cast("array<double>").alias("features"),
    )


def write_predictions(
    predictions: DataFrame, path: str, header: bool = True, single_file: bool = False
) -> None:
    """Write predictions as CSV. `single_file` writes from one task, so use it only on small data."""
    if single_file:
        predictions = predictions.repartition(1)
    predictions.write.csv(
        path,
        header=header,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_nouns(nouns: DataFrame, path: str) -> None:
    """Write every noun occurrence as one line of text."""
    nouns.select("token").write.text(path)


def state_partition_name(state: Column | str = "state") -> Column:
    """Build a readable partition name for a state, such as `PA_06f6a489209115c5cef3f45036aad3ec`.

    The hash prevents collisions between `PA`, `pa`, `PA ` and the empty string on any file system.
    """
    prefix = F.regexp_extract(state, "^[A-Za-z]{0,16}", 0)
    return F.concat(prefix, F.lit("_"), F.md5(state))
