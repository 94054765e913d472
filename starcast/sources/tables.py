"""Schemas and readers for the standard Parquet tables, stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators.sizing import estimate_size_bytes

CSV_LINES_SCHEMA = "line_no bigint, subset string, line string"

SCHEMAS = {
    "businesses": (
        "business_id string, state string, categories array<string>, "
        "attributes array<string>, stars double"
    ),
    "tips": "tip_id bigint, business_id string, text string, posted_at timestamp_ntz",
    "lexicon": "word string, tag string",
    "business_json": "line_id bigint, dumped_at timestamp_ntz, line string",
    "tip_json": "line_id bigint, line string",
    "rated_examples": "example_id bigint, label double, features array<double>",
    "feature_csv": CSV_LINES_SCHEMA,
    "label_csv": CSV_LINES_SCHEMA,
    "network_weights": "param string, i int, j int, weight double, velocity double",
    "tagged_tips": "tagged_id bigint, subset string, text string, tags array<string>",
}

# Repartition only within this range: smaller tables are fast on one core and Spark splits larger ones.
MIN_REPARTITION_BYTES = 2**20
MAX_REPARTITION_BYTES = 256 * 2**20
MIN_TASK_BYTES = 128 * 2**10

# Limit the files per micro-batch so that little progress is lost if a backlog run is interrupted.
FILES_PER_BATCH = 10_000


def table_path(folder: str, name: str) -> str:
    """Return the path of a standard table under `folder`."""
    return f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files with the schema of the standard table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _repartition_by_source_size(df: DataFrame, source: DataFrame) -> DataFrame:
    size = estimate_size_bytes(source)
    n_tasks = min(
        source.sparkSession.sparkContext.defaultParallelism, size // MIN_TASK_BYTES
    )
    if (
        not MIN_REPARTITION_BYTES <= size <= MAX_REPARTITION_BYTES
        or 2 * len(source.inputFiles()) > n_tasks
    ):
        return df
    # The file row index is never skewed and, unlike round-robin partitioning, needs no local sort.
    return df.repartition(n_tasks, df.metadataColumn("_metadata")["row_index"])


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small scan of few Parquet files to use idle cores. Large ones are not shuffled."""
    return _repartition_by_source_size(df, df)


def scan(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table without repartitioning, for cheap per-row work."""
    return read_parquet(spark, table_path(folder, name), name)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table, repartitioned if needed for expensive per-row work such as parsing."""
    return repartition_small_table(scan(spark, folder, name))


def stream_options(files_per_batch: int) -> dict[str, str]:
    """Return the reader options for a streaming file source."""
    # By default Spark skips files over a week older than the newest one, which can drop copied files.
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def read_parquet_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from a folder with the schema of the standard table `name`."""
    options = stream_options(files_per_batch)
    return spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(path)


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a standard table without repartitioning, for cheap per-row work."""
    # A streaming source must be a folder or a glob. Use a glob, which also matches a single file.
    return read_parquet_stream(spark, table_path(folder, f"{{{name}}}"), name)


def read_repartitioned_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream a standard table, repartitioned if needed for expensive per-row work."""
    return _repartition_by_source_size(
        read_table_stream(spark, folder, name), scan(spark, folder, name)
    )


def load_tip_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Load the listings, tips and lexicon used by all text jobs."""
    tips = load(spark, folder, "tips")
    return scan(spark, folder, "businesses"), tips, scan(spark, folder, "lexicon")


def load_csv_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the raw feature lines and label lines."""
    return load(spark, folder, "feature_csv"), scan(spark, folder, "label_csv")
