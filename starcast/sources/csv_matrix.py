"""Read, parse, join and write headerless numeric CSV files of features and labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.evaluation import with_pushdown_barrier
from starcast.functions.numeric import is_finite_vector
from starcast.session import checkpoint, run_concurrently
from starcast.sources.file_positions import with_file_position
from starcast.sources.quarantine import STATUS_OK, is_accepted, require_accepted

LINE_PADDING = " \t\r\n"

# Restricting lines to these characters ensures that only plain decimal numbers cast to double.
NUMERIC_LINE = r"\A[0-9eE+\-.,]*+\z"


def read_csv_lines(
    spark: SparkSession,
    path: str | list[str],
    subset: str = "train",
    key_type: str | None = None,
) -> DataFrame:
    """Read CSV files or folders as raw (line_no, subset, line) rows. Fails on a missing path.

    By default, `line_no` is the line's position. If `key_type` is set, the first cell of each line
    is parsed as a key of that type and used as `line_no`.
    """
    if key_type is None:
        scans = map(spark.read.text, [path] if isinstance(path, str) else path)
        lines = with_file_position("line_no", *scans).toDF("line_no", "line")
    else:
        parts = F.split("value", ",", 2)
        key = F.try_url_decode(parts[0]).try_cast(key_type)
        lines = spark.read.text(path).select(
            key.alias("line_no"), F.get(parts, 1).alias("line")
        )
    return lines.select("line_no", F.lit(subset).alias("subset"), "line")


def _trimmed_line() -> Column:
    return F.btrim("line", F.lit(LINE_PADDING))


def split_cells() -> Column:
    """Split the `line` column into cells, keeping empty ones. A blank line gives an empty array."""
    return F.when(_trimmed_line() != "", F.split(_trimmed_line(), ",")).otherwise(
        F.array()
    )


def parse_matrix(lines: DataFrame, width: int) -> DataFrame:
    """Parse raw lines, adding `n_cells`, `features` and `status` columns.

    The status is the first of `blank`, `wrong_width`, `bad_number` and `ok` that applies. Features
    are null unless the status is `ok`; short lines are never zero-padded.
    """
    n_cells = F.col("n_cells")
    features = F.col("features")
    is_numeric = (n_cells == width) & _trimmed_line().rlike(NUMERIC_LINE)
    status = (
        F.when(n_cells == 0, "blank")
        .when(n_cells != width, "wrong_width")
        .when(is_finite_vector(features, width), STATUS_OK)
        .otherwise("bad_number")
    )
    parsed_values = F.when(is_numeric, F.col("cells").try_cast("array<double>"))
    return (
        lines.withColumn("cells", split_cells())
        .withColumn("n_cells", F.size("cells"))
        .withColumn("features", with_pushdown_barrier(parsed_values))
        .withColumn("status", status)
        .withColumn("features", F.when(is_accepted(), features))
        .drop("cells")
    )


def join_feature_label_lines(
    feature_lines: DataFrame, label_lines: DataFrame, width: int
) -> DataFrame:
    """Join feature and label lines by key into (line_no, subset, label, features, status, line).

    The status is `ok` if both lines are valid. Otherwise it reports the status of each side, such
    as `features ok, label missing`, and `line` holds the raw text of any invalid side. A missing
    or invalid line never misaligns the other pairs.
    """

    def parse_side(lines: DataFrame, n_cells: int, alias: str) -> DataFrame:
        parsed = F.struct(
            "status", "features", F.when(~is_accepted(), F.col("line")).alias("line")
        )
        return parse_matrix(lines, n_cells).select(
            "line_no", "subset", parsed.alias(alias)
        )

    feature_status = F.coalesce("x.status", F.lit("missing"))
    label_status = F.coalesce("y.status", F.lit("missing"))
    status = F.when(
        (feature_status == STATUS_OK) & (label_status == STATUS_OK), STATUS_OK
    ).otherwise(F.format_string("features %s, label %s", feature_status, label_status))
    joined = parse_side(feature_lines, width, "x").join(
        parse_side(label_lines, 1, "y"), ["line_no", "subset"], "full"
    )
    return joined.select(
        "line_no",
        "subset",
        F.col("y.features")[0].alias("label"),
        "x.features",
        status.alias("status"),
        F.struct(
            F.col("x.line").alias("features"), F.col("y.line").alias("label")
        ).alias("line"),
    )


def _write_lines(df: DataFrame, values: Column, path: str, key: str | None) -> None:
    # URL-encode the key to escape any commas, quotes and line breaks.
    key_cell = [F.url_encode(F.col(key).cast("string"))] if key else []
    line = F.concat_ws(
        ",", *key_cell, F.array_join(values.cast("array<string>"), ",", "")
    )
    # One column per element would make the generated code too large to JIT-compile. Build the line
    # here instead, and use a separator that never occurs in it so the writer does not quote it.
    df.select(line).write.csv(path, sep="\t")


def write_labels(examples: DataFrame, path: str, key: str | None) -> None:
    """Write one label per line, prefixed with the key if given."""
    _write_lines(examples, F.array("label"), path, key)


def write_features(examples: DataFrame, path: str, key: str | None) -> None:
    """Write one dense vector per line at full precision, prefixed with the key if given."""
    _write_lines(examples, F.col("features"), path, key)


def write_training_files(examples: DataFrame, folder: str, key: str | None) -> None:
    """Write `labels` and `features` under a folder.

    Without a key, the outputs are aligned by line number: both are written from one checkpoint, so
    their part files hold the same rows in the same order.
    """
    if key is None:
        examples = checkpoint(examples.select("label", "features"))
    run_concurrently(
        examples.sparkSession,
        [
            lambda: write_labels(examples, f"{folder}/labels", key),
            lambda: write_features(examples, f"{folder}/features", key),
        ],
    )


def read_training_files(
    spark: SparkSession, folder: str, width: int, key: str, key_type: str | None
) -> DataFrame:
    """Read the output of `write_training_files` as (key, label, features). Fails on invalid lines.

    If `key_type` is None, the files are assumed to have no key and the line position is used.
    """
    joined = join_feature_label_lines(
        read_csv_lines(spark, f"{folder}/features", key_type=key_type),
        read_csv_lines(spark, f"{folder}/labels", key_type=key_type),
        width,
    )
    validated = require_accepted(joined, "line_no")
    return validated.select(F.col("line_no").alias(key), "label", "features")
