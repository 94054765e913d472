"""Jobs that ingest raw JSON and CSV lines into typed tables and quarantine invalid lines.

Valid rows go to `<output>/outcome=accepted` and the rest to `<output>/outcome=quarantined`. The
returned rows include both partitions, and the report counts lines by status. With `strict`, the
first invalid line fails the job instead.
"""

from pyspark.sql import DataFrame

from starcast.defaults import EXAMPLE_WIDTH
from starcast.jobs.run import JobResult, finish_job
from starcast.sources import csv_matrix, files, json_dumps, quarantine


def _write_parsed_lines(
    parsed_df: DataFrame, key: str, output: str, strict: bool
) -> JobResult:
    spark = parsed_df.sparkSession
    files.require_absent(spark, output)
    output_df = quarantine.require_accepted(parsed_df, key) if strict else parsed_df
    files.write_atomically(
        spark,
        output,
        lambda staging_path: quarantine.write_with_quarantine(output_df, staging_path),
    )
    result_df = quarantine.read_with_quarantine(spark, output, parsed_df.schema)
    return finish_job(
        result_df, output, **quarantine.summarize_line_statuses(result_df)
    )


def ingest_listings(dump: DataFrame, output: str, strict: bool = False) -> JobResult:
    """Ingest a listing dump."""
    return _write_parsed_lines(
        json_dumps.parse_listings(dump), "line_id", output, strict
    )


def ingest_tips(dump: DataFrame, output: str, strict: bool = False) -> JobResult:
    """Ingest a tip dump."""
    return _write_parsed_lines(json_dumps.parse_tips(dump), "line_id", output, strict)


def ingest_matrix(
    feature_lines: DataFrame,
    output: str,
    width: int = EXAMPLE_WIDTH,
    strict: bool = False,
) -> JobResult:
    """Ingest numeric CSV lines as fixed-length vectors."""
    return _write_parsed_lines(
        csv_matrix.parse_matrix(feature_lines, width), "line_no", output, strict
    )


def ingest_pairs(
    feature_lines: DataFrame,
    label_lines: DataFrame,
    output: str,
    width: int = EXAMPLE_WIDTH,
    strict: bool = False,
) -> JobResult:
    """Ingest feature and label lines as examples, quarantining invalid and unmatched lines."""
    joined_df = csv_matrix.join_feature_label_lines(feature_lines, label_lines, width)
    return _write_parsed_lines(joined_df, "line_no", output, strict)
