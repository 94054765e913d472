"""Helpers for comparing results, running DuckDB SQL, reading job output and injecting failures."""

import itertools
import math
from pathlib import Path

import duckdb
import numpy as np

from starcast.sources.tables import SCHEMAS


def run_sql(sql, data_dir):
    """Run DuckDB SQL over a directory of Parquet tables and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, float(f"{value:.6g}") if isinstance(value, float) else value)


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, counting duplicates, with floats equal to 9 digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert _values_match(left, right), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows != {len(expected)} rows"


def assert_columns_match_sql(df, sql, data_dir):
    """Assert that the DataFrame matches the SQL result on the columns the query returns."""
    columns, expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(columns).collect(), expected)


def table(spark, name, rows):
    """Create a DataFrame with the schema of the named standard table."""
    return spark.createDataFrame(rows, SCHEMAS[name])


def read_output_lines(output_dir):
    """Return the lines of a directory's part files, in file name order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [line for path in part_files for line in path.read_text().split("\n")[:-1]]


def get_file_mtimes(root_dir):
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def rmse(predictions, labels):
    return float(np.sqrt(np.mean((np.asarray(predictions) - np.asarray(labels)) ** 2)))


def cosine_similarity_matrix(vectors):
    """Return the pairwise cosine similarity matrix of the vectors."""
    matrix = np.array(list(vectors))
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def assert_beats_mean_baseline(
    scored_pdf, prediction_col="prediction", rmse_col="test_rmse"
):
    """Assert that a pandas DataFrame's test RMSE is correct and beats the mean-label baseline."""
    train = scored_pdf[scored_pdf.split == "train"]
    test = scored_pdf[scored_pdf.split == "test"]
    assert train[prediction_col].isna().all()
    assert np.allclose(scored_pdf[rmse_col], rmse(test[prediction_col], test.label))
    assert scored_pdf[rmse_col].iloc[0] < 0.9 * rmse(train.label.mean(), test.label)


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def stop(*args, **kwargs):
    raise Stopped


def fail_after(max_calls, func):
    """Wrap `func` so that it runs for the first `max_calls` calls and then raises `Stopped`."""
    call_counter = itertools.count()

    def wrapper(*args, **kwargs):
        if next(call_counter) >= max_calls:
            raise Stopped
        return func(*args, **kwargs)

    return wrapper
