"""File utilities for any Hadoop-compatible file system. None of them deletes data."""

import json
import uuid
from collections.abc import Callable
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

HIDDEN = ("_", ".")
PARQUET_MAGIC = b"PAR1"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise FileExistsError if any output path exists, so a job can fail before doing any work."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"output path already exists: {path}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder in sorted order, excluding hidden and uncommitted entries."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(HIDDEN))


def _read_first_bytes(file_system, statuses, n_bytes: int) -> bytes:
    for status in statuses:
        if status.isDirectory():
            entries = file_system.listStatus(status.getPath())
            visible = (
                entry
                for entry in entries
                if not entry.getPath().getName().startswith(HIDDEN)
            )
            if header := _read_first_bytes(file_system, visible, n_bytes):
                return header
        elif status.getLen():
            with closing(file_system.open(status.getPath())) as stream:
                return bytes(stream.readNBytes(n_bytes))
    return b""


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether the first non-empty file at a path or glob has the Parquet magic bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    matches = file_system.globStatus(hadoop_path) or []
    return _read_first_bytes(file_system, matches, len(PARQUET_MAGIC)) == PARQUET_MAGIC


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if the target exists."""
    require_absent(spark, target)
    file_system, target_path = _resolve_hadoop_path(spark, target)
    file_system.mkdirs(file_system.makeQualified(target_path).getParent())
    if not file_system.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. Fails if the path exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file. Fails if the path exists."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file at {path}")
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], Any]
) -> bool:
    """Create `path` atomically. Return False without writing if it already exists.

    `write` writes to a hidden staging path in the same folder, which is then renamed to `path`. An
    interrupted run leaves only an `_unfinished-*` entry, which Spark's readers skip.
    """
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        return False
    staging_path = f"{file_system.makeQualified(hadoop_path).getParent()}/_unfinished-{uuid.uuid4().hex}"
    write(staging_path)
    move(spark, staging_path, path)
    return True
