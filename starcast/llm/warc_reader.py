"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

Each of three steps produces a DataFrame: package members, CDXJ index entries, and records. Filter
the entries to fetch a subset of URLs. Records are fetched by byte range, so one large package is
distributed across the cluster just like many small ones, and payloads are never shuffled.

Executors open packages through Arrow file systems: a shared mount, HDFS or an object store. An
empty folder or package yields no rows, and duplicate index entries are read once. Corrupt packages
and ZIP-compressed or unindexed archives raise an error and are never skipped.
"""

import gzip
import io
import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starcast.llm import batches, zip_directory
from starcast.llm.zip_directory import Member
from starcast.operators.joins import lookup_join
from starcast.session import scratch_table, ship_library

ARCHIVE_NAME = re.compile(r"\.warc(\.gz)?$")
INDEX_NAME = re.compile(r"\.cdxj?(\.gz)?$")
CONTENT_LENGTH = re.compile(rb"^content-length:\s*(\d+)", re.IGNORECASE | re.MULTILINE)
GZIP_MAGIC = b"\x1f\x8b"
END_OF_HEADERS = b"\r\n\r\n"

# Requested records that start in the same byte range of this size are fetched in a single read.
RANGE_BYTES = 2**20
ROWS_PER_BATCH = 10_000

TEXT, NUMBER = pa.string(), pa.int64()
MEMBER_TYPE = pa.struct(
    {
        "package": TEXT,
        "name": TEXT,
        "method": NUMBER,
        "offset": NUMBER,
        "length": NUMBER,
    }
)
ENTRY_TYPE = pa.struct(
    {
        "package": TEXT,
        "offset": NUMBER,
        "length": NUMBER,
        "url": TEXT,
        "timestamp": TEXT,
    }
)
RAW_RECORD_TYPE = pa.struct(
    {
        "package": TEXT,
        "offset": NUMBER,
        "warc": TEXT,
        "http": TEXT,
        "payload": pa.binary(),
    }
)


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and the path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@"))


def _open(path: str) -> pa.NativeFile:
    file_system, fs_path = resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


class _MemberStream(io.RawIOBase):
    """A stream over the content of a stored or deflated ZIP member, backed by range reads."""

    def __init__(self, file: pa.NativeFile, member: Member):
        if member.method not in (zip_directory.STORED, zip_directory.DEFLATED):
            raise ValueError(
                f"{member.name} is compressed by the unknown method {member.method}"
            )
        self._source = file.get_stream(member.offset, member.length)
        is_deflated = member.method == zip_directory.DEFLATED
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS) if is_deflated else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if self._inflater is None:
            return self._source.readinto(buffer)
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                RANGE_BYTES
            )
            content = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or content or self._inflater.eof):
                raise ValueError("damaged ZIP file: a deflated member is cut off")
        buffer[: len(content)] = content
        return len(content)


def _index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    stream = io.BufferedReader(_MemberStream(file, index), RANGE_BYTES)
    lines = gzip.GzipFile(fileobj=stream) if index.name.endswith(".gz") else stream
    return (line for line in lines if line.strip() and not line.startswith(b"!"))


def _members(path: str) -> Iterator[tuple]:
    with _open(path) as file:
        yield from ((path, *member) for member in zip_directory.members(file))


def _iter_index_entries(path: str) -> Iterator[tuple]:
    with _open(path) as file:
        members = list(zip_directory.members(file))
        archives = {
            posixpath.basename(m.name): m
            for m in members
            if ARCHIVE_NAME.search(m.name)
        }
        unindexed = {name for name, archive in archives.items() if archive.length}
        for index in (member for member in members if INDEX_NAME.search(member.name)):
            for line in _index_lines(file, index):
                _, timestamp, fields = line.split(b" ", 2)
                entry = json.loads(fields)
                name = posixpath.basename(entry["filename"])
                archive = archives.get(name)
                if archive is None or archive.method != zip_directory.STORED:
                    raise ValueError(f"{path} holds no stored archive named {name}")
                offset, length = int(entry["offset"]), int(entry["length"])
                if not 0 <= offset < offset + length <= archive.length:
                    raise ValueError(f"{index.name} in {path} points outside {name}")
                unindexed.discard(name)
                yield path, archive.offset + offset, length, entry.get(
                    "url"
                ), timestamp.decode()
    if unindexed:
        raise ValueError(f"{path} has no index for {sorted(unindexed)}")


def _record_batches(
    rows: Iterable[tuple], row_type: pa.StructType
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))


def _map_packages(
    spark: SparkSession, path: str, read_rows, row_type: pa.StructType
) -> DataFrame:
    def read_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in path_batches:
            for package in batch["path"].to_pylist():
                yield from _record_batches(read_rows(package), row_type)

    ship_library(spark)
    packages = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{wacz,zip}"
    ).select("path")
    return packages.mapInArrow(read_partition, from_arrow_schema(pa.schema(row_type)))


def package_members(spark: SparkSession, path: str) -> DataFrame:
    """Return the `name`, `method`, `offset` and `length` of each package member at `path`."""
    return _map_packages(spark, path, _members, MEMBER_TYPE)


def index_entries(spark: SparkSession, path: str) -> DataFrame:
    """Return each entry's `package`, `offset` in the package, `length`, `url` and `timestamp`."""
    return _map_packages(spark, path, _iter_index_entries, ENTRY_TYPE)


def _split_record(raw_record: bytes) -> tuple[str, str | None, bytes]:
    """Split a record into its WARC headers, optional HTTP headers and undecoded payload."""
    record = (
        gzip.decompress(raw_record) if raw_record.startswith(GZIP_MAGIC) else raw_record
    )
    warc_headers, _, body = record.partition(END_OF_HEADERS)
    length_match = CONTENT_LENGTH.search(warc_headers)
    if (
        not warc_headers.startswith(b"WARC/")
        or not length_match
        or len(body) < int(length_match[1])
    ):
        raise ValueError("an index entry does not point at a whole WARC record")
    block = body[: int(length_match[1])]
    if b"application/http" not in warc_headers:
        return warc_headers.decode(errors="replace"), None, block
    http_headers, _, payload = block.partition(END_OF_HEADERS)
    return (
        warc_headers.decode(errors="replace"),
        http_headers.decode("latin-1"),
        payload,
    )


def _fetch(sorted_entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in sorted_entries:
        for rows in batches.run_slices(
            batch["package"].dictionary_encode().indices.to_numpy()
        ):
            package = batch["package"][rows.start].as_py()
            starts = batch["offset"][rows].to_numpy()
            spans = np.column_stack([starts, starts + batch["length"][rows].to_numpy()])
            with _open(package) as file:
                for span_group in map(
                    spans.__getitem__, batches.run_slices(starts // RANGE_BYTES)
                ):
                    base_offset = int(span_group[0, 0])
                    data = file.read_at(
                        int(span_group.max()) - base_offset, base_offset
                    )
                    records = (
                        (package, base_offset + start, *_split_record(data[start:end]))
                        for start, end in (span_group - base_offset).tolist()
                    )
                    yield from _record_batches(records, RAW_RECORD_TYPE)


def header(block: Column | str, name: str) -> Column:
    """Extract the first value of header `name` (case-insensitive), or null if it is missing."""
    pattern = rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(F.regexp_extract(block, pattern, 1), F.lit(""))


def fetch_records(entries: DataFrame) -> DataFrame:
    """Fetch the records referenced by rows from `index_entries`.

    Returns `package`, `offset`, `record_type`, `record_id`, `url`, `date`, `refers_to`,
    `payload_digest`, `payload`, and the raw header blocks (`warc`, `http`) for use with `header`.
    """
    locations = entries.select("package", "offset", "length")
    locations = locations.withColumn("range", F.floor(F.col("offset") / RANGE_BYTES))
    # Entries are much smaller than their records, so AQE must not coalesce these partitions.
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(num_partitions, "package", "range").distinct()
    records = partitioned.sortWithinPartitions("package", "offset").mapInArrow(
        _fetch, from_arrow_schema(pa.schema(RAW_RECORD_TYPE))
    )
    return records.withColumns(
        {
            "record_type": header("warc", "WARC-Type"),
            "record_id": header("warc", "WARC-Record-ID"),
            "url": header("warc", "WARC-Target-URI"),
            "date": F.try_to_timestamp(header("warc", "WARC-Date")),
            "refers_to": header("warc", "WARC-Refers-To"),
            "payload_digest": header("warc", "WARC-Payload-Digest"),
        }
    )


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """Read all indexed records from a package, or from a folder's `.wacz` and `.zip` files."""
    return fetch_records(index_entries(spark, path))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the `payload` of each revisit from the record it refers to.

    The payload is null if that record is not in the input. Only revisits and their referenced
    payloads are joined, so a payload can have any number of revisits. Duplicates are preserved.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = scratch_table(records.where(is_revisit).drop("payload"))
    non_revisits = records.where(~is_revisit)
    candidates = non_revisits.select(F.col("record_id").alias("refers_to"), "payload")
    referenced = lookup_join(
        candidates, revisits.select("refers_to").distinct(), "refers_to", "left_semi"
    )
    payloads = scratch_table(referenced.dropDuplicates(["refers_to"]))
    return non_revisits.unionByName(
        lookup_join(revisits, payloads, "refers_to", "left")
    )
