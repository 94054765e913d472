"""Write pages as WARC records in WACZ-style ZIP packages, with payload deduplication."""

import gzip
import hashlib
import io
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.warc_reader import END_OF_HEADERS, resolve_filesystem
from starcast.operators.joins import lookup_join
from starcast.session import scratch_table, ship_library
from starcast.sources import files

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 32 * 2**20

# WARC extension fields for the page's key and, in a revisit, the original page's key.
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
HOST_AND_REST = re.compile(r"(?:[^/]*://)?(?:www\.)?([^/?#]*)/?([^#]*)")


def _encode_uri(url: str | None) -> str:
    return quote(url or NO_URL, safe=string.punctuation)


def _index_key(uri: str) -> str:
    """Convert a URL to its SURT-style index sort key, e.g. `org,example)/path`."""
    host, path_and_query = HOST_AND_REST.match(uri.lower()).groups()
    return f"{','.join(reversed(host.split('.')))})/{path_and_query}"


def _serialise_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + END_OF_HEADERS


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    crawl: uuid.UUID
    date: str
    archive_bytes: int

    def _record_id(self, *id_parts) -> str:
        return f"<{uuid.uuid5(self.crawl, repr(id_parts)).urn}>"

    def _record(self, page: dict) -> tuple[bytes, dict]:
        """Return a page's gzipped WARC record and its index entry."""
        digest = f"sha1:{page['digest']}"
        is_revisit = page["original"] is not None
        http_headers = {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": page["size"],
        }
        block = _serialise_headers("HTTP/1.1 200 OK", http_headers) + (
            page["payload"] or b""
        )
        warc_headers = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": self._record_id(page["key"], digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_uri(page["url"]),
            "WARC-Payload-Digest": digest,
            PAGE_FIELD: page["key"],
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(block),
        }
        if is_revisit:
            warc_headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(page["original"]["key"], digest),
                "WARC-Refers-To-Target-URI": _encode_uri(page["original"]["url"]),
                "WARC-Refers-To-Date": self.date,
                ORIGINAL_FIELD: page["original"]["key"],
            }
        record = gzip.compress(
            _serialise_headers("WARC/1.1", warc_headers) + block + END_OF_HEADERS,
            1,
            mtime=0,
        )
        mime = "warc/revisit" if is_revisit else "text/html"
        return record, {
            "url": _encode_uri(page["url"]),
            "mime": mime,
            "status": 200,
            "digest": digest,
        }

    def _members(self, pages: Iterator[dict]) -> Iterator[tuple[str, bytes]]:
        """Yield archives of about `archive_bytes`, each followed by its sorted index."""
        timestamp = re.sub(r"\D", "", self.date)
        for archive_id, first_page in enumerate(pages):
            name = f"data-{archive_id:05}.warc.gz"
            archive = io.BytesIO()
            lines = []
            for record, entry in map(self._record, chain([first_page], pages)):
                entry |= {
                    "filename": name,
                    "offset": archive.tell(),
                    "length": len(record),
                }
                lines.append(
                    f"{_index_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
                )
                archive.write(record)
                if archive.tell() >= self.archive_bytes:
                    break
            yield f"archive/{name}", archive.getvalue()
            yield f"indexes/index-{archive_id:05}.cdxj", "".join(sorted(lines)).encode()

    def write(self, partition: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition as one package, staged in a temporary file and committed by rename."""
        members = self._members(
            page for batch in partition for page in batch.to_pylist()
        )
        if (first_member := next(members, None)) is None:
            return
        file_system, folder = resolve_filesystem(self.folder)
        temp_path = f"{folder}/_attempt-{uuid.uuid4().hex}"
        resources = []
        with file_system.open_output_stream(temp_path) as file, zipfile.ZipFile(
            file, "w"
        ) as package:
            for path, content in chain([first_member], members):
                package.writestr(path, content)
                digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
                name = path.rpartition("/")[2]
                resources.append(
                    {"name": name, "path": path, "hash": digest, "bytes": len(content)}
                )
            manifest = {
                "profile": "data-package",
                "created": self.date,
                "resources": resources,
            }
            package.writestr("datapackage.json", json.dumps(manifest))
        # All task attempts for a partition write the same records, so keep the first one committed.
        final_path = f"{folder}/part-{TaskContext.get().partitionId():05}.wacz"
        if file_system.get_file_info(final_path).type == FileType.NotFound:
            file_system.move(temp_path, final_path)
        yield pa.record_batch({"package": [final_path]})


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with the key and URL of the original response."""
    is_eligible = (F.col("size") >= min_revisit_bytes) & F.isnotnull("key")
    hashed = pages.withColumn(
        "content", F.when(is_eligible, F.unhex(F.sha2("payload", 256)))
    )
    responses = (
        hashed.filter(is_eligible)
        .groupBy("content")
        .agg(
            F.max(F.struct("key", "url")).alias("response"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.coalesce(F.col("response.key") != F.col("key"), F.lit(False))
    return lookup_join(hashed, scratch_table(responses), "content", "left").select(
        "key",
        "url",
        "size",
        F.sha1("payload").alias("digest"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("response")).alias("original"),
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    key_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Atomically write one WARC record per page to a new folder.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the largest
    integer key is written as a response and the rest as revisits. A revisit retains the payload's
    SHA-1 digest and the HTTP headers, which include the full payload length.

    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and a page with a null key
    is always a response. Pages are never truncated. Duplicate rows produce duplicate records, empty
    input produces no packages, and extra columns are ignored.
    """
    spark = pages.sparkSession
    files.require_absent(spark, folder)
    ship_library(spark)
    normalised = pages.select(
        F.col(key_col).cast("bigint").alias("key"),
        F.col(url_col).alias("url"),
        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload"),
    )
    records = _deduplicate_payloads(
        normalised.withColumn("size", F.length("payload")), min_revisit_bytes
    )
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write(staging_dir: str) -> None:
        files.write_bytes(spark, f"{staging_dir}/_SUCCESS", b"")
        writer = _PackageWriter(staging_dir, uuid.uuid4(), date, archive_bytes)
        records.mapInArrow(writer.write, "package string").count()

    files.write_atomically(spark, folder, write)
