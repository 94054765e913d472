"""Tests for WARC packages: round trips, third-party packages, ZIP64 and corrupt input."""

import gzip
import json
import zipfile
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from starcast.llm import warc_reader, zip_directory
from starcast.llm.warc_writer import PAGE_FIELD, write_packages
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


def write_third_party_package(
    path, archive_compression=zipfile.ZIP_STORED, index="indexes/index.cdx"
):
    """Write a package with two non-gzipped records and a deflated index that lists each twice."""
    archive, index_lines = b"", ["!meta 0 {}"]
    for name in ("one", "two"):
        record = (
            f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:{name}\r\n"
            f"content-length: 3\r\n\r\n{name}\r\n\r\n"
        ).encode()
        location = {
            "offset": str(len(archive)),
            "length": str(len(record)),
            "filename": "data.warc",
        }
        index_lines += [
            f"{name} 2024 {json.dumps(location | {'url': f'urn:{name}'})}"
        ] * 2
        archive += record
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"a comment with PK\x05\x06 in it, and then some more padding"
        package.writestr("archive/data.warc", archive, archive_compression)
        content = "\n".join(index_lines).encode()
        content = gzip.compress(content) if index.endswith(".gz") else content
        package.writestr(index, content, zipfile.ZIP_DEFLATED)
    return str(path)


def test_pages_round_trip_with_duplicate_payloads(spark, tmp_path, at_scale):
    texts = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", generate_text(0, 400_000)]
    texts += [generate_text(i if i % 3 else 0, 300) for i in range(150)]
    rows = [(i, f"https://a.test/{i}", text) for i, text in enumerate(texts)]
    output_dir = str(tmp_path / "with space")
    fetched_at = datetime(2024, 5, 1, tzinfo=UTC)
    write_packages(
        create_df(spark, rows, PAGES_SCHEMA),
        output_dir,
        fetched_at=fetched_at,
        archive_bytes=5000,
    )

    records = warc_reader.read_packages(spark, output_dir).collect()
    payloads_by_id = {record.record_id: record.payload for record in records}
    payloads_by_url = {
        record.url: payloads_by_id[record.refers_to or record.record_id]
        for record in records
    }
    assert payloads_by_url == {url: (text or "").encode() for _, url, text in rows}
    assert len(records) == len(rows)
    assert {record.date.astimezone(UTC) for record in records} == {fetched_at}
    assert [
        record.payload for record in records if record.record_type == "revisit"
    ] == [b""] * 49
    for path in (tmp_path / "with space").glob("*.wacz"):
        assert zipfile.ZipFile(path).testzip() is None
    with pytest.raises(FileExistsError):
        write_packages(create_df(spark, rows, PAGES_SCHEMA), output_dir)


def test_null_keys_and_duplicate_rows(spark, tmp_path):
    rows = [(key, None, "x" * 1000) for key in (None, 1, 1, 2, 2)]
    write_packages(create_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/out")
    records_df = warc_reader.read_packages(spark, f"{tmp_path}/out")
    keyed_df = records_df.select(
        warc_reader.header("warc", PAGE_FIELD).alias("key"), "record_type"
    )
    record_types = [record_type for _, record_type in keyed_df.orderBy("key").collect()]
    assert record_types == ["response", "revisit", "revisit", "response", "response"]


def test_revisits_resolve_to_original_payload_or_null_if_response_is_missing(
    spark, tmp_path, at_scale
):
    rows = [(i, f"urn:{i}", generate_text(i if i % 3 else 0, 300)) for i in range(12)]
    rows += [rows[0], rows[9], (12, "urn:12", "")]
    write_packages(create_df(spark, rows, PAGES_SCHEMA), f"{tmp_path}/out")
    records_df = warc_reader.read_packages(spark, f"{tmp_path}/out")
    resolved_df = warc_reader.resolve_revisits(records_df).select("url", "payload")
    assert sorted(resolved_df.collect()) == sorted(
        (url, html.encode()) for _, url, html in rows
    )
    unresolved_df = warc_reader.resolve_revisits(
        records_df.filter("url != 'urn:9'")
    ).filter("payload IS NULL")
    assert sorted(row.url for row in unresolved_df.collect()) == [
        "urn:0",
        "urn:0",
        "urn:3",
        "urn:6",
    ]


@pytest.mark.parametrize("index", ["indexes/index.cdx", "indexes/index.cdx.gz"])
def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch, index):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = write_third_party_package(tmp_path / "crawl.zip", index=index)
    assert b"PK\x06\x06" in (tmp_path / "crawl.zip").read_bytes()
    assert warc_reader.package_members(spark, path).count() == 2
    entries_df = warc_reader.index_entries(spark, path).filter("url = 'urn:two'")
    (record,) = warc_reader.fetch_records(entries_df).collect()
    assert (record.record_type, record.http, record.payload) == (
        "resource",
        None,
        b"two",
    )


def test_lists_members_beyond_four_gigabytes_and_65535_entries(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(2**32)
        with zipfile.ZipFile(file, "w") as package:
            for i in range(66_000):
                package.writestr(f"é{i}", str(i))
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        *others, last = zip_directory.members(file)
        assert (len(others), last.name) == (65_999, "é65999")
        assert file.read_at(last.length, last.offset) == b"65999"


def test_rejects_invalid_or_truncated_packages(spark, tmp_path):
    deflated_path = write_third_party_package(
        tmp_path / "deflated.zip", zipfile.ZIP_DEFLATED
    )
    unindexed_path = write_third_party_package(
        tmp_path / "unindexed.zip", index="notes.txt"
    )
    for path, expected_error in (
        (deflated_path, "no stored archive"),
        (unindexed_path, "no index"),
    ):
        with pytest.raises(Exception, match=expected_error):
            warc_reader.read_packages(spark, path).collect()
    for content in (b"", b"PK\x05\x06", (tmp_path / "deflated.zip").read_bytes()[:-5]):
        with pytest.raises(ValueError, match="cut off"):
            list(zip_directory.members(pa.BufferReader(content)))
