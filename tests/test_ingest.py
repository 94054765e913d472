"""Tests for parsers, quarantine and persisted tables. All malformed lines are synthetic."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starcast.jobs import ingest, refresh
from starcast.jobs.run import fingerprint
from starcast.operators.attributes import attribute_cells
from starcast.operators.listings import filter_business
from starcast.sources import csv_matrix, files, inputs, json_dumps, quarantine
from starcast.sources.merge_table import MergeTable, aggregate_by, keep_latest_by
from starcast.sources.tables import scan
from tests.helpers import Stopped, assert_same_rows, physical_plan, stop, table


@pytest.mark.parametrize(
    "line",
    [
        '{"business_id": "a",}',
        '{"business_id": "a", "stars": NaN}',
        '{"business_id": "a", "stars": 04}',
        '{"business_id": "a\tb"}',
        '{"business_id": "\\x41"}',
        '{business_id: "a"}',
        '{"business_id": "a"} // note',
        '{"business_id": "a"},0]',
        '﻿{"business_id": "a"}',
    ],
)
def test_rejects_nonstandard_json(spark, line):
    parsed = json_dumps.parse_listings(table(spark, "tip_json", [(1, line)]))
    assert parsed.select("status", "business_id").first() == ("malformed", None)


def test_filters_do_not_duplicate_json_parsing(spark, small_tables):
    parsed = json_dumps.parse_listings(scan(spark, small_tables, "business_json"))
    filtered = filter_business(quarantine.accepted(parsed), "PA")
    assert physical_plan(filtered).count("parseJson") == 1


def test_scan_json_with_inferred_or_explicit_schema(spark, tmp_path):
    (tmp_path / "tips.json").write_text('{"text": "hi", "likes": 2}\n')
    assert json_dumps.scan_json(spark, str(tmp_path)).collect() == [(2, "hi")]
    assert json_dumps.scan_json(spark, str(tmp_path), "text string").collect() == [
        ("hi",)
    ]


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    dump = table(
        spark, "tip_json", [(1, '{"business_id": "a"}'), (2, "{oops"), (3, "{}")]
    )
    _, report = ingest.ingest_tips(dump, f"{tmp_path}/tips")
    assert (
        report["lines"] == {"ok": 1, "malformed": 1, "no_id": 1}
        and report["n_left_out"] == 2
    )
    valid_df = spark.read.parquet(f"{tmp_path}/tips/outcome=accepted")
    invalid_df = spark.read.parquet(f"{tmp_path}/tips/outcome=quarantined")
    assert valid_df.select("line_id", "business_id").collect() == [(1, "a")]
    assert dict(invalid_df.select("status", "line").collect()) == {
        "malformed": "{oops",
        "no_id": "{}",
    }
    with pytest.raises(FileExistsError):
        ingest.ingest_tips(dump, f"{tmp_path}/tips")


def test_strict_mode_fails_on_invalid_line_without_writing_output(spark, tmp_path):
    lines = table(spark, "feature_csv", [(1, "train", "1,2"), (2, "train", "3,")])
    with pytest.raises(Exception, match="bad line 2: bad_number"):
        ingest.ingest_matrix(lines, f"{tmp_path}/matrix", width=2, strict=True)
    assert not (tmp_path / "matrix").exists()
    df, _ = ingest.ingest_matrix(
        lines.filter("line_no = 1"), f"{tmp_path}/matrix", 2, strict=True
    )
    assert df.first().features == [1, 2]


def test_missing_csv_file_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        csv_matrix.read_csv_lines(spark, f"{tmp_path}/absent.csv")


def test_features_and_labels_join_by_line_across_files_and_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    (tmp_path / "x").mkdir()
    for name, numbers in [
        ("a.csv", range(1, 20)),
        ("b.csv", []),
        ("c.csv", range(20, 900)),
    ]:
        (tmp_path / "x" / name).write_text("".join(f"{n},{-n}\n" for n in numbers))
    (tmp_path / "y.csv").write_text(
        "".join("\n" if n == 7 else f"{n}\r\n" for n in range(1, 901))
    )
    df, report = ingest.ingest_pairs(
        csv_matrix.read_csv_lines(spark, f"{tmp_path}/x"),
        csv_matrix.read_csv_lines(spark, f"{tmp_path}/y.csv"),
        f"{tmp_path}/pairs",
        width=2,
    )
    expected = [(n, "train", n, [n, -n]) for n in range(1, 900) if n != 7]
    assert sorted(quarantine.accepted(df).collect()) == expected
    assert report["lines"] == {
        "ok": 898,
        "features ok, label blank": 1,
        "features missing, label ok": 1,
    }


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path, configure):
    (tmp_path / "lines.csv").write_text("".join(f"{n}\n" for n in range(1, 900)))
    lines = csv_matrix.read_csv_lines(spark, str(tmp_path))
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    assert dict(lines.select("line_no", "line").collect()) == {
        n: str(n) for n in range(1, 900)
    }


@pytest.fixture
def listings(spark, awkward_tables):
    return scan(spark, awkward_tables, "businesses")


@pytest.fixture
def dump(spark, awkward_tables):
    return scan(spark, awkward_tables, "business_json")


def test_listing_merge_is_independent_of_batch_order(listings, dump, tmp_path):
    expected, report = refresh.merge_listing_dump(listings, dump, f"{tmp_path}/whole")
    for predicate in ["line_id % 2 = 0", "line_id % 2 = 1", "line_id < 9"]:
        actual, _ = refresh.merge_listing_dump(
            listings, dump.filter(predicate), f"{tmp_path}/pieced"
        )
    assert_same_rows(actual.collect(), expected.collect())
    rejected = dump.sparkSession.read.parquet(f"{tmp_path}/whole/quarantine")
    assert report["lines"]["ok"] == 9
    assert rejected.count() == sum(report["lines"].values()) - 9 == dump.count() - 9


def test_incremental_cell_refresh_matches_full_rebuild(spark, listings, dump, tmp_path):
    for predicate in ["line_id % 2 = 0", "line_id % 2 = 1"]:
        refresh.refresh_attribute_cells(
            listings, dump.filter(predicate), f"{tmp_path}/cells"
        )
    merged, _ = refresh.merge_listing_dump(listings, dump, f"{tmp_path}/merged")
    rebuilt = attribute_cells(filter_business(merged, "PA")).collect()
    assert_same_rows(
        refresh.read_attribute_cells(spark, f"{tmp_path}/cells").collect(), rebuilt
    )
    assert refresh.refresh_attribute_cells(
        listings, dump, f"{tmp_path}/cells"
    ).rows.isEmpty()
    with pytest.raises(ValueError, match="was started with"):
        refresh.refresh_attribute_cells(listings, dump, f"{tmp_path}/cells", state="AZ")


def test_noun_count_update_is_idempotent_and_skips_existing_tips(
    spark, awkward_tables, listings, tmp_path
):
    tips, lexicon, dump = (
        scan(spark, awkward_tables, n) for n in ("tips", "lexicon", "tip_json")
    )
    first = refresh.update_noun_counts(
        listings, tips, lexicon, dump, str(tmp_path)
    ).rows.collect()
    unreadable = tips.withColumn(
        "text", F.raise_error("old tips were read").cast("string")
    )
    shuffled = dump.repartition(3)
    second, _ = refresh.update_noun_counts(
        listings, unreadable, lexicon, shuffled, str(tmp_path)
    )
    assert_same_rows(second.collect(), first)


def test_retry_with_new_dump_files_counts_each_line_once(
    spark, listings, tmp_path, monkeypatch
):
    dump_dir = tmp_path / "dump"
    line = '{"business_id": "b1", "text": "soup"}\n'
    dump_dir.mkdir()

    def update_counts():
        base_tables = listings, table(spark, "tips", []), table(spark, "lexicon", [])
        dump = inputs.read_dump(spark, str(dump_dir))
        return refresh.update_noun_counts(*base_tables, dump, f"{tmp_path}/counts").rows

    (dump_dir / "b.json").write_text(line * 2)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(MergeTable, "add", stop)
        update_counts()
    (dump_dir / "a.json").write_text(line)
    assert update_counts().collect() == [("soup", 0, 3, 3)]


def test_duplicate_rows_do_not_cancel_in_fingerprint(spark):
    hash_a, hash_b = (
        fingerprint(spark.range(2).select(F.lit(value))) for value in "ab"
    )
    assert hash_a != hash_b


def test_detects_parquet_by_content_and_rejects_unknown_formats(
    spark, small_tables, tmp_path
):
    shutil.copy(f"{small_tables}/businesses.parquet", tmp_path / "000000_0")
    for path in (tmp_path, tmp_path / "0*"):
        assert inputs.read_listings(spark, str(path)).count() == 200
    (tmp_path / "junk.parquet").write_text("neither Parquet nor JSON\n")
    with pytest.raises(ValueError, match="no good JSON line"):
        inputs.read_listings(spark, f"{tmp_path}/junk.parquet")


def test_interrupted_atomic_write_exposes_no_partial_output(spark, tmp_path):
    def write_then_fail(staging_path):
        spark.range(3).write.parquet(staging_path)
        stop()

    with pytest.raises(Stopped):
        files.write_atomically(spark, f"{tmp_path}/table", write_then_fail)
    assert files.children(spark, str(tmp_path)) == []
    assert files.write_atomically(
        spark, f"{tmp_path}/table", spark.range(5).write.parquet
    )
    assert not files.write_atomically(spark, f"{tmp_path}/table", stop)


@pytest.mark.parametrize(("adds_up", "merged"), [(True, 115), (False, 5)])
def test_snapshot_compaction_preserves_changes(spark, tmp_path, adds_up, merged):
    merge = aggregate_by(["id"], n=F.sum("n")) if adds_up else keep_latest_by(["id"])
    target = MergeTable(
        spark, f"{tmp_path}/all", "id long, n long", ["id"], merge, max_changes=2
    )
    target.replace(spark.range(2).withColumn("n", F.lit(100)))
    for n in range(1, 6):
        target.add(spark.range(1).withColumn("n", F.lit(n)), batch=n)
    assert len(list(tmp_path.glob("all/*/*/*-snapshot-*"))) == 3

    ignore_superseded = shutil.ignore_patterns(
        *(Path(path).name for path in target.superseded())
    )
    shutil.copytree(target.path, tmp_path / "live", ignore=ignore_superseded)
    for merge_table in (target, replace(target, path=f"{tmp_path}/live")):
        assert merge_table.add(
            spark.range(1).withColumn("n", F.lit(1)), batch=1
        ).isEmpty()
        assert sorted(merge_table.read().collect()) == [(0, merged), (1, 100)]
    assert len(list(tmp_path.glob("live/*/*/*"))) == 2
