"""Streaming results are independent of batching, arrival order, failures and restarts."""

import json
import os
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starcast.functions.literals import literal_table
from starcast.models.embedding import Embedding
from starcast.models.layout import AttributeLayout
from starcast.plans import features_sql, streams, streams_sql
from starcast.plans.features import noun_word_vectors
from starcast.sources import seen_log
from starcast.sources.arrivals import read_text_stream
from starcast.sources.merge_table import MergeTable
from starcast.sources.tables import SCHEMAS, load_tip_inputs, read_parquet_stream
from starcast.streaming import errors, listings, scoring, tips, vocabularies
from tests.helpers import (
    assert_columns_match_sql,
    assert_same_rows,
    rmse,
    run_sql,
    stop,
    fail_after,
)

SOURCES = {
    "stream_tip_ingest": "tip_json",
    "stream_noun_counts": "tips",
    "stream_monthly_tips": "tips",
    "stream_tip_vectors": "tip_json",
    "stream_listing_upsert": "business_json",
    "stream_listing_ratings": "business_json",
    "stream_mlp_scoring": "feature_csv",
}


def build_stream_job(spark, name, data_dir, input_dir, output_dir):
    source = read_parquet_stream(
        spark, str(input_dir), SOURCES[name], files_per_batch=1
    )
    businesses, stored_tips, lexicon = load_tip_inputs(spark, data_dir)
    job_factory, *inputs = {
        "stream_tip_ingest": (tips.ingest_tips, businesses),
        "stream_noun_counts": (tips.count_nouns, businesses, lexicon),
        "stream_monthly_tips": (tips.count_monthly_tips,),
        "stream_tip_vectors": (
            tips.update_tip_vectors,
            businesses,
            stored_tips,
            lexicon,
        ),
        "stream_listing_upsert": (listings.upsert_listings, businesses),
        "stream_listing_ratings": (listings.rate_listings, businesses),
        "stream_mlp_scoring": (
            scoring.score_feature_lines,
            f"{data_dir}/network_weights.parquet",
        ),
    }[name]
    return job_factory(source, *inputs, str(output_dir))


def write_input_shard(data_dir, name, input_dir, shard, num_shards):
    """Write one round-robin shard of a table to the input directory as a Parquet file."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet")
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows.take(np.arange(shard, len(rows), num_shards)),
        input_dir / f"{shard}.parquet",
    )


@pytest.mark.parametrize("name", SOURCES)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward_tables, tmp_path, monkeypatch, name
):
    expected_df = getattr(streams, name)(spark, awkward_tables)
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    write_input_shard(awkward_tables, SOURCES[name], input_dir, 0, 3)
    job = build_stream_job(spark, name, awkward_tables, input_dir, output_dir)
    starts_from_stored_tips = name == "stream_tip_vectors"
    assert job.read().isEmpty() != starts_from_stored_tips

    def write_then_crash(batch_df, batch_id):
        job.process(batch_df, batch_id)
        stop()

    with pytest.raises(StreamingQueryException, match="Stopped"):
        replace(job, process=write_then_crash).catch_up()

    monkeypatch.setattr(Embedding, "fit", stop)
    monkeypatch.setattr(AttributeLayout, "fit", stop)
    for shard in (2, 1):
        write_input_shard(awkward_tables, SOURCES[name], input_dir, shard, 3)
    recovered_df = build_stream_job(
        spark, name, awkward_tables, input_dir, output_dir
    ).catch_up()
    assert not expected_df.isEmpty()
    assert_same_rows(
        recovered_df.select(expected_df.columns).collect(), expected_df.collect()
    )


@pytest.mark.parametrize(
    ("name", "path", "line"),
    [
        ("stream_tip_ingest", "tips/*/outcome=quarantined", "{}"),
        ("stream_listing_upsert", "quarantine", "{}"),
        ("stream_mlp_scoring", "predictions/*/outcome=quarantined", "1;2"),
    ],
)
def test_running_stream_quarantines_invalid_lines(
    spark, awkward_tables, tmp_path, name, path, line
):
    write_input_shard(awkward_tables, SOURCES[name], tmp_path / "inbox", 0, 1)
    query = build_stream_job(
        spark, name, awkward_tables, tmp_path / "inbox", tmp_path
    ).start("1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rejected = spark.read.parquet(f"{tmp_path}/{path}").collect()
    assert line in {row.line for row in rejected} and "ok" not in {
        row.status for row in rejected
    }


def test_file_with_old_modification_time_is_not_skipped(
    spark, awkward_tables, tmp_path
):
    input_dir = tmp_path / "inbox"
    write_input_shard(awkward_tables, "tips", input_dir, 0, 2)
    job = build_stream_job(
        spark, "stream_monthly_tips", awkward_tables, input_dir, tmp_path / "output"
    )
    job.catch_up()
    write_input_shard(awkward_tables, "tips", input_dir, 1, 2)
    os.utime(input_dir / "1.parquet", (1e9, 1e9))
    assert_columns_match_sql(
        job.catch_up(), streams_sql.STREAM_MONTHLY_TIPS, awkward_tables
    )


def test_streamed_listing_ratings_beat_mean_baseline(spark, medium_tables):
    ratings_df = streams.stream_listing_ratings(spark, medium_tables)
    assert_columns_match_sql(
        ratings_df, streams_sql.SCORABLE_LISTING_LINES, medium_tables
    )
    mean = np.mean(
        [label for _, label in run_sql(features_sql.ALL_EXAMPLES, medium_tables)[1]]
    )
    labeled = ratings_df.toPandas().dropna(subset="stars")
    assert rmse(labeled.prediction, labeled.stars) < 0.9 * rmse(mean, labeled.stars)


def test_new_tips_update_mean_vectors_using_frozen_embedding(spark, medium_tables):
    vectors = {
        row.token: row.vector
        for row in noun_word_vectors(spark, medium_tables).collect()
    }
    vectors_by_business = {}
    for business, text, is_new in run_sql(
        streams_sql.STORED_AND_STREAMED_TEXTS, medium_tables
    )[1]:
        for token in (text or "").split(" "):
            if token in vectors:
                vectors_by_business.setdefault(business, ([], []))[is_new].append(
                    vectors[token]
                )
    expected = [
        (business, len(old), len(new), np.mean(old + new, axis=0).tolist())
        for business, (old, new) in vectors_by_business.items()
    ]
    assert_same_rows(
        streams.stream_tip_vectors(spark, medium_tables).collect(), expected
    )


def test_late_duplicate_scans_only_its_own_bucket(spark, tmp_path):
    def make_batch(*buckets):
        rows = [
            (n << seen_log.ID_SPAN_BITS, "b", "text", "2024-01-01T00:00:00")
            for n in buckets
        ]
        return literal_table(spark, rows, SCHEMAS["tips"])

    job = tips.count_monthly_tips(make_batch(), str(tmp_path))
    for batch_id in range(40):
        job.process(make_batch(batch_id), batch_id)
    late_df = make_batch(1, 40)
    files = (
        tips.tip_deduplication_log(spark, str(tmp_path))
        .candidates(late_df, 40)
        .inputFiles()
    )
    assert [path.split("/")[-3:-1] for path in files] == [
        ["0000000000-0000000008", "bucket=1"]
    ]
    job.process(late_df, 40)
    assert job.read().first().n_tips == 41


def test_label_and_feature_csv_files_join_in_either_arrival_order(
    spark, awkward_tables, tmp_path
):
    features_dir = tmp_path / "features"
    labels_dir = tmp_path / "labels"
    line = ",".join(["1"] * 59)
    features_dir.mkdir()
    labels_dir.mkdir()
    sources = (
        read_text_stream(spark, str(path)) for path in (features_dir, labels_dir)
    )
    model_path = f"{awkward_tables}/network_weights.parquet"
    job = errors.track_prediction_error(*sources, model_path, f"{tmp_path}/output")
    (features_dir / "may.csv").write_text(f"{line}\n1;2\n{line}\n")
    (labels_dir / "june.csv").write_text("2\n")
    assert {row.subset_rmse for row in job.catch_up().collect()} == {None}

    (labels_dir / "may.csv").write_text("4\n5\n")
    (features_dir / "june.csv").write_text(line)
    rows = job.catch_up().orderBy("subset", "line_no").collect()
    pred = rows[0].prediction
    may = [(1, "may", 4.0, pred), (2, "may", 5.0, None), (3, "may", None, pred)]
    expected = [
        (1, "june", 2.0, pred, abs(pred - 2)),
        *((*row, abs(pred - 4)) for row in may),
    ]
    assert_same_rows(rows, expected)
    assert spark.read.parquet(f"{tmp_path}/output/quarantine").first().line == "1;2"


def test_tips_are_reassigned_when_business_arrives_late_or_relocates(
    spark, tmp_path, monkeypatch
):
    def write_json_lines(name, *records):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(map(json.dumps, records)))

    rows = {"businesses": [("old", "PA")], "tips": [(1, "old", "soup")], "lexicon": []}
    stored_dfs = [
        literal_table(spark, content, SCHEMAS[name]) for name, content in rows.items()
    ]
    write_json_lines("listings/1.json", {"business_id": "old"})
    write_json_lines("tips/1.json", {"business_id": "new", "text": "soup soup tea"}, {})
    sources = (
        read_text_stream(spark, f"{tmp_path}/{name}") for name in ("listings", "tips")
    )
    job = vocabularies.follow_vocabularies(*sources, *stored_dfs, f"{tmp_path}/output")
    assert job.catch_up().collect() == [(None, "soup", 1, 1)]

    write_json_lines(
        "listings/2.json",
        *({"business_id": key, "state": "AZ"} for key in ("old", "new")),
    )
    write_json_lines("tips/2.json", {"business_id": "old", "text": "soup"})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(MergeTable, "add", fail_after(2, MergeTable.add))
        job.catch_up()
    assert sorted(job.catch_up().collect()) == [
        ("AZ", "soup", 4, 2),
        ("AZ", "tea", 1, 1),
    ]
