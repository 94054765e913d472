"""Tests for splitting, exporting and profiling a stored training table."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import functions as F

from starcast.functions.numeric import densify_vector, rmse
from starcast.jobs.exports import (
    export_holdout,
    export_training_set,
    find_categorical_slots,
)
from starcast.models.slot_index import SlotIndex
from starcast.operators import splits
from starcast.plans import examples as queries
from starcast.plans.shared_sql import USABLE
from starcast.sources.outputs import read_examples
from starcast.sources.tables import scan
from tests.helpers import read_output_lines, run_sql, table


def test_split_ratio_is_consistent_across_ids_and_labels(spark, large_tables):
    split_pdf = queries.train_test_split(spark, large_tables).toPandas()
    assert len(split_pdf) == scan(spark, large_tables, "rated_examples").count()
    deciles = split_pdf.example_id.rank() * 10 // (len(split_pdf) + 1)
    for grouping in [np.zeros(len(split_pdf)), deciles, split_pdf.label]:
        for _, group in split_pdf.groupby(grouping):
            n = len(group)
            assert abs((group.split == "train").sum() - 0.7 * n) <= 2 * math.sqrt(n) + 1


def test_split_assignment_is_independent_of_other_rows(spark):
    def get_assignments(df, **options):
        return set(splits.train_test_split(df, "id", **options).collect())

    all_assignments = get_assignments(spark.range(500))
    assert get_assignments(spark.range(100, 300).repartition(7)) < all_assignments
    assert get_assignments(spark.range(500), seed=1) != all_assignments
    assert {row.split for row in get_assignments(spark.range(500), train_share=1)} == {
        "train"
    }
    with pytest.raises(ValueError):
        get_assignments(spark.range(5), train_share=70)


@pytest.mark.parametrize(
    ("total", "held_out"), [(0, 0), (1, 0), (7, 3), (1359, 679), (9000, 680)]
)
def test_holdout_has_exact_size_regardless_of_row_order(spark, total, held_out):
    def get_holdout_ids(df):
        return {
            row.id
            for row in splits.holdout_split(df, "id").collect()
            if row.split == "test"
        }

    ids = get_holdout_ids(spark.range(total))
    assert len(ids) == held_out
    assert get_holdout_ids(spark.range(total).repartition(5)) == ids
    if total > 1000:
        assert len({row_id * 10 // total for row_id in ids}) == 10


def test_batches_are_full_and_shuffled(spark, medium_tables, at_scale):
    batches_pdf = queries.shuffle_minibatches(spark, medium_tables).toPandas()
    positions = batches_pdf.batch * 100 + batches_pdf.pos
    assert sorted(batches_pdf.example_id) == sorted(
        row[0] for row in run_sql(USABLE, medium_tables)[1]
    )
    assert (
        sorted(positions) == list(range(len(batches_pdf)))
        and batches_pdf.pos.max() == 99
    )
    assert abs(positions.corr(batches_pdf.example_id.rank())) <= 5 / math.sqrt(
        len(batches_pdf)
    )


def test_batches_do_not_depend_on_row_order(spark):
    batches = [
        sorted(
            splits.shuffle_minibatches(
                spark.range(950).repartition(num_partitions), "id"
            ).collect()
        )
        for num_partitions in (1, 6)
    ]
    assert batches[0] == batches[1]


def test_export_preserves_numeric_precision(spark, awkward_tables, tmp_path):
    examples_df = scan(spark, awkward_tables, "rated_examples")
    exported_df, report = export_training_set(examples_df, f"{tmp_path}/csv")
    assert sorted(exported_df.collect()) == sorted(run_sql(USABLE, awkward_tables)[1])
    assert (report["n_usable"], report["n_unusable"]) == (62, 11)
    assert "-5,1.0" in read_output_lines(tmp_path / "csv/labels")
    with pytest.raises(FileExistsError):
        export_training_set(examples_df, f"{tmp_path}/csv")


def test_export_preserves_arbitrary_string_keys(spark, tmp_path):
    rows = [(key, 1.0, [2.0]) for key in ["", " a ", 'b,"c"', "d\r\ne", "é+%"]]
    examples_df = spark.createDataFrame(
        rows, "name string, label double, features array<double>"
    )
    exported_df, _ = export_training_set(
        examples_df, f"{tmp_path}/csv", key="name", width=1
    )
    assert sorted(exported_df.collect()) == sorted(rows)


def test_keyless_export_aligns_labels_and_features(spark, awkward_tables, tmp_path):
    examples_df = scan(spark, awkward_tables, "rated_examples").repartition(5)
    exported_df, _ = export_training_set(examples_df, f"{tmp_path}/csv", keyed=False)
    labels = read_output_lines(tmp_path / "csv/labels")
    features = read_output_lines(tmp_path / "csv/features")
    vectors = [[float(value) for value in line.split(",")] for line in features]
    written_rows = list(zip(map(float, labels), vectors, strict=True))
    assert sorted(written_rows) == sorted(
        row[1:] for row in run_sql(USABLE, awkward_tables)[1]
    )
    assert [row[1:] for row in sorted(exported_df.collect())] == written_rows


def test_holdout_files_match_split_assignments(spark, medium_tables, tmp_path):
    examples_df = scan(spark, medium_tables, "rated_examples")
    rows = export_holdout(examples_df, f"{tmp_path}/csv", holdout=200).rows.collect()
    n_usable = len(run_sql(USABLE, medium_tables)[1])
    assert Counter(row.split for row in rows) == {"test": 200, "train": n_usable - 200}
    for split in ("train", "test"):
        for subdir in ("labels", "features"):
            ids = [
                int(line.split(",")[0])
                for line in read_output_lines(tmp_path / "csv" / split / subdir)
            ]
            assert sorted(ids) == sorted(
                row.example_id for row in rows if row.split == split
            )


def test_reads_keyless_table_of_mllib_vectors(spark, tmp_path):
    rows = [(1, SparseVector(3, {2: 5.0})), (2, DenseVector([1, 2, 3])), (3, None)]
    spark.createDataFrame(rows, ["label", "features"]).write.parquet(
        f"{tmp_path}/table"
    )
    expected = [(1, 1.0, [0, 0, 5]), (2, 2.0, [1, 2, 3]), (3, 3.0, None)]
    assert sorted(read_examples(spark, f"{tmp_path}/table").collect()) == expected


def test_converts_sparse_vector_to_dense(spark):
    sparse_df = spark.createDataFrame([(SparseVector(3, {2: 5.0}),)], ["vector"])
    dense = sparse_df.select(densify_vector(F.col("vector"))).first()[0]
    assert isinstance(dense, DenseVector) and list(dense) == [0, 0, 5]


def test_rmse_ignores_null_predictions(spark):
    pairs = [(4.0, 5.0), (3.0, 3.0), (1.0, 3.0), (2.0, 4.0), (None, 1.0)]
    assert spark.createDataFrame(pairs, ["prediction", "label"]).agg(
        rmse()
    ).first() == (1.5,)


def test_saved_slot_index_encodes_new_rows(spark, tmp_path):
    train_df = table(
        spark, "rated_examples", [(n, 1.0, [n - 1.0, 7.0]) for n in range(3)]
    )
    find_categorical_slots(train_df, f"{tmp_path}/levels.json", width=2)
    index = SlotIndex.load(spark, f"{tmp_path}/levels.json")
    assert index.levels == [[0, -1, 1], [7]]
    new_df = table(spark, "rated_examples", [(9, 1.0, [-1.0, 8.0])])
    assert index.transform(new_df).first().indexed == [1, -1]


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_approx_thresholds_are_close_to_exact_quantiles(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    matrix = np.array([row[2] for row in run_sql(USABLE, tables_dir)[1]])
    rows = sorted(queries.approx_split_thresholds(spark, tables_dir).collect())
    assert [row[:2] for row in rows] == [
        (slot, cut) for slot in range(59) for cut in range(1, 32)
    ]
    for slot, cut, n, threshold in rows:
        values = matrix[:, slot]
        assert n == len(values) and threshold in values
        assert (values < threshold).sum() <= (cut / 32 + 0.005) * n + 1
        assert (values <= threshold).sum() >= (cut / 32 - 0.005) * n - 1
    assert (np.diff(np.reshape([row.threshold for row in rows], (59, 31))) >= 0).all()
