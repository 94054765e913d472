"""Tests for the factorisation machine against its definition and for held-out quality scores."""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import quality, queries
from starcast.llm.factorisation import (
    FactorisationMachine,
    FactorisationMachineSettings,
    SparseRows,
)
from starcast.llm.quality import QualityModel, score_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    collect_sorted,
    generate_text,
    read_sample_rows,
    words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def junk(seed, num_words=60):
    """Generate synthetic, deliberately corrupted text."""
    return "### ".join(words(seed, num_words))


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark, [generate_text(i) if i % 2 else junk(i) for i in range(80)]
    )
    return docs_df, create_df(spark, [(i, i % 2) for i in range(80)], LABELS_SCHEMA)


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.1, rng.normal(size=6), rng.normal(0, 0.4, (3, 6)))
    features = np.array([0, 2, 3, 5, 1, 1, 2, 4])
    return model, SparseRows(features, rng.normal(size=8), np.array([0, 4, 5, 8]))


def test_linear_time_scores_match_pairwise_sum(machine_and_rows):
    model, rows = machine_and_rows
    expected = []
    for start, end in itertools.pairwise(rows.offsets):
        entries = list(zip(rows.features[start:end], rows.values[start:end]))
        logit = model.bias + sum(model.weights[i] * x for i, x in entries)
        for (i, x), (j, y) in itertools.combinations(entries, 2):
            logit += model.factors[:, i] @ model.factors[:, j] * x * y
        expected.append(1 / (1 + np.exp(-logit)))
    assert model.probabilities(rows) == pytest.approx(expected)


def test_gradients_match_finite_differences(machine_and_rows):
    (model, rows), labels = machine_and_rows, np.array([1, 0, 1])

    def log_loss():
        return -np.log(np.abs(1 - labels - model.probabilities(rows))).mean()

    _, _, weight_grads, factor_grads = model.gradients(rows, labels)
    for params, gradient in (
        (model.weights, weight_grads),
        (model.factors, factor_grads),
    ):
        step = 1e-7 * np.random.default_rng(1).normal(size=params.shape)
        loss_before = log_loss()
        params += step
        assert log_loss() - loss_before == pytest.approx((gradient * step).sum(), 1e-3)


def test_interaction_terms_learn_xor():
    rows = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(0, 9, 2)
    )
    labels = np.array([1, 0, 0, 1])
    model = FactorisationMachine.fit(
        rows, labels, 4, FactorisationMachineSettings(), seed=1
    )
    assert np.abs(model.probabilities(rows) - labels).max() < 0.2


def test_held_out_accuracy(spark, medium_tables):
    labels = read_sample_rows(medium_tables, "labels")
    rows = queries.document_quality(spark, medium_tables).collect()
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id]["quality"] for row in eval_rows])
        > 0.97
    )


def test_model_is_independent_of_held_out_labels_duplicates_and_partitioning(
    spark, examples
):
    docs_df, labels_df = examples
    flipped_labels = [
        (i, (i + (zlib.crc32(b"%d" % i) % 5 == 0)) % 2) for i in range(80)
    ]
    baseline = queries.fit_quality_model(docs_df, labels_df)
    duplicated_df = docs_df.union(docs_df).repartition(3)
    retrained = queries.fit_quality_model(
        duplicated_df, create_df(spark, flipped_labels * 2, LABELS_SCHEMA)
    )
    assert np.array_equal(baseline.machine.factors, retrained.machine.factors)


def test_scoring_does_not_truncate_text(spark, examples):
    texts = [
        generate_text(100),
        f"{generate_text(100, 1000)} {junk(1, 200_000)}",
        None,
        "",
    ]
    model = QualityModel.fit(*examples, max_training_docs=40)
    clean, corrupted, null, empty = collect_sorted(
        score_quality(documents(spark, texts), model)
    )
    assert corrupted.score < 0.3 < 0.7 < clean.score
    assert null.score == empty.score


def test_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a a a", "a b a b", generate_text(1)]
    batch_features = quality.extract_features(pa.array(texts))
    for i, text in enumerate(texts):
        row_features = quality.extract_features(pa.array([text], pa.string()))
        assert all(
            map(np.array_equal, batch_features.take(np.array([i])), row_features)
        )


def test_model_learns_from_metadata_alone(spark):
    rows = [(i, "same text", [None, "trusted"][i % 2], i % 2) for i in range(40)]
    docs_df = create_df(
        spark, rows, "doc_id bigint, text string, site string, quality int"
    )
    scored_rows = score_quality(
        docs_df, QualityModel.fit(docs_df, docs_df, ["site"])
    ).collect()
    assert all(abs(row.score - row.quality) < 0.1 for row in scored_rows)


def test_scores_default_to_half_without_usable_labels(spark, examples):
    model = QualityModel.fit(
        examples[0], create_df(spark, [(1, None), (None, 1), (999, 0)], LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(examples[0], model).collect()} == {0.5}


def test_loaded_model_reproduces_scores_and_requires_metadata(
    spark, examples, tmp_path
):
    path = f"{tmp_path}/model"
    metadata = [quality.size_bucket()]
    model = QualityModel.fit(*examples, metadata)
    model.save(spark, path)
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(100), junk(101)])
    loaded = QualityModel.load(spark, path, metadata)
    assert collect_sorted(score_quality(docs_df, loaded)) == collect_sorted(
        score_quality(docs_df, model)
    )
    with pytest.raises(ValueError, match="takes 1 metadata"):
        QualityModel.load(spark, path)
