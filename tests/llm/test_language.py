"""Tests for byte network gradients and language identification on held-out and edge-case texts."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import queries
from starcast.llm.byte_network import ByteNetwork, NetworkSettings
from starcast.llm.language import LanguageModel, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_df,
    collect_sorted,
    generate_text,
    read_sample_rows,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 40, lang), lang) for seed in range(30) for lang in SYLLABLES
]
FAST_TRAINING_SETTINGS = NetworkSettings(steps=100)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(
        create_df(spark, EXAMPLES, LABELLED_TEXT_SCHEMA),
        settings=FAST_TRAINING_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.initial(
        3, NetworkSettings(filters_per_width=2, embedding_size=3), rng
    )
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    windows = rng.integers(0, 9, (5, 12), np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape) * (gradient != 0)
        loss_before = compute_loss()
        network.weights[name] += step
        assert gradient.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), 1e-3
        )


def test_held_out_accuracy(spark, medium_tables):
    docs = read_sample_rows(medium_tables, "documents")
    rows = queries.document_languages(spark, medium_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) > 0.98


def test_held_out_rows_are_excluded_from_training(spark):
    rows = [
        (i, generate_text(i), "aa" if zlib.crc32(b"%d" % i) % 5 else "xx")
        for i in range(40)
    ]
    docs_df = create_df(spark, rows, f"doc_id bigint, {LABELLED_TEXT_SCHEMA}")
    assert queries.fit_language_model(docs_df).languages == ("aa",)


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        f"{generate_text(1, 20_000)} {generate_text(2, 200_000, 'bb')}",
        generate_text(99, 5, "cc").upper(),
    ]
    mixed, uppercase = collect_sorted(
        identify_languages(documents(spark, texts), model)
    )
    assert (mixed.lang_pred, uppercase.lang_pred) == ("bb", "cc")
    assert 0.85 < mixed.score < 0.97


def test_texts_without_letters_are_undetermined(model):
    predictions = model.identify(
        pa.array([None, "", " \n", "12 + 3 €", "\U0001f9ff", "漢"])
    ).to_pylist()
    assert predictions[:-1] == [{"lang_pred": "und", "score": 0}] * 5
    assert predictions[-1]["lang_pred"] in SYLLABLES


def test_fit_ignores_row_order_duplicates_and_unlabelled_rows(spark, model):
    rows = [
        *EXAMPLES[::-1],
        *[EXAMPLES[0]] * 50,
        (generate_text(7), None),
        (None, "aa"),
        ("1", "bb"),
    ]
    retrained = LanguageModel.fit(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA).repartition(3),
        settings=FAST_TRAINING_SETTINGS,
    )
    assert np.array_equal(
        retrained.network.weights["filters"], model.network.weights["filters"]
    )


def test_small_training_sample_includes_rare_language(spark):
    rows = [(generate_text(seed, 20), "aa") for seed in range(2000)] + [
        (generate_text(1, 60, "cc"), "cc")
    ]
    model = LanguageModel.fit(
        create_df(spark, rows, LABELLED_TEXT_SCHEMA),
        max_training_docs=20,
        settings=FAST_TRAINING_SETTINGS,
    )
    assert (
        model.identify(pa.array([generate_text(5, 10, "cc")]))[0]["lang_pred"].as_py()
        == "cc"
    )


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    path = f"{tmp_path}/model"
    docs_df = documents(spark, [None, generate_text(77, 9, "bb"), generate_text(78)])
    model.save(spark, path)
    rows = collect_sorted(identify_languages(docs_df, LanguageModel.load(spark, path)))
    assert rows == collect_sorted(identify_languages(docs_df, model))
    assert [row.lang_pred for row in rows] == ["und", "bb", "aa"]
    with pytest.raises(FileExistsError):
        model.save(spark, path)
