"""Test that every model recovers a known signal mixed with edge-case rows.

All rows are synthetic. The signal is that the Garden attribute adds two stars to the rating.
"""

import json

import numpy as np
import pytest

from starcast.plans import forest, network, streams
from tests import made_up_tables
from tests.helpers import assert_beats_mean_baseline
from tests.made_up_tables import EDGE_CASE_TABLES, JAN, VECTORS

GARDEN_FEATURE_INDEX = 30
NUMBERS = range(2000, 2600)


def has_garden(row_id):
    return row_id % 2 == 0


def stars(row_id):
    return 2.0 + 2 * has_garden(row_id)


def listing(row_id):
    return {
        "business_id": f"planted-{row_id}",
        "state": "PA" if row_id % 3 else "AZ",
        "categories": [f"Kind {row_id % 7}"],
        "attributes": [f"Garden: {has_garden(row_id)}", f"Bar: {row_id % 5 == 0}"],
        "stars": stars(row_id) if row_id % 11 else None,
    }


def features(row_id):
    vector = list(VECTORS[row_id % 59])
    vector[20:22] = [0.0, 0.0]
    vector[GARDEN_FEATURE_INDEX] = float(has_garden(row_id))
    return vector


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    subsets = {n: "test" if n % 5 == 0 else "train" for n in NUMBERS}
    signal_rows = {
        "businesses": [tuple(listing(n).values()) for n in NUMBERS],
        "tips": [(n, f"planted-{n}", "the pizza", JAN) for n in NUMBERS if n % 7],
        "business_json": [(n, JAN, json.dumps(listing(n))) for n in NUMBERS],
        "rated_examples": [(n, stars(n), features(n)) for n in NUMBERS],
        "feature_csv": [
            (n, subsets[n], ",".join(map(repr, features(n)))) for n in NUMBERS
        ],
        "label_csv": [(n, subsets[n], str(stars(n))) for n in NUMBERS],
    }
    tables = {
        name: rows + signal_rows.get(name, [])
        for name, rows in EDGE_CASE_TABLES.items()
    }
    return made_up_tables.write(tmp_path_factory.mktemp("planted"), tables)


@pytest.mark.parametrize(
    "query",
    [
        forest.forest_regression,
        forest.listings_to_forest_ratings,
        network.listings_to_mlp_ratings,
    ],
)
def test_holdout_predictions_beat_baseline(spark, folder, query):
    assert_beats_mean_baseline(query(spark, folder).toPandas())


def test_per_state_forests_beat_baseline_in_large_states(spark, folder):
    states = forest.forest_by_state(spark, folder).toPandas().groupby("state")
    assert list(states.groups) == ["AZ", "PA"]
    for _, scored in states:
        assert_beats_mean_baseline(scored)


def test_forest_beats_baseline_with_and_without_tip_features(spark, folder):
    scored = forest.forest_with_tips(spark, folder).toPandas()
    for name in ("listing", "combined"):
        assert_beats_mean_baseline(scored, f"prediction_{name}", f"rmse_{name}")


def test_forest_generalizes_to_another_state(spark, folder):
    by_state = {
        row.state: row for row in forest.forest_across_states(spark, folder).collect()
    }
    assert by_state["AZ"].rmse < 0.5 * by_state["AZ"].baseline_rmse
    assert by_state[None].n == 1


@pytest.mark.parametrize(
    "query", [forest.score_unrated_businesses, streams.stream_listing_ratings]
)
def test_new_listing_predictions_reflect_garden_attribute(spark, folder, query):
    rows = [
        row
        for row in query(spark, folder).collect()
        if row.business_id.startswith("planted")
    ]
    garden_flags = [has_garden(int(row.business_id[-4:])) for row in rows]
    assert rows and [row.prediction > 3 for row in rows] == garden_flags


def test_garden_is_top_ranked_feature_and_strategy(spark, folder):
    importance = forest.forest_feature_importance(spark, folder).collect()
    assert max(importance, key=lambda row: row.importance).attr_key == "Garden"
    assert (
        forest.rank_strategies(spark, folder).orderBy("rank").first().attr_key
        == "Garden"
    )


def test_garden_is_most_common_root_split(spark, folder):
    root_features = [
        tree.root_slot for tree in forest.forest_fit(spark, folder).collect()
    ]
    assert np.bincount(root_features).argmax() == GARDEN_FEATURE_INDEX


def test_cross_validation_and_model_comparison_report_low_rmse(spark, folder):
    assert (
        forest.forest_cross_validation(spark, folder).where("is_best").first().mean_rmse
        < 0.7
    )
    errors = {
        row.model: row.rmse for row in network.compare_models(spark, folder).collect()
    }
    assert max(errors["forest"], errors["mlp"]) < 0.7 * errors["mean"]
    assert network.mlp_regression(spark, folder).first().test_rmse == pytest.approx(
        errors["mlp"]
    )
