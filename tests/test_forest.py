from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starcast.jobs import forest as jobs
from starcast.models.encoder import ListingEncoder
from starcast.models.forest import Forest
from starcast.models.rating_model import PRICE_KEY, RatingModel
from starcast.models.slot_index import SlotIndex
from starcast.operators.examples import filter_usable_examples
from starcast.operators.listings import filter_business
from starcast.operators.splits import is_test, train_test_split
from starcast.plans import (
    features_sql,
    forest_sql,
    ingest_sql,
    listings_sql,
    streams_sql,
)
from starcast.plans import forest as queries
from starcast.plans.shared_sql import (
    SCORABLE,
    USABLE,
    HAS_LISTS,
    state_attribute_vectors,
)
from starcast.sources.tables import scan
from tests.helpers import (
    Stopped,
    assert_beats_mean_baseline,
    assert_columns_match_sql,
    assert_same_rows,
    get_file_mtimes,
    read_output_lines,
    rmse,
    run_sql,
    stop,
    table,
)


@pytest.fixture(scope="module")
def correlations(medium_tables):
    """Return each encoded attribute's correlation with ratings in the state, indexed by key."""
    keys = [
        key
        for _, key in sorted(run_sql(listings_sql.ATTRIBUTE_SLOTS, medium_tables)[1])
    ]
    _, labels, attr_vectors = zip(
        *run_sql(features_sql.STATE_EXAMPLES, medium_tables)[1]
    )
    matrix = pd.DataFrame(attr_vectors, columns=keys)
    return matrix.loc[:, matrix.std() > 0].corrwith(pd.Series(labels)).reindex(keys)


def test_regression_job_beats_mean_baseline_and_saves_artifacts(
    spark, medium_tables, tmp_path
):
    examples_df = scan(spark, medium_tables, "rated_examples")
    output_dir = f"{tmp_path}/run"
    result_df, report = jobs.run_forest_regression(
        examples_df, output_dir, single_file=True
    )
    assert_columns_match_sql(result_df, forest_sql.USABLE_LABELS, medium_tables)
    scored_pdf = result_df.toPandas()
    assert_beats_mean_baseline(scored_pdf)
    assert scored_pdf.prediction.dropna().between(1, 5).all()
    assert report["n_unusable"] == examples_df.count() - len(scored_pdf) > 0
    assert report["test_rmse"] == scored_pdf.test_rmse[0]

    header, *lines = read_output_lines(f"{output_dir}/predictions")
    assert header == "example_id,prediction,label" and len(lines) == sum(
        scored_pdf.split == "test"
    )
    assert "Tree 19" in (tmp_path / "run/model/trees.txt").read_text()
    assert (
        len(SlotIndex.load(spark, f"{output_dir}/model/slot_index.json").levels) == 59
    )
    with pytest.raises(FileExistsError):
        jobs.run_forest_regression(examples_df, output_dir)

    rescored_df, score_report = jobs.score_table(
        examples_df, f"{output_dir}/model", f"{tmp_path}/again"
    )
    test_df = result_df.where(is_test()).select("example_id", "prediction")
    assert set(test_df.collect()) < set(rescored_df.collect())
    assert score_report["n_predictions"] == len(run_sql(SCORABLE, medium_tables)[1])


def test_predictions_are_independent_of_test_labels_and_row_order(
    spark, medium_tables, tmp_path
):
    usable_df = filter_usable_examples(scan(spark, medium_tables, "rated_examples"), 59)
    flipped_label = F.when(is_test(), 6 - F.col("label")).otherwise(F.col("label"))
    modified_df = (
        train_test_split(usable_df, "example_id")
        .withColumn("label", flipped_label)
        .repartition(7)
    )
    result_df, _ = jobs.run_forest_regression(
        modified_df.drop("split"), f"{tmp_path}/run"
    )
    predictions_df = result_df.where(is_test()).select("example_id", "prediction")
    expected_df = queries.forest_predict(spark, medium_tables).drop("label")
    assert sorted(predictions_df.collect()) == sorted(expected_df.collect())


def test_tree_traversal_matches_forest_predictions(spark, medium_tables, tmp_path):
    usable_df = filter_usable_examples(scan(spark, medium_tables, "rated_examples"), 59)
    rows = jobs.describe_forest(usable_df, f"{tmp_path}/forest").rows.collect()
    nodes = {(node.tree_id, node.node_id): node for node in rows}
    roots = [node for node in rows if node.depth == 0]
    assert [root.tree_id for root in roots] == list(range(20))

    def predict_tree(node, features):
        if node.slot is None:
            assert node.depth <= 5 and node[4:7] == (None, None, None)
            return node.prediction
        goes_left = features[node.slot] <= node.threshold
        child = nodes[node.tree_id, node.left_id if goes_left else node.right_id]
        assert child.depth == node.depth + 1
        return predict_tree(child, features)

    scored_pdf = Forest.load(spark, f"{tmp_path}/forest").predict(usable_df).toPandas()
    predictions = [
        np.mean([predict_tree(root, features) for root in roots])
        for features in scored_pdf.features
    ]
    assert np.allclose(predictions, scored_pdf.prediction)
    assert rmse(predictions, scored_pdf.label) < 0.9 * scored_pdf.label.std()
    trees = sorted(queries.forest_fit(spark, medium_tables).collect())
    assert [tree.root_slot for tree in trees] == [root.slot for root in roots]
    assert sum(tree.n_nodes for tree in trees) == len(nodes)


def test_forest_fits_single_row(spark):
    single_row_df = table(spark, "rated_examples", [(1, 4.5, [1.0, 2.0])])
    forest = Forest.fit(single_row_df, "example_id")
    assert forest.predict(single_row_df).first().prediction == 4.5
    assert forest.importances(2) == [0, 0]


@pytest.mark.parametrize("size", [1, 2, 19, 20])
def test_trees_use_separate_bootstrap_samples_at_any_input_size(spark, tmp_path, size):
    examples_df = table(
        spark, "rated_examples", [(n, 3.0 + n, [float(n)]) for n in range(size)]
    )
    nodes_pdf = jobs.describe_forest(
        examples_df, f"{tmp_path}/forest", width=1
    ).rows.toPandas()
    assert nodes_pdf.prediction.between(3, 2 + size).all()
    assert (nodes_pdf[nodes_pdf.depth == 0].prediction.nunique() > 1) == (size > 1)


def test_resumed_run_reuses_completed_stages(
    spark, medium_tables, tmp_path, monkeypatch
):
    listings_df = scan(spark, medium_tables, "businesses")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Forest, "describe", stop)
        jobs.listings_to_forest_ratings(listings_df, str(tmp_path))
    mtimes = get_file_mtimes(tmp_path / "examples")
    with monkeypatch.context() as patch:
        patch.setattr(ListingEncoder, "fit", stop)
        resumed_df, _ = jobs.listings_to_forest_ratings(listings_df, str(tmp_path))
    assert mtimes and get_file_mtimes(tmp_path / "examples") == mtimes
    with pytest.raises(ValueError, match="was started with"):
        jobs.listings_to_forest_ratings(
            listings_df.withColumn("stars", F.lit(3.0)), str(tmp_path)
        )

    assert_beats_mean_baseline(resumed_df.toPandas())
    assert_columns_match_sql(resumed_df, features_sql.ALL_EXAMPLES, medium_tables)
    uninterrupted_df = queries.listings_to_forest_ratings(spark, medium_tables)
    assert_same_rows(resumed_df.collect(), uninterrupted_df.collect())
    rescored_df, _ = jobs.score_listings(
        listings_df, f"{tmp_path}/model", f"{tmp_path}/again"
    )
    test_df = resumed_df.where(is_test()).select("business_id", "prediction")
    assert set(test_df.collect()) < set(rescored_df.drop("state").collect())


def test_trains_independent_forest_per_state(spark, medium_tables, tmp_path):
    listings_df = scan(spark, medium_tables, "businesses")
    result_df = queries.forest_by_state(spark, medium_tables)
    assert_columns_match_sql(result_df, forest_sql.LARGE_STATE_EXAMPLES, medium_tables)
    for state in ("AZ", "PA"):
        assert_beats_mean_baseline(result_df.where(F.col("state") == state).toPandas())

    shifted_stars = F.col("stars") + F.when(F.col("state") == "AZ", 10).otherwise(0)
    shifted_df, report = jobs.train_forest_by_state(
        listings_df.withColumn("stars", shifted_stars), str(tmp_path), min_examples=300
    )
    assert_same_rows(
        shifted_df.where("state = 'PA'").collect(),
        result_df.where("state = 'PA'").collect(),
    )
    assert shifted_df.where("state = 'AZ'").agg(F.min("prediction")).first()[0] > 10
    assert len(list(tmp_path.glob("forests/folder=*/trees"))) == report["n_states"] == 2


def test_forest_generalizes_to_other_states(spark, medium_tables):
    result_df = queries.forest_across_states(spark, medium_tables)
    assert_columns_match_sql(result_df, forest_sql.OTHER_STATE_BASELINES, medium_tables)
    ratios = [
        row.rmse / row.baseline_rmse for row in result_df.where("n >= 100").collect()
    ]
    assert ratios and max(ratios) < 0.9


def test_forests_with_and_without_tips_beat_mean_baseline(spark, medium_tables):
    result_df = queries.forest_with_tips(spark, medium_tables)
    assert_columns_match_sql(
        result_df, forest_sql.EXAMPLES_WITH_TIP_FLAG, medium_tables
    )
    scored_pdf = result_df.toPandas()
    assert_beats_mean_baseline(scored_pdf, "prediction_listing", "rmse_listing")
    assert_beats_mean_baseline(scored_pdf, "prediction_combined", "rmse_combined")
    assert scored_pdf.rmse_listing[0] != scored_pdf.rmse_combined[0]


def test_cross_validation_prefers_deeper_trees_to_shallow_trees(spark, medium_tables):
    cv_pdf = queries.forest_cross_validation(spark, medium_tables).toPandas()
    labels = [row[1] for row in run_sql(USABLE, medium_tables)[1]]
    assert list(zip(cv_pdf.max_depth, cv_pdf.fold)) == list(
        product([2, 5, 8], range(3))
    )
    assert {*cv_pdf.groupby("max_depth").n_test.sum(), *cv_pdf.n_examples} == {
        len(labels)
    }
    rmse_by_depth = cv_pdf.groupby("max_depth").rmse.mean()
    assert np.allclose(cv_pdf.mean_rmse, rmse_by_depth[cv_pdf.max_depth])
    assert list(cv_pdf.is_best) == list(cv_pdf.max_depth == rmse_by_depth.idxmin())
    assert rmse_by_depth[5] < min(rmse_by_depth[2], 0.9 * np.std(labels))


def test_most_correlated_attribute_has_high_importance(
    spark, medium_tables, correlations
):
    importances_pdf = queries.forest_feature_importance(spark, medium_tables).toPandas()
    assert list(importances_pdf.attr_key) == [None] * 20 + list(correlations.index)
    assert (
        importances_pdf.importance.min() >= 0
        and importances_pdf.importance.sum() == pytest.approx(1)
    )
    assert correlations.abs().idxmax() in set(
        importances_pdf.nlargest(5, "importance").attr_key
    )


def test_all_strategies_are_scored_and_ranked(spark, medium_tables, correlations):
    strategies_pdf = queries.rank_strategies(spark, medium_tables).toPandas()
    categories = [
        row[0] for row in run_sql(features_sql.CATEGORY_COUNTS, medium_tables)[1]
    ]
    expected = product(categories, range(1, 5), correlations.index.drop(PRICE_KEY))
    assert sorted(
        zip(strategies_pdf.category, strategies_pdf.price, strategies_pdf.attr_key)
    ) == sorted(expected)
    sort_order = {
        "prediction": False,
        "category": True,
        "price": True,
        "attr_key": True,
    }
    sorted_pdf = strategies_pdf.sort_values(
        list(sort_order), ascending=list(sort_order.values())
    )
    assert list(sorted_pdf["rank"]) == list(range(1, len(strategies_pdf) + 1))
    means = strategies_pdf.groupby("attr_key").prediction.mean()
    assert means[correlations.idxmax()] > means[correlations.idxmin()]

    best = strategies_pdf.loc[strategies_pdf["rank"].idxmin()]
    attributes = [f"{PRICE_KEY}: {best.price}", f"{best.attr_key}: True"]
    listing_df = table(
        spark, "businesses", [("new", "PA", [best.category], attributes, None)]
    )
    model = RatingModel.fit(
        filter_business(scan(spark, medium_tables, "businesses"), "PA")
    )
    assert model.predict(listing_df).first().prediction == best.prediction


def test_unrated_businesses_get_plausible_ratings(spark, medium_tables, correlations):
    result_df = queries.score_unrated_businesses(spark, medium_tables)
    assert_columns_match_sql(result_df, forest_sql.UNRATED_BUSINESSES, medium_tables)
    scored_pdf = result_df.join(
        scan(spark, medium_tables, "businesses"), "business_id"
    ).toPandas()
    has_top_attr = scored_pdf.attributes.map(
        lambda attributes: f"{correlations.idxmax()}: True" in attributes
    )
    assert scored_pdf.prediction.between(1, 5).all()
    assert (
        scored_pdf.prediction[has_top_attr].mean()
        > scored_pdf.prediction[~has_top_attr].mean()
    )


def test_scores_upserted_businesses_with_saved_embeddings(spark, medium_tables):
    merged_sql = ingest_sql.MERGE_BUSINESS_DUMP
    changed_sql = state_attribute_vectors(
        f"FROM ({merged_sql}) WHERE action <> 'kept' AND {HAS_LISTS}"
    )
    expected_sql = f"""
        WITH pieces AS (
            SELECT business_id, unnest(string_split(text, ' ')) AS token
            FROM ({streams_sql.ALL_TIPS})),
        known AS (
            SELECT business_id, count(*) AS n
            FROM pieces SEMI JOIN ({features_sql.TOKEN_COUNTS}) USING (token) GROUP BY ALL)
        SELECT business_id, action, stars, attr_vec, coalesce(n, 0) AS n_tokens
        FROM ({changed_sql}) LEFT JOIN known USING (business_id)"""
    result_df = queries.score_dumps_with_tips(spark, medium_tables)
    assert_columns_match_sql(result_df, expected_sql, medium_tables)
    scored_pdf = result_df.toPandas().dropna(subset="stars")
    assert list(scored_pdf.tip_vec.map(np.any)) == list(scored_pdf.n_tokens > 0)
    mean_rating = np.mean(
        [row[1] for row in run_sql(features_sql.STATE_EXAMPLES, medium_tables)[1]]
    )
    assert rmse(scored_pdf.prediction, scored_pdf.stars) < 0.9 * rmse(
        mean_rating, scored_pdf.stars
    )


def test_tuning_selects_lowest_validation_rmse(spark, medium_tables):
    trials_pdf = queries.tune_rating_model(spark, medium_tables).toPandas()
    _, labels, attr_vectors = zip(
        *run_sql(features_sql.STATE_EXAMPLES, medium_tables)[1]
    )
    param_grid = list(
        zip(trials_pdf.width, trials_pdf.no_is_false, trials_pdf.max_depth)
    )
    assert param_grid == list(product([10, 20], [False, True], [5, 8]))
    assert set(trials_pdf.n_examples) == {len(labels)}
    assert set(trials_pdf.n_slots - trials_pdf.width) == {len(attr_vectors[0])}
    assert trials_pdf.cell_sum[0] == np.sum(attr_vectors) > trials_pdf.cell_sum[2]
    assert (
        trials_pdf.train_rmse[1::2].values < trials_pdf.train_rmse[::2].values
    ).all()
    is_best = trials_pdf.index == trials_pdf.validation_rmse.idxmin()
    assert (
        list(trials_pdf.is_best) == list(trials_pdf.test_rmse.notna()) == list(is_best)
    )
    assert trials_pdf.filter(like="rmse").max(axis=None) < 0.9 * np.std(labels)
