"""Model selection experiments. Each returns a DataFrame and saves no permanent artifacts."""

from functools import partial
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starcast.defaults import SEED, TIP_WIDTH
from starcast.functions.literals import literal_table
from starcast.functions.numeric import rmse
from starcast.models.forest import Forest, ForestParams, place
from starcast.models.network_scoring import predict
from starcast.models.network_training import TrainingSettings, train_minibatch
from starcast.models.rating_model import RatingModel
from starcast.operators.examples import with_rmse
from starcast.operators.listings import (
    filter_business,
    labeled_examples,
    exclude_state,
    filter_rated,
)
from starcast.operators.splits import assign_folds, is_train, train_test_split
from starcast.session import checkpoint, run_concurrently, scratch_path

CANDIDATE_DEPTHS = (2, 5, 8)
FOLDS = 3

FOLD_ERRORS_SCHEMA = (
    "max_depth int, fold int, n_examples bigint, n_test bigint, "
    "rmse double, mean_rmse double, is_best boolean"
)
MODEL_ERRORS_SCHEMA = "model string, n_train bigint, n_test bigint, baseline_rmse double, rmse double, rank int"


def evaluate_forest_across_states(
    listings: DataFrame, state: str, seed: int = SEED
) -> DataFrame:
    """Fit a forest on one state and evaluate it on each other state against the training mean."""
    train_df = filter_business(listings, state)
    train_mean = labeled_examples(train_df).agg(F.avg("label")).first()[0]
    test_df = filter_rated(filter_business(exclude_state(listings, state)))
    return (
        RatingModel.fit(train_df, seed)
        .predict(test_df)
        .groupBy("state")
        .agg(
            F.count("*").alias("n"),
            F.avg("stars").alias("mean_stars"),
            rmse(F.lit(train_mean), "stars").alias("baseline_rmse"),
            F.avg("prediction").alias("mean_prediction"),
            rmse("prediction", "stars").alias("rmse"),
        )
    )


def evaluate_tip_features(
    combined_df: DataFrame, seed: int = SEED, tip_width: int = TIP_WIDTH
) -> DataFrame:
    """Compare forests trained with and without tip features on the same split."""
    key = "business_id"
    split_df = train_test_split(combined_df, key, seed=seed).withColumn(
        "listing", F.slice("features", 1, F.size("features") - tip_width)
    )
    train_df = split_df.filter(is_train())
    listing_forest, combined_forest = run_concurrently(
        combined_df.sparkSession,
        [
            lambda: Forest.fit(
                train_df.withColumn("features", F.col("listing")), key, seed
            ),
            lambda: Forest.fit(train_df, key, seed),
        ],
    )
    scored_df = listing_forest.predict_held_out(
        split_df, "listing", "prediction_listing"
    )
    scored_df = combined_forest.predict_held_out(
        scored_df, "features", "prediction_combined"
    )
    has_tips = (F.col("n_tokens") > 0).alias("has_tips")
    result_df = checkpoint(
        scored_df.select(
            key, "split", "label", has_tips, "prediction_listing", "prediction_combined"
        )
    )
    for name in ("listing", "combined"):
        result_df, _ = with_rmse(result_df, f"prediction_{name}", f"rmse_{name}")
    return result_df


def cross_validate_depth(
    examples: DataFrame,
    key: str,
    depths: tuple[int, ...] = CANDIDATE_DEPTHS,
    n_folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return RMSE by depth and fold. `is_best` flags the lowest mean; ties favor lower depth."""
    spark = examples.sparkSession
    folds_df = assign_folds(
        examples.select(key, "label", "features"), key, n_folds, seed
    )
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    n_examples = sum(fold_sizes.values())
    partitioned_df = checkpoint(place(folds_df, key, n_examples))

    def fit_forest(depth: int, fold: int) -> Forest:
        train_df = partitioned_df.filter(F.col("fold") != fold)
        n_train = n_examples - fold_sizes.get(fold, 0)
        return Forest.fit_placed(train_df, n_train, seed, ForestParams(depth))

    trials = [
        (depth, fold)
        for depth in sorted(depths, reverse=True)
        for fold in range(n_folds)
    ]
    forests = dict(
        zip(
            trials,
            run_concurrently(spark, [partial(fit_forest, *trial) for trial in trials]),
        )
    )

    def evaluate_fold(fold: int) -> Row:
        scored_df = partitioned_df.filter(F.col("fold") == fold)
        for depth in depths:
            scored_df = forests[depth, fold].predict(scored_df, output=f"depth_{depth}")
        return scored_df.agg(*(rmse(f"depth_{depth}") for depth in depths)).first()

    fold_metrics = run_concurrently(
        spark, [partial(evaluate_fold, fold) for fold in range(n_folds)]
    )
    rmse_by_trial = {
        (depth, fold): fold_metrics[fold][depths.index(depth)] for depth, fold in trials
    }
    mean_rmse_by_depth = {}
    for depth in depths:
        fold_rmses = [
            rmse_by_trial[depth, fold]
            for fold in range(n_folds)
            if rmse_by_trial[depth, fold] is not None
        ]
        if fold_rmses:
            mean_rmse_by_depth[depth] = fmean(fold_rmses)
    best_depth = min(
        mean_rmse_by_depth,
        key=lambda depth: (mean_rmse_by_depth[depth], depth),
        default=min(depths),
    )
    rows = [
        (
            depth,
            fold,
            n_examples,
            fold_sizes.get(fold, 0),
            fold_rmse,
            mean_rmse_by_depth.get(depth),
            depth == best_depth,
        )
        for (depth, fold), fold_rmse in sorted(rmse_by_trial.items())
    ]
    return literal_table(spark, rows, FOLD_ERRORS_SCHEMA)


def compare_models(
    train_df: DataFrame,
    test_df: DataFrame,
    key: str,
    width: int,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Rank the mean baseline, the forest and the network by RMSE on the same test set."""
    spark = train_df.sparkSession
    network, forest, train_mean = run_concurrently(
        spark,
        [
            lambda: train_minibatch(
                train_df, key, width, scratch_path(spark, "network"), settings
            ),
            lambda: Forest.fit(train_df, key, settings.seed),
            lambda: train_df.agg(F.avg("label")).first()[0],
        ],
    )
    scored_df = predict(network, forest.predict(test_df, output="forest"), "mlp")
    prediction_cols = {
        "forest": F.col("forest"),
        "mean": F.lit(train_mean),
        "mlp": F.col("mlp"),
    }
    n_test, *rmse_values = scored_df.agg(
        F.count("*"), *map(rmse, prediction_cols.values())
    ).first()
    rmse_by_model = dict(zip(prediction_cols, rmse_values))
    baseline_rmse = rmse_by_model["mean"]
    if baseline_rmse is None:
        ranked = [(None, name) for name in prediction_cols]
    else:
        ranked = sorted(
            (model_rmse, name) for name, model_rmse in rmse_by_model.items()
        )
    rows = [
        (name, forest.n_train, n_test, baseline_rmse, model_rmse, rank)
        for rank, (model_rmse, name) in enumerate(ranked, 1)
    ]
    return literal_table(spark, rows, MODEL_ERRORS_SCHEMA)
