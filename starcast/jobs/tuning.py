"""Hyperparameter tuning for the rating model on a validation set."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import SEED, STATE, TRAIN_FRACTION
from starcast.functions.attributes import FALSE_MARKERS
from starcast.functions.literals import literal_table
from starcast.functions.numeric import deterministic_uniform, rmse
from starcast.jobs.run import JobResult, finish_job
from starcast.models.encoder import ListingEncoder, fit_category_embedding
from starcast.models.forest import Forest, ForestParams, place
from starcast.models.layout import AttributeLayout
from starcast.models.rating_model import RatingModel
from starcast.models.slot_index import MAX_LEVELS, SlotIndex
from starcast.operators.listings import (
    filter_business,
    filter_rated,
    filter_with_valid_attributes,
)
from starcast.operators.splits import TEST, TRAIN, is_test, is_train
from starcast.session import checkpoint, run_concurrently
from starcast.sources import files

VALIDATION, VALIDATION_SHARE = "validation", 0.15

# With this marker, `WiFi: no` is encoded as 0.
NO_MARKER = ": no"

TRIALS_SCHEMA = (
    "width int, false_markers array<string>, max_depth int, trees int, n_examples bigint, "
    "n_slots int, cell_sum bigint, train_rmse double, validation_rmse double, is_best boolean, "
    "test_rmse double"
)


def _with_three_way_split(listings: DataFrame, seed: int) -> DataFrame:
    random_value = deterministic_uniform("business_id", seed, "split")
    validation_or_test = F.when(
        random_value < TRAIN_FRACTION + VALIDATION_SHARE, VALIDATION
    ).otherwise(TEST)
    return listings.withColumn(
        "split",
        F.when(random_value < TRAIN_FRACTION, TRAIN).otherwise(validation_or_test),
    )


def tune_rating_model(
    listings: DataFrame,
    output: str,
    state: str | None = STATE,
    widths: Sequence[int] = (10, 20),
    marker_sets: Sequence[Sequence[str]] = (FALSE_MARKERS, (*FALSE_MARKERS, NO_MARKER)),
    depths: Sequence[int] = (5, 8),
    tree_counts: Sequence[int] = (ForestParams.trees,),
    max_levels: int = MAX_LEVELS,
    seed: int = SEED,
) -> JobResult:
    """Run a grid search, then refit, save and test the model with the lowest validation RMSE.

    Ties go to the first combination listed. Examples are encoded and partitioned once per encoder
    and reused across forest hyperparameters. `output` can be loaded as a `RatingModel`, and also
    contains `settings.json` and the categorical feature index.
    """
    spark = listings.sparkSession
    files.require_absent(spark, output)
    businesses_df = _with_three_way_split(filter_business(listings, state), seed)
    usable_df = filter_with_valid_attributes(filter_rated(businesses_df))
    split_sizes = {TRAIN: 0, VALIDATION: 0} | dict(
        usable_df.groupBy("split").count().collect()
    )
    n_examples = sum(split_sizes.values())
    attribute_keys = AttributeLayout.fit(businesses_df).keys
    embedding_tasks = [
        partial(fit_category_embedding, businesses_df, seed, width) for width in widths
    ]
    encoders = [
        ListingEncoder(embedding, AttributeLayout(attribute_keys, tuple(markers)))
        for embedding, markers in product(
            run_concurrently(spark, embedding_tasks), marker_sets
        )
    ]

    def encode(encoder: ListingEncoder) -> DataFrame:
        return checkpoint(
            place(
                encoder.examples(businesses_df, "split", "attr_vec"),
                "business_id",
                n_examples,
            )
        )

    def run_trial(
        encoder: ListingEncoder, examples: DataFrame, params: ForestParams
    ) -> dict:
        forest = Forest.fit_placed(
            examples.filter(is_train()), split_sizes[TRAIN], seed, params
        )
        cell_sum_expr = F.sum(
            F.aggregate("attr_vec", F.lit(0.0), lambda acc, x: acc + x)
        )
        rmse_exprs = (
            rmse(F.when(F.col("split") == split, F.col("prediction")))
            for split in (TRAIN, VALIDATION)
        )
        cell_sum, *rmse_values = (
            forest.predict(examples).agg(cell_sum_expr, *rmse_exprs).first()
        )
        return {
            "width": encoder.embedding.width,
            "false_markers": encoder.layout.false_markers,
            **asdict(params),
            "n_examples": n_examples,
            "n_slots": len(encoder.slot_keys),
            "cell_sum": int(cell_sum or 0),
            **dict(zip(["train_rmse", "validation_rmse"], rmse_values)),
        }

    encoded_dfs = run_concurrently(
        spark, [partial(encode, encoder) for encoder in encoders]
    )
    param_grid = [ForestParams(*params) for params in product(depths, tree_counts)]
    candidates = [
        (*encoded, params)
        for encoded, params in product(zip(encoders, encoded_dfs), param_grid)
    ]
    trials = run_concurrently(
        spark, [partial(run_trial, *candidate) for candidate in candidates]
    )
    best_index = min(
        range(len(trials)), key=lambda i: trials[i]["validation_rmse"] or 0
    )

    def refit_and_save(staging_path: str) -> None:
        encoder, examples, params = candidates[best_index]
        train_val_df = examples.filter(~is_test())
        forest = Forest.fit_placed(
            train_val_df, split_sizes[TRAIN] + split_sizes[VALIDATION], seed, params
        )
        RatingModel(encoder, forest).save(spark, staging_path)
        SlotIndex.fit(train_val_df, max_levels).save(
            spark, f"{staging_path}/slot_index.json"
        )
        files.write_json(spark, f"{staging_path}/settings.json", trials[best_index])

    files.write_atomically(spark, output, refit_and_save)
    scored_df = RatingModel.load(spark, output).predict(usable_df.filter(is_test()))
    test_rmse = scored_df.agg(rmse("prediction", "stars")).first()[0]
    rows = [
        (*trial.values(), i == best_index, test_rmse if i == best_index else None)
        for i, trial in enumerate(trials)
    ]
    return finish_job(
        literal_table(spark, rows, TRIALS_SCHEMA),
        output,
        best=trials[best_index],
        test_rmse=test_rmse,
    )
