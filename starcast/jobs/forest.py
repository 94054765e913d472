"""Jobs that train random forests and store their models and predictions."""

from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import EXAMPLE_KEY, EXAMPLE_WIDTH, SEED, TRAIN_FRACTION
from starcast.functions.literals import empty_table
from starcast.functions.numeric import is_finite_vector, rmse
from starcast.jobs.run import JobResult, RunFolder, fingerprint, finish_job
from starcast.models.encoder import EncodingSettings, ListingEncoder
from starcast.models.forest import Forest, ForestParams, place, read_forest_nodes
from starcast.models.rating_model import RatingModel
from starcast.models.slot_index import MAX_LEVELS, SlotIndex
from starcast.operators.examples import count_usable, filter_usable_examples, with_rmse
from starcast.operators.joins import lookup_join
from starcast.operators.listings import (
    filter_business,
    labeled_examples,
    unrated,
    filter_with_valid_attributes,
)
from starcast.operators.sizing import collect_bounded
from starcast.operators.splits import is_test, is_train, train_test_split
from starcast.session import checkpoint, run_concurrently
from starcast.sources import files
from starcast.sources.outputs import state_partition_name, write_predictions

MIN_STATE_EXAMPLES = 30
MAX_STATE_FORESTS = 10_000

STATE_EXAMPLES = "business_id string, state string, split string, label double"


def run_forest_regression(
    examples: DataFrame,
    output: str,
    key: str = EXAMPLE_KEY,
    width: int = EXAMPLE_WIDTH,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    single_file: bool = False,
    shape: ForestParams = ForestParams(),
    max_levels: int = MAX_LEVELS,
) -> JobResult:
    """Split the examples, fit a random forest, and write the model and test predictions.

    The model directory also contains a text dump of the trees and the categorical feature index.
    """
    spark = examples.sparkSession
    files.require_absent(spark, output)
    split_df = train_test_split(
        filter_usable_examples(examples, width), key, train_share, seed
    )
    forest, slot_index, counts = run_concurrently(
        spark,
        [
            lambda: Forest.fit(split_df.filter(is_train()), key, seed, shape),
            lambda: SlotIndex.fit(split_df, max_levels),
            lambda: count_usable(examples, width),
        ],
    )
    forest.save(spark, f"{output}/model")
    slot_index.save(spark, f"{output}/model/slot_index.json")
    scored_df = checkpoint(forest.predict_held_out(split_df).drop("features"))
    test_df = scored_df.filter(is_test()).select(key, "prediction", "label")
    write_predictions(test_df, f"{output}/predictions", single_file=single_file)
    result_df, test_rmse = with_rmse(
        scored_df.select(key, "split", "label", "prediction")
    )
    return finish_job(
        result_df, output, **counts, n_train=forest.n_train, test_rmse=test_rmse
    )


def describe_forest(
    examples: DataFrame,
    output: str,
    key: str = EXAMPLE_KEY,
    width: int = EXAMPLE_WIDTH,
    seed: int = SEED,
    shape: ForestParams = ForestParams(),
) -> JobResult:
    """Fit a forest on all valid examples, save it, and return one row per tree node."""
    spark = examples.sparkSession
    files.require_absent(spark, output)
    forest = Forest.fit(filter_usable_examples(examples, width), key, seed, shape)
    forest.save(spark, output)
    return finish_job(read_forest_nodes(spark, output), output, n_train=forest.n_train)


def score_table(
    examples: DataFrame, model: str, output: str, key: str = EXAMPLE_KEY
) -> JobResult:
    """Score the finite vectors that match a saved forest's width and write predictions as CSV."""
    spark = examples.sparkSession
    files.require_absent(spark, output)
    forest = Forest.load(spark, model)
    valid_df = examples.filter(is_finite_vector("features", forest.width))
    predictions_df = checkpoint(forest.predict(valid_df).select(key, "prediction"))
    write_predictions(predictions_df, output)
    n_predictions = predictions_df.count()
    return finish_job(
        predictions_df,
        output,
        n_predictions=n_predictions,
        n_unusable=examples.count() - n_predictions,
    )


def listings_to_forest_ratings(
    listings: DataFrame,
    output: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    shape: ForestParams = ForestParams(),
) -> JobResult:
    """Encode listings from all states, fit a forest, and write test predictions. Restartable.

    `<output>/model` can be loaded as a `RatingModel`.
    """
    settings = {
        "train_share": train_share,
        "seed": seed,
        **asdict(encoding),
        **asdict(shape),
    }
    run = RunFolder(
        listings.sparkSession, output, inputs=fingerprint(listings), **settings
    )
    businesses_df = filter_business(listings)
    key = "business_id"
    encoder = run.model(
        "model/encoder",
        lambda: ListingEncoder.fit(businesses_df, seed, encoding),
        ListingEncoder.load,
    )
    examples = run.table("examples", lambda: encoder.examples(businesses_df))
    split_df = train_test_split(examples, key, train_share, seed)
    fit_forest = partial(Forest.fit, split_df.filter(is_train()), key, seed, shape)
    forest = run.model("model/forest", fit_forest, Forest.load)
    scored_df = checkpoint(
        forest.predict_held_out(split_df).select(key, "split", "label", "prediction")
    )
    test_df = scored_df.filter(is_test()).select(key, "prediction", "label")
    run.stage("predictions", partial(write_predictions, test_df))
    result_df, test_rmse = with_rmse(scored_df)
    return finish_job(result_df, output, n_train=forest.n_train, test_rmse=test_rmse)


def train_forest_by_state(
    listings: DataFrame,
    output: str,
    min_examples: int = MIN_STATE_EXAMPLES,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    shape: ForestParams = ForestParams(),
) -> JobResult:
    """Fit, save and evaluate a forest for each state with enough examples. Restartable.

    Examples are first written partitioned by state, so each fit reads only its own partition.
    Each fit is distributed, and several run concurrently.
    """
    spark, key = listings.sparkSession, "business_id"
    settings = {"min_examples": min_examples, "train_share": train_share, "seed": seed}
    settings |= asdict(encoding) | asdict(shape)
    run = RunFolder(spark, output, inputs=fingerprint(listings), **settings)
    businesses_df = train_test_split(filter_business(listings), key, train_share, seed)
    fit_encoder = partial(ListingEncoder.fit, businesses_df, seed, encoding)
    encoder = run.model("encoder", fit_encoder, ListingEncoder.load)
    by_state = (
        labeled_examples(businesses_df).filter(F.isnotnull("state")).groupBy("state")
    )
    counts_df = by_state.agg(
        F.count("*").alias("n"), F.count_if(is_train()).alias("n_train")
    )
    eligible_states_df = counts_df.filter(F.col("n") >= min_examples).withColumn(
        "folder", state_partition_name()
    )
    train_counts = dict(
        collect_bounded(
            eligible_states_df.select("folder", "n_train"), MAX_STATE_FORESTS, "states"
        )
    )

    def write_examples(path: str) -> None:
        eligible_df = businesses_df.withColumn("folder", state_partition_name()).filter(
            F.col("folder").isin(list(train_counts))
        )
        examples = encoder.examples(eligible_df, "state", "split", "folder")
        examples.hint("rebalance", "folder").write.partitionBy("folder").parquet(path)

    examples_path = run.stage("examples", write_examples)

    def fit_and_score(partition: str, n_train: int) -> DataFrame:
        reader = spark.read.schema(f"{STATE_EXAMPLES}, features array<double>")
        split_df = reader.parquet(f"{examples_path}/folder={partition}")
        partitioned_df = place(split_df.filter(is_train()), key, n_train)
        fit_forest = partial(Forest.fit_placed, partitioned_df, n_train, seed, shape)
        forest = run.model(f"forests/folder={partition}", fit_forest, Forest.load)
        return forest.predict_held_out(split_df).drop("features")

    state_dfs = run_concurrently(
        spark, [partial(fit_and_score, *state) for state in train_counts.items()]
    )
    empty_df = empty_table(spark, f"{STATE_EXAMPLES}, prediction double")
    scored_df = run.table(
        "predictions", lambda: reduce(DataFrame.union, state_dfs, empty_df)
    )
    rmse_df = checkpoint(scored_df.groupBy("state").agg(rmse().alias("test_rmse")))
    result_df = lookup_join(scored_df, rmse_df, "state").select(
        *scored_df.columns, "test_rmse"
    )
    return finish_job(result_df, output, n_states=len(train_counts))


def score_listings(listings: DataFrame, model: str, output: str) -> JobResult:
    """Predict ratings with a saved `RatingModel` and write them as CSV with a header."""
    spark = listings.sparkSession
    files.require_absent(spark, output)
    scored_df = RatingModel.load(spark, model).predict(filter_business(listings))
    predictions_df = checkpoint(scored_df.select("business_id", "state", "prediction"))
    write_predictions(predictions_df, output)
    return finish_job(predictions_df, output, n_predictions=predictions_df.count())


def score_unrated_businesses(
    listings: DataFrame,
    output: str,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    shape: ForestParams = ForestParams(),
) -> JobResult:
    """Train on rated businesses from all states, save the model, and score unrated businesses."""
    spark = listings.sparkSession
    files.require_absent(spark, output)
    model_path = f"{output}/model"
    RatingModel.fit(filter_business(listings), seed, encoding, shape).save(
        spark, model_path
    )
    return score_listings(
        filter_with_valid_attributes(unrated(listings)),
        model_path,
        f"{output}/predictions",
    )
