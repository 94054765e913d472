"""Jobs that predict business ratings from combined listing and tip features."""

from pyspark.sql import DataFrame

from starcast.defaults import SEED, STATE, TIP_WIDTH
from starcast.jobs.features import ENCODER_FOLDER, build_combined_features
from starcast.jobs.run import JobResult, finish_job
from starcast.models.encoder import EncodingSettings
from starcast.models.forest import Forest, ForestParams
from starcast.models.tip_vectors import CombinedEncoder
from starcast.operators.listings import filter_business
from starcast.session import checkpoint
from starcast.sources import files
from starcast.sources.outputs import write_predictions


def train_with_tips(
    listings: DataFrame,
    tips: DataFrame,
    lexicon: DataFrame | None,
    output: str,
    state: str | None = STATE,
    seed: int = SEED,
    encoding: EncodingSettings = EncodingSettings(),
    tip_width: int = TIP_WIDTH,
    shape: ForestParams = ForestParams(),
) -> JobResult:
    """Fit a forest on a state's listings and tips, and save it with the features and encoder."""
    spark = listings.sparkSession
    files.require_absent(spark, output)

    def train_and_save(staging_path: str) -> None:
        examples = build_combined_features(
            listings,
            tips,
            lexicon,
            f"{staging_path}/examples",
            state,
            seed,
            encoding,
            tip_width,
        ).rows
        Forest.fit(examples, "business_id", seed, shape).save(
            spark, f"{staging_path}/forest"
        )

    files.write_atomically(spark, output, train_and_save)
    examples = spark.read.parquet(f"{output}/examples")
    return finish_job(examples, output, n_train=examples.count())


def score_with_tips(
    listings: DataFrame, tips: DataFrame, model: str, output: str
) -> JobResult:
    """Predict ratings with a model from `train_with_tips` and write them as CSV with a header."""
    spark = listings.sparkSession
    files.require_absent(spark, output)
    encoder = CombinedEncoder.load(spark, f"{model}/examples/{ENCODER_FOLDER}")
    encoded_df = encoder.transform(filter_business(listings), tips)
    scored_df = Forest.load(spark, f"{model}/forest").predict(encoded_df)
    predictions_df = checkpoint(
        scored_df.drop("categories", "attributes", "category_vec", "features")
    )
    write_predictions(
        predictions_df.select("business_id", "state", "prediction"), output
    )
    return finish_job(predictions_df, output, n_predictions=predictions_df.count())
