"""Jobs that generate business recommendations from a saved model and write them as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import EXAMPLE_KEY
from starcast.jobs.run import JobResult, finish_job
from starcast.models import network_scoring
from starcast.models.network import Network
from starcast.models.rating_model import RatingModel
from starcast.sources import files
from starcast.sources.outputs import write_table


def rank_strategies(spark: SparkSession, model: str, output: str) -> JobResult:
    """Rank new-business strategies by predicted rating, using a saved `RatingModel`."""
    files.require_absent(spark, output)
    ranked_df = write_table(RatingModel.load(spark, model).rank_strategies(), output)
    best_strategy = ranked_df.filter("rank = 1").first()
    return finish_job(ranked_df, output, best=best_strategy and best_strategy.asDict())


def estimate_uplift(examples: DataFrame, model: str, output: str) -> JobResult:
    """Estimate the rating uplift from adding each attribute, using a saved network."""
    spark = examples.sparkSession
    files.require_absent(spark, output)
    uplift_df = network_scoring.attribute_uplift(Network.load(spark, model), examples)
    return finish_job(write_table(uplift_df, output), output)


def suggest_attributes(
    examples: DataFrame,
    model: str,
    output: str,
    key: str = EXAMPLE_KEY,
    min_rise: float = network_scoring.MIN_UPLIFT,
) -> JobResult:
    """Recommend attributes for each business to add, best first, using a saved network."""
    spark = examples.sparkSession
    files.require_absent(spark, output)
    network = Network.load(spark, model)
    suggestions_df = network_scoring.improve_strategy(
        network, examples, key, min_rise=min_rise
    )
    return finish_job(write_table(suggestions_df, output), output)
