"""Queries that train the neural regressor or apply a saved one."""

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import EXAMPLE_WIDTH
from starcast.functions import numeric
from starcast.jobs import network, studies
from starcast.models import network_scoring
from starcast.models.network import Network
from starcast.operators import examples
from starcast.operators.splits import is_test, is_train
from starcast.plans.ingest import pair_features_labels
from starcast.session import scratch_path
from starcast.sources.outputs import write_predictions
from starcast.sources.tables import load_csv_inputs, load, table_path


def _load_saved_network(spark: SparkSession, data_dir: str) -> Network:
    return Network.load(spark, table_path(data_dir, "network_weights"))


def _predict_examples(model: Network, examples_df: DataFrame) -> DataFrame:
    return network_scoring.predict(model, examples_df).select(
        "example_id", "prediction"
    )


def _score_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = examples.filter_usable_examples(
        load(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )
    scored_df = network_scoring.predict(_load_saved_network(spark, data_dir), valid_df)
    return scored_df.select("example_id", "prediction", "label")


def mlp_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the CSV training split and return its weights and velocities."""
    return network.train_network(
        *load_csv_inputs(spark, data_dir), scratch_path(spark, "network")
    ).rows


def mlp_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network on the CSV training split and return the loss per epoch."""
    output_path = scratch_path(spark, "network")
    network.train_network(*load_csv_inputs(spark, data_dir), output_path)
    return Network.load(spark, f"{output_path}/model").loss_history(spark)


def mlp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a network directly on the stored examples and return its weights and velocities."""
    examples_df = load(spark, data_dir, "rated_examples")
    return network.train_network_on_table(
        examples_df, scratch_path(spark, "network")
    ).rows


def mlp_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved network's predictions for the CSV test split."""
    model_path = table_path(data_dir, "network_weights")
    output_path = scratch_path(spark, "validation")
    return network.validate_network(
        *load_csv_inputs(spark, data_dir), model_path, output_path
    ).rows


def mlp_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a network, then return its test predictions and error."""
    output_path = scratch_path(spark, "network-regression")
    return network.run_network_regression(
        *load_csv_inputs(spark, data_dir), output_path
    ).rows


def listings_to_mlp_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all states' listings to CSV, train a network and return its test predictions."""
    listings_df = load(spark, data_dir, "businesses")
    output_path = scratch_path(spark, "network-ratings")
    return network.listings_to_network_ratings(listings_df, output_path).rows


def mlp_resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume training the saved network for ten more updates on all stored examples."""
    model_path = table_path(data_dir, "network_weights")
    output_path = scratch_path(spark, "resumed")
    return network.resume_training(
        load(spark, data_dir, "rated_examples"), model_path, output_path
    ).rows


def mlp_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the network, then return its parameters and RMSE on the stored examples."""
    copy_path = scratch_path(spark, "network")
    _load_saved_network(spark, data_dir).save(spark, copy_path)
    reloaded_model = Network.load(spark, copy_path)
    valid_df = examples.filter_usable_examples(
        load(spark, data_dir, "rated_examples"), EXAMPLE_WIDTH
    )
    rmse_df = network_scoring.predict(reloaded_model, valid_df).agg(numeric.rmse())
    return reloaded_model.parameters(spark).withColumn("rmse", rmse_df.scalar())


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the random forest, the network and the mean baseline on the same train/test split."""
    labeled_df = pair_features_labels(spark, data_dir)
    train_df = labeled_df.filter(is_train("subset"))
    test_df = labeled_df.filter(is_test("subset"))
    return studies.compare_models(train_df, test_df, "line_no", EXAMPLE_WIDTH)


def mlp_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored feature vector with the saved network. Invalid vectors yield null."""
    return _predict_examples(
        _load_saved_network(spark, data_dir), load(spark, data_dir, "rated_examples")
    )


def sink_csv_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved network's predictions to CSV and read them back."""
    scored_df = _score_examples(spark, data_dir)
    output_path = scratch_path(spark, "predictions")
    write_predictions(scored_df, output_path)
    return spark.read.csv(output_path, schema=scored_df.schema, header=True)


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved network's root mean squared error on the stored examples."""
    return _score_examples(spark, data_dir).agg(numeric.rmse().alias("rmse"))


def rmse_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved network's RMSE per true rating and overall."""
    return examples.rmse_by_rating(_score_examples(spark, data_dir))


def mlp_attribute_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating uplift from offering each attribute, using the saved network."""
    examples_df = load(spark, data_dir, "rated_examples")
    return network_scoring.attribute_uplift(
        _load_saved_network(spark, data_dir), examples_df
    )


def improve_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the attributes to add, in order, to raise each business's predicted rating."""
    examples_df = load(spark, data_dir, "rated_examples")
    return network_scoring.improve_strategy(
        _load_saved_network(spark, data_dir), examples_df, "example_id"
    )
