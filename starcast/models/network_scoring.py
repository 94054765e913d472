"""Arrow-based batch inference on DataFrames with a `features` column."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import CATEGORY_WIDTH
from starcast.functions.numeric import is_finite_vector
from starcast.models import network_math
from starcast.models.network import Network

MIN_UPLIFT = 0.1


def _filter_scorable(network: Network, df: DataFrame) -> DataFrame:
    return df.filter(is_finite_vector("features", network.inputs))


def predict(network: Network, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Add the unclipped prediction, or null unless `features` is finite and of the right length."""
    weights = network.weights
    inputs = network.inputs
    hidden = network.hidden

    @F.arrow_udf("double")
    def predict_udf(vectors: pa.Array) -> pa.Array:
        null_mask = vectors.is_null().to_numpy(zero_copy_only=False)
        predictions = np.zeros(len(vectors))
        features = network_math.as_matrix(vectors, inputs)
        predictions[~null_mask] = network_math.predict(weights, hidden, features)
        return pa.array(predictions, mask=null_mask)

    valid_features = F.when(is_finite_vector("features", inputs), F.col("features"))
    return df.withColumn(output, predict_udf(valid_features))


def attribute_uplift(
    network: Network, df: DataFrame, first_slot: int = CATEGORY_WIDTH
) -> DataFrame:
    """Compare mean predictions with each attribute slot disabled and enabled for all businesses."""
    weights = network.weights
    inputs = network.inputs
    hidden = network.hidden
    slots = np.arange(first_slot, inputs, dtype=np.int32)

    def compute_batch_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = network_math.as_matrix(batch["features"], inputs)
            totals = [
                network_math.sum_toggled_predictions(weights, hidden, features, slot)
                for slot in slots
            ]
            n_offering, sum_off, sum_on = np.reshape(totals, (-1, 3)).T
            n_rows = np.full(len(slots), len(features))
            yield pa.record_batch(
                dict(slot=slots, n=n_rows, offering=n_offering, off=sum_off, on=sum_on)
            )

    return (
        _filter_scorable(network, df)
        .select("features")
        .mapInArrow(
            compute_batch_totals,
            "slot int, n bigint, offering double, off double, on double",
        )
        .groupBy("slot")
        .agg(
            F.sum("offering").cast("bigint").alias("n_offering"),
            (F.sum("off") / F.sum("n")).alias("mean_off"),
            (F.sum("on") / F.sum("n")).alias("mean_on"),
        )
        .withColumn("uplift", F.col("mean_on") - F.col("mean_off"))
    )


def improve_strategy(
    network: Network,
    df: DataFrame,
    key: str,
    first_slot: int = CATEGORY_WIDTH,
    min_rise: float = MIN_UPLIFT,
) -> DataFrame:
    """Greedily select attributes to add to each row while the uplift exceeds `min_rise`."""
    weights = network.weights
    inputs = network.inputs
    hidden = network.hidden

    @F.arrow_udf(
        "start_prediction double, added_slots array<int>, final_prediction double"
    )
    def recommend_udf(vectors: pa.Array) -> pa.Array:
        features = network_math.as_matrix(vectors, inputs)
        initial_preds, selected_slots, final_preds = (
            network_math.select_greedy_additions(
                weights, hidden, features, first_slot, min_rise
            )
        )
        offsets = np.concatenate([[0], np.cumsum((selected_slots >= 0).sum(axis=1))])
        added_slots = pa.ListArray.from_arrays(
            offsets.astype(np.int32), selected_slots[selected_slots >= 0]
        )
        field_names = ["start_prediction", "added_slots", "final_prediction"]
        return pa.StructArray.from_arrays(
            [initial_preds, added_slots, final_preds], field_names
        )

    recommendations_df = _filter_scorable(network, df).select(
        key, recommend_udf("features").alias("advice")
    )
    return recommendations_df.select(key, "advice.*")
