"""Validate and profile training datasets with schema (key, label, features)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import array_literal
from starcast.functions.numeric import is_finite, is_finite_vector, rmse
from starcast.session import checkpoint

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _is_usable(width: int) -> Column:
    return is_finite("label") & is_finite_vector("features", width)


def filter_usable_examples(examples: DataFrame, width: int) -> DataFrame:
    """Return rows with a finite label and exactly `width` finite features."""
    return examples.filter(_is_usable(width))


def count_usable(examples: DataFrame, width: int) -> dict[str, int]:
    """Count usable and unusable examples."""
    total, usable = examples.agg(F.count("*"), F.count_if(_is_usable(width))).first()
    return {"n_usable": usable, "n_unusable": total - usable}


def infer_vector_width(df: DataFrame, vector_col: Column | str) -> int:
    """Infer an unknown vector width from the most common non-zero array length."""
    width = df.agg(F.mode(F.nullif(F.array_size(vector_col), F.lit(0)), True)).first()[
        0
    ]
    if width is None:
        raise ValueError("there is no vector to take the width from")
    return width


def explode_slots(examples: DataFrame) -> DataFrame:
    """Explode feature vectors into one (label, slot, value) row per element."""
    return examples.select("label", F.posexplode("features").alias("slot", "value"))


def feature_slot_profile(examples: DataFrame) -> DataFrame:
    """Compute summary statistics and label correlation for each feature slot."""
    has_variance = (F.min("value") < F.max("value")) & (F.min("label") < F.max("label"))
    std_product = F.stddev_pop("value") * F.stddev_pop("label")
    return (
        explode_slots(examples)
        .groupBy("slot")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("value") != 0).alias("n_nonzero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_pop("value").alias("std_value"),
            F.when(
                has_variance, F.try_divide(F.covar_pop("value", "label"), std_product)
            ).alias("label_corr"),
        )
    )


def approx_split_thresholds(examples: DataFrame, num_bins: int = 32) -> DataFrame:
    """Return equal-frequency bin edges as (slot, cut, n, threshold), using quantile sketches."""
    probabilities = array_literal([i / num_bins for i in range(1, num_bins)], "double")
    quantiles = F.percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    return (
        explode_slots(examples)
        .groupBy("slot")
        .agg(F.count("*").alias("n"), quantiles.alias("thresholds"))
        .select("slot", "n", F.posexplode("thresholds").alias("pos", "threshold"))
        .select("slot", (F.col("pos") + 1).alias("cut"), "n", "threshold")
    )


def with_rmse(
    scored: DataFrame, prediction_col: str = "prediction", output_col: str = "test_rmse"
) -> tuple[DataFrame, float | None]:
    """Add the RMSE of non-null predictions as a constant column and return (DataFrame, RMSE)."""
    rmse_value = scored.agg(rmse(prediction_col)).first()[0]
    return scored.withColumn(output_col, F.lit(rmse_value).cast("double")), rmse_value


def rmse_by_rating(scored: DataFrame) -> DataFrame:
    """Compute the RMSE for each true rating, along with the overall RMSE."""
    by_label = checkpoint(
        scored.groupBy("label").agg(
            F.count("*").alias("n"),
            F.avg("prediction").alias("mean_prediction"),
            rmse().alias("rmse"),
        )
    )
    overall = by_label.agg(F.sqrt(F.sum(F.col("n") * F.pow("rmse", 2)) / F.sum("n")))
    return by_label.withColumn("overall_rmse", overall.scalar())
