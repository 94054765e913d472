"""Numeric checks, `array<double>` vector operations, error metrics and seeded random values."""

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Check that a value is not null, infinite or NaN. Spark orders NaN above infinity."""
    return F.abs(value) < math.inf


def is_finite_vector(vector: Column | str, width: int) -> Column:
    """Check that a vector has exactly `width` elements, all of them finite."""
    # array_contains returns null, not false, when there is no match and the array contains a null.
    return (
        (F.size(vector) == width)
        & (F.array_max(vector) < math.inf)
        & ~F.array_contains(vector, -math.inf)
    )


def zeros(width: int) -> Column:
    """Return a zero vector of length `width`."""
    return F.array_repeat(F.lit(0.0), width)


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element of a vector by a scalar."""
    return F.transform(vector, lambda element: element / divisor)


def sum_vectors(vector_col: str, width: int, weight_col: str | None = None) -> Column:
    """Sum vectors element-wise, using scalar sums for partial aggregation before the shuffle."""
    factor = f" * `{weight_col}`" if weight_col else ""
    sum_exprs = ", ".join(f"sum(`{vector_col}`[{i}]{factor})" for i in range(width))
    return F.expr(f"array({sum_exprs})")


def densify_vector(vector: Column) -> Column:
    """Convert a sparse or dense MLlib vector to a dense vector."""
    return array_to_vector(vector_to_array(vector))


def rmse(prediction: Column | str = "prediction", label: str = "label") -> Column:
    """Compute the root mean squared error, aggregated over rows with a non-null prediction."""
    error = (F.col(prediction) if isinstance(prediction, str) else prediction) - F.col(
        label
    )
    return F.sqrt(F.avg(F.pow(error, 2)))


def deterministic_uniform(key: str, seed: int, salt: str) -> Column:
    """Hash the key, seed and salt to a uniform value in [0, 1), independent of row order.

    Different salts produce independent values, so a split does not bias a later shuffle.
    """
    hash_value = F.xxhash64(F.lit(f"{salt}:{seed}"), key)
    return F.shiftrightunsigned(hash_value, 11) / float(2**53)
