"""Deterministic splits and shuffles.

Random values derive from the row key and a seed, so they are stable across retries,
repartitioning and added rows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.defaults import BATCH_SIZE, HOLDOUT_SIZE, SEED, TRAIN_FRACTION
from starcast.functions.numeric import deterministic_uniform
from starcast.operators.numbering import with_position

TRAIN = "train"
TEST = "test"


def is_train(split_col: str = "split") -> Column:
    """Return a predicate matching rows in the training split."""
    return F.col(split_col) == TRAIN


def is_test(split_col: str = "split") -> Column:
    """Return a predicate matching rows in the test split."""
    return F.col(split_col) == TEST


def train_test_split(
    df: DataFrame, key: str, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: `train` with probability `train_share`, otherwise `test`."""
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    in_train = deterministic_uniform(key, seed, "split") < train_share
    return df.withColumn("split", F.when(in_train, TRAIN).otherwise(TEST))


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column, uniformly distributed from 0 to `num_folds - 1`."""
    return df.withColumn(
        "fold", (deterministic_uniform(key, seed, "fold") * num_folds).cast("int")
    )


def holdout_split_column(
    df: DataFrame, key: str, test_size: int = HOLDOUT_SIZE, seed: int = SEED
) -> Column:
    """Build an expression on `key` marking exactly `test_size` rows (at most half) as `test`.

    The rows with the lowest random values are held out. The values are uniform, so the cutoff is
    found among slightly more than `test_size` candidates, avoiding a full sort or shuffle.
    """
    if test_size < 0:
        raise ValueError(f"the holdout size cannot be negative: {test_size}")
    row_count = df.count()
    test_size = min(test_size, row_count // 2)
    if test_size == 0:
        return F.lit(TRAIN)
    random_value = deterministic_uniform(key, seed, "holdout")
    fraction = (test_size + 4 * math.sqrt(test_size)) / row_count
    cutoff = None
    while cutoff is None:
        candidates = df.filter(random_value < fraction).select(
            random_value.alias("draw"), key
        )
        cutoff = candidates.orderBy("draw", key).offset(test_size - 1).first()
        fraction *= 2
    in_holdout = (random_value < cutoff.draw) | (
        (random_value == cutoff.draw) & (F.col(key) <= cutoff[key])
    )
    return F.when(in_holdout, TEST).otherwise(TRAIN)


def holdout_split(
    df: DataFrame, key: str, test_size: int = HOLDOUT_SIZE, seed: int = SEED
) -> DataFrame:
    """Add a `split` column with a fixed-size test set."""
    return df.withColumn("split", holdout_split_column(df, key, test_size, seed))


def shuffle_minibatches(
    df: DataFrame, key: str, batch_size: int = BATCH_SIZE, seed: int = SEED
) -> DataFrame:
    """Add `batch` and `pos` from a global random ordering. Only the last batch may be partial."""
    shuffled = with_position(df, [deterministic_uniform(key, seed, "shuffle"), key])
    batch_columns = {
        "batch": F.expr(f"position div {batch_size}"),
        "pos": (F.col("position") % batch_size).cast("int"),
    }
    return shuffled.withColumns(batch_columns).drop("position")
