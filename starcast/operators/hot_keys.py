"""Detect hot keys that have too many rows to process in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.operators.joins import SAMPLE_FRACTION

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_KEY_FRACTION = 0.1


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a non-nullable predicate that matches the hot values of `key` in `df`.

    Detection is sample-based, so use it only to choose between equivalent plans. There are at most
    1 / `HOT_KEY_FRACTION` hot keys per partition. Keys are matched by hash, so null can be hot too.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(key)
    sample_counts = (
        df.sample(SAMPLE_FRACTION, SEED).groupBy(key_hash.alias("key_hash")).count()
    )
    rows_per_partition = sample_counts.agg(F.sum("count") / num_partitions).scalar()
    hot_keys = sample_counts.filter(
        F.col("count") > HOT_KEY_FRACTION * rows_per_partition
    )
    return key_hash.isin([row.key_hash for row in hot_keys.collect()])
