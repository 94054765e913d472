"""Lookup joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.defaults import SEED
from starcast.operators.sizing import fits_broadcast
from starcast.session import checkpoint

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

MAX_SALTED_KEYS = 1000
SAMPLE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table that has one row per join key.

    A small lookup table is broadcast to avoid shuffling the facts. A large one uses a shuffle join,
    with the most frequent keys salted across tasks.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"a lookup is one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), keys, how)
    return _salted_join(facts, lookup, keys, how)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for every salt.

    Hot keys are chosen by sampling, which affects partition balance but never the result. Any other
    key accounts for at most about 1 / `MAX_SALTED_KEYS` of the fact rows. Keys are identified by
    hash, so skewed null keys are salted as well.
    """
    num_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Make temporary column names longer than any input column name to avoid collisions.
    prefix = "_" * max(map(len, facts.columns + lookup.columns))
    hash_col, num_salts_col, salt_col = (
        prefix + name for name in ("key_hash", "ways", "salt")
    )
    key_hash = F.xxhash64(*keys).alias(hash_col)
    sample_counts = facts.sample(SAMPLE_FRACTION, SEED).groupBy(key_hash).count()
    top_keys = checkpoint(sample_counts.orderBy(F.desc("count")).limit(MAX_SALTED_KEYS))
    hot_keys = F.broadcast(
        top_keys.select(hash_col, F.lit(num_salts).alias(num_salts_col))
    )
    salts_per_key = F.coalesce(num_salts_col, F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(hot_keys, hash_col, "left")
        return joined.withColumn(salt_col, salt).drop(hash_col, num_salts_col)

    # Salting by input partition ID spreads even identical rows and is stable across task retries.
    left = add_salt(facts, F.spark_partition_id() % salts_per_key)
    right = add_salt(lookup, F.explode(F.sequence(F.lit(0), salts_per_key - 1)))
    return left.join(right, [*keys, salt_col], how).drop(salt_col)
