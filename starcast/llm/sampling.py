"""Deterministic, hash-based sampling of classifier training data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDS = 5
HASH_RANGE = 2**62

# Pre-filter rows to this multiple of the sample size before shuffling or ranking them.
OVERSAMPLING = 4


def is_held_out(key: str = "doc_id") -> Column:
    """Return whether a row is in the 20% holdout set, i.e. its key's CRC-32 is divisible by 5."""
    return F.crc32(F.col(key).cast("string")) % FOLDS == 0


def draw(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number between 0 and 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_RANGE)) / HASH_RANGE


def sampling_threshold(sample_size: int, n_rows: int) -> float:
    """Return a `draw` cutoff that keeps `sample_size` of `n_rows`, plus an oversampling margin."""
    return OVERSAMPLING * sample_size / max(n_rows, 1)
