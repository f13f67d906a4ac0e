"""Size-limited training samples that are deterministic across runs and independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_fraction(key: str) -> Column:
    """Hash the ``key`` column to a deterministic value between 0 and 1."""
    return F.xxhash64(key) / 2.0**64 + 0.5


def sample_keys(df: DataFrame, key: str, limit: int, *aggregates: Column) -> DataFrame:
    """Return the ``limit`` distinct keys with the lowest hashes, computing ``aggregates`` for each key.

    An approximate distinct count sets a hash threshold with a safety margin, and rows above it are filtered out before
    the shuffle. Otherwise, every task would send its own lowest ``limit`` keys to the task that applies the final limit.
    """
    n_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    candidates = df.filter(hash_fraction(key) <= (2 * limit + 100) / max(n_keys, 1))
    return (
        candidates.groupBy(key)
        .agg(*aggregates)
        .orderBy(F.xxhash64(key), key)
        .limit(limit)
    )
