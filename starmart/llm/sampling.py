"""Deterministic, bounded-size sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this oversampling margin, the probability that too few rows pass the hash filter is below 1e-22.
_OVERSAMPLE_ROWS = 64


def bottom_k_sample(
    df: DataFrame, key: str, sample_size: int, row_count: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest key hashes. `df` must have `row_count` rows with distinct keys.

    Spark runs `orderBy().limit()` by sending `sample_size` rows from every partition to a single task.
    Pre-filtering by hash cuts that to about twice `sample_size` in total, regardless of the partition count.
    """
    if row_count <= sample_size:
        return df
    hash_threshold = (
        min((2 * sample_size + _OVERSAMPLE_ROWS) * 2**64 // row_count, 2**64 - 1)
        - 2**63
    )
    return (
        df.where(F.xxhash64(key) <= hash_threshold)
        .orderBy(F.xxhash64(key), key)
        .limit(sample_size)
    )
