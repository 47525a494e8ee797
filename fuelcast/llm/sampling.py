"""Deterministic, size-bounded sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows, and never more, by hashing `key`. Return all rows if they fit.

    The hash filter runs within each partition, so only sampled rows are ever shuffled.
    """
    row_count = df.count()
    if row_count <= max_rows:
        return df
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2.0**53
    return (
        df.where(uniform_hash < max_rows / row_count)
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
