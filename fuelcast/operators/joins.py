"""Skew-aware joins for data where one key, such as a chain's station id, has many of the rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.sizes import fits_broadcast, fits_one_task
from fuelcast.sources.scratch import materialize

ROWS_PER_TASK = 100_000
MAX_PIECES = 10_000
MAX_HOT_KEYS = 10_000


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame with skewed keys to a lookup table that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise both sides are shuffled, and hot keys
    are salted unless `df` fits in a single task.
    """
    if not fits_broadcast(lookup):
        if fits_one_task(df):
            return df.join(lookup, list(keys), how)
        # Spark estimates an aggregate to be as large as its input. Materialize for the real size.
        lookup = materialize(lookup, "lookup")
        if not fits_broadcast(lookup):
            return salted_join(df, lookup, keys, how, ROWS_PER_TASK)
    return df.join(F.broadcast(lookup), list(keys), how)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys with more than `ROWS_PER_TASK` rows, limited to the `MAX_HOT_KEYS` largest."""
    hot_key_counts = df.groupBy(*keys).count().where(F.col("count") > ROWS_PER_TASK)
    return (
        hot_key_counts.orderBy(F.desc("count"), *keys).limit(MAX_HOT_KEYS).select(*keys)
    )


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, rows_per_task: int
) -> DataFrame:
    """Run a shuffle join, splitting each hot key into salt buckets of about `rows_per_task` rows.

    Only the lookup rows of hot keys are replicated, once per bucket. `how` must be an inner join
    or one of the left joins.
    """
    keys = list(keys)
    # The limit bounds the broadcast size. Any key beyond it is joined unsalted, and accounts for
    # at most 1 / MAX_HOT_KEYS of the rows.
    hot_keys = F.broadcast(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_tasks"))
        .where(F.col("_tasks") > 1)
        .orderBy(F.desc("_tasks"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.least("_tasks", F.lit(MAX_PIECES)).alias("_pieces"))
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))
    # Null keys never match, so those rows can be salted without replicating lookup rows.
    has_key = reduce(operator.and_, [F.col(key).isNotNull() for key in keys])
    # Salt by input partition id: it spreads even identical rows and is stable across task retries.
    salt = F.spark_partition_id() % F.when(has_key, num_buckets).otherwise(MAX_PIECES)
    salted = df.join(hot_keys, keys, "left").withColumn("_salt", salt)
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted.drop("_pieces")
        .join(replicated_lookup.drop("_pieces"), [*keys, "_salt"], how)
        .drop("_salt")
    )
