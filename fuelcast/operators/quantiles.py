"""Exact medians and other order statistics for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
module pre-aggregates value counts, then ranks large groups in narrow, independent value buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column
from fuelcast.operators.sizes import fits_one_task
from fuelcast.sources.scratch import materialize

_BUCKETS_PER_DOUBLING = 4096


def value_counts(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Return the `count` of each distinct `value` per group. Values must be finite."""
    return df.groupBy(*keys, as_column(value).alias("value")).count()


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], *, small_groups: bool = False
) -> DataFrame:
    """Add the group size `n` and the cumulative count `reached` to value counts.

    Group the result by `keys`, which must be non-null, to apply `value_at_rank` or `median`.
    Set `small_groups` if every group is known to fit in one task; a `window` then works as well.
    """
    group_window = Window.partitionBy(*keys)
    if not small_groups and not fits_one_task(counts):
        # Prices have low cardinality, so the value counts of a large input are often small.
        counts = materialize(counts, "value-counts")
    if small_groups or fits_one_task(counts):
        cumulative_count = F.sum("count").over(group_window.orderBy("value"))
        return counts.withColumns(
            {"reached": cumulative_count, "n": F.sum("count").over(group_window)}
        )

    bucketed = counts.withColumn("band", _log_bucket(F.col("value")))
    bucket_size = F.sum("count")
    offsets = bucketed.groupBy(*keys, "band").agg(
        (F.sum(bucket_size).over(group_window.orderBy("band")) - bucket_size).alias(
            "below"
        ),
        F.sum(bucket_size).over(group_window).alias("n"),
    )
    bucket_cumsum = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy("value")
    )
    ranked = bucketed.join(offsets, [*keys, "band"]).withColumn(
        "reached", F.col("below") + bucket_cumsum
    )
    return ranked.drop("band", "below")


def value_at_rank(rank: Column, window: WindowSpec | None = None) -> Column:
    """Return an aggregate for the value at a 1-based ascending `rank`, which may depend on `n`."""
    value = F.min(F.when(F.col("reached") >= rank, F.col("value")))
    return value.over(window) if window else value


def median(window: WindowSpec | None = None) -> Column:
    """Return an aggregate for the median, averaging the two middle values when `n` is even."""
    half = F.col("n") / 2
    return (
        value_at_rank(F.ceil(half), window) / 2
        + value_at_rank(F.floor(half) + 1, window) / 2
    )


def _log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket id. Every nonzero double has log2(|x|) > -1100."""
    magnitude = F.floor((F.log2(F.abs(value)) + 1100) * _BUCKETS_PER_DOUBLING)
    return F.coalesce(F.signum(value).cast("bigint") * magnitude, F.lit(0))
