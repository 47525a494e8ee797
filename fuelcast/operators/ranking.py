"""Top-N selection and row numbering that avoid shuffling a large group into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName
from fuelcast.sources.scratch import materialize


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group by `order_by`. Each task shuffles one row per group."""
    return _select_row_per_group(df, keys, order_by, F.min_by)


def last_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row of each group by `order_by`. Each task shuffles one row per group."""
    return _select_row_per_group(df, keys, order_by, F.max_by)


def descending_sort_key(int_col: str) -> Column:
    """Return a sort key that reverses integer order. Unlike negation, it cannot overflow."""
    return F.bitwise_not(int_col)


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with a 1-based row number in `place`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn("place", row_number)


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `place`.

    Spark also applies the limit before the shuffle, so a task emits at most `limit` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= limit)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add `place`, a 1-based global row number in the total order given by `order_by`.

    Rows are range-partitioned and numbered per partition; only partition sizes go to a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        ),
        "sorted-ranges",
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_range"))
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_id").alias("last_id"))
        .select("_range", (cumulative_count - F.col("last_id")).alias("_shift"))
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.select(
        *df.columns, (F.col("_id") + F.col("_shift")).alias("place")
    )


def _select_row_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*")
