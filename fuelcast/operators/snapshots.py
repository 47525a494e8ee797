"""Ordering of snapshots, which are identified by a date or a file name."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fuelcast.operators.joins import join_lookup
from fuelcast.operators.ranking import with_global_row_number


def build_calendar(df: DataFrame, snapshot_col: str) -> DataFrame:
    """Return the distinct non-null values of `snapshot_col`, with a 1-based rank in `place`.

    Dates are few enough to sort in one task. File names are unbounded, so are range-partitioned.
    """
    snapshots = df.select(snapshot_col).dropna().distinct()
    if not _is_date_typed(snapshots):
        return with_global_row_number(snapshots, [snapshot_col]).withColumn(
            "place", F.col("place").cast("int")
        )
    sorted_dates = snapshots.agg(
        F.sort_array(F.collect_list(snapshot_col)).alias("all")
    )
    numbered = sorted_dates.select(F.posexplode("all").alias("index", snapshot_col))
    return numbered.select(snapshot_col, (F.col("index") + 1).alias("place"))


def with_snapshot_rank(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add each row's snapshot rank as `place` by joining the output of `build_calendar`."""
    if _is_date_typed(snapshots):
        return df.join(F.broadcast(snapshots), snapshots.columns[0])
    return join_lookup(df, snapshots, snapshots.columns[:1])


def with_next_snapshot(snapshots: DataFrame, output_col: str) -> DataFrame:
    """Add the next snapshot to a `build_calendar` result as `output_col`; null for the last one."""
    next_snapshots = snapshots.select(
        F.col(snapshots.columns[0]).alias(output_col),
        (F.col("place") - 1).alias("place"),
    )
    return snapshots.join(next_snapshots, "place", "left").select(
        *snapshots.columns, output_col
    )


def max_value_subquery(df: DataFrame, column: str) -> Column:
    """Return a column's maximum as a scalar subquery that filters can push down to a scan."""
    return df.agg(F.max(column)).scalar()


def collect_distinct_days(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct values of a date column to the driver, in ascending order."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _is_date_typed(snapshots: DataFrame) -> bool:
    return snapshots.schema[0].dataType == DateType()
