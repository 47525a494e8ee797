"""Time series reports. The input must have at most one price per series and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.snapshots import with_snapshot_rank

_SERIES_KEY = ["station_id", "fuel"]


def compute_price_spells(daily_prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a series' price is unchanged."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy("place")
    previous_price = F.lag("price").over(window)
    is_consecutive = F.lag("place").over(window).eqNullSafe(F.col("place") - 1)
    is_spell_start = ~(is_consecutive & (previous_price == F.col("price")))
    return (
        with_snapshot_rank(daily_prices, snapshots)
        .withColumns({"price_before": previous_price, "starts": is_spell_start})
        .withColumn("spell", F.count_if("starts").over(window))
        .groupBy(*_SERIES_KEY, "spell")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            F.count("*").alias("snapshots"),
            F.min("price").alias("price"),
            F.min_by("price_before", "place").alias("previous_price"),
        )
        .drop("spell")
    )


def add_rolling_stats(daily_prices: DataFrame, days: int = 7) -> DataFrame:
    """Add each series' rolling price count, mean, min and max over `days` calendar days."""
    window = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(1 - days, 0)
    )
    agg_funcs = {
        "n": F.count,
        "mean_price": F.avg,
        "min_price": F.min,
        "max_price": F.max,
    }
    return daily_prices.withColumns(
        {name: func("price").over(window) for name, func in agg_funcs.items()}
    )


def forward_fill_prices(daily_prices: DataFrame) -> DataFrame:
    """Forward-fill each series from its first to its last date, adding each price's age in days."""
    window = Window.partitionBy(*_SERIES_KEY).orderBy("snapshot_date")
    gap_days = F.datediff(F.lead("snapshot_date").over(window), "snapshot_date")
    return (
        daily_prices.withColumn("oldest", F.coalesce(gap_days - 1, F.lit(0)))
        .withColumn("age_days", F.explode(F.sequence(F.lit(0), "oldest")))
        .withColumn("price_date", F.date_add("snapshot_date", "age_days"))
        .select(*_SERIES_KEY, "price_date", "price", "age_days")
    )
