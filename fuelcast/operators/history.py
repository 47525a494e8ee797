"""Training history: pairs of consecutive daily prices for each station and fuel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.fuels import FUEL_CODES
from fuelcast.functions.numbers import (
    finite_or_null,
    is_finite,
    is_positive,
    positive_or_null,
)
from fuelcast.operators.cleaning import (
    get_first_prices,
    filter_forecastable,
    filter_registered,
    line_sort_key,
)
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.ranking import last_row_per_group, top_rows_per_group
from fuelcast.operators.registry import get_road_stations
from fuelcast.operators.snapshots import (
    collect_distinct_days,
    max_value_subquery,
    with_snapshot_rank,
)
from fuelcast.schemas import SERIES_KEY

# Sentinel values for a missing price in a backfill and in a daily update.
BACKFILL_SENTINEL = -1.0
UPDATE_SENTINEL = 0.0

HALF_YEAR_DAYS = 182
STRETCH_BITS = 12
PAIR_COLUMNS = [*SERIES_KEY, "seq", "x_price", "y_price"]


def is_complete_pair() -> Column:
    """Return whether both prices of a pair are finite. Sentinel values pass this check."""
    return is_finite("x_price") & is_finite("y_price")


def is_real_pair() -> Column:
    """Return whether both prices of a pair are positive, which excludes sentinel values."""
    return is_positive("x_price") & is_positive("y_price")


def seq_bucket(seq: Column) -> Column:
    """Bucket `seq` into ranges of 4096, used to split a long series across window partitions."""
    return F.shiftright(seq, STRETCH_BITS)


def last_real_price() -> Column:
    """Return an aggregate for a series' latest positive label, taking the highest on ties."""
    return F.max(F.when(is_positive("y_price"), F.struct("seq", "y_price")))["y_price"]


def station_quotes(
    prices: DataFrame, snapshot_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Collect each station's first prices per snapshot into `prices`, indexed by fuel code."""
    first_prices = [
        F.min_by("price", F.when(F.col("fuel_code") == code, line_sort_key(order_by)))
        for code in FUEL_CODES
    ]
    with_station = prices.where(F.col("station_id").isNotNull())
    return with_station.groupBy("station_id", snapshot_col).agg(
        F.array(*first_prices).alias("prices")
    )


def report_quotes(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Build `station_quotes` from loaded price lines, keeping only registered stations."""
    quotes = station_quotes(filter_forecastable(reports), "snapshot_date", ["line_no"])
    return filter_registered(quotes, registry)


def pair_adjacent_quotes(quotes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Pair each station's quotes from consecutive snapshots, numbered by a 0-based `seq`.

    `snapshots` is the calendar before cleaning. A pair can span a day with no snapshot, but not
    a snapshot from which the station is missing.
    """
    snapshot = F.col(snapshots.columns[0])
    station_window = Window.partitionBy("station_id").orderBy("place")
    return (
        with_snapshot_rank(quotes, snapshots)
        .select(
            "station_id",
            "place",
            F.lag("place").over(station_window).alias("previous_place"),
            F.lag(snapshot).over(station_window).alias("x_snapshot"),
            snapshot.alias("y_snapshot"),
            F.lag("prices").over(station_window).alias("x_prices"),
            F.col("prices").alias("y_prices"),
        )
        .where(F.col("previous_place") == F.col("place") - 1)
        .withColumn("seq", F.row_number().over(station_window).cast("bigint") - 1)
        .drop("place", "previous_place")
    )


def explode_pairs_by_fuel(quote_pairs: DataFrame) -> DataFrame:
    """Explode each pair of quotes into one row per fuel, with null for missing prices."""
    fuel_pairs = F.posexplode(F.arrays_zip("x_prices", "y_prices")).alias(
        "fuel_code", "pair"
    )
    return quote_pairs.select("*", fuel_pairs).select(
        *SERIES_KEY,
        "seq",
        "x_snapshot",
        "y_snapshot",
        F.col("pair.x_prices").alias("x_price"),
        F.col("pair.y_prices").alias("y_price"),
    )


def fill_missing(pairs: DataFrame, marker: float | None) -> DataFrame:
    """Fill null prices with `marker`. If it is None, they stay null and training skips them."""
    sentinel = F.lit(marker).cast("double")
    return pairs.withColumns(
        {name: F.coalesce(name, sentinel) for name in ("x_price", "y_price")}
    )


def build_snapshot_pairs(
    quotes: DataFrame, snapshots: DataFrame, marker: float | None
) -> DataFrame:
    """Build the full training history from a sequence of snapshots."""
    return fill_missing(
        explode_pairs_by_fuel(pair_adjacent_quotes(quotes, snapshots)), marker
    )


def get_series_tails(pairs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each series' `last_seq`, `last_price` and `last_day` (null without dated pairs).

    If several rows share the last `seq`, the highest finite label is used. `extra_aggs` are
    additional aggregates to compute in the same pass.
    """
    y_date = F.col("y_date") if "y_date" in pairs.columns else F.lit(None).cast("date")
    return pairs.groupBy(*SERIES_KEY).agg(
        *tail_aggregates("seq", "y_price", y_date), *extra_aggs
    )


def tail_aggregates(seq_col: str, price_col: str, day: Column) -> list[Column]:
    """Return aggregates that compute a series' tail from its pairs or from partial tails."""
    tail = F.max(
        F.struct(F.col(seq_col).alias("seq"), finite_or_null(price_col).alias("price"))
    )
    return [
        tail["seq"].alias("last_seq"),
        tail["price"].alias("last_price"),
        F.max(day).alias("last_day"),
    ]


def build_next_pairs(
    tails: DataFrame,
    prices: DataFrame,
    closed_days: Sequence[date],
    *,
    marker: float | None,
    start_new_series: bool,
) -> DataFrame:
    """Build the pairs that extend `get_series_tails` with `prices` (one row per series and `day`).

    A series gets a pair for each day it has a price, and a pair labelled `marker` for each of
    the `closed_days` without one. Days up to and including its last dated pair are skipped, so
    reprocessing a day is idempotent.
    """
    # A series has at most one quote per day, so the list size is bounded by the number of days.
    series_quotes = prices.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct("day", "price")).alias("quotes")
    )
    series = tails.join(
        series_quotes, SERIES_KEY, "full" if start_new_series else "left"
    )

    is_new = F.col("last_seq").isNull()
    first_day = F.when(is_new, F.array_min("quotes.day")).otherwise(
        F.date_add("last_day", 1)
    )
    new_quotes = F.filter(
        _fill_missing_quotes(closed_days, marker),
        lambda quote: F.col("first_day").isNull()
        | (quote["day"] >= F.col("first_day")),
    )
    tail = F.struct(F.col("last_day").alias("day"), F.col("last_price").alias("price"))
    current = F.col("quote")
    previous = F.coalesce(F.get("due", F.col("index") - 1), tail)
    return (
        series.withColumn("first_day", first_day)
        .withColumn("due", new_quotes)
        .select("*", F.posexplode("due").alias("index", "quote"))
        .select(
            *SERIES_KEY,
            (F.coalesce("last_seq", F.lit(-1)) + 1 + F.col("index")).alias("seq"),
            previous["price"].alias("x_price"),
            current["price"].alias("y_price"),
            previous["day"].alias("x_date"),
            current["day"].alias("y_date"),
        )
    )


def build_pending_pairs(pairs: DataFrame) -> DataFrame:
    """Build an unlabelled pair for each series with no pair on the overall latest `y_date`."""
    tails = get_series_tails(pairs).withColumn(
        "y_date", max_value_subquery(pairs, "y_date")
    )
    is_stale = F.col("y_date").isNotNull() & ~F.col("last_day").eqNullSafe(
        F.col("y_date")
    )
    return tails.where(is_stale).select(
        *SERIES_KEY,
        (F.col("last_seq") + 1).alias("seq"),
        F.col("last_price").alias("x_price"),
        F.lit(None).cast("double").alias("y_price"),
        F.col("last_day").alias("x_date"),
        "y_date",
    )


def get_daily_road_prices(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each road station's first price per fuel and `day` from loaded price lines."""
    lines = filter_forecastable(reports).withColumnRenamed("snapshot_date", "day")
    first_prices = get_first_prices(lines, [*SERIES_KEY, "day"], ["line_no"])
    return filter_registered(first_prices, get_road_stations(registry))


def build_daily_pairs(
    pairs: DataFrame,
    prices: DataFrame,
    registry: DataFrame,
    marker: float | None = UPDATE_SENTINEL,
) -> DataFrame:
    """Build one new pair per day in `prices` for each registered series that already has pairs."""
    tails = filter_registered(get_series_tails(pairs), registry)
    days = collect_distinct_days(prices, "day")
    return build_next_pairs(tails, prices, days, marker=marker, start_new_series=False)


def find_skipped_days(pairs: DataFrame, days: Sequence[date]) -> list[date]:
    """Return the `days` that are missing from the dated pairs and precede their latest date."""
    dated_pairs = pairs.where(F.col("y_date").isNotNull())
    pair_days = dated_pairs.select(
        F.explode(F.array_compact(F.array("x_date", "y_date"))).alias("day")
    )
    applied = collect_distinct_days(pair_days, "day")
    return sorted(
        day for day in set(days).difference(applied) if applied and day < applied[-1]
    )


def recent_pairs(pairs: DataFrame, positions: int = HALF_YEAR_DAYS) -> DataFrame:
    """Keep each series' last `positions` sequence numbers, with duplicates, and add `last_seq`."""
    last_seqs = pairs.groupBy(*SERIES_KEY).agg(F.max("seq").alias("last_seq"))
    return join_lookup(pairs, last_seqs, SERIES_KEY).where(
        F.col("seq") > F.col("last_seq") - positions
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate retried or conflicting appends, keeping the highest `y_price`, then `x_price`."""
    return last_row_per_group(pairs, [*SERIES_KEY, "seq"], ["y_price", "x_price"])


def compact(pairs: DataFrame, positions: int = HALF_YEAR_DAYS) -> DataFrame:
    """Null out sentinels, deduplicate, and keep each series' last `positions` sequence numbers."""
    cleaned = pairs.withColumns(
        {name: positive_or_null(name) for name in ("x_price", "y_price")}
    )
    deduplicated = deduplicate_pairs(cleaned)
    latest_pairs = top_rows_per_group(
        deduplicated, SERIES_KEY, [F.desc("seq")], positions
    )
    age = F.max("seq").over(Window.partitionBy(*SERIES_KEY)) - F.col("seq")
    return (
        latest_pairs.withColumn("age", age)
        .where(F.col("age") < positions)
        .select(*pairs.columns)
    )


def _fill_missing_quotes(days: Sequence[date], marker: float | None) -> Column:
    """Return a series' `quotes` sorted by day, filling missing `days` with the price `marker`."""
    quotes = F.coalesce(
        "quotes", F.array().cast("array<struct<day: date, price: double>>")
    )
    missing_days = F.array_except(F.lit(list(days)).cast("array<date>"), quotes["day"])
    sentinel = F.lit(marker).cast("double").alias("price")
    sentinel_quotes = F.transform(
        missing_days, lambda day: F.struct(day.alias("day"), sentinel)
    )
    return F.sort_array(F.concat(quotes, sentinel_quotes))
