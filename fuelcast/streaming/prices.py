"""Streaming jobs over parsed price lines: latest prices, daily statistics, alerts and outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.functions.numbers import is_finite
from fuelcast.functions.times import to_microseconds, utc_midnight
from fuelcast.operators import cleaning, snapshots
from fuelcast.operators.ranking import last_row_per_group
from fuelcast.sources.inputs import stream_table
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached
from fuelcast.sources.table import KeyedTable, Table
from fuelcast.streaming.batches import AVAILABLE_NOW, Pace, run_batches

_SERIES_KEY = ["station_id", "fuel"]

_LATEST_PRICES_SCHEMA = """
    station_id bigint, fuel string, is_self int, price double, snapshot_date date, line_no bigint,
    reported_at string
"""
_COUNTED_LINES_SCHEMA = (
    "snapshot_date date, line_no bigint, fuel string, price double, is_late boolean"
)
_DAILY_STATS_SCHEMA = """
    snapshot_date date, fuel string, timely_lines bigint, late_lines bigint, mean_price double,
    min_price double, max_price double
"""
_LAST_PRICES_SCHEMA = "station_id bigint, fuel string, snapshot_date date, price double"
_ALERTS_SCHEMA = f"{_LAST_PRICES_SCHEMA}, previous_date date, previous_price double"
_STATION_OUTAGES_SCHEMA = """
    station_id bigint, first_seen date, last_seen date,
    ended_outages array<struct<last_seen: date, back_on: date>>
"""


def keep_latest_prices(
    spark: SparkSession,
    *,
    reports: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the latest price for each station, fuel and service mode.

    The first line of the latest snapshot is used, so late data never overwrites a newer price.
    """
    key = [*_SERIES_KEY, "is_self"]
    version_order = ["snapshot_date", "~line_no"]
    table = KeyedTable(
        spark, output, _LATEST_PRICES_SCHEMA, key=key, version=version_order
    )

    def process_batch(lines: DataFrame, label: str) -> None:
        table.upsert(
            last_row_per_group(lines, key, [F.expr(expr) for expr in version_order]),
            label,
        )

    def open_stream() -> DataFrame:
        stream = _stream_reports(spark, reports, state, pace).dropna(subset=_SERIES_KEY)
        valid_lines = stream.where(F.col("is_self").isin(0, 1) & is_finite("price"))
        return valid_lines.select(*table.schema.names)

    run_batches(open_stream, process_batch, state, pace)
    return table.read()


def keep_daily_stats(
    spark: SparkSession,
    *,
    reports: str,
    output: str,
    late_lines: str,
    state: str,
    grace_hours: float = 72,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily price statistics per fuel, routing lines past the grace period to `late_lines`.

    Lateness is based on each line's ingestion time rather than a watermark, so it does not depend
    on batch boundaries, and late lines are counted instead of dropped. Each micro-batch checks for
    duplicates only in the affected date partitions and merges its statistics into the stored ones.
    """
    stats = KeyedTable(
        spark, output, _DAILY_STATS_SCHEMA, key=["snapshot_date", "fuel"]
    )
    late_table = Table(spark, late_lines, schemas.PRICE_REPORTS)
    counted_lines = Table(
        spark,
        join_path(state, "counted_lines"),
        _COUNTED_LINES_SCHEMA,
        partition_by=["snapshot_date"],
    )
    line_key = ["snapshot_date", "line_no"]

    def process_batch(lines: DataFrame, label: str) -> None:
        days = snapshots.collect_distinct_days(lines, "snapshot_date")
        seen_lines = counted_lines.read(
            before=label, partitions=days, keys=lines.select(*line_key)
        )

        def deduplicate(df: DataFrame) -> DataFrame:
            return df.distinct().join(seen_lines, line_key, "left_anti")

        new_lines = counted_lines.append(
            deduplicate(lines.select(*counted_lines.schema.names)), label
        )
        late_table.append(deduplicate(lines.where("is_late")), label)
        previous_stats = stats.read(before=label).where(
            F.col("snapshot_date").isin(days)
        )
        stats.upsert(_update_daily_stats(previous_stats, new_lines), label)

    def open_stream() -> DataFrame:
        delay = F.unix_micros("ingested_at") - F.unix_micros(
            utc_midnight("snapshot_date")
        )
        stream = cleaning.filter_forecastable(
            _stream_reports(spark, reports, state, pace)
        )
        return stream.withColumn(
            "is_late", delay >= to_microseconds(timedelta(hours=grace_hours))
        )

    run_batches(open_stream, process_batch, state, pace)
    return stats.read()


def alert_on_jumps(
    spark: SparkSession,
    *,
    reports: str,
    output: str,
    state: str,
    threshold: float = 0.05,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert when the relative change from a series' last price exceeds `threshold`.

    Only lines that advance a series' snapshot date are compared, so alerts are never retracted.
    Lines must arrive in `ingested_at` order across micro-batches.
    """
    alerts = Table(spark, output, _ALERTS_SCHEMA)
    price_state = KeyedTable(
        spark, join_path(state, "last_prices"), _LAST_PRICES_SCHEMA, key=_SERIES_KEY
    )

    def process_batch(lines: DataFrame, label: str) -> None:
        last_prices = price_state.read(before=label, keys=lines.select(*_SERIES_KEY))
        with cached(_get_price_updates(lines, last_prices)) as updates:
            abs_change = F.abs(F.col("price") - F.col("previous_price"))
            alerts.append(
                updates.where(abs_change > threshold * F.col("previous_price")), label
            )
            price_state.upsert(updates.where("is_last"), label)

    def open_stream() -> DataFrame:
        stream = cleaning.filter_comparable(
            _stream_reports(spark, reports, state, pace)
        )
        return stream.drop("is_self", "reported_at")

    run_batches(open_stream, process_batch, state, pace)
    return alerts.read()


def track_outages(
    spark: SparkSession,
    *,
    reports: str,
    output: str,
    state: str,
    min_silent_days: int = 3,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track periods of at least `min_silent_days` in which a station did not report.

    The table has one row per station with its outages, and each micro-batch upserts only the
    stations it contains. Late data can shorten, split or remove an outage. See `read_outages`.
    """
    outage_table = _open_outage_table(spark, output)

    def process_batch(lines: DataFrame, label: str) -> None:
        stored_spans = _get_active_spans(
            outage_table.read(before=label, keys=lines.select("station_id"))
        )
        day = F.col("snapshot_date")
        new_spans = lines.select(
            "station_id", day.alias("first_seen"), day.alias("last_seen")
        )
        spans = new_spans.distinct().unionByName(stored_spans)
        outage_table.upsert(_find_station_outages(spans, min_silent_days), label)

    # Keep lines with a null station_id, since they still count towards the latest snapshot date.
    def open_stream() -> DataFrame:
        return _stream_reports(spark, reports, state, pace).select(
            "station_id", "snapshot_date"
        )

    run_batches(open_stream, process_batch, state, pace)
    return read_outages(spark, output, min_silent_days)


def read_outages(
    spark: SparkSession, table: str, min_silent_days: int = 3
) -> DataFrame:
    """Return one row per outage from `track_outages`. Ongoing ones extend to the latest snapshot."""
    stations = _open_outage_table(spark, table).read()
    ongoing = F.struct("last_seen", F.lit(None).cast("date").alias("back_on"))
    outage_end = F.coalesce(
        F.date_sub("back_on", 1), snapshots.max_value_subquery(stations, "last_seen")
    )
    return (
        stations.where(F.col("station_id").isNotNull())
        .select("station_id", F.inline(F.array_append("ended_outages", ongoing)))
        .withColumn("silent_days", F.datediff(outage_end, "last_seen"))
        .where(F.col("silent_days") >= min_silent_days)
    )


def _stream_reports(
    spark: SparkSession, reports: str, state: str, pace: Pace
) -> DataFrame:
    return stream_table(spark, reports, schemas.PRICE_REPORTS, state, pace.batch_limit)


def _update_daily_stats(stats: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge new lines into the existing daily statistics."""
    on_time_price = F.when(~F.col("is_late"), F.col("price"))
    line_stats = lines.withColumns(
        {
            "timely_lines": (~F.col("is_late")).cast("bigint"),
            "late_lines": F.col("is_late").cast("bigint"),
            **dict.fromkeys(["mean_price", "min_price", "max_price"], on_time_price),
        }
    )
    count = F.sum("timely_lines")
    total = F.sum(F.col("mean_price") * F.col("timely_lines"))
    grouped = stats.unionByName(line_stats.select(*stats.columns)).groupBy(
        "snapshot_date", "fuel"
    )
    return grouped.agg(
        count.alias("timely_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.try_divide(total, count).alias("mean_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def _get_price_updates(lines: DataFrame, last_prices: DataFrame) -> DataFrame:
    """Return the lines that advance their series' snapshot date, each with the previous price."""
    first_arrival = F.min(F.struct("ingested_at", "line_no", "price"))
    first_prices = lines.groupBy(*_SERIES_KEY, "snapshot_date").agg(
        first_arrival["ingested_at"].alias("ingested_at"),
        first_arrival["price"].alias("price"),
    )
    # Prices loaded from state have a null ingested_at, so they sort first.
    window = Window.partitionBy(*_SERIES_KEY).orderBy("ingested_at", "snapshot_date")
    max_prior_date = F.max("snapshot_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        first_prices.unionByName(last_prices, allowMissingColumns=True)
        .withColumn(
            "advances", F.coalesce(F.col("snapshot_date") > max_prior_date, F.lit(True))
        )
        .where("advances")
        .withColumns(
            {
                "previous_date": F.lag("snapshot_date").over(window),
                "previous_price": F.lag("price").over(window),
                "is_last": F.lead("snapshot_date").over(window).isNull(),
            }
        )
        .where(F.col("ingested_at").isNotNull())
    )


def _open_outage_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, _STATION_OUTAGES_SCHEMA, key=["station_id"], version=["last_seen"]
    )


def _get_active_spans(stations: DataFrame) -> DataFrame:
    """Return the date ranges before, between and after each station's outages."""
    starts = F.array_prepend("ended_outages.back_on", F.col("first_seen")).alias(
        "first_seen"
    )
    ends = F.array_append("ended_outages.last_seen", F.col("last_seen")).alias(
        "last_seen"
    )
    bounds = stations.select("station_id", starts, ends)
    return bounds.select(
        "station_id", F.inline(F.arrays_zip("first_seen", "last_seen"))
    )


def _find_station_outages(spans: DataFrame, min_silent_days: int) -> DataFrame:
    """Collect each station's gaps of at least `min_silent_days` between active spans."""
    window = Window.partitionBy("station_id").orderBy("first_seen", "last_seen")
    prior_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.struct(prior_end.alias("last_seen"), F.col("first_seen").alias("back_on"))
    return (
        spans.withColumn(
            "outage", F.when(F.datediff("first_seen", prior_end) > min_silent_days, gap)
        )
        .groupBy("station_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sort_array(F.collect_list("outage")).alias("ended_outages"),
        )
    )
