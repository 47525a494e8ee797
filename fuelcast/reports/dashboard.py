"""Queries over served documents for the dashboard's filters, charts and map."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.fuels import PETROL, is_main_fuel
from fuelcast.functions.geo import BoundingBox, tile_x, tile_y
from fuelcast.functions.numbers import is_finite
from fuelcast.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    floor_time,
    to_microseconds,
    utc_date,
    format_utc_timestamp,
)
from fuelcast.operators.documents import latitude, longitude
from fuelcast.operators.ranking import (
    last_row_per_group,
    with_global_row_number,
    descending_sort_key,
    top_rows,
    top_rows_per_group,
)

# Defaults from the saved dashboard: time range, map viewport and zoom, and list size limits.
DEFAULT_TIME_SPAN = timedelta(hours=2)
DEFAULT_VIEWPORT = BoundingBox(
    west=14.58984, east=15.46875, south=37.43997, north=37.71859
)
DEFAULT_ZOOM = 10
MAX_MUNICIPALITIES = 59
MAX_BRANDS = 30
MAX_FILTER_OPTIONS = 5

MAP_POINTS_SCHEMA = """
    doc_id bigint, place bigint, station_id string, fuel string, brand string, station_name string,
    price double, prediction double, scored_at timestamp, lon double, lat double
"""

# Automatic bucketing uses the first of these widths that stays within the target bucket count.
_AUTO_BUCKET_WIDTHS = (
    *(count * SECOND for count in (1, 5, 10, 30)),
    *(count * MINUTE for count in (1, 5, 10, 30)),
    *(count * HOUR for count in (1, 3, 12)),
    *(count * DAY for count in (1, 7, 30, 365)),
)
_AUTO_BUCKET_COUNT = 120
_BUCKETS_PER_TASK = 1_000_000

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MAX_MERCATOR_LATITUDE = 85


@dataclass(frozen=True)
class TimeRange:
    """An inclusive range of scoring times. A range with a missing bound is empty."""

    start: datetime | None
    end: datetime | None

    @classmethod
    def latest(
        cls, documents: DataFrame, span: timedelta = DEFAULT_TIME_SPAN
    ) -> "TimeRange":
        """Return the `span` ending at the latest document, searching only the latest partition."""
        end = _get_time_bound(documents, F.max)
        return cls(end and end - span, end)

    @classmethod
    def covering(
        cls,
        documents: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
    ) -> "TimeRange":
        """Return a range whose bounds default to the earliest and latest scoring times."""
        return cls(
            start or _get_time_bound(documents, F.min),
            end or _get_time_bound(documents, F.max),
        )

    @property
    def span(self) -> timedelta:
        """The range's duration, or zero if a bound is missing or `end` precedes `start`."""
        return (
            max(self.end - self.start, timedelta())
            if self.start and self.end
            else timedelta()
        )

    def before_end(
        self, start_offset: timedelta, end_offset: timedelta = timedelta()
    ) -> "TimeRange":
        """Return a range whose bounds are the given offsets before this range's end."""
        return TimeRange(
            self.end and self.end - start_offset, self.end and self.end - end_offset
        )

    def automatic_width(self) -> timedelta:
        """Return the smallest preset width within the target bucket count, or else the largest."""
        valid_widths = (
            width
            for width in _AUTO_BUCKET_WIDTHS
            if self.span <= _AUTO_BUCKET_COUNT * width
        )
        return next(valid_widths, _AUTO_BUCKET_WIDTHS[-1])

    def bounds(self) -> tuple[Column, Column]:
        """Return both bounds as timestamp literals to allow predicate pushdown."""
        return F.lit(self.start).cast("timestamp"), F.lit(self.end).cast("timestamp")


@dataclass(frozen=True)
class DashboardView:
    """Settings for a dashboard view. If unset, the bucket `width` derives from the time range."""

    name: str
    time_range: TimeRange
    viewport: BoundingBox = DEFAULT_VIEWPORT
    width: timedelta | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[^\W_][\w-]*", self.name):
            raise ValueError(
                f"A view's name must be fit to name a folder: {self.name!r}"
            )
        if self.width is not None and (self.width < SECOND or self.width % SECOND):
            raise ValueError("A bucket must be one or more whole seconds wide")


def filter_by_time_range(
    documents: DataFrame, time_range: TimeRange | None = None
) -> DataFrame:
    """Filter documents by scoring time. The range defaults to `TimeRange.latest(documents)`."""
    bounds = (time_range or TimeRange.latest(documents)).bounds()
    if "scored_on" in documents.columns:
        documents = _prune_date_partitions(documents, *map(utc_date, bounds))
    return documents.where(F.col("scored_at").between(*bounds))


def filter_by_viewport(
    documents: DataFrame, viewport: BoundingBox = DEFAULT_VIEWPORT
) -> DataFrame:
    """Return the documents located inside a map viewport."""
    return documents.where(viewport.contains(latitude(), longitude()))


def filter_by_series(
    documents: DataFrame, station_id: str | None = None, fuel: str | None = None
) -> DataFrame:
    """Filter documents by station and fuel. Pass None to skip a filter."""
    if station_id is not None:
        documents = documents.where(F.col("station_id") == str(station_id))
    if fuel is not None:
        documents = documents.where(F.col("fuel") == fuel)
    return documents


def build_timeline(
    documents: DataFrame, keys: Sequence[str], width: timedelta = MINUTE
) -> DataFrame:
    """Compute the document count and latest finite price and forecast per key and time bucket.

    All rows in a batch share one timestamp, so ties are broken by station, price and document ID.
    Also supports streaming DataFrames.
    """
    sort_key = F.struct("scored_at", "station_id", "price", "doc_id")
    last_values = [
        F.max_by(name, F.when(is_finite(name), sort_key)).alias(name)
        for name in ("price", "prediction")
    ]
    buckets = documents.groupBy(
        *keys, floor_time("scored_at", width).alias("bucket_start")
    )
    return buckets.agg(F.count("*").alias("documents"), *last_values)


def build_fuel_timeline(documents: DataFrame, width: timedelta = MINUTE) -> DataFrame:
    """Build the petrol and diesel timelines across all stations, omitting empty buckets."""
    return build_timeline(documents.where(is_main_fuel()), ["fuel"], width).drop(
        "documents"
    )


def count_records_per_bucket(
    documents: DataFrame, time_range: TimeRange, width: timedelta = MINUTE
) -> DataFrame:
    """Count documents in each bucket overlapping the range. Empty buckets have a null count."""
    first_bucket, last_bucket = (
        F.unix_micros(floor_time(bound, width)) for bound in time_range.bounds()
    )
    max_buckets = time_range.span // width + 2
    bucket_ids = documents.sparkSession.range(
        max_buckets, numPartitions=1 + max_buckets // _BUCKETS_PER_TASK
    )
    start = first_bucket + F.col("id") * to_microseconds(width)
    buckets = bucket_ids.where(start <= last_bucket).select(
        F.timestamp_micros(start).alias("bucket_start")
    )
    counts = (
        filter_by_time_range(documents, time_range)
        .groupBy(floor_time("scored_at", width).alias("bucket_start"))
        .agg(F.count("*").alias("documents"))
    )
    return buckets.join(counts, "bucket_start", "left")


def get_top_terms(
    documents: DataFrame, field: str, size: int, counted: str | None = None
) -> DataFrame:
    """Return a field's top `size` non-null values, with `documents`, `weight` and rank (`place`).

    Values are ranked by weight: the distinct count of the `counted` column, or the document count
    if `counted` is None. Ties are broken by value, so `counted == field` sorts by value alone.
    """
    if counted is None:
        weight = F.count("*")
    elif counted == field:
        weight = F.lit(1).cast("bigint")
    else:
        weight = F.count_distinct(counted)
    terms = (
        documents.where(F.col(field).isNotNull())
        .groupBy(field)
        .agg(F.count("*").alias("documents"), weight.alias("weight"))
    )
    return top_rows(terms, [F.desc("weight"), field], size)


def compute_municipality_shares(
    documents: DataFrame,
    size: int = MAX_MUNICIPALITIES,
    counted: str | None = "municipality",
) -> DataFrame:
    """Compute each charted municipality's document count and percentage of the chart's total."""
    top_municipalities = get_top_terms(documents, "municipality", size, counted)
    total = F.sum("documents").over(Window.partitionBy())
    # Use integer division for exact half-up rounding, which floating point cannot guarantee.
    basis_points = F.call_function(
        "div", 20_000 * F.col("documents") + total, 2 * total
    )
    return top_municipalities.select(
        "municipality", "documents", (basis_points / 100).alias("pct")
    )


def compute_brand_weights(
    documents: DataFrame, size: int = MAX_BRANDS, counted: str | None = "brand"
) -> DataFrame:
    """Compute weights for the brand tag cloud.

    The default matches the saved dashboard and counts distinct brands, so every weight is 1.
    Counting `station_id` is more informative.
    """
    return get_top_terms(documents, "brand", size, counted).select(
        "brand", "weight", "place"
    )


def get_station_options(
    documents: DataFrame, size: int = MAX_FILTER_OPTIONS
) -> DataFrame:
    """Return the station filter's options: the top stations by document count."""
    return get_top_terms(documents, "station_id", size).drop("weight")


def get_fuel_options(documents: DataFrame, size: int = MAX_FILTER_OPTIONS) -> DataFrame:
    """Return the fuel filter's options: each station's top fuels by document count."""
    counts = documents.groupBy("station_id", "fuel").agg(
        F.count("*").alias("documents")
    )
    return top_rows_per_group(
        counts, ["station_id"], [F.desc("documents"), "fuel"], size
    )


def compute_colour_range(documents: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Compute the map colour scale's price range, clipped to `num_stddevs` around the mean."""
    mean = F.avg("price")
    stddev = F.stddev_pop("price")
    return documents.where(is_finite("price")).agg(
        F.count("*").alias("n"),
        mean.alias("mean_price"),
        stddev.alias("sd_price"),
        F.greatest(F.min("price"), mean - num_stddevs * stddev).alias("lo"),
        F.least(F.max("price"), mean + num_stddevs * stddev).alias("hi"),
    )


def build_map_layer(
    documents: DataFrame, viewport: BoundingBox = DEFAULT_VIEWPORT
) -> DataFrame:
    """Return the viewport's documents with tooltip fields, ranked newest first in `place`."""
    tooltip_cols = [
        "station_id",
        "fuel",
        "brand",
        "station_name",
        "price",
        "prediction",
        "scored_at",
    ]
    points = filter_by_viewport(documents, viewport).select(
        "doc_id", *tooltip_cols, longitude().alias("lon"), latitude().alias("lat")
    )
    ranked = with_global_row_number(points, [F.desc("scored_at"), "doc_id"])
    return ranked.select("doc_id", "place", *tooltip_cols, "lon", "lat")


def aggregate_map_tiles(
    documents: DataFrame, max_zoom: int = DEFAULT_ZOOM
) -> DataFrame:
    """Compute document count, distinct station count and mean price per zoom level, tile and fuel.

    Documents are pre-aggregated by station at `max_zoom`, then exploded to the lower zoom levels.
    """
    lon, lat = longitude(), latitude()
    in_bounds = (lon >= -180) & (lon < 180) & (F.abs(lat) <= _MAX_MERCATOR_LATITUDE)
    max_zoom_tiles = (
        documents.where(is_finite("price") & in_bounds)
        .groupBy(
            "station_id",
            "fuel",
            tile_x(lon, max_zoom).alias("x"),
            tile_y(lat, max_zoom).alias("y"),
        )
        .agg(F.count("*").alias("documents"), F.sum("price").alias("total"))
    )
    zoom = F.explode(F.sequence(F.lit(0), F.lit(max_zoom)))
    tile_coords = {
        f"tile_{axis}": F.call_function(
            "shiftright", F.col(axis), max_zoom - F.col("zoom")
        )
        for axis in "xy"
    }
    return (
        # Repartition by station so the exploded rows are counted without being shuffled.
        max_zoom_tiles.repartition("station_id")
        .withColumn("zoom", zoom)
        .withColumns(tile_coords)
        .groupBy("zoom", *tile_coords, "fuel")
        .agg(
            F.sum("documents").alias("documents"),
            F.count_distinct("station_id").alias("stations"),
            (F.sum("total") / F.sum("documents")).alias("mean_price"),
        )
    )


def get_top_predicted_drops(documents: DataFrame, size: int = 10) -> DataFrame:
    """Return each fuel's top stations by the predicted price drop in their latest document."""
    output_cols = ["station_id", "municipality", "snapshot_date", "price", "prediction"]
    latest = last_row_per_group(
        documents.select("fuel", *output_cols, "scored_at", "doc_id"),
        ["station_id", "fuel"],
        ["snapshot_date", "scored_at", descending_sort_key("doc_id")],
    )
    price = F.col("price")
    prediction = F.col("prediction")
    candidates = latest.where(
        is_finite(price) & is_finite(prediction) & (prediction < price)
    )
    price_drops = candidates.withColumn("expected_drop", price - prediction)
    ranked = top_rows_per_group(
        price_drops, ["fuel"], [F.desc("expected_drop"), "station_id"], size
    )
    return ranked.select("fuel", "place", *output_cols, "expected_drop")


def build_all_panels(
    documents: DataFrame,
    time_range: TimeRange,
    width: timedelta = MINUTE,
    viewport: BoundingBox = DEFAULT_VIEWPORT,
    *,
    show_seconds: bool = False,
) -> DataFrame:
    """Union all panels as (`panel`, `label`, `amount`). Each reads only the columns it needs."""
    filtered = filter_by_time_range(documents, time_range)
    bucket_label = F.substring_index(
        format_utc_timestamp("bucket_start"), ":", 3 if show_seconds else 2
    )

    def format_panel(
        df: DataFrame, name: Column, label: Column, amount_col: str
    ) -> DataFrame:
        value = F.col(amount_col).cast("double")
        return df.select(
            name.alias("panel"), label.alias("label"), value.alias("amount")
        )

    fuel_metrics = build_fuel_timeline(filtered, width).unpivot(
        ["fuel", "bucket_start"], ["price", "prediction"], "metric", "value"
    )
    chart_name = F.concat(
        F.when(F.col("fuel") == PETROL, "petrol_").otherwise("diesel_"), "metric"
    )
    municipality_shares = compute_municipality_shares(filtered)
    point_count = filter_by_viewport(filtered, viewport).groupBy().count()
    panels = [
        format_panel(
            fuel_metrics.where(F.col("value").isNotNull()),
            chart_name,
            bucket_label,
            "value",
        ),
        format_panel(
            count_records_per_bucket(documents, time_range, width),
            F.lit("records"),
            bucket_label,
            "documents",
        ),
        format_panel(
            municipality_shares,
            F.lit("municipalities"),
            F.col("municipality"),
            "documents",
        ),
        format_panel(
            compute_brand_weights(filtered), F.lit("brands"), F.col("brand"), "weight"
        ),
        format_panel(point_count, F.lit("map"), F.lit("points"), "count"),
    ]
    return reduce(DataFrame.unionByName, panels).where(
        F.lit(time_range.end is not None)
    )


def build_view_panels(documents: DataFrame, view: DashboardView) -> DataFrame:
    """Run `build_all_panels` for a view and add `view_name` and `bucket_seconds` columns."""
    width = view.width or view.time_range.automatic_width()
    return build_all_panels(
        documents, view.time_range, width, view.viewport, show_seconds=True
    ).select(
        F.lit(view.name).alias("view_name"),
        "panel",
        "label",
        F.lit(width // SECOND).cast("bigint").alias("bucket_seconds"),
        "amount",
    )


def build_view_map_layer(documents: DataFrame, view: DashboardView) -> DataFrame:
    """Run `build_map_layer` for a view's time range and viewport."""
    return build_map_layer(
        filter_by_time_range(documents, view.time_range), view.viewport
    )


def _get_time_bound(
    documents: DataFrame, agg_func: Callable[[str], Column]
) -> datetime | None:
    """Return the minimum or maximum scoring time, pruning to the partition that contains it."""
    if "scored_on" in documents.columns:
        partition_date = F.lit(documents.agg(agg_func("scored_on")).first()[0]).cast(
            "date"
        )
        documents = _prune_date_partitions(documents, partition_date, partition_date)
    epoch_micros = documents.agg(F.unix_micros(agg_func("scored_at"))).first()[0]
    return (
        None if epoch_micros is None else _EPOCH + timedelta(microseconds=epoch_micros)
    )


def _prune_date_partitions(
    documents: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Prune partitions outside the date range. Unpartitioned tables are scanned in full."""
    return documents.where(
        F.col("scored_on").isNull() | F.col("scored_on").between(start_date, end_date)
    )
