"""Cleaning rules that filter price lines to self-service petrol and diesel at known stations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.fuels import fuel_code, is_main_fuel
from fuelcast.functions.numbers import is_finite, is_positive
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.registry import get_road_stations, get_station_ids

DAILY_KEY = ["snapshot_date", "station_id", "fuel"]
SERVED_ATTRIBUTES = ["manager", "brand", "station_name", "address", "municipality"]


def is_self_service() -> Column:
    """Return whether a line has a self-service price."""
    return F.col("is_self") == 1


def filter_forecastable(lines: DataFrame) -> DataFrame:
    """Keep self-service petrol and diesel lines with a finite price, and add their `fuel_code`."""
    valid_lines = lines.where(is_main_fuel() & is_self_service() & is_finite("price"))
    return valid_lines.withColumn("fuel_code", fuel_code())


def filter_comparable(lines: DataFrame) -> DataFrame:
    """Keep self-service petrol and diesel lines with a `station_id` and a positive price."""
    has_station = F.col("station_id").isNotNull()
    return lines.where(
        has_station & is_main_fuel() & is_self_service() & is_positive("price")
    )


def filter_registered(df: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep rows for registered stations. Duplicate registry entries do not duplicate rows."""
    return join_lookup(df, get_station_ids(registry), ["station_id"], "left_semi")


def distinct_lines(reports: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate stored lines, shuffling only the line key and the given columns."""
    return reports.select("snapshot_date", "line_no", *columns).distinct()


def get_first_prices(
    lines: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the `price` of the first line for each key, ordered by `order_by`."""
    return lines.groupBy(*keys).agg(
        F.min_by("price", line_sort_key(order_by)).alias("price")
    )


def line_sort_key(columns: Sequence[str]) -> Column:
    """Build a sort key for lines. A single column stays unwrapped to allow hash aggregation."""
    return F.struct(*columns) if len(columns) > 1 else F.col(columns[0])


def get_daily_prices(reports: DataFrame) -> DataFrame:
    """Return each station's first self-service price per day and main fuel.

    The result has at most two rows per station and day regardless of input size, so a window
    partitioned by station or series is bounded by the number of days.
    """
    return get_first_prices(filter_comparable(reports), DAILY_KEY, ["line_no"])


def road_station_attributes(registry: DataFrame) -> DataFrame:
    """Return the served station attributes for each road-station row in the registry."""
    return get_road_stations(registry).select(
        "station_id",
        F.col("row_no").alias("registry_row"),
        *SERVED_ATTRIBUTES,
        "lat",
        "lon"
    )


def enrich(prices: DataFrame, registry: DataFrame) -> DataFrame:
    """Join each price to every matching road-station registry row, dropping unmatched prices."""
    return join_lookup(prices, road_station_attributes(registry), ["station_id"])
