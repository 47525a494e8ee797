"""Queries for individual dashboard filters and panels."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.functions.fuels import DIESEL, PETROL
from fuelcast.reports import dashboard
from fuelcast.sources.dataset import SERVED
from fuelcast.sources.stores import read_documents


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to documents scored within two hours of the latest document."""
    return dashboard.filter_by_time_range(_read_served_documents(spark, data_dir))


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to documents inside the map's saved viewport."""
    return dashboard.filter_by_viewport(_read_served_documents(spark, data_dir))


def select_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to petrol documents for the top-ranked station in the station selector."""
    documents = _read_served_documents(spark, data_dir)
    top_station = dashboard.get_station_options(documents, size=1).first()
    return dashboard.filter_by_series(
        documents, top_station and top_station["station_id"], PETROL
    )


def petrol_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest petrol price and forecast per minute."""
    return _build_fuel_timeline(spark, data_dir, PETROL)


def diesel_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest diesel price and forecast per minute."""
    return _build_fuel_timeline(spark, data_dir, DIESEL)


def brand_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand tag cloud using its saved configuration, where every brand has weight 1."""
    return dashboard.compute_brand_weights(filter_time_range(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top municipalities by distinct station count, with no time filter."""
    documents = _read_served_documents(spark, data_dir)
    size = dashboard.MAX_MUNICIPALITIES
    return dashboard.get_top_terms(
        documents, "municipality", size, counted="station_id"
    )


def _build_fuel_timeline(spark: SparkSession, data_dir: str, fuel: str) -> DataFrame:
    documents = dashboard.filter_by_series(
        filter_time_range(spark, data_dir), fuel=fuel
    )
    return dashboard.build_fuel_timeline(documents).drop("fuel")


def _read_served_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, SERVED.path(data_dir))
