"""Market analysis queries: price levels, price movements and competition between stations."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators import cleaning, snapshots
from fuelcast.reports import competition, market, series, sketches
from fuelcast.sources.dataset import REGISTRY, REPORTS


def province_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily petrol and diesel price statistics for each province."""
    return market.compute_province_index(
        _read_daily_prices(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five cheapest road stations per province, day and fuel."""
    return market.get_cheapest_road_stations(
        _read_daily_prices(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def brand_price_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's price level relative to the same-day province average."""
    return market.compute_brand_price_ratios(
        _read_daily_prices(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def attended_service_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attended and self-service prices by brand, matched on station, fuel and day."""
    return market.compute_service_premiums(
        REPORTS.read(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def motorway_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly price premium of motorway stations over road stations."""
    return market.compute_motorway_premiums(
        _read_daily_prices(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily price percentiles for each fuel and service mode."""
    return sketches.estimate_price_percentiles(REPORTS.read(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each series into price spells: runs of consecutive snapshots with the same price."""
    reports_df = REPORTS.read(spark, data_dir)
    calendar_df = snapshots.build_calendar(reports_df, "snapshot_date")
    return series.compute_price_spells(
        cleaning.get_daily_prices(reports_df), calendar_df
    )


def rolling_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each series' rolling seven-day mean, minimum and maximum to its daily prices."""
    return series.add_rolling_stats(_read_daily_prices(spark, data_dir))


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series so that it has a price for every calendar day."""
    return series.forward_fill_prices(_read_daily_prices(spark, data_dir))


def cheaper_station_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest cheaper station within 3 km for each station and fuel."""
    return competition.find_nearest_cheaper_station(
        _read_daily_prices(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def local_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find local markets as connected components, linking stations within 1 km of each other."""
    return competition.assign_markets(REGISTRY.read(spark, data_dir))


def _read_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.get_daily_prices(REPORTS.read(spark, data_dir))
