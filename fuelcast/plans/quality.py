"""Data quality queries for landed files and price records."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.operators.cleaning import get_daily_prices
from fuelcast.reports import quality
from fuelcast.sources.dataset import FILES, REGISTRY, REPORTS


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's malformed lines by reason to detect broken downloads and format changes."""
    return quality.line_defects(FILES.read(spark, data_dir))


def corrected_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices that changed between the first and last fetch of each daily file."""
    return quality.corrections(FILES.read(spark, data_dir))


def feed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch count, delivery delay and number of file versions per feed and day."""
    return quality.deliveries(FILES.read(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that pass each cleaning rule and the rows to be scored, per snapshot."""
    return quality.funnel(REPORTS.read(spark, data_dir), REGISTRY.read(spark, data_dir))


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each snapshot with the next one, the gap in days and the number of stations in both."""
    return quality.snapshot_continuity(REPORTS.read(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure report age per station, since stale reports can be mistaken for stable prices."""
    return quality.report_ages(REPORTS.read(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier prices (typos and placeholders) that would distort the models and the map."""
    return quality.outliers(get_daily_prices(REPORTS.read(spark, data_dir)))
