"""Queries that audit and update the station registry and track its version history."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.jobs import ingest
from fuelcast.operators import registry
from fuelcast.operators.cleaning import get_daily_prices
from fuelcast.sources.dataset import EXTRACTS, REGISTRY, REPORTS
from fuelcast.sources.scratch import new_scratch_path


def refresh_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newer extracts into the registry, flagging new and inactive stations."""
    updated_registry_df = ingest.update_registry(
        spark,
        registry=REGISTRY.path(data_dir),
        extracts=EXTRACTS.path(data_dir),
        registry_store=new_scratch_path(spark, "registry"),
    )
    return updated_registry_df.drop("row_no")


def registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each station's manager, brand and type from the extracts."""
    return registry.build_version_history(EXTRACTS.read(spark, data_dir))


def prices_with_registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily price to its station's manager, brand and type as of the snapshot date."""
    daily_prices_df = get_daily_prices(REPORTS.read(spark, data_dir))
    return registry.join_attributes_as_of(
        daily_prices_df, EXTRACTS.read(spark, data_dir)
    )
