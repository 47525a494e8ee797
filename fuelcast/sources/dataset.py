"""Definitions of the Parquet tables that the named queries read from the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fuelcast import schemas
from fuelcast.sources.paths import join_path


@dataclass(frozen=True)
class DatasetTable:
    """A table stored at `<data_dir>/<name>.parquet`, as a single file or a directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return join_path(data_dir, f"{self.name}.parquet")

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


REGISTRY = DatasetTable("station_registry", schemas.REGISTRY)
EXTRACTS = DatasetTable("registry_extracts", schemas.REGISTRY_EXTRACTS)
ARCHIVES = DatasetTable("price_archives", schemas.ARCHIVES)
FILES = DatasetTable("price_files", schemas.PRICE_FILES)
MESSAGES = DatasetTable("price_messages", schemas.MESSAGES)
REPORTS = DatasetTable("price_reports", schemas.PRICE_REPORTS)
PAIRS = DatasetTable("training_pairs", schemas.PAIRS)
SERVED = DatasetTable("served_prices", schemas.SERVED_PRICES)

TABLES = (REGISTRY, EXTRACTS, ARCHIVES, FILES, MESSAGES, REPORTS, PAIRS, SERVED)
