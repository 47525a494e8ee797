"""Create scratch topics, stores and paths for queries that run jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.jobs.history import import_pairs
from fuelcast.sources.dataset import FILES, PAIRS, REGISTRY
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.stores import PairStore
from fuelcast.streaming.landing import publish_files

FINGERPRINT_KEY = "sample"


def publish_landed_files(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Publish the dataset's landed files to a topic and return the publish receipts."""
    return publish_files(
        spark,
        landing=FILES.path(data_dir),
        topic=topic,
        state=new_scratch_path(spark, "state"),
        fingerprint_key=FINGERPRINT_KEY,
    )


def create_seeded_topic(spark: SparkSession, data_dir: str) -> str:
    """Create a topic seeded with the dataset's landed files and return its path."""
    topic = new_scratch_path(spark, "prices-topic")
    publish_landed_files(spark, data_dir, topic)
    return topic


def create_seeded_pair_store(spark: SparkSession, data_dir: str) -> PairStore:
    """Create a pair store seeded with the dataset's training pairs."""
    store = PairStore(spark, new_scratch_path(spark, "pairs"))
    import_pairs(spark, pairs=PAIRS.path(data_dir), pair_store=store.path)
    return store


def create_live_job_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Return the registry path and new model, serving table and state paths for a live job."""
    return {
        "registry": REGISTRY.path(data_dir),
        "model_store": new_scratch_path(spark, "models"),
        "serving_table": new_scratch_path(spark, "prices"),
        "state": new_scratch_path(spark, "state"),
    }


def create_stream_paths(spark: SparkSession) -> dict[str, str]:
    """Return new scratch paths for a streaming job's output and state."""
    return {
        "output": new_scratch_path(spark, "output"),
        "state": new_scratch_path(spark, "state"),
    }


def read_line_forecasts(serving_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select forecasts from a serving table with their line, registry row and `extra_cols`."""
    station_id = F.col("station_id").cast("bigint")
    lineage_cols = ["hash", "line_no", "registry_row"]
    return serving_df.select(
        *lineage_cols, station_id, "fuel", "price", *extra_cols, "prediction"
    )
