"""Queries that ingest archives, landed files and messages."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.jobs import ingest
from fuelcast.plans.workspace import publish_landed_files
from fuelcast.sources.dataset import ARCHIVES, FILES, MESSAGES, REPORTS
from fuelcast.sources.scratch import new_scratch_path


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all archives into a table of daily files and return a manifest of their members."""
    manifest_df = ingest.unpack(
        spark,
        archives=ARCHIVES.path(data_dir),
        output=new_scratch_path(spark, "unpacked"),
    )
    return manifest_df.select(
        "archive_name", "member_no", "readable", "member_name", "size_bytes", "digest"
    )


def load_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate landed CSV files and load them into a typed table of price records."""
    return ingest.load_files(
        spark, landing=FILES.path(data_dir), output=new_scratch_path(spark, "loaded")
    )


def publish_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each fetched file as a fingerprinted message and return its publish status."""
    return publish_landed_files(
        spark, data_dir, new_scratch_path(spark, "prices-topic")
    )


def triage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message as new, duplicate or invalid, and quarantine the invalid ones."""
    return ingest.triage_topic(
        spark,
        topic=MESSAGES.path(data_dir),
        quarantine=new_scratch_path(spark, "quarantine"),
    )


def consolidate_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archives, landed files, messages and loaded reports into one dated price history."""
    return ingest.consolidate_prices(
        spark,
        archives=ARCHIVES.path(data_dir),
        landing=FILES.path(data_dir),
        topic=MESSAGES.path(data_dir),
        reports=REPORTS.path(data_dir),
        price_history=new_scratch_path(spark, "price-history"),
    )
