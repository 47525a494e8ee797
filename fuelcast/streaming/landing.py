"""Streaming jobs that ingest each new file in the landing directory as a single record."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators import cleaning, envelopes, price_files
from fuelcast.operators.ranking import last_row_per_group, descending_sort_key
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.inputs import stream_price_files
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached
from fuelcast.sources.table import KeyedTable, Table
from fuelcast.sources.topic import open_topic
from fuelcast.streaming.batches import AVAILABLE_NOW, Pace, run_batches

logger = logging.getLogger(__name__)

# The largest message value that the topic accepts.
MAX_MESSAGE_BYTES = 10_485_880

_INGESTION_LOG_SCHEMA = """
    file_path string, hash string, ingested_at timestamp, body_bytes bigint, published boolean
"""
_CORRECTED_PRICES_SCHEMA = """
    file_name string, station_id bigint, fuel_code int, price double, file_path string,
    fetched_at timestamp
"""


def publish_files(
    spark: SparkSession,
    *,
    landing: str,
    topic: str,
    state: str,
    fingerprint_key: str,
    max_message_bytes: int = MAX_MESSAGE_BYTES,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish each fetched file as a single JSON message keyed by its fingerprint.

    Returns the ingestion log, with one row per fetch. Files whose message exceeds the size limit
    are recorded as unpublished and skipped with a warning, without failing the job.
    """
    destination = open_topic(spark, topic)
    ingestion_log = Table(spark, join_path(state, "receipts"), _INGESTION_LOG_SCHEMA)

    def process_batch(files: DataFrame, label: str) -> None:
        encoded = envelopes.encode(
            envelopes.with_fingerprint(files, fingerprint_key)
        ).select(
            "file_path",
            "hash",
            "envelope",
            F.col("fetched_at").alias("ingested_at"),
            F.octet_length("body").alias("body_bytes"),
            (F.octet_length("envelope") <= max_message_bytes).alias("published"),
        )
        with cached(encoded):
            records = encoded.where("published").select(
                F.col("hash").cast("binary").alias("key"),
                F.col("envelope").cast("binary").alias("value"),
                F.col("ingested_at").alias("timestamp"),
            )
            destination.publish(records, label)
            log_entries = ingestion_log.append(encoded, label)
        if oversized_count := log_entries.where(~F.col("published")).count():
            logger.warning(
                "Held back %d oversize files; see %s",
                oversized_count,
                ingestion_log.path,
            )

    open_stream = partial(stream_price_files, spark, landing, state, pace.batch_limit)
    run_batches(open_stream, process_batch, state, pace)
    return ingestion_log.read()


def apply_corrections(
    spark: SparkSession,
    *,
    landing: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the most recently fetched price for each daily file name and series.

    Rows missing from a later fetch, such as a truncated download, are not deleted.
    """
    key = ["file_name", *SERIES_KEY]
    fetch_order = ["fetched_at", "file_path"]
    table = KeyedTable(
        spark,
        output,
        _CORRECTED_PRICES_SCHEMA,
        key=key,
        version=fetch_order,
        merge_after=None,
    )

    def process_batch(files: DataFrame, label: str) -> None:
        # Deduplicate before parsing: only the latest fetch of identical content affects the result.
        hashed_files = files.drop("feed").withColumn("digest", F.sha2("body", 256))
        latest_files = last_row_per_group(
            hashed_files, ["digest", "file_name"], fetch_order
        )
        lines = price_files.parse_lines(
            price_files.strip_banner(latest_files), drop_overlong=False
        )
        prices = cleaning.filter_forecastable(lines).where(
            F.col("station_id").isNotNull()
        )
        updates = prices.select(*key, "price", *fetch_order, "line_no")
        table.upsert(
            last_row_per_group(
                updates, key, [*fetch_order, descending_sort_key("line_no")]
            ),
            label,
        )

    def open_stream() -> DataFrame:
        return stream_price_files(
            spark, landing, state, pace.batch_limit, price_files.SUFFIX
        )

    run_batches(open_stream, process_batch, state, pace)
    return table.read()
