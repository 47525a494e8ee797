"""Steps that publish fetched files to the topic and parse them into typed price rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.operators import envelopes, price_files
from fuelcast.plans.workspace import FINGERPRINT_KEY, create_seeded_topic
from fuelcast.sources.dataset import FILES, MESSAGES
from fuelcast.sources.inputs import read_table
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.table import Table
from fuelcast.sources.topic import open_topic
from fuelcast.streaming.batches import AVAILABLE_NOW, run_batches
from fuelcast.streaming.intake import for_each_new_file


def fingerprint_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fetched file's HMAC fingerprint, used for deduplication."""
    files = envelopes.with_fingerprint(FILES.read(spark, data_dir), FINGERPRINT_KEY)
    return files.select("file_path", "hash")


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each fetched file in a JSON envelope."""
    files = envelopes.with_fingerprint(FILES.read(spark, data_dir), FINGERPRINT_KEY)
    return envelopes.encode(files).select("file_path", "envelope")


def envelope_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fetched files to a topic and return each message's key, timestamp and body."""
    messages = read_table(spark, create_seeded_topic(spark, data_dir), schemas.MESSAGES)
    key = F.col("message_key").cast("string")
    return envelopes.decode(messages).select(key, "received_at", "body")


def envelope_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and record each message's size in bytes."""
    schema = "message_id bigint, received_at timestamp, value_bytes bigint"
    delivery_log = Table(spark, new_scratch_path(spark, "deliveries"), schema)
    topic = open_topic(spark, MESSAGES.path(data_dir))
    state_path = new_scratch_path(spark, "state")

    def stream_message_sizes() -> DataFrame:
        return topic.stream(state_path).withColumn(
            "value_bytes", F.octet_length("message_value")
        )

    run_batches(stream_message_sizes, delivery_log.append, state_path, AVAILABLE_NOW)
    return delivery_log.read()


def decode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hash, publish timestamp and file body from each valid message."""
    valid_messages = envelopes.decode(MESSAGES.read(spark, data_dir)).where(
        F.col("defect").isNull()
    )
    return valid_messages.select("message_id", "hash", "published_at", "body")


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and deduplicate files by hash, keeping the first message for each."""
    schema = "hash string, message_id bigint, received_at timestamp, body string"
    files_table = Table(spark, new_scratch_path(spark, "files"), schema)
    state_path = new_scratch_path(spark, "state")
    for_each_new_file(
        spark, MESSAGES.path(data_dir), files_table.append, state_path, AVAILABLE_NOW
    )
    return files_table.read()


def strip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the first two lines from each valid message body."""
    return _read_message_bodies(spark, data_dir)


def strip_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the header and optional banner line from each fetched file."""
    return price_files.strip_banner(
        FILES.read(spark, data_dir).select("file_path", "body")
    )


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid message body into numbered data lines."""
    return price_files.explode_lines(_read_message_bodies(spark, data_dir))


def parse_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of each valid message into five typed columns."""
    return price_files.parse_lines(
        _read_message_bodies(spark, data_dir), drop_overlong=False
    )


def _read_message_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    files = envelopes.extract_files(MESSAGES.read(spark, data_dir))
    return price_files.strip_preamble(files.select("message_id", "body"))
