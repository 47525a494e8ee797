"""The topic that delivers whole price files from the publishing job to the live jobs.

Within a topic, `message_id` uniquely identifies a message and `arrival` is the ordering key.
"""

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.sources.inputs import read_table, stream_table
from fuelcast.sources.table import Table

# Maximum number of Kafka partitions for which message IDs remain unique.
MAX_PARTITIONS = 1 << 16


class FolderTopic:
    """A topic backed by a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = Table(spark, path, schemas.MESSAGES)

    def read(self) -> DataFrame:
        """Read all messages currently in the folder."""
        messages_df = read_table(self._spark, self._table.path, schemas.MESSAGES)
        return messages_df.withColumn("arrival", F.col("message_id"))

    def stream(self, state: str, limit: int | None = None) -> DataFrame:
        """Stream messages in offset order, in micro-batches of at most `limit` files."""
        messages_df = stream_table(
            self._spark, self._table.path, schemas.MESSAGES, state, limit
        )
        return messages_df.withColumn("arrival", F.col("message_id"))

    def publish(self, records_df: DataFrame, label: str) -> None:
        """Append `key`, `value` and `timestamp` records, once per label.

        Offsets increase across writes and by timestamp within a write, but are not contiguous.
        """
        messages_df = records_df.orderBy("timestamp", "key").select(
            (F.monotonically_increasing_id() + self._next_offset()).alias("message_id"),
            F.col("key").alias("message_key"),
            F.col("value").alias("message_value"),
            F.col("timestamp").alias("received_at"),
        )
        self._table.append(messages_df, label)

    def _next_offset(self) -> int:
        for label in reversed(self._table.labels()):
            max_offset = (
                self._table.read_write(label).agg(F.max("message_id")).first()[0]
            )
            if max_offset is not None:
                return max_offset + 1
        return 0


class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str, name: str):
        self._spark = spark
        self._name = name
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._subscription = {
            **self._connection,
            "subscribe": name,
            "startingOffsets": "earliest",
        }

    def read(self) -> DataFrame:
        """Read all messages that the brokers still retain."""
        return _as_messages(self._spark.read.load(format="kafka", **self._subscription))

    def stream(self, state: str, limit: int | None = None) -> DataFrame:
        """Stream the topic in micro-batches of at most `limit` messages."""
        options = {
            **self._subscription,
            **({"maxOffsetsPerTrigger": limit} if limit else {}),
        }
        return _as_messages(self._spark.readStream.load(format="kafka", **options))

    def publish(self, records_df: DataFrame, label: str) -> None:
        """Send `key`, `value` and `timestamp` records at least once; consumers deduplicate them."""
        options = {
            **self._connection,
            "topic": self._name,
            "kafka.max.request.size": 16 << 20,
        }
        output_df = records_df.select("key", "value", "timestamp")
        output_df.write.save(format="kafka", mode="append", **options)


def open_topic(spark: SparkSession, location: str) -> FolderTopic | KafkaTopic:
    """Return a `KafkaTopic` for a `kafka://<servers>/<name>` URI, otherwise a `FolderTopic`."""
    uri = urlsplit(location)
    if uri.scheme == "kafka":
        return KafkaTopic(spark, uri.netloc, uri.path.strip("/"))
    return FolderTopic(spark, location)


def _as_messages(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    Offsets are per partition, so the ID combines offset and partition, and ordering uses the
    timestamp.
    """
    return records_df.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        F.col("key").alias("message_key"),
        F.col("value").alias("message_value"),
        F.col("timestamp").alias("received_at"),
        F.unix_micros("timestamp").alias("arrival"),
    )
