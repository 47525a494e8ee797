"""Topic ingestion. Each daily file is fetched several times, so messages must be deduplicated."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelcast.functions.times import floor_time, to_microseconds, utc_date
from fuelcast.operators import cleaning, envelopes, price_files, snapshots
from fuelcast.sources.inputs import read_registry
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached
from fuelcast.sources.table import KeyedTable, Table
from fuelcast.sources.topic import open_topic
from fuelcast.streaming.batches import AVAILABLE_NOW, BatchHandler, Pace, run_batches

MESSAGE_ORDER = ["arrival", "message_id"]

_SEEN_FILES_SCHEMA = "hash string, message_id bigint, received_at timestamp"
_ACCEPTED_MESSAGES_SCHEMA = (
    "message_id bigint, hash string, received_at timestamp, text_bytes bigint"
)
_CLEAN_PRICES_SCHEMA = """
    hash string, line_no bigint, registry_row bigint, station_id bigint, fuel_code int,
    price double, manager string, brand string, station_name string, address string,
    municipality string, lat double, lon double
"""


def for_each_new_file(
    spark: SparkSession,
    topic: str,
    handler: BatchHandler,
    state: str,
    pace: Pace,
    clock: Column | None = None,
) -> None:
    """Call `handler` with the previously unseen files in each micro-batch.

    Each file gets a `taken_at` timestamp from `clock`. It defaults to the time the micro-batch was
    first planned, which is stable across retries.

    Seen hashes are tracked in a state table because `dropDuplicates` would keep an arbitrary copy
    of a file rather than the first, and would shuffle all copies to a single task. Only the hashes
    present in the micro-batch are read from the table.
    """
    seen_files = KeyedTable(
        spark, join_path(state, "seen_files"), _SEEN_FILES_SCHEMA, key=["hash"]
    )

    def process_batch(messages: DataFrame, label: str) -> None:
        with cached(envelopes.extract_distinct_files(messages, MESSAGE_ORDER)) as files:
            seen_hashes = seen_files.read(before=label, keys=files.select("hash"))
            new_files = files.join(seen_hashes, "hash", "left_anti")
            handler(new_files, label)
            seen_files.upsert(new_files, label)

    def open_stream() -> DataFrame:
        messages = open_topic(spark, topic).stream(state, pace.batch_limit)
        return messages.withColumn(
            "taken_at", F.current_timestamp() if clock is None else clock
        )

    run_batches(open_stream, process_batch, state, pace)


def extract_file_prices(files: DataFrame) -> DataFrame:
    """Parse self-service petrol and diesel prices from received files, adding the arrival `day`."""
    day = utc_date("received_at")
    snapshot_date = F.coalesce(price_files.parse_banner_date(), day)
    dated_files = files.withColumns({"day": day, "snapshot_date": snapshot_date})
    lines = price_files.parse_lines(
        price_files.strip_preamble(dated_files), drop_overlong=False
    )
    return cleaning.filter_forecastable(lines).drop(
        "received_at", "fuel", "is_self", "reported_at"
    )


def clean_prices(
    spark: SparkSession,
    *,
    topic: str,
    registry: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append each new file's self-service petrol and diesel prices at road stations to a table.

    The registry is reloaded for every micro-batch, so updates take effect without a restart.
    """
    table = Table(spark, output, _CLEAN_PRICES_SCHEMA)

    def process_batch(files: DataFrame, label: str) -> None:
        table.append(
            cleaning.enrich(extract_file_prices(files), read_registry(spark, registry)),
            label,
        )

    for_each_new_file(spark, topic, process_batch, state, pace)
    return table.read()


def drop_recent_repeats(
    spark: SparkSession,
    *,
    topic: str,
    output: str,
    state: str,
    memory_hours: float = 48,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Drop messages whose hash was already received within the last `memory_hours`.

    Every occurrence, including a dropped duplicate, resets the hash's TTL. Expired hashes are
    evicted, so the state stays bounded. Messages must arrive in time order across micro-batches.
    """
    ttl = timedelta(hours=memory_hours)
    accepted_messages = Table(spark, output, _ACCEPTED_MESSAGES_SCHEMA)
    recent_hashes = Table(
        spark, join_path(state, "recent_hashes"), "hash string, last_seen timestamp"
    )

    def process_batch(messages: DataFrame, label: str) -> None:
        seen_hashes = recent_hashes.read(before=label)
        with cached(
            _group_by_dedup_window(envelopes.extract_files(messages), ttl)
        ) as hash_windows:
            timeline = hash_windows.unionByName(seen_hashes, allowMissingColumns=True)
            accepted_messages.append(_drop_duplicates_within_ttl(timeline, ttl), label)
            recent_hashes.replace(_get_unexpired_hashes(timeline, ttl), label)

    open_stream = partial(open_topic(spark, topic).stream, state, pace.batch_limit)
    run_batches(open_stream, process_batch, state, pace)
    return accepted_messages.read()


def _group_by_dedup_window(files: DataFrame, ttl: timedelta) -> DataFrame:
    """Group by hash and tumbling `ttl` window. Only a group's `first` message can be accepted."""
    message = F.struct(
        "received_at", "message_id", F.octet_length("body").alias("text_bytes")
    )
    return files.groupBy("hash", floor_time("received_at", ttl).alias("span")).agg(
        F.min(message).alias("first"), F.max("received_at").alias("last_seen")
    )


def _drop_duplicates_within_ttl(timeline: DataFrame, ttl: timedelta) -> DataFrame:
    # Hashes loaded from state have a null span, so they sort first.
    preceding = (
        Window.partitionBy("hash")
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first.received_at") - F.unix_micros(
        F.max("last_seen").over(preceding)
    )
    is_accepted = F.col("first").isNotNull() & F.coalesce(
        gap_micros > to_microseconds(ttl), F.lit(True)
    )
    return (
        timeline.withColumn("passes", is_accepted)
        .where("passes")
        .select("hash", "first.*")
    )


def _get_unexpired_hashes(timeline: DataFrame, ttl: timedelta) -> DataFrame:
    age = F.unix_micros(
        snapshots.max_value_subquery(timeline, "last_seen")
    ) - F.unix_micros("last_seen")
    unexpired = timeline.where(age <= to_microseconds(ttl))
    return unexpired.groupBy("hash").agg(F.max("last_seen").alias("last_seen"))
