"""Helpers for running a stream as a series of labelled micro-batches."""

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fuelcast.session import overridden
from fuelcast.sources.cursors import has_backlog
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import short_lived_scratch
from fuelcast.sources.table import KeyedTable

StreamOpener = Callable[[], DataFrame]
BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limit for a streaming job.

    With an `interval`, such as "1 minute", the job keeps running; without one it processes the
    available data and stops. `batch_limit` caps a micro-batch, counting whole writes for a stored
    table, messages for Kafka, or files for a plain folder (read in modification time order).
    """

    interval: str | None = None
    batch_limit: int | None = None


AVAILABLE_NOW = Pace()


def run_batches(
    open_stream: StreamOpener, handler: BatchHandler, state: str, pace: Pace
) -> None:
    """Call `handler` with every micro-batch and its label, until the stream ends or fails.

    A retried batch has the same label, so tables skip the writes that it already committed.
    The label includes the checkpoint's query ID, because batch IDs restart at 0 with a new
    checkpoint. Scratch data materialized by a batch is deleted when the batch ends.
    """
    _run_trigger_loop(
        open_stream, lambda df: _start_query(df, "append", handler, state), state, pace
    )


def upsert_aggregates(
    open_stream: StreamOpener,
    table: KeyedTable,
    state: str,
    pace: Pace,
    state_partitions: int,
) -> None:
    """Keep a table in sync with a streaming aggregation by upserting the updated groups."""

    def upsert_batch(updates_df: DataFrame, label: str) -> None:
        if label in table.labels():
            # An aggregation commits its state only when its output is consumed, even on a retry.
            updates_df.write.save(format="noop", mode="append")
        else:
            table.upsert(updates_df, label)

    def start_query(aggregates_df: DataFrame) -> StreamingQuery:
        # Every partition writes a state file in every micro-batch, even if it is empty.
        with overridden(table.spark, "spark.sql.shuffle.partitions", state_partitions):
            return _start_query(aggregates_df, "update", upsert_batch, state)

    _run_trigger_loop(open_stream, start_query, state, pace)


def _run_trigger_loop(
    open_stream: StreamOpener,
    start_query: Callable[[DataFrame], StreamingQuery],
    state: str,
    pace: Pace,
) -> None:
    """Process available data once or on each interval, reopening the stream to see new commits."""
    while True:
        start_time = time.monotonic()
        stream_df = open_stream()
        query = start_query(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if pace.batch_limit and has_backlog(stream_df.sparkSession, state):
            continue
        if not pace.interval:
            return
        [interval] = stream_df.sparkSession.sql(
            f"SELECT INTERVAL {pace.interval}"
        ).first()
        time.sleep(max(0, start_time + interval.total_seconds() - time.monotonic()))


def _start_query(
    stream_df: DataFrame, output_mode: str, handler: BatchHandler, state: str
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch():
            handler(batch_df, f"{query_id}-{batch_id}")

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join_path(state, "checkpoint"))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
