"""Cursors that track how many of each source table's writes are visible to a stream."""

import json

from pyspark.sql import SparkSession

from fuelcast.sources import paths
from fuelcast.sources.table import Table, write_name

_CURSORS_DIR = "cursors"


def advance_cursor(table: Table, state: str, limit: int | None) -> list[str]:
    """Advance the cursor by up to `limit` writes and return all write folders released so far.

    Only current, committed writes are included. Raises RuntimeError if the table was replaced
    after the stream with this `state` first read it, because consumed rows cannot be retracted.
    """
    if not (folders := table.folders()):
        return []
    cursor_path = _get_cursor_path(table, state)
    cursor = _read_cursor(table.spark, cursor_path)
    first_write = write_name(folders[0])
    if cursor.get("first", first_write) != first_write:
        raise RuntimeError(
            f"{table.path} was replaced after the stream in {state} began to read it. "
            "Start the job again with a new state folder and output."
        )
    released = folders[: cursor.get("released", 0) + limit] if limit else folders
    new_cursor = {
        "first": first_write,
        "released": len(released),
        "waiting": len(folders) - len(released),
    }
    if new_cursor != cursor:
        paths.write_text(table.spark, cursor_path, json.dumps(new_cursor))
    return released


def count_pending_writes(table: Table, state: str) -> int:
    """Count the table's writes deferred by the rate limit when the stream was last opened."""
    return _read_cursor(table.spark, _get_cursor_path(table, state)).get("waiting", 0)


def has_backlog(spark: SparkSession, state: str) -> bool:
    """Return whether the rate limit deferred any writes when the stream was last opened."""
    cursor_paths = paths.glob_paths(spark, state, f"{_CURSORS_DIR}/*")
    return any(
        _read_cursor(spark, cursor_path).get("waiting") for cursor_path in cursor_paths
    )


def _get_cursor_path(table: Table, state: str) -> str:
    return paths.join_path(
        state, _CURSORS_DIR, table.path.rstrip("/").rpartition("/")[2]
    )


def _read_cursor(spark: SparkSession, cursor_path: str) -> dict:
    text = paths.is_file(spark, cursor_path) and paths.read_text(spark, cursor_path)
    return json.loads(text or "{}")
