"""Spark session setup, with configuration tuned for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PYTHON_BATCH_BYTES = 4 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default, INT96, has no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit.

    Results do not depend on these settings, so any other session works as well.
    """
    builder = SparkSession.builder.appName("fuelcast").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def limit_python_batches(
    spark: SparkSession, batch_bytes: int = PYTHON_BATCH_BYTES
) -> None:
    """Limit Arrow batches sent to Python to about `batch_bytes`, unless a limit is already set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # Leave headroom, because a batch includes the row that exceeds the limit.
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes * 7 // 8)


@contextmanager
def overridden(
    spark: SparkSession, setting: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a session setting, restoring its original value on exit."""
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)
