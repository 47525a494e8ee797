"""Materialization and caching of intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fuelcast.session import overridden
from fuelcast.sources.paths import join_path, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_COALESCE_CACHED_PARTITIONS_SETTING = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchResult:
    """A uniquely named scratch folder that only this object writes to and may delete."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._path = new_scratch_path(spark, purpose)

    def write(self, rows: DataFrame) -> DataFrame:
        with overridden(self._spark, _SHUFFLE_CLEANUP_SETTING, True):
            rows.write.parquet(self._path)
        return self._spark.read.schema(rows.schema).parquet(self._path)

    def remove(self) -> None:
        file_system, hadoop_path = resolve(self._spark, self._path)
        file_system.delete(hadoop_path, True)


_scoped_results: ContextVar[list[_ScratchResult]] = ContextVar("short_lived")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path inside the shared folder that `spark.checkpoint.dir` names.

    Only a session in local mode may leave the setting out. It then gets a temporary folder that
    lasts as long as the Python process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = f"file:{Path(_get_local_temp_dir().name).as_posix()}"
    return join_path(
        shared_dir, f"fuelcast-{sc.applicationId}", f"{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, truncating its lineage.

    Parquet is used instead of `checkpoint()` because it gives Spark accurate size statistics and
    allows column pruning. The upstream shuffle files are no longer needed and are cleaned up.
    """
    result = _ScratchResult(rows.sparkSession, purpose)
    _scoped_results.get([]).append(result)
    return result.write(rows)


@contextmanager
def materialized_briefly(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch folder on exit. Intended for large results."""
    result = _ScratchResult(rows.sparkSession, purpose)
    try:
        yield result.write(rows)
    finally:
        result.remove()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete only the scratch folders that `materialize` created inside this block."""
    results: list[_ScratchResult] = []
    token = _scoped_results.set(results)
    try:
        yield
    finally:
        _scoped_results.reset(token)
        for result in results:
            result.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across writes until exit. Lost blocks are recomputed."""
    # Spark otherwise keeps every shuffle partition of a cached plan, and each write from a small
    # batch would produce that many tiny files.
    with overridden(rows.sparkSession, _COALESCE_CACHED_PARTITIONS_SETTING, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="fuelcast-", ignore_cleanup_errors=True)
