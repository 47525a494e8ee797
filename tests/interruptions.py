"""Fault injection helpers that simulate a failure after each table write."""

import itertools
from collections.abc import Callable
from unittest.mock import patch

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from fuelcast.sources.table import Table

_MAX_RESTARTS = 20


class Interruption(Exception):
    """A failure injected by a test."""


def run_with_interruptions(job: Callable[[], DataFrame]) -> DataFrame:
    """Inject a failure after each table write, restarting the job until it succeeds."""
    original_write = Table._write

    def write_and_fail(table: Table, *args) -> DataFrame:
        dirs_before = table.folders()
        written_df = original_write(table, *args)
        if table.folders() != dirs_before:
            raise Interruption
        return written_df

    with patch.object(Table, "_write", write_and_fail):
        for restarts in itertools.count():
            assert restarts < _MAX_RESTARTS, "the job makes no progress across restarts"
            try:
                result = job()
            except Interruption:
                continue
            except StreamingQueryException as error:
                if Interruption.__name__ in str(error):
                    continue
                raise
            assert restarts, "the job wrote nothing"
            return result


def run_with_lost_caches(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, clearing the Spark cache after each table write to simulate executor loss."""
    original_write = Table._write

    def write_and_clear_cache(table: Table, *args) -> DataFrame:
        written_df = original_write(table, *args)
        table.spark.catalog.clearCache()
        return written_df

    with patch.object(Table, "_write", write_and_clear_cache):
        return job()
