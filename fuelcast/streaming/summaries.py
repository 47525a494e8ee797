"""Incremental tables derived from the pair store, so live jobs avoid rescanning the full history."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.forecasting.regression import (
    MOMENTS_SCHEMA,
    combined_moments,
    moment_aggregates,
)
from fuelcast.operators import history
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.paths import join_path
from fuelcast.sources.stores import PairStore
from fuelcast.sources.table import KeyedTable, Table, write_name

# Number of appends to the recent pairs table before pairs outside their window are evicted.
TRIM_AFTER = 16

_TAILS = "station_id bigint, fuel_code int, last_seq bigint, last_price double, last_day date"


class _DerivedTable(Table, ABC):
    """A table derived from the pair store. Writes are labelled with the last source write processed."""

    def catch_up(self, pairs: PairStore, before: str | None = None) -> None:
        """Merge pairs appended since the last refresh, rebuilding only if the store was replaced."""
        folders = pairs.folders(before)
        write_names = list(map(write_name, folders))
        last_processed = next(reversed(self.labels()), None)
        if last_processed not in write_names:
            if folders:
                self._start_from(pairs.read_folders(folders), write_names[-1])
        elif new_folders := folders[write_names.index(last_processed) + 1 :]:
            self._take_in(pairs.read_folders(new_folders), write_names[-1])

    @abstractmethod
    def _start_from(self, pairs: DataFrame, label: str) -> None:
        """Rebuild the table from the given pairs."""

    @abstractmethod
    def _take_in(self, new_pairs: DataFrame, label: str) -> None:
        """Update the table incrementally with new pairs."""


class SeriesSummaries(_DerivedTable, KeyedTable):
    """The tail of each series and the statistical moments of its complete pairs."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, f"{_TAILS}, {MOMENTS_SCHEMA}", key=SERIES_KEY)

    def open_day(self) -> date | None:
        """Return the latest day with a pair in any series. More prices may still arrive for it."""
        return self.read_folders(self.folders()).agg(F.max("last_day")).first()[0]

    def _start_from(self, pairs: DataFrame, label: str) -> None:
        self.replace(_summarise(pairs), label)

    def _take_in(self, new_pairs: DataFrame, label: str) -> None:
        partial_summaries = _summarise(new_pairs).unionByName(
            self.read(keys=new_pairs.select(*SERIES_KEY))
        )
        tail_aggs = history.tail_aggregates("last_seq", "last_price", F.col("last_day"))
        self.upsert(combined_moments(partial_summaries, SERIES_KEY, *tail_aggs), label)


class RecentPairs(_DerivedTable, PairStore):
    """The pairs in each series' last `positions` positions, plus older pairs awaiting eviction.

    The table does not grow with the history. Each window length has its own table in `folder`,
    so the length can change between job runs.
    """

    def __init__(self, spark: SparkSession, folder: str, positions: int):
        super().__init__(spark, join_path(folder, f"last_{positions}"))
        self._positions = positions

    def _start_from(self, pairs: DataFrame, label: str) -> None:
        self.replace(history.recent_pairs(pairs, self._positions), label)

    def _take_in(self, new_pairs: DataFrame, label: str) -> None:
        if len(self.folders()) <= TRIM_AFTER:
            self.append(new_pairs, label)
        else:
            self._start_from(self.read().unionByName(new_pairs), label)


def _summarise(pairs: DataFrame) -> DataFrame:
    return history.get_series_tails(
        pairs, *moment_aggregates(history.is_complete_pair())
    )
