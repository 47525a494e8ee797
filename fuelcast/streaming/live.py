"""Live forecasting: read the topic, write to the serving table and extend the training history.

Training is organised by the UTC day on which files arrive, not by micro-batch. Each day's prices
are scored with models trained on earlier days, and add one training pair to each series.

Days are closed by the data alone: a day stays open until a price for a later day arrives. A series
gets its pair as soon as it reports, or an unlabelled pair if the day closes first. As long as days
arrive in order, the result is therefore independent of wall-clock time, micro-batch size and
restarts. A late price for a closed day is still scored and served. It cannot be added to the
history, so the job logs a warning and writes it to the `late_prices` state table.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.forecasting.models import (
    MODEL_COLUMNS,
    fit_by_day,
    fit_recent_by_day,
    fit_series,
    score,
    score_at_road_stations,
)
from fuelcast.forecasting.regression import DEFAULT_ELASTIC_NET, ElasticNet
from fuelcast.jobs.history import backfill_archives
from fuelcast.operators import cleaning, history
from fuelcast.operators.documents import to_documents
from fuelcast.operators.registry import get_road_stations
from fuelcast.operators.snapshots import collect_distinct_days
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.inputs import read_registry, read_table
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached
from fuelcast.sources.stores import ModelStore, PairStore, ServingTable
from fuelcast.sources.table import Table
from fuelcast.streaming.batches import AVAILABLE_NOW, Pace
from fuelcast.streaming.intake import (
    MESSAGE_ORDER,
    extract_file_prices,
    for_each_new_file,
)
from fuelcast.streaming.summaries import RecentPairs, SeriesSummaries

logger = logging.getLogger(__name__)

LATE_PRICES_SCHEMA = """
    day date, hash string, line_no bigint, station_id bigint, fuel_code int, price double
"""


def forecast_and_retrain(
    spark: SparkSession,
    *,
    topic: str,
    registry: str,
    pair_store: str,
    model_store: str,
    serving_table: str,
    state: str,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    positions: int | None = None,
    pace: Pace = AVAILABLE_NOW,
    clock: Column | None = None,
) -> DataFrame:
    """Retrain all models, score and serve the new prices, then add them to the history.

    Returns the serving table. Models are fitted once a day, on the full history or on a sliding
    window of each series' last `positions` pairs (182 covers two quarters). A retried micro-batch
    reads the history as it was before its first attempt, so it never trains on its own output.
    """
    if positions is not None and positions < 1:
        raise ValueError("A training window must hold at least one position")
    pairs = PairStore(spark, pair_store)
    models = ModelStore(spark, model_store)
    serving = ServingTable(spark, serving_table)
    serving.create()

    def process_batch(files: DataFrame, label: str) -> None:
        stations = read_registry(spark, registry)
        with cached(_extract_road_prices(files, stations)) as prices:
            if not (days := collect_distinct_days(prices, "day")):
                return
            snapshot = _HistorySnapshot(pairs, state, label)
            with cached(snapshot.continued_with(prices, days)) as new_pairs:
                daily_models = _load_or_fit_daily_models(
                    models, snapshot, new_pairs, days, net, positions
                )
                scored = cleaning.enrich(
                    score(prices, daily_models, [*SERIES_KEY, "day"]), stations
                )
                serving.append(to_documents(scored, F.col("taken_at")), label)
                pairs.append(new_pairs, label)

    for_each_new_file(spark, topic, process_batch, state, pace, clock)
    return serving.read()


def forecast_with_saved_models(
    spark: SparkSession,
    *,
    topic: str,
    registry: str,
    pair_store: str,
    model_store: str,
    serving_table: str,
    state: str,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    pace: Pace = AVAILABLE_NOW,
    clock: Column | None = None,
) -> DataFrame:
    """Score and serve new prices with the saved models, without updating the models or history.

    Returns the serving table. Models are fitted from the pair store only if none are saved.
    """
    serving = ServingTable(spark, serving_table)
    serving.create()

    def process_batch(files: DataFrame, label: str) -> None:
        models = load_or_fit_models(spark, pair_store, model_store, net)
        scored = score_at_road_stations(
            extract_file_prices(files), models, read_registry(spark, registry)
        )
        serving.append(to_documents(scored, F.col("taken_at")), label)

    for_each_new_file(spark, topic, process_batch, state, pace, clock)
    return serving.read()


def extend_history(
    spark: SparkSession,
    *,
    topic: str,
    registry: str,
    pair_store: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
    clock: Column | None = None,
) -> DataFrame:
    """Append one pair per day to every series, initialising any new series.

    Returns the store as it would be if the open day closed now: each series that has not reported
    yet gets a provisional, unlabelled pair that is not persisted.
    """
    pairs = PairStore(spark, pair_store)

    def process_batch(files: DataFrame, label: str) -> None:
        with cached(
            _extract_road_prices(files, read_registry(spark, registry))
        ) as prices:
            if days := collect_distinct_days(prices, "day"):
                pairs.append(
                    _HistorySnapshot(pairs, state, label).continued_with(prices, days),
                    label,
                )

    for_each_new_file(spark, topic, process_batch, state, pace, clock)
    stored_pairs = pairs.read()
    return stored_pairs.unionByName(history.build_pending_pairs(stored_pairs))


def install(
    spark: SparkSession,
    *,
    archives: str,
    topic: str,
    registry: str,
    pair_store: str,
    model_store: str,
    serving_table: str,
    state: str,
    marker: float | None = history.BACKFILL_SENTINEL,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    positions: int | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Backfill the history from the archives and, once that succeeds, run the live forecast.

    On restart the pair store already exists, so the backfill is skipped and streamed pairs are kept.
    """
    if not PairStore(spark, pair_store).exists():
        backfill_archives(
            spark,
            archives=archives,
            registry=registry,
            pair_store=pair_store,
            marker=marker,
        )
    return forecast_and_retrain(
        spark,
        topic=topic,
        registry=registry,
        pair_store=pair_store,
        model_store=model_store,
        serving_table=serving_table,
        state=state,
        net=net,
        positions=positions,
        pace=pace,
    )


def load_or_fit_models(
    spark: SparkSession,
    pair_store: str,
    model_store: str,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Load the saved models, fitting and saving them first if none exist."""
    models = ModelStore(spark, model_store)
    if not models.exists():
        models.replace(fit_series(read_table(spark, pair_store, schemas.PAIRS), net))
    return models.read()


def _extract_road_prices(files: DataFrame, registry: DataFrame) -> DataFrame:
    return cleaning.filter_registered(
        extract_file_prices(files), get_road_stations(registry)
    )


class _HistorySnapshot:
    """A snapshot of the history before the micro-batch with the given label."""

    def __init__(self, pairs: PairStore, state: str, label: str):
        self.label = label
        self.summaries = SeriesSummaries(pairs.spark, join_path(state, "series"))
        self.summaries.catch_up(pairs, before=label)
        self.open_day = self.summaries.open_day() or date.min
        self._pairs = pairs
        self._windows = join_path(state, "recent_pairs")
        self._late = Table(
            pairs.spark, join_path(state, "late_prices"), LATE_PRICES_SCHEMA
        )

    def pairs(self) -> DataFrame:
        """Read all pairs, for cases where the summaries are not sufficient."""
        return self._pairs.read(before=self.label)

    def recent_pairs(self, positions: int) -> DataFrame:
        """Read the pairs needed for training windows of this length after the open day."""
        table = RecentPairs(self._pairs.spark, self._windows, positions)
        table.catch_up(self._pairs, before=self.label)
        return table.read()

    def continued_with(self, prices: DataFrame, days: Sequence[date]) -> DataFrame:
        """Build the new pairs for the given days, routing late prices to the `late_prices` table.

        A missing series gets a null label rather than a sentinel, so it is excluded from training.
        """
        is_late = F.col("day").isin([day for day in days if day < self.open_day])
        if days[0] < self.open_day:
            late_count = self._late.append(prices.where(is_late), self.label).count()
            logger.warning(
                "Set aside %d prices of closed days in %s", late_count, self._late.path
            )

        on_time = prices.where(~is_late)
        closed_days = sorted(
            {*(day for day in days if day > self.open_day), self.open_day} - {date.min}
        )
        closed_days.pop()
        tails = self.summaries.read(
            keys=None if closed_days else on_time.select(*SERIES_KEY)
        )
        first_prices = cleaning.get_first_prices(
            on_time, [*SERIES_KEY, "day"], [*MESSAGE_ORDER, "line_no"]
        )
        return history.build_next_pairs(
            tails, first_prices, closed_days, marker=None, start_new_series=True
        )


def _load_or_fit_daily_models(
    store: ModelStore,
    snapshot: _HistorySnapshot,
    new_pairs: DataFrame,
    days: Sequence[date],
    net: ElasticNet,
    positions: int | None,
) -> DataFrame:
    """Return the models for each day in a micro-batch, fitting and saving them when a day opens."""

    def fit_models(target_days: list[date]) -> DataFrame:
        needs_full_history = target_days[0] <= snapshot.open_day
        if positions:
            prior_pairs = (
                snapshot.pairs()
                if needs_full_history
                else snapshot.recent_pairs(positions)
            )
            return fit_recent_by_day(
                prior_pairs.unionByName(new_pairs), target_days, positions, net
            )
        if needs_full_history:
            return fit_by_day(snapshot.pairs().unionByName(new_pairs), target_days, net)
        return fit_by_day(
            new_pairs, target_days, net, earlier=snapshot.summaries.read()
        )

    daily_table = store.by_day()
    saved_models = daily_table.read_folders(
        daily_table.folders(before=snapshot.label)[-1:]
    )
    saved_models = saved_models.where(
        F.col("day").isin([day for day in days if day == snapshot.open_day])
    )
    is_saved = snapshot.open_day in days and not saved_models.isEmpty()

    models = [saved_models] if is_saved else []
    if days_to_fit := [
        day
        for day in days
        if day > snapshot.open_day or day == snapshot.open_day and not is_saved
    ]:
        models.append(daily_table.append(fit_models(days_to_fit), snapshot.label))
        store.replace(models[-1].where(F.col("day") == days_to_fit[-1]), snapshot.label)
    if late_days := [day for day in days if day < snapshot.open_day]:
        models.append(fit_models(late_days))
    return reduce(DataFrame.union, (df.select("day", *MODEL_COLUMNS) for df in models))
