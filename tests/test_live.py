"""Tests for the streaming forecast: batch boundaries, retries, restarts and end-of-day finalization."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.jobs.history import import_pairs
from fuelcast.operators.history import PAIR_COLUMNS, build_pending_pairs
from fuelcast.plans.streams_sql import (
    STREAM_EXTEND_HISTORY,
    STREAM_FORECAST_AND_RETRAIN,
)
from fuelcast.plans.workspace import read_line_forecasts
from fuelcast.sources.dataset import MESSAGES, PAIRS, REGISTRY
from fuelcast.sources.inputs import read_table
from fuelcast.sources.stores import ModelStore, PairStore
from fuelcast.streaming import live
from fuelcast.streaming.batches import Pace
from fuelcast.streaming.intake import for_each_new_file
from tests.builders import (
    day,
    append_stream_file,
    envelope,
    make_df,
    write_landing_file,
    make_timestamp,
    make_price_file,
    make_station,
    make_tar_gz,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of
from tests.interruptions import run_with_interruptions, run_with_lost_caches


@pytest.fixture
def where(spark, tmp_path, places) -> dict[str, str]:
    stations = [make_station(0, 1), make_station(1, 2), make_station(2, 3)]
    registry_path = write_rows(
        tmp_path / "registry.parquet", schemas.REGISTRY, stations
    )
    paths = places("topic", "pair_store", "model_store", "serving_table", "state")
    return {"registry": registry_path, **paths}


@pytest.fixture
def send(where):
    """Return a function that publishes a price file with the given petrol price per station."""

    def publish_prices(day_no: int, hour: int, prices: dict[int, float]) -> None:
        body = make_price_file(
            day(day_no),
            *[f"{station};Benzina;{price};1;x" for station, price in prices.items()],
        )
        message = (
            day_no * 24 + hour,
            None,
            envelope(body, body),
            make_timestamp(day_no, hour),
        )
        append_stream_file(where["topic"], schemas.MESSAGES, [message])

    return publish_prices


def read_new_pairs(spark, where):
    """Return the pairs stored by the streaming job plus the pending pairs for the open day."""
    stored_df = PairStore(spark, where["pair_store"]).read()
    return (
        stored_df.union(build_pending_pairs(stored_df))
        .dropna(subset="y_date")
        .select(*PAIR_COLUMNS)
    )


def test_failures_and_midday_batch_boundaries_do_not_affect_results(
    spark, small_dataset, where
):
    where["registry"] = REGISTRY.path(small_dataset)
    import_pairs(spark, pairs=PAIRS.path(small_dataset), pair_store=where["pair_store"])
    messages = (
        pq.read_table(MESSAGES.path(small_dataset)).sort_by("message_id").to_pylist()
    )
    run_job = partial(live.forecast_and_retrain, spark, **where)

    append_stream_file(where["topic"], schemas.MESSAGES, messages[:7])
    run_job(pace=Pace(batch_limit=1))
    append_stream_file(where["topic"], schemas.MESSAGES, messages[7:13])
    run_with_interruptions(partial(run_job, pace=Pace(batch_limit=1)))
    append_stream_file(where["topic"], schemas.MESSAGES, messages)
    served_df = run_with_lost_caches(run_job)

    connection = connect(small_dataset)
    assert_matches_sql(
        read_line_forecasts(served_df), STREAM_FORECAST_AND_RETRAIN, connection
    )
    assert_matches_sql(read_new_pairs(spark, where), STREAM_EXTEND_HISTORY, connection)


@pytest.mark.parametrize("pace", [Pace(), Pace(batch_limit=1)])
def test_resuming_partway_through_past_day_does_not_affect_results(
    spark, medium_dataset, where, pace
):
    where["registry"] = REGISTRY.path(medium_dataset)
    import_pairs(
        spark, pairs=PAIRS.path(medium_dataset), pair_store=where["pair_store"]
    )
    messages = (
        pq.read_table(MESSAGES.path(medium_dataset)).sort_by("message_id").to_pylist()
    )
    received_dates = [message["received_at"].date() for message in messages]
    split_index = received_dates.index(received_dates[len(received_dates) // 2]) + 14
    assert received_dates[split_index - 1] == received_dates[split_index]

    for chunk in (messages[:split_index], messages[split_index:]):
        append_stream_file(where["topic"], schemas.MESSAGES, chunk)
        served_df = live.forecast_and_retrain(spark, pace=pace, **where)
    connection = connect(medium_dataset)
    assert_matches_sql(
        read_line_forecasts(served_df), STREAM_FORECAST_AND_RETRAIN, connection
    )
    assert_matches_sql(read_new_pairs(spark, where), STREAM_EXTEND_HISTORY, connection)


def test_late_prices_are_served_and_recorded_but_excluded_from_history(
    spark, where, send, caplog
):
    for day_no in (1, 2, 3, 4):
        send(day_no, 11, {1: day_no / 10 + 1})
    live.forecast_and_retrain(spark, **where)
    original_pairs = rows_of(read_new_pairs(spark, where))
    send(3, 22, {1: 9.0, 2: 8.0})
    served_df = live.forecast_and_retrain(spark, **where)

    assert rows_of(served_df.where("price > 5"), "price", "prediction") == [
        (8.0, None),
        (9.0, 1.2),
    ]
    assert rows_of(read_new_pairs(spark, where)) == original_pairs
    late_prices_df = read_table(
        spark, f"{where['state']}/late_prices", live.LATE_PRICES_SCHEMA
    )
    assert rows_of(late_prices_df, "day", "price") == [(day(3), 8.0), (day(3), 9.0)]
    assert "Set aside 2 prices" in caplog.text


def test_reads_historical_pairs_once_and_fits_models_once_per_day(spark, where, send):
    pair_store = PairStore(spark, where["pair_store"])
    model_store = ModelStore(spark, where["model_store"])
    history_df = make_df(
        spark, schemas.PAIRS, [(1, 0, 0, 1.0, 1.5), (2, 0, 0, 2.0, 2.5)]
    )
    pair_store.replace(history_df.coalesce(1))
    [history_file] = Path(where["pair_store"]).glob("*/*.parquet")
    send(1, 11, {1: 1.7})
    live.forecast_and_retrain(spark, **where)

    # Corrupt the file so that any attempt to reread it fails.
    history_file.write_bytes(b"unreadable")
    send(1, 22, {2: 2.7})
    send(2, 11, {1: 1.8, 2: 2.8})
    served_df = live.forecast_and_retrain(spark, pace=Pace(batch_limit=1), **where)
    expected = [(1.7, 1.5), (1.8, 1.6), (2.7, 2.5), (2.8, 2.6)]
    assert_same_rows(rows_of(served_df, "price", "prediction"), expected)
    assert len(model_store.attempts()) == len(model_store.by_day().attempts()) == 2


def test_forecast_reflects_replaced_history(spark, where, send):
    for day_no, label in ((1, 1.5), (2, 3.5)):
        pairs_df = make_df(spark, schemas.PAIRS, [(1, 0, 0, 1.0, label)])
        PairStore(spark, where["pair_store"]).replace(pairs_df)
        send(day_no, 11, {1: 1.7})
        served_df = live.forecast_and_retrain(spark, **where)
    assert rows_of(served_df, "prediction") == [(1.5,), (3.5,)]


def test_training_window_can_be_limited_to_latest_pairs(spark, where, send):
    for day_no in range(1, 6):
        send(day_no, 11, {1: day_no / 10 + 1})
    served_df = live.forecast_and_retrain(spark, positions=2, **where).dropna(
        subset="prediction"
    )
    assert_same_rows(
        rows_of(served_df, "price", "prediction"),
        [(1.3, 1.2), (1.4, 1.25), (1.5, 1.35)],
    )


def test_station_is_marked_missing_only_after_day_closes(spark, where, send):
    def run_at(day_no: int, hour: int):
        return live.forecast_and_retrain(
            spark, clock=F.lit(make_timestamp(day_no, hour)), **where
        )

    send(1, 11, {1: 1.0, 2: 2.0, 3: 3.0})
    send(2, 11, {1: 1.2})
    run_at(2, 12)
    send(2, 22, {1: 1.9, 2: 2.2})
    send(3, 11, {1: 1.3, 2: 2.3, 3: 3.3})
    served_df = run_at(3, 12)

    stored_df = PairStore(spark, where["pair_store"]).read()
    assert rows_of(
        stored_df.where("seq > 0"), "station_id", "seq", "x_price", "y_price"
    ) == [
        (1, 1, 1.0, 1.2),
        (1, 2, 1.2, 1.3),
        (2, 1, 2.0, 2.2),
        (2, 2, 2.2, 2.3),
        (3, 1, 3.0, None),
        (3, 2, None, 3.3),
    ]
    forecasts = rows_of(
        served_df.dropna(subset="prediction"), "price", "prediction", "scored_at"
    )
    noon = make_timestamp(3, 12).replace(tzinfo=None)
    assert forecasts == [(1.3, 1.2, noon), (2.3, 2.2, noon)]
    models_df = ModelStore(spark, where["model_store"]).read()
    assert rows_of(models_df, "station_id", "intercept") == [(1, 1.2), (2, 2.2)]


def test_retried_batch_reuses_first_attempt_timestamp(spark, where, send):
    timestamps = []

    def record_timestamps(files_df, label) -> None:
        timestamps.extend(rows_of(files_df, "taken_at"))

    send(1, 11, {1: 1.8})
    run_with_interruptions(
        lambda: for_each_new_file(
            spark, where["topic"], record_timestamps, where["state"], Pace()
        )
    )
    assert len(timestamps) == 2 and timestamps[0] == timestamps[1]


def test_batch_without_usable_prices_skips_training(spark, where, send):
    send(1, 11, {404: 1.8})
    assert not rows_of(live.forecast_and_retrain(spark, **where))
    assert not ModelStore(spark, where["model_store"]).exists()
    assert not PairStore(spark, where["pair_store"]).exists()


def test_saved_models_are_reused_across_restarts_and_history_changes(
    spark, where, send
):
    run_job = partial(live.forecast_with_saved_models, spark, **where)
    append_stream_file(where["pair_store"], schemas.PAIRS, [(1, 0, 0, 1.0, 1.5)])
    send(1, 11, {1: 1.6})
    run_job()
    append_stream_file(where["pair_store"], schemas.PAIRS, [(1, 0, 1, 1.5, 9.0)])
    send(2, 11, {1: 1.7})
    assert rows_of(run_with_interruptions(run_job), "price", "prediction") == [
        (1.6, 1.5),
        (1.7, 1.5),
    ]


def test_install_starts_stream_after_backfill_and_preserves_new_pairs(
    spark, tmp_path, where, send
):
    install = partial(live.install, spark, archives=str(tmp_path / "archives"), **where)
    send(3, 11, {1: 1.3})
    with pytest.raises(AnalysisException):
        install()
    assert not (tmp_path / "state").exists()

    members = [
        (f"{day_no}.csv", make_price_file(day(day_no), f"1;Benzina;1.{day_no};1;x"))
        for day_no in (1, 2)
    ]
    write_landing_file(tmp_path / "archives/q1.tar.gz", make_tar_gz(members))
    install()
    send(4, 11, {1: 1.4})
    assert_same_rows(
        rows_of(install(), "price", "prediction"), [(1.3, 1.2), (1.4, 1.25)]
    )
