"""Test the live forecast trained on a sliding window of each series' latest pairs."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fuelcast import schemas
from fuelcast.jobs.history import import_pairs
from fuelcast.operators.history import HALF_YEAR_DAYS
from fuelcast.plans.streams_sql import STREAM_FORECAST_TWO_QUARTERS
from fuelcast.plans.workspace import read_line_forecasts
from fuelcast.sources.dataset import MESSAGES, PAIRS, REGISTRY
from fuelcast.sources.stores import PairStore
from fuelcast.streaming import live, summaries
from tests.builders import (
    day,
    append_stream_file,
    envelope,
    make_df,
    make_timestamp,
    make_price_file,
    make_station,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of
from tests.interruptions import run_with_interruptions


@pytest.fixture
def where(tmp_path, places) -> dict[str, str]:
    registry = write_rows(
        tmp_path / "registry.parquet", schemas.REGISTRY, [make_station(0, 1)]
    )
    paths = places("topic", "pair_store", "model_store", "serving_table", "state")
    return {"registry": registry, **paths}


@pytest.fixture
def forecast(spark, where):
    """Publish one day's price, run the job, and return that price's `n` and prediction."""

    def run(day_no: int, price: float, positions: int) -> tuple:
        body = make_price_file(day(day_no), f"1;Benzina;{price};1;x")
        append_stream_file(
            where["topic"],
            schemas.MESSAGES,
            [(day_no, None, envelope(body, body), make_timestamp(day_no))],
        )
        served = live.forecast_and_retrain(spark, positions=positions, **where)
        [row] = rows_of(served.where(served.price == price), "n", "prediction")
        return row

    return run


def test_results_are_unaffected_by_failures_and_intraday_restart(
    spark, small_dataset, where
):
    where["registry"] = REGISTRY.path(small_dataset)
    import_pairs(spark, pairs=PAIRS.path(small_dataset), pair_store=where["pair_store"])
    messages = (
        pq.read_table(MESSAGES.path(small_dataset)).sort_by("message_id").to_pylist()
    )
    job = partial(live.forecast_and_retrain, spark, positions=HALF_YEAR_DAYS, **where)

    append_stream_file(where["topic"], schemas.MESSAGES, messages[:7])
    job()
    append_stream_file(where["topic"], schemas.MESSAGES, messages[7:])
    served = read_line_forecasts(run_with_interruptions(job), "n")
    assert_matches_sql(served, STREAM_FORECAST_TWO_QUARTERS, connect(small_dataset))


def test_window_evicts_outlier_without_rereading_history(
    spark, where, forecast, monkeypatch
):
    monkeypatch.setattr(summaries, "TRIM_AFTER", 1)
    old_pairs = make_df(
        spark, schemas.PAIRS, [(1, 0, 0, 1e150, 1e150), (1, 0, 1, None, 1.5)]
    )
    PairStore(spark, where["pair_store"]).replace(old_pairs.coalesce(1))
    [old_file] = Path(where["pair_store"]).glob("*/*.parquet")
    assert forecast(1, 1.6, positions=2) == (1, 1e150)

    # Corrupt the file so that any attempt to reread it fails.
    old_file.write_bytes(b"unreadable")
    later_forecasts = [forecast(2, 1.7, positions=2), forecast(3, 1.8, positions=2)]
    assert_same_rows(later_forecasts, [(1, 1.6), (2, 1.65)])
    retained_pairs = summaries.RecentPairs(
        spark, f"{where['state']}/recent_pairs", 2
    ).read()
    assert rows_of(retained_pairs, "seq") == [(2,), (3,)]


def test_increasing_window_size_reloads_older_pairs(spark, where, forecast):
    old_pairs = [(1, 0, seq, 1.0, 1.0 + seq / 10) for seq in range(4)]
    PairStore(spark, where["pair_store"]).replace(
        make_df(spark, schemas.PAIRS, old_pairs)
    )
    forecasts = [forecast(1, 1.4, positions=1), forecast(2, 1.5, positions=5)]
    assert_same_rows(forecasts, [(1, 1.3), (5, 1.2)])


def test_rejects_zero_window_size(spark, where):
    with pytest.raises(ValueError):
        live.forecast_and_retrain(spark, positions=0, **where)
