"""Tests for building and extending the training history, using hand-computed expected results."""

from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fuelcast import schemas
from fuelcast.jobs import history
from fuelcast.operators.history import PAIR_COLUMNS
from fuelcast.plans.forecasts import next_day_forecast
from fuelcast.sources.dataset import PAIRS, REGISTRY, REPORTS
from fuelcast.sources.stores import PairStore
from tests.builders import (
    day,
    write_landing_file,
    make_price_file,
    report,
    make_station,
    make_tar_gz,
    write_rows,
)
from tests.comparing import assert_same_rows, rows_of

# Station 2 skips a snapshot, 3 is on a motorway, 9 is unregistered, and day 3 has no snapshot.
STATIONS = [
    make_station(0, 1),
    make_station(1, 2),
    make_station(2, 3, "Autostradale"),
    make_station(3, 4),
]
SNAPSHOTS = {
    1: [
        (1, "Benzina", 1.8, 1),
        (1, "Benzina", 1.95, 0),
        (1, "Gasolio", 1.7, 1),
        (1, "GPL", 0.7, 1),
        (2, "Benzina", 1.81, 1),
        (3, "Benzina", 2.0, 1),
        (9, "Benzina", 1.5, 1),
    ],
    2: [(1, "Benzina", 1.82, 1), (1, "Benzina", 1.79, 1), (3, "Benzina", 2.01, 1)],
    4: [(1, "Benzina", 1.84, 1), (1, "Gasolio", 1.72, 1), (2, "Benzina", 1.85, 1)],
    5: [(1, "Benzina", 1.86, 1), (2, "Benzina", 1.87, 1), (3, "Benzina", 2.02, 1)],
}
BACKFILLED_PAIRS = [
    (1, 0, 0, 1.8, 1.82),
    (1, 0, 1, 1.82, 1.84),
    (1, 1, 0, 1.7, -1.0),
    (1, 1, 1, -1.0, 1.72),
    (3, 0, 0, 2.0, 2.01),
    (3, 1, 0, -1.0, -1.0),
]
APPENDED_PAIRS = [
    (1, 0, 2, 1.84, 1.86),
    (1, 1, 2, 1.72, 0.0),
    (3, 0, 1, 2.01, 0.0),
    (3, 1, 1, -1.0, 0.0),
]


@pytest.fixture
def registry(spark, tmp_path) -> str:
    return write_rows(REGISTRY.path(str(tmp_path)), schemas.REGISTRY, STATIONS)


@pytest.fixture
def landed(tmp_path) -> None:
    for day_no in (1, 2, 4):
        lines = [";".join(map(str, line)) for line in SNAPSHOTS[day_no]]
        write_landing_file(
            tmp_path / f"landing/prices-{day_no}.csv",
            make_price_file(day(day_no), *lines),
        )


def loaded(tmp_path, *days: int) -> str:
    rows = [
        report(day_no, line_no, *line)
        for day_no in days
        for line_no, line in enumerate(SNAPSHOTS[day_no])
    ]
    return write_rows(REPORTS.path(str(tmp_path)), schemas.PRICE_REPORTS, rows)


def test_backfill_builds_pairs_without_modifying_source_files(
    spark, tmp_path, places, registry, landed
):
    original_contents = {path: path.read_bytes() for path in tmp_path.glob("landing/*")}
    stored_df = history.backfill_folder(
        spark, registry=registry, **places("landing", "pair_store")
    )
    assert rows_of(stored_df, *PAIR_COLUMNS) == BACKFILLED_PAIRS
    assert {
        path: path.read_bytes() for path in tmp_path.glob("landing/*")
    } == original_contents


def test_empty_file_is_treated_as_snapshot_with_no_stations(
    spark, tmp_path, places, registry, landed
):
    write_landing_file(tmp_path / "landing/late feed/prices-3.csv", "")
    stored_df = history.backfill_folder(
        spark, registry=registry, **places("landing", "pair_store")
    )
    assert rows_of(stored_df, *PAIR_COLUMNS) == [
        pair for pair in BACKFILLED_PAIRS if pair[2] == 0
    ]


def test_roll_forward_appends_each_snapshot_once(spark, tmp_path, places, registry):
    pairs_path = write_rows(tmp_path / "pairs.parquet", schemas.PAIRS, BACKFILLED_PAIRS)
    paths = {
        "registry": registry,
        "reports": loaded(tmp_path, 5),
        **places("pair_store"),
    }
    history.import_pairs(spark, pairs=pairs_path, **places("pair_store"))

    assert (
        rows_of(history.roll_forward(spark, **paths), *PAIR_COLUMNS) == APPENDED_PAIRS
    )
    assert not rows_of(history.roll_forward(spark, **paths))
    stored_df = history.import_pairs(spark, pairs=pairs_path, **places("pair_store"))
    assert rows_of(stored_df, *PAIR_COLUMNS) == sorted(
        BACKFILLED_PAIRS + APPENDED_PAIRS
    )


def test_roll_forward_matches_full_rebuild_when_no_station_is_missing(
    spark, tmp_path, registry
):
    series_keys = [(1, "Benzina"), (1, "Gasolio"), (2, "Benzina"), (2, "Gasolio")]
    rows = [
        report(day_no, line_no, *series_key, 1 + day_no / 10 + line_no / 100)
        for day_no in (1, 2, 3, 6, 7)
        for line_no, series_key in enumerate(series_keys)
    ]
    initial_reports_path = write_rows(
        tmp_path / "early.parquet", schemas.PRICE_REPORTS, rows[:8]
    )
    all_reports_path = write_rows(
        tmp_path / "whole.parquet", schemas.PRICE_REPORTS, rows
    )
    paths = {"registry": registry, "pair_store": str(tmp_path / "pairs")}

    history.rebuild_pairs(spark, reports=initial_reports_path, **paths)
    history.roll_forward(spark, reports=all_reports_path, **paths)
    incremental_rows = rows_of(PairStore(spark, paths["pair_store"]).read())
    assert incremental_rows == rows_of(
        history.rebuild_pairs(spark, reports=all_reports_path, **paths)
    )


def test_late_arriving_snapshot_is_logged(spark, tmp_path, places, registry, caplog):
    paths = {"registry": registry, **places("pair_store")}
    history.rebuild_pairs(spark, reports=loaded(tmp_path, 1, 2, 5), **paths)
    history.roll_forward(spark, reports=loaded(tmp_path, 1, 2, 5), **paths)
    assert "Skipped" not in caplog.text
    history.roll_forward(spark, reports=loaded(tmp_path, 4), **paths)
    assert f"snapshots of {day(4)}," in caplog.text and "rebuild-pairs" in caplog.text


def test_backfill_parses_duplicate_members_once_and_avoids_sort_aggregate(
    spark, tmp_path, places, registry
):
    members = [
        (f"{day_no}.csv", make_price_file(day(day_no), f"1;Benzina;1.{day_no};1;x"))
        for day_no in (1, 2)
    ]
    write_landing_file(tmp_path / "archives/a.tar.gz", make_tar_gz(members * 2))
    write_landing_file(
        tmp_path / "archives/b.tar.gz",
        make_tar_gz([*members, ("2.csv", members[0][1])]),
    )
    with patch.object(
        history, "file_pairs", wraps=history.file_pairs
    ) as file_pairs_spy:
        paths = places("archives", "pair_store")
        stored_df = history.backfill_archives(spark, registry=registry, **paths)
    assert rows_of(stored_df.where("fuel_code = 0"), "x_price", "y_price") == [
        (1.1, 1.2)
    ]
    parsed_files = rows_of(file_pairs_spy.call_args.args[0], "rank", "file_name")
    assert parsed_files == [(1, "1.csv"), (2, "2.csv"), (3, "2.csv")]
    plan = (
        history.file_pairs(*file_pairs_spy.call_args.args)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert "SortAggregate" not in plan.toString()


def test_latest_snapshot_is_forecast_from_earlier_snapshots(spark, tmp_path, registry):
    loaded(tmp_path, 1, 2, 4, 5)
    forecasts = rows_of(
        next_day_forecast(spark, str(tmp_path)), "station_id", "n", "prediction"
    )
    assert_same_rows(forecasts, [(1, 2, 1.83), (2, 0, None)])


def test_output_files_are_clustered_and_sorted_by_station(
    spark, medium_dataset, places, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_paths = {
        "reports": REPORTS.path(medium_dataset),
        "registry": REGISTRY.path(medium_dataset),
    }
    stored_df = history.rebuild_pairs(spark, **input_paths, **places("pair_store"))
    station_ids_per_file = [
        pq.read_table(file)["station_id"].to_pylist() for file in stored_df.inputFiles()
    ]
    assert len(station_ids_per_file) > 1 and all(
        ids == sorted(ids) for ids in station_ids_per_file
    )
    assert sum(len(set(ids)) for ids in station_ids_per_file) == len(
        set().union(*station_ids_per_file)
    )


def test_compaction_is_idempotent(spark, odd_dataset, places):
    compacted_df = history.compact_pairs(
        spark, source=PAIRS.path(odd_dataset), **places("pair_store")
    )
    assert rows_of(history.compact_pairs(spark, **places("pair_store"))) == rows_of(
        compacted_df
    )


def test_imports_history_from_per_station_files(spark, tmp_path, places):
    (tmp_path / "folder").mkdir()
    columns = ["carburante", "X_prezzo", "Y_prezzo", "insertOrder"]
    for station_id, pair in {12: (0, 1.8, 1.9, 0), 345: (1, -1.0, 1.7, 4)}.items():
        table = pa.Table.from_pylist([dict(zip(columns, pair))])
        pq.write_table(table, tmp_path / f"folder/{station_id}.parquet")
    stored_df = history.import_station_files(spark, **places("folder", "pair_store"))
    assert rows_of(stored_df, *PAIR_COLUMNS) == [
        (12, 0, 0, 1.8, 1.9),
        (345, 1, 4, -1.0, 1.7),
    ]
