"""Tests for dashboard time range and viewport filtering, and for station search."""

from datetime import timedelta

import pytest

from fuelcast import schemas
from fuelcast.functions.geo import BoundingBox
from fuelcast.jobs import serving
from fuelcast.reports.dashboard import MAP_POINTS_SCHEMA, TimeRange, DashboardView
from fuelcast.reports.search import search_stations
from fuelcast.sources.inputs import read_table
from tests.builders import make_df, make_timestamp, write_rows
from tests.comparing import rows_of


def document(doc_id: int, station_id: str = "1", hours: float = 0, **fields) -> dict:
    series = {"index_name": "prices", "station_id": station_id, "fuel": "Benzina"}
    return {"doc_id": doc_id, **series, "scored_at": make_timestamp(1, hours), **fields}


@pytest.fixture
def explore(spark, tmp_path):
    """Return a function that runs the job on four documents and returns its panels and map points."""
    documents = [
        document(1, "1", 0, price=1.1, lon_lat=[9.0, 45.0]),
        document(2, "1", 1, price=1.2, lon_lat=[9.0, 45.0]),
        document(3, "2", 2, price=1.3, lon_lat=[15.0, 37.5]),
        document(4, "3", 3, price=1.4),
    ]
    serving_path = write_rows(
        tmp_path / "served.parquet", schemas.SERVED_PRICES, documents
    )

    def run_job(**options):
        panels_df = serving.explore(
            spark, serving=serving_path, output=str(tmp_path / "maps"), **options
        )
        return panels_df, read_table(
            spark, str(tmp_path / "maps/view"), MAP_POINTS_SCHEMA
        )

    return run_job


@pytest.mark.parametrize(
    ("span", "width"),
    [
        (0, 1),
        (120, 1),
        (121, 5),
        (900, 10),
        (7200, 60),
        (604_800, 10_800),
        (10**10, 31_536_000),
    ],
)
def test_automatic_width_is_smallest_within_bucket_limit(span, width):
    time_range = TimeRange(
        make_timestamp(1), make_timestamp(1) + timedelta(seconds=span)
    )
    assert time_range.automatic_width() == timedelta(seconds=width)


def test_default_view_includes_all_records_newest_first(explore):
    panels_df, points_df = explore()
    records = rows_of(
        panels_df.where("panel = 'records'"), "label", "bucket_seconds", "amount"
    )
    assert len(records) == 37 and records[-1] == ("2024-01-01 03:00:00", 300, 1.0)
    assert rows_of(points_df, "place", "doc_id", "price") == [
        (1, 3, 1.3),
        (2, 2, 1.2),
        (3, 1, 1.1),
    ]


def test_viewport_filters_only_map_and_controls_filter_all_panels(explore):
    def collect_amounts(panels_df, panel: str) -> list:
        return [
            row[1]
            for row in rows_of(panels_df.where(f"panel = '{panel}'"), "label", "amount")
        ]

    panels_df, points_df = explore(
        viewport=BoundingBox(15, 16, 37, 37.5), bucket_seconds=7200
    )
    assert collect_amounts(panels_df, "petrol_price") == [1.2, 1.4]
    assert collect_amounts(panels_df, "map") == [1] and rows_of(
        points_df, "doc_id"
    ) == [(3,)]

    panels_df, points_df = explore(station_id="1", bucket_seconds=7200)
    assert collect_amounts(panels_df, "records") == [2, None]
    assert rows_of(points_df, "doc_id") == [(1,), (2,)]


def test_range_without_data_still_returns_buckets_and_map_panel(explore):
    panels_df, points_df = explore(
        start=make_timestamp(5), end=make_timestamp(5) + timedelta(seconds=1)
    )
    assert not rows_of(points_df)
    assert rows_of(panels_df) == [
        ("view", "map", "points", 1, 0.0),
        ("view", "records", "2024-01-05 00:00:00", 1, None),
        ("view", "records", "2024-01-05 00:00:01", 1, None),
    ]


@pytest.mark.parametrize(
    "settings", [{"name": "../up"}, {"name": "a", "width": timedelta()}]
)
def test_view_rejects_invalid_name_or_bucket_width(settings):
    with pytest.raises(ValueError):
        DashboardView(time_range=TimeRange(None, None), **settings)


def test_search_requires_all_terms_as_whole_words_across_searchable_fields(spark):
    documents = [
        document(
            1,
            "1",
            manager="Rossi S.R.L.",
            station_name="Nord-Est",
            address="Località 7",
        ),
        document(2, "2", manager="Rossi", address="Località Nordest", brand="Nord"),
        document(3, "3", manager="no", station_name="rd", address="ΟΔΟΣ.Α"),
        document(4, "4"),
    ]
    expected = {
        "nord ROSSI nord": "1",
        "rossi": "12",
        "l. r. s.": "1",
        "LOCALITÀ 7": "1",
        "localita": "",
        "ross": "",
        "οδος": "3",
        "?": "1234",
    }
    served_df = make_df(spark, schemas.SERVED_PRICES, documents)
    matches_df = search_stations(served_df, [*expected, "rossi"])
    assert rows_of(matches_df, "search_text", "station_id", "documents") == sorted(
        (query, station_id, 1)
        for query, station_ids in expected.items()
        for station_id in station_ids
    )
    assert not rows_of(search_stations(served_df, []))


def test_search_returns_station_details_from_latest_match(spark):
    documents = [
        document(9, hours=1, manager="Bar", municipality="Old"),
        document(1, hours=2, manager="BAR", municipality="Tied"),
        document(2, hours=2, address="Via Bar"),
        document(3, hours=3, manager="Other"),
    ]
    matches_df = search_stations(
        make_df(spark, schemas.SERVED_PRICES, documents), ["bar"]
    )
    scored_at = make_timestamp(1, 2).replace(tzinfo=None)
    assert rows_of(matches_df) == [
        ("bar", "1", 3, None, None, "Via Bar", None, scored_at)
    ]
