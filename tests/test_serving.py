"""Test batch forecast serving and the dashboard jobs that read the serving tables."""

import json
import math
import shutil
from datetime import UTC
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fuelcast import schemas
from fuelcast.functions.geo import BoundingBox
from fuelcast.jobs import forecast, serving
from fuelcast.operators.documents import INDEX_FIELDS, daily_documents
from fuelcast.reports import dashboard
from fuelcast.sources.dataset import SERVED
from fuelcast.sources.inputs import read_table
from fuelcast.sources.stores import ModelStore, ServingTable, read_documents
from fuelcast.streaming.upkeep import keep_timeline
from tests.builders import (
    day,
    make_df,
    make_timestamp,
    report,
    make_station,
    write_rows,
)
from tests.comparing import rows_of

LINES = [
    report(1, 0, 1, "Benzina", 1.8),
    report(2, 0, 1, "Benzina", 1.9),
    report(2, 1, 2, "Gasolio", 1.6),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Create two dashboard serving tables that share one document, plus an unrelated table."""
    base_dir = tmp_path_factory.mktemp("installation")
    attributes = {"brand": "Alfa", "municipality": "Ro", "lat": 37.5, "lon": 15.0}
    stations = [make_station(0, 1, **attributes), make_station(1, 2, **attributes)]
    registry = write_rows(base_dir / "registry.parquet", schemas.REGISTRY, stations)
    pairs = write_rows(
        base_dir / "pairs.parquet", schemas.PAIRS, [(1, 0, 0, 1.7, 1.75)]
    )
    loads = [
        ("prices", LINES[:2]),
        ("prices", LINES),
        ("prices-old", LINES[:1]),
        ("lab", LINES),
    ]
    for i, (table_name, lines) in enumerate(loads):
        forecast.serve_forecasts(
            spark,
            reports=write_rows(base_dir / f"{i}.parquet", schemas.PRICE_REPORTS, lines),
            registry=registry,
            pair_store=pairs,
            serving_table=str(base_dir / "serving" / table_name),
        )
    return str(base_dir / "serving")


def test_lines_are_deduplicated_per_table_and_merged_across_tables(
    spark, tables, places
):
    for _ in range(2):
        merged = serving.merge_tables(spark, serving=tables, **places("output"))
        assert rows_of(merged, "price", "prediction", "brand", "lon_lat", "copies") == [
            (1.6, None, "Alfa", [15.0, 37.5], 1),
            (1.8, 1.75, "Alfa", [15.0, 37.5], 2),
            (1.9, 1.75, "Alfa", [15.0, 37.5], 1),
        ]


def test_dashboard_applies_time_range_and_filters(spark, tables):
    panels = serving.refresh_dashboard(
        spark,
        serving=tables,
        start=make_timestamp(2, 11.99),
        end=make_timestamp(2, 12),
        station_id="1",
    )
    assert rows_of(panels) == [
        ("brands", "Alfa", 1.0),
        ("map", "points", 1.0),
        ("municipalities", "Ro", 1.0),
        ("petrol_prediction", "2024-01-02 12:00", 1.75),
        ("petrol_price", "2024-01-02 12:00", 1.9),
        ("records", "2024-01-02 11:59", None),
        ("records", "2024-01-02 12:00", 1.0),
    ]
    chart_data = serving.chart_series(spark, serving=tables, fuel="Gasolio")
    assert rows_of(chart_data, "station_id", "documents", "price") == [("2", 1, 1.6)]


def test_bucket_size_adapts_to_time_range_and_viewport_is_configurable(spark, tables):
    def get_panel_rows(panel: str, **options) -> list[tuple]:
        panels = serving.refresh_dashboard(
            spark, serving=tables, start=make_timestamp(1), **options
        )
        return rows_of(panels.where(f"panel = '{panel}'"), "label", "amount")

    quarter_rows = get_panel_rows("records", end=make_timestamp(91))
    assert len(quarter_rows) == 91 and quarter_rows[1] == ("2024-01-02 00:00", 2.0)
    assert (
        len(get_panel_rows("records", end=make_timestamp(2), bucket_minutes=60)) == 25
    )
    assert get_panel_rows("map") == [("points", 4.0)]
    assert get_panel_rows(
        "map", viewport=BoundingBox(west=0, east=1, south=0, north=1)
    ) == [("points", 0.0)]


def test_dashboard_refresh_prunes_date_partitions(spark, tables, tmp_path):
    serving_copy = shutil.copytree(tables, tmp_path / "serving")
    # Corrupt these files so that any attempt to read them fails.
    for file in (
        old_files := list(serving_copy.glob("*/*/scored_on=2024-01-01/*.parquet"))
    ):
        file.write_bytes(b"unreadable")
    panels = serving.refresh_dashboard(
        spark, serving=str(serving_copy), end=make_timestamp(2, 12)
    )
    assert old_files and ("map", "points", 2.0) in rows_of(panels)


def test_daily_documents_selects_first_line_of_earliest_file(spark, tmp_path):
    common_fields = {
        "snapshot_date": day(1),
        "station_id": "1",
        "fuel": "Benzina",
        "scored_at": make_timestamp(1),
    }
    lines = [
        {
            **common_fields,
            "hash": f"h{file_no}",
            "arrival": file_no,
            "line_no": line_no,
            "price": file_no + line_no / 100,
        }
        for file_no in range(1, 6)
        for line_no in range(6 - file_no, 9)
    ]
    ServingTable(spark, str(tmp_path / "prices")).append(
        make_df(spark, schemas.SERVING_TABLE, lines)
    )
    assert rows_of(daily_documents(read_documents(spark, str(tmp_path))), "price") == [
        (1.05,)
    ]


def test_serving_tables_can_be_streamed(spark, tables, places):
    timeline = keep_timeline(spark, serving=tables, **places("output", "state"))
    assert rows_of(timeline, "price", "documents") == [(1.6, 1), (1.8, 2), (1.9, 1)]


def test_dashboard_refresh_raises_without_serving_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        serving.refresh_dashboard(spark, serving=str(tmp_path))


def test_training_overwrites_all_existing_models(spark, tmp_path, places):
    stations = [make_station(0, 1), make_station(1, 2)]
    registry = write_rows(tmp_path / "registry.parquet", schemas.REGISTRY, stations)
    for station_id in (1, 2):
        history = [(station_id, 0, 0, 1.7, 1.8)]
        pairs = write_rows(tmp_path / f"{station_id}.parquet", schemas.PAIRS, history)
        forecast.train(
            spark, pair_store=pairs, registry=registry, **places("model_store")
        )
    assert rows_of(
        ModelStore(spark, str(tmp_path / "model_store")).read(), "station_id"
    ) == [(2,)]


def test_municipality_shares_use_top_n_total_and_round_half_up(spark):
    municipalities = ["a"] * 201 + ["B"] * 19_799 + ["c"] * 5 + [None]
    shares = dashboard.compute_municipality_shares(
        make_df(spark, "municipality string", zip(municipalities)), size=2
    )
    assert rows_of(shares) == [("B", 19_799, 99.0), ("a", 201, 1.01)]


def test_exported_documents_round_trip(spark, tmp_path, odd_dataset, places):
    served = pq.read_table(SERVED.path(odd_dataset)).to_pylist()
    documents = {
        row["doc_id"]: row for row in served if row["index_name"].startswith("prices")
    }
    result = rows_of(
        serving.export_documents(
            spark, serving=SERVED.path(odd_dataset), **places("output")
        )
    )
    assert [row[0] for row in result] == sorted(documents)

    for doc_id, accepted, timestamp, price, prediction, json_line in result:
        expected = to_index_document(documents[doc_id])
        assert timestamp == expected["stamp"]
        assert (price, prediction) == (
            expected.get("price"),
            expected.get("prediction"),
        )
        assert (
            accepted
            == is_valid_geo_point(expected.get("lon_lat", [0, 0]))
            == (json_line is not None)
        )
        if accepted:
            assert json.loads(json_line) == {
                INDEX_FIELDS[name]: expected[name] for name in expected
            }

    written = b"".join(map(Path.read_bytes, tmp_path.glob("output/accepted/*/part-*")))
    assert sorted(written.splitlines()) == sorted(
        row[5].encode() for row in result if row[1]
    )
    rejected = read_table(
        spark, str(tmp_path / "output/refused"), schemas.SERVED_PRICES
    )
    assert rows_of(rejected, "doc_id") == [row[:1] for row in result if not row[1]]


def to_index_document(document: dict) -> dict:
    fields = {
        **document,
        "stamp": f"{document['scored_at'].astimezone(UTC):%Y-%m-%d %H:%M:%S}",
    }
    for name in ("price", "prediction"):
        is_finite = fields[name] is not None and math.isfinite(fields[name])
        fields[name] = pytest.approx(fields[name], rel=1e-7) if is_finite else None
    return {name: fields[name] for name in INDEX_FIELDS if fields[name] is not None}


def is_valid_geo_point(lon_lat: list) -> bool:
    is_pair = len(lon_lat) == 2 and None not in lon_lat
    return is_pair and abs(lon_lat[0]) <= 180 and abs(lon_lat[1]) <= 90
