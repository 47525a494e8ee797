"""Tests for archive extraction and history backfill. Corrupted archives are synthetic test data."""

import gzip
import hashlib
import tracemalloc

import pytest

from fuelcast import schemas
from fuelcast.jobs import history, ingest
from fuelcast.operators.archives import (
    _UNPACKED_SCHEMA,
    DAILY_FILES_SCHEMA,
    _unpack,
    extract_csv_members,
)
from fuelcast.plans.ingest import unpack_archives
from fuelcast.plans.streams import backfill_then_forecast
from fuelcast.plans.streams_sql import STREAM_FORECAST_AND_RETRAIN
from fuelcast.sources.inputs import read_table
from tests import brute_force
from tests.builders import (
    make_arrow_table,
    day,
    make_df,
    write_landing_file,
    make_price_file,
    make_station,
    tar,
    make_tar_gz,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of


@pytest.fixture(params=["small_dataset", "odd_dataset"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def unpacked(data_dir: str) -> dict[str, list | None]:
    archives = (
        connect(data_dir).sql("FROM price_archives ORDER BY archive_name").fetchall()
    )
    return {name: brute_force.csv_members(data) for name, data in archives}


def expected_history(data_dir: str) -> list[tuple]:
    registry_rows = (
        connect(data_dir).sql("SELECT station_id FROM station_registry").fetchall()
    )
    files = [
        (name.rpartition("/")[2], content.decode())
        for members in unpacked(data_dir).values()
        for name, content in members or []
    ]
    return brute_force.history(files, {station_id for (station_id,) in registry_rows})


def test_manifest_lists_archive_members(spark, data_dir):
    expected = []
    for archive_name, members in unpacked(data_dir).items():
        if members is None:
            expected.append((archive_name, -1, False, None, None, None))
        for member_no, (name, content) in enumerate(members or []):
            digest = hashlib.sha256(content).hexdigest()
            expected.append((archive_name, member_no, True, name, len(content), digest))
    assert_same_rows(rows_of(unpack_archives(spark, data_dir)), expected)


def test_cold_start_forecasts_from_backfilled_history(spark, odd_dataset):
    connection = connect(odd_dataset)
    connection.execute("DROP VIEW training_pairs")
    connection.register(
        "training_pairs", make_arrow_table(schemas.PAIRS, expected_history(odd_dataset))
    )
    forecasts_df = backfill_then_forecast(spark, odd_dataset)
    assert_matches_sql(forecasts_df, STREAM_FORECAST_AND_RETRAIN, connection)


def test_any_corruption_marks_entire_archive_unreadable(spark):
    tar_bytes = tar([("a.csv", "x" * 600), ("b.csv", "y")])
    valid_archive = gzip.compress(tar_bytes)
    second_header_offset = 3 * 512
    corrupt_archives = {
        "empty": b"",
        "not compressed": tar_bytes,
        "not an archive": gzip.compress(b"<html>" * 200),
        "trailer cut off": valid_archive[:-4],
        "wrong checksum": valid_archive[:-8] + b"\0\0\0\0" + valid_archive[-4:],
        "cut inside a member": gzip.compress(tar_bytes[:700]),
        "cut inside a header": gzip.compress(tar_bytes[: second_header_offset + 100]),
        "garbled header": gzip.compress(
            tar_bytes[:second_header_offset]
            + b"?"
            + tar_bytes[second_header_offset + 1 :]
        ),
    }
    members = extract_csv_members(
        make_df(
            spark,
            schemas.ARCHIVES,
            [*corrupt_archives.items(), ("sound", valid_archive)],
        )
    )
    assert_same_rows(
        rows_of(members, "archive_name", "member_no", "readable"),
        [
            *[(name, -1, False) for name in corrupt_archives],
            ("sound", 0, True),
            ("sound", 1, True),
        ],
    )


def test_fully_extracts_archive_too_large_to_buffer(spark):
    size = 15_000_000
    archive = make_tar_gz([(f"{i}.csv", b"x" * size) for i in range(3)])
    members = extract_csv_members(
        make_df(spark, schemas.ARCHIVES, [("large", archive)])
    )
    assert rows_of(members, "member_no", "size_bytes") == [
        (0, size),
        (1, size),
        (2, size),
    ]


@pytest.mark.parametrize(("archives", "members"), [(200, 1), (1, 200)])
def test_extraction_peak_memory_is_bounded(spark, archives, members):
    size = 100_000
    archive = make_tar_gz((f"{i}.csv", b"x" * size) for i in range(members))
    rows = [(str(i), archive) for i in range(archives)]
    archive_table = make_arrow_table(
        f"{schemas.ARCHIVES}, ranks array<array<bigint>>", rows
    )
    batches = _unpack(
        archive_table.to_batches(), make_arrow_table(_UNPACKED_SCHEMA, []).schema
    )
    tracemalloc.start()
    try:
        sizes = [
            len(content.as_py()) for batch in batches for content in batch["content"]
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sizes == [size] * archives * members
    assert peak_bytes < sum(sizes) / 4


def test_unpack_job_preserves_file_contents(spark, tmp_path, places):
    text = "\ufeffcittà\r\n;;\n"
    members = [("x/a.csv", text), ("b.CSV", ""), ("c.csv", None)]
    write_landing_file(tmp_path / "archives/q1.tar.gz", make_tar_gz(members))
    write_landing_file(
        tmp_path / "archives/q2.tar.gz", make_tar_gz([("a.csv", text)])[:-9]
    )
    ingest.unpack(spark, **places("archives", "output"))
    files = read_table(spark, str(tmp_path / "output/files"), DAILY_FILES_SCHEMA)
    assert rows_of(files) == [("q1.tar.gz", 0, "x/a.csv", "a.csv", text)]


def test_backfill_logs_unreadable_archives_and_is_idempotent(
    spark, tmp_path, places, caplog
):
    files = [
        (f"{day_no}.csv", make_price_file(day(day_no), f"1;Benzina;1.{day_no};1;x"))
        for day_no in (2, 1)
    ]
    write_landing_file(tmp_path / "archives/north/q1.tar.gz", make_tar_gz(files))
    write_landing_file(tmp_path / "archives/south/q1.tar.gz", b"<html>busy</html>")
    registry_path = write_rows(
        tmp_path / "registry.parquet", schemas.REGISTRY, [make_station(0, 1)]
    )

    for _ in range(2):
        history.backfill_archives(
            spark, registry=registry_path, **places("archives", "pair_store")
        )
        pairs_df = read_table(spark, str(tmp_path / "pair_store"), schemas.PAIRS)
        assert rows_of(pairs_df) == [(1, 0, 0, 1.1, 1.2), (1, 1, 0, -1.0, -1.0)]
    assert "1 unreadable archives" in caplog.text
