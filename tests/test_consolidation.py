"""Tests for consolidating archives, landing files, messages and reports into one price history."""

import re
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fuelcast.jobs.ingest import consolidate_prices
from fuelcast.operators.archives import extract_csv_members
from fuelcast.operators.consolidation import (
    PRICE_HISTORY_SCHEMA,
    UNUSABLE_TEXTS_SCHEMA,
    reconcile_prices,
)
from fuelcast.plans.ingest import consolidate_price_history
from fuelcast.plans.shared_sql import ENVELOPES, to_utc
from fuelcast.sources.dataset import ARCHIVES, FILES, MESSAGES, REPORTS
from fuelcast.sources.inputs import read_table
from tests import brute_force
from tests.builders import (
    HEADER,
    day,
    envelope,
    make_timestamp,
    make_price_file,
    report,
    make_tar_gz,
    write_rows,
)
from tests.comparing import assert_same_rows, connect, rows_of


def brute_force_consolidation(data_dir: str) -> list[tuple]:
    def fetch_rows(query: str) -> list[tuple]:
        return connect(data_dir).sql(query).fetchall()

    members = [
        ("archive", name.rpartition("/")[2], None, content.decode())
        for _, archive_bytes in fetch_rows(
            "FROM price_archives ORDER BY archive_name DESC"
        )
        for name, content in reversed(brute_force.csv_members(archive_bytes) or [])
    ]
    files = fetch_rows(f"""
        SELECT 'file', file_name, {to_utc("fetched_at")}::DATE, body FROM price_files
        WHERE ends_with(file_name, '.csv') ORDER BY fetched_at DESC, file_path DESC
    """)
    messages = fetch_rows(f"""
        WITH {ENVELOPES}
        SELECT 'message', '', received_at::DATE, body FROM carried ORDER BY message_id DESC
    """)
    reports = fetch_rows("""
        SELECT snapshot_date, station_id, fuel, is_self, price, 'report'
        FROM price_reports ORDER BY line_no
    """)
    return brute_force.deduplicate_lines(
        brute_force.parse_dated_lines(members + files + messages) + reports
    )


@pytest.fixture
def consolidate(spark, tmp_path):
    """Return a function that consolidates the given rows into the `history` directory."""

    def run_job(archives=(), files=(), messages=(), reports=()):
        def write_input(table, rows) -> str:
            return write_rows(table.path(str(tmp_path)), table.schema, rows)

        return consolidate_prices(
            spark,
            archives=write_input(ARCHIVES, archives),
            landing=write_input(FILES, files),
            topic=write_input(MESSAGES, messages),
            reports=write_input(REPORTS, reports),
            price_history=str(tmp_path / "history"),
        )

    return run_job


@pytest.mark.parametrize("dataset", ["small_dataset", "odd_dataset"])
def test_history_matches_python_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_same_rows(
        rows_of(consolidate_price_history(spark, data_dir)),
        brute_force_consolidation(data_dir),
    )


def test_large_scale_plan_matches_python_reference(spark, odd_dataset, at_scale):
    history_df = consolidate_price_history(spark, odd_dataset)
    assert_same_rows(rows_of(history_df), brute_force_consolidation(odd_dataset))


def test_deduplicates_by_source_priority_then_latest_file_then_first_line(consolidate):
    def make_body(*prices: tuple[int, float]) -> str:
        return make_price_file(
            day(1), *[f"{station_id};GPL;{price};0;x" for station_id, price in prices]
        )

    history_df = consolidate(
        archives=[
            (
                "q1.tar.gz",
                make_tar_gz(
                    [("b.csv", make_body((1, 1.0))), ("a.csv", make_body((1, 1.1)))]
                ),
            )
        ],
        files=[
            ("z", "feed", "p.csv", make_timestamp(1), make_body((1, 2.0), (2, 2.0))),
            ("a", "feed", "p.csv", make_timestamp(5), make_body((2, 2.1), (2, 2.2))),
        ],
        messages=[
            (7, None, envelope("h", make_body((2, 2.1), (3, 3.0))), make_timestamp(9))
        ],
        reports=[
            report(1, line_no, station_id, "GPL", price, is_self=0)
            for line_no, station_id, price in [
                (-5, 3, 4.0),
                (2**62, 4, 4.0),
                (3, 4, 4.1),
            ]
        ],
    )
    assert rows_of(history_df, "station_id", "price", "source", "distinct_prices") == [
        (1, 1.1, "archive", 3),
        (2, 2.1, "file", 3),
        (3, 3.0, "message", 2),
        (4, 4.1, "report", 2),
    ]


def test_identical_body_without_banner_is_kept_for_each_inferred_date(consolidate):
    body = f"{HEADER}\n1;GPL;0.7;1;x;further;fields"
    history_df = consolidate(
        archives=[("q1.tar.gz", make_tar_gz([("export/prices-20240101.csv", body)]))],
        files=[("a", "feed", "prices-latest.csv", make_timestamp(2, 23.9), body)],
        messages=[(0, None, envelope("h", body), make_timestamp(3))],
    )
    expected = [(day(1), "archive"), (day(2), "file"), (day(3), "message")]
    assert rows_of(history_df, "snapshot_date", "source") == expected


def test_unusable_input_is_recorded_and_rerun_is_idempotent(
    spark, tmp_path, consolidate, caplog
):
    # The corrupt archive and malformed message are synthetic test data.
    members = [
        ("latest.csv", f"{HEADER}\n2;GPL;9;1"),
        ("a.csv", make_price_file(day(1), "1;GPL;1;1")),
    ]
    for _ in range(2):
        consolidate(
            archives=[("page.tar.gz", b"<html>"), ("q1.tar.gz", make_tar_gz(members))],
            messages=[(4, None, b"ping", make_timestamp(1))],
        )
        history_df = read_table(spark, f"{tmp_path}/history", PRICE_HISTORY_SCHEMA)
        assert rows_of(history_df) == [(day(1), 1, "GPL", 1, 1.0, "archive", 1)]
        assert rows_of(
            read_table(spark, f"{tmp_path}/history/unusable", UNUSABLE_TEXTS_SCHEMA)
        ) == [
            ("archive", "undated", "q1.tar.gz", "latest.csv", None),
            ("archive", "unreadable", "page.tar.gz", None, None),
            ("message", "not_json", None, None, 4),
        ]
    assert "Left out 3" in caplog.text
    assert {Path(file).parent.name for file in history_df.inputFiles()} == {
        "snapshot_date=2024-01-01"
    }


@pytest.mark.parametrize("rows_per_task", [1, 100])
def test_handles_malformed_and_duplicate_lines_with_and_without_skew(
    consolidate, monkeypatch, rows_per_task
):
    monkeypatch.setattr("fuelcast.operators.joins.ROWS_PER_TASK", rows_per_task)
    # The malformed lines are synthetic test data.
    body = make_price_file(
        day(1), "1;GPL;-0.0;1", "1;GPL;0;1", ";GPL;1;1", "1;;1;1", "1;GPL;NaN;1"
    )
    reports = [
        *[
            report(1, 5, 2, "GPL", 2.5),
            report(1, 6, 2, "GPL", 2.0),
            report(1, 7, 2, "GPL", 3.0),
        ],
        *[report(1, None, 3, "GPL", 1.0), report(1, 8, 3, "GPL", 1.5)],
        report(1, None, 4, "GPL", 1.0),
        report(1, 9, 5, "GPL", 1.0) | {"snapshot_date": None},
        *[
            report(1, 1, 2, "GPL", None),
            report(1, 2, None, "GPL", 1.0),
            report(1, 3, 2, None, 1.0),
        ],
        report(1, 4, 2, "GPL", 1.0, is_self=None),
    ]
    history_df = consolidate(
        files=[("a", "feed", "p.csv", make_timestamp(1), body)], reports=reports * 2
    )
    price_string = F.col("price").cast("string")
    assert rows_of(
        history_df,
        "station_id",
        "snapshot_date",
        price_string,
        "source",
        "distinct_prices",
    ) == [
        (1, day(1), "0.0", "file", 1),
        (2, day(1), "2.5", "report", 3),
        (3, day(1), "1.5", "report", 2),
        (4, day(1), None, "report", 1),
        (5, None, "1.0", "report", 1),
    ]


def test_reconciliation_and_write_share_one_shuffle_and_sort(consolidate, monkeypatch):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    consolidate(reports=[report(1, 0, 1, "GPL", 0.7)])
    post_union_plan = plans[-1].partition("Union")[0]
    assert re.findall(r"- (Exchange|Sort) ", post_union_plan) == ["Sort", "Exchange"]


def test_skewed_station_is_pre_aggregated_before_shuffle(spark, at_scale):
    reports_df = spark.range(0, 1000, numPartitions=4).selectExpr(
        "DATE '2024-01-01' AS snapshot_date",
        "if(id < 900, 0, id) AS station_id",
        "'GPL' AS fuel",
        "1 AS is_self",
        "double(3 - id % 3) AS price",
        "id AS line_no",
    )
    file_lines_df = reports_df.withColumnRenamed("line_no", "position").withColumn(
        "source", F.lit("file")
    )
    reconciled_df = reconcile_prices(file_lines_df.where("position > 0"), reports_df)
    assert (day(1), 0, "GPL", 1, 2.0, "file", 3) in reconciled_df.collect()
    plan_node = reconciled_df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    while plan_node.nodeName() != "ShuffleQueryStage":
        plan_node = plan_node.children().head()
    assert plan_node.getRuntimeStatistics().rowCount().get() == 3 + 2 * 100


def test_empty_sources_produce_empty_history(consolidate):
    assert not rows_of(consolidate())


def test_archives_are_extracted_in_small_arrow_batches(spark, monkeypatch):
    def emit_batch_sizes(batches, schema):
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"member_no": batch.num_rows}], schema)

    monkeypatch.setattr("fuelcast.operators.archives._unpack", emit_batch_sizes)
    # Each synthetic archive is 100 KB of padding.
    name = F.col("id").cast("string")
    payload = F.lpad(name, 100_000, "x").cast("binary").alias("archive_bytes")
    archives_df = (
        spark.newSession()
        .range(0, 200, 1, 1)
        .select(name.alias("archive_name"), payload)
    )
    batch_sizes = [
        size for (size,) in rows_of(extract_csv_members(archives_df), "member_no")
    ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 40
