"""Test that streaming results are consistent across micro-batches, restarts and batch retries."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fuelcast import schemas
from fuelcast.jobs.history import compact_pairs
from fuelcast.plans import streams_sql as sql
from fuelcast.sources.dataset import (
    FILES,
    MESSAGES,
    PAIRS,
    REGISTRY,
    REPORTS,
    SERVED,
    DatasetTable,
)
from fuelcast.sources.inputs import read_table, stream_table
from fuelcast.sources.stores import ModelStore, PairStore
from fuelcast.sources.table import KeyedTable, Table
from fuelcast.streaming import intake, landing, prices, upkeep
from fuelcast.streaming.batches import Pace, run_batches
from tests.builders import (
    NAN,
    day,
    append_stream_file,
    envelope,
    make_df,
    write_landing_file,
    make_timestamp,
    make_price_file,
    report,
)
from tests.comparing import assert_matches_sql, connect, rows_of
from tests.interruptions import (
    Interruption,
    run_with_interruptions,
    run_with_lost_caches,
)

ONE_FILE_PER_BATCH = Pace(batch_limit=1)


@dataclass(frozen=True)
class StreamingCase:
    """A streaming job, its input and the required sort order. Input is shuffled if none is set."""

    job: Callable
    source: str
    table: DatasetTable
    expected: str
    order: tuple[str, ...] = ()
    outputs: tuple[str, ...] = ("output",)


CASES = [
    StreamingCase(
        intake.clean_prices, "topic", MESSAGES, sql.STREAM_CLEAN_PRICES, ("message_id",)
    ),
    StreamingCase(
        intake.drop_recent_repeats,
        "topic",
        MESSAGES,
        sql.STREAM_DEDUP_WITH_EXPIRY,
        ("received_at", "message_id"),
    ),
    StreamingCase(
        landing.apply_corrections, "landing", FILES, sql.STREAM_APPLY_CORRECTIONS
    ),
    StreamingCase(
        prices.keep_latest_prices, "reports", REPORTS, sql.STREAM_LATEST_PRICES
    ),
    StreamingCase(
        prices.keep_daily_stats,
        "reports",
        REPORTS,
        sql.STREAM_DAILY_PRICE_STATS,
        outputs=("output", "late_lines"),
    ),
    StreamingCase(
        prices.alert_on_jumps,
        "reports",
        REPORTS,
        sql.STREAM_PRICE_JUMP_ALERTS,
        ("ingested_at", "snapshot_date", "line_no"),
    ),
    StreamingCase(prices.track_outages, "reports", REPORTS, sql.STREAM_STATION_OUTAGES),
    StreamingCase(
        upkeep.keep_timeline, "serving", SERVED, sql.STREAM_DASHBOARD_TIMELINE
    ),
    StreamingCase(
        upkeep.track_accuracy, "serving", SERVED, sql.STREAM_FORECAST_ACCURACY
    ),
    StreamingCase(
        upkeep.update_models,
        "pairs",
        PAIRS,
        sql.STREAM_UPDATE_MODELS,
        outputs=("model_store",),
    ),
]


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox.parquet")


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.job.__name__)
def test_incremental_runs_with_failures_match_batch_result(
    spark, odd_dataset, inbox, places, case
):
    rows = pq.read_table(case.table.path(odd_dataset)).to_pylist()
    rows.sort(key=lambda row: [row[name] for name in case.order])
    job = partial(
        case.job, spark, **{case.source: inbox}, **places("state", *case.outputs)
    )
    if case.job is intake.clean_prices:
        job = partial(job, registry=REGISTRY.path(odd_dataset))
    chunk_size = len(rows) // 3

    append_stream_file(inbox, case.table.schema, rows[:chunk_size])
    job()
    append_stream_file(inbox, case.table.schema, rows[chunk_size:-chunk_size])
    run_with_interruptions(job)
    append_stream_file(inbox, case.table.schema, [])
    append_stream_file(inbox, case.table.schema, rows[-chunk_size:])
    result = run_with_lost_caches(partial(job, pace=ONE_FILE_PER_BATCH)).drop(
        "fetched_at"
    )
    assert_matches_sql(result, case.expected, connect(odd_dataset))


def test_processing_time_trigger_waits_for_new_input(spark, tmp_path, inbox):
    processed_rows = []

    def process_batch(batch, label) -> None:
        processed_rows.extend(rows_of(batch))
        if len(processed_rows) == 2:
            raise Interruption
        append_stream_file(inbox, "number int", [(2,)])

    append_stream_file(inbox, "number int", [(1,)])
    state_dir = str(tmp_path / "state")
    open_stream = partial(stream_table, spark, inbox, "number int", state_dir)
    with pytest.raises(StreamingQueryException, match="Interruption"):
        run_batches(
            open_stream, process_batch, state_dir, Pace(interval="100 milliseconds")
        )
    assert processed_rows == [(1,), (2,)]


def test_files_are_ingested_regardless_of_modification_time(spark, tmp_path, places):
    job = partial(
        landing.apply_corrections, spark, **places("landing", "output", "state")
    )
    write_landing_file(
        tmp_path / "landing/a/30.csv",
        make_price_file(day(30), "1;Benzina;1.3;1;x"),
        make_timestamp(30),
    )
    job()
    write_landing_file(
        tmp_path / "landing/a/1.csv",
        make_price_file(day(1), "1;Benzina;1.1;1;x"),
        make_timestamp(1),
    )
    write_landing_file(
        tmp_path / "landing/a/2.csv.tmp",
        make_price_file(day(2), "1;Benzina;1.2;1;x"),
        make_timestamp(31),
    )
    assert rows_of(job(), "file_name", "price") == [("1.csv", 1.1), ("30.csv", 1.3)]


def test_deduplication_state_expires_after_exactly_two_days(
    spark, tmp_path, inbox, places
):
    arrivals = [("a", 0), ("old", 1), ("a", 48), ("a", 96), ("a", 144.001)]
    messages = [
        (offset, None, envelope(file_hash, ""), make_timestamp(1, hours))
        for offset, (file_hash, hours) in enumerate(arrivals)
    ]
    append_stream_file(inbox, schemas.MESSAGES, messages[:3])
    append_stream_file(inbox, schemas.MESSAGES, messages[3:])
    deduplicated = intake.drop_recent_repeats(
        spark, topic=inbox, pace=ONE_FILE_PER_BATCH, **places("output", "state")
    )
    assert rows_of(deduplicated, "message_id") == [(0,), (1,), (4,)]
    assert rows_of(
        read_table(spark, f"{tmp_path}/state/recent_hashes", "hash string")
    ) == [("a",)]


def test_late_records_are_quarantined_once(spark, tmp_path, inbox, places):
    late_record = {
        **report(1, 1, 7, "Benzina", 9.0),
        "ingested_at": make_timestamp(1, 72),
    }
    append_stream_file(
        inbox,
        schemas.PRICE_REPORTS,
        [report(1, 0, 7, "Benzina", 1.8), late_record, late_record],
    )
    append_stream_file(inbox, schemas.PRICE_REPORTS, [late_record])
    stats = prices.keep_daily_stats(
        spark,
        reports=inbox,
        pace=ONE_FILE_PER_BATCH,
        **places("output", "late_lines", "state"),
    )
    assert rows_of(stats) == [(day(1), "Benzina", 1, 1, 1.8, 1.8, 1.8)]
    quarantined = read_table(spark, str(tmp_path / "late_lines"), schemas.PRICE_REPORTS)
    assert rows_of(quarantined, "station_id", "line_no", "price") == [(7, 1, 9.0)]


def test_writes_only_changed_models_and_deletes_stale_models(
    spark, tmp_path, inbox, places
):
    append_stream_file(inbox, schemas.PAIRS, [(1, 0, 0, 1.7, 1.8), (2, 0, 0, 1.7, 1.9)])
    append_stream_file(inbox, schemas.PAIRS, [(2, 0, 182, NAN, None)])
    paths = places("model_store", "state")
    models = upkeep.update_models(
        spark, pairs=inbox, trim_after=1, pace=ONE_FILE_PER_BATCH, **paths
    )
    assert rows_of(models) == [(1, 0, 1, 0, 0.0, 1.8)]

    store = ModelStore(spark, paths["model_store"])
    assert rows_of(store.read_write(store.labels()[-1]), "station_id", "n") == [(2, 0)]
    retained_pairs = read_table(
        spark, str(tmp_path / "state/recent_pairs"), schemas.PAIRS
    )
    assert rows_of(retained_pairs, "station_id", "seq") == [(1, 0), (2, 182)]


def test_models_count_each_pair_once_after_backfills_and_compaction(
    spark, tmp_path, places
):
    store = PairStore(spark, str(tmp_path / "pairs"))
    for _ in range(2):
        store.replace(
            make_df(spark, schemas.PAIRS, [(1, 0, 0, 1.7, 1.8), (1, 0, 1, 1.8, 1.9)])
        )
    compact_pairs(spark, pair_store=store.path)
    models = upkeep.update_models(spark, **places("pairs", "model_store", "state"))
    assert rows_of(models, "n") == [(2,)]


def test_state_is_filtered_to_batch_keys_before_shuffle(spark, tmp_path):
    state = KeyedTable(spark, str(tmp_path), "id bigint, write_no int", key=["id"])
    for write_no in range(2):
        state.upsert(spark.range(5000).selectExpr("id", f"{write_no} AS write_no"))
    filtered_state = state.read(keys=spark.range(2))
    assert rows_of(filtered_state) == [(0, 1), (1, 1)]
    plan = filtered_state._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_seen_files_state_is_compacted_periodically(spark, tmp_path, inbox):
    for i in range(20):
        files = [(2 * i, f"new {i}"), (2 * i + 1, f"new {i // 2}")]
        messages = [
            (offset, None, envelope(file_hash, ""), make_timestamp(1))
            for offset, file_hash in files
        ]
        append_stream_file(inbox, schemas.MESSAGES, messages)
    state_dir = str(tmp_path / "state")
    processed_ids = []
    folder_counts = []

    def record_batch(files, label) -> None:
        processed_ids.extend(rows_of(files, "message_id"))
        folder_counts.append(
            len(Table(spark, f"{state_dir}/seen_files", "hash string").folders())
        )

    intake.for_each_new_file(spark, inbox, record_batch, state_dir, ONE_FILE_PER_BATCH)
    assert processed_ids == [(2 * i,) for i in range(20)]
    assert folder_counts == [*range(17), 1, 2, 3]
