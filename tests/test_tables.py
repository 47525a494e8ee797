"""Tests for table storage and scratch space."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fuelcast.sources import paths
from fuelcast.sources.inputs import read_table, stream_table
from fuelcast.sources.scratch import (
    cached,
    materialize,
    materialized_briefly,
    new_scratch_path,
)
from fuelcast.sources.table import KeyedTable, Table, build_folder_glob
from fuelcast.streaming.batches import AVAILABLE_NOW, Pace, run_batches
from tests.builders import make_df, write_rows
from tests.comparing import rows_of

SCHEMA = "id bigint, version int"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA)


def simulate_incomplete_write(table: Table) -> None:
    """Delete the latest write's _SUCCESS marker, as if the job had failed before committing."""
    max(Path(table.path).glob("*/_SUCCESS")).unlink()


def test_unwritten_table_reads_as_empty(table):
    assert not table.exists()
    assert table.read().dtypes == [("id", "bigint"), ("version", "int")]
    assert not rows_of(table.read())
    table.create()
    assert table.exists() and not rows_of(table.read())


def test_labelled_append_is_idempotent(table, rows):
    table.append(rows((1, 1)), "first")
    table.append(rows((2, 1)), "second")
    assert rows_of(table.append(rows((3, 1)), "second")) == [(2, 1)]
    assert rows_of(table.read()) == [(1, 1), (2, 1)]
    assert rows_of(table.read(before="second")) == [(1, 1)]


def test_reader_keeps_snapshot_after_replace(table, rows):
    table.append(rows((1, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("version", F.lit(2)))
    assert rows_of(snapshot_df) == [(1, 1)]
    assert rows_of(table.read()) == [(1, 2)]


def test_failed_replace_preserves_existing_rows(table, rows):
    table.replace(rows((1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("version", F.raise_error("lost").cast("int"))
        )
    assert rows_of(table.read()) == [(1, 1)]


def test_incomplete_write_is_ignored_and_can_be_retried(table, rows):
    table.append(rows((1, 1)), "batch")
    simulate_incomplete_write(table)
    assert not rows_of(read_table(table.spark, table.path, SCHEMA))
    table.append(rows((1, 1)), "batch")
    assert rows_of(table.read()) == [(1, 1)]
    assert len(table.unused_folders()) == 1


def collect_streamed_rows(table: Table, state: Path) -> list[tuple]:
    """Process available writes and return all rows streamed so far with this state directory."""
    sink = Table(table.spark, str(state / "copy"), SCHEMA)
    open_stream = partial(stream_table, table.spark, table.path, SCHEMA, str(state))
    run_batches(open_stream, sink.append, str(state), AVAILABLE_NOW)
    return rows_of(sink.read())


def test_stream_reads_appends_incrementally(table, rows, tmp_path):
    for batch_id in (1, 2, 2):
        table.append(rows((batch_id, 1)), f"batch-{batch_id}")
        streamed_rows = collect_streamed_rows(table, tmp_path / "state")
    assert streamed_rows == [(1, 1), (2, 1)]


def test_stream_reads_only_committed_writes(table, rows, tmp_path):
    table.append(rows((1, 1)), "batch")
    simulate_incomplete_write(table)
    assert not collect_streamed_rows(table, tmp_path / "state")
    table.append(rows((1, 1)), "batch")
    table.append(rows((2, 1)), "slow")
    simulate_incomplete_write(table)
    assert collect_streamed_rows(table, tmp_path / "state") == [(1, 1)]
    (max(Path(table.path).iterdir()) / "_SUCCESS").touch()
    assert collect_streamed_rows(table, tmp_path / "state") == [(1, 1), (2, 1)]


def test_stream_skips_superseded_writes_and_fails_after_replace(table, rows, tmp_path):
    for version in (1, 2):
        table.replace(rows((1, version)))
    assert collect_streamed_rows(table, tmp_path / "state") == [(1, 2)]
    table.replace(rows((1, 3)))
    with pytest.raises(RuntimeError, match="was replaced"):
        collect_streamed_rows(table, tmp_path / "state")
    assert collect_streamed_rows(table, tmp_path / "new state") == [(1, 3)]


def test_batch_limit_preserves_write_boundaries_and_order(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by=["id"])
    writes = [[(1, 1), (2, 1), (3, 1)], [(1, 2), (2, 2)], [(3, 3)]]
    table.create()
    for records in writes:
        table.append(rows(*records))
    state, batches = str(tmp_path / "state"), []
    run_batches(
        partial(stream_table, spark, table.path, SCHEMA, state, max_files=1),
        lambda batch_df, label: batches.append(rows_of(batch_df)),
        state,
        Pace(batch_limit=1),
    )
    assert batches == writes


def test_partitioned_table_supports_streaming_and_partition_pruning(
    spark, rows, tmp_path
):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by=["version"])
    table.append(rows((1, 1), (2, 2)))
    table.append(rows((3, 2), (4, 3)))
    assert collect_streamed_rows(table, tmp_path / "state") == rows_of(table.read())
    pruned_df = table.read(partitions=[2, 9])
    assert rows_of(pruned_df) == [(2, 2), (3, 2)] and len(pruned_df.inputFiles()) == 2
    assert not rows_of(table.read(partitions=[]))


def test_folder_glob_collapses_consecutive_writes_into_prefixes():
    folders = [f"t/write={write_id:010d}-added-" for write_id in range(9, 201)]
    assert build_folder_glob(folders[:11]) == "write={0000000009,000000001}*"
    assert build_folder_glob(folders[91:]) == "write={00000001,0000000200}*"


def test_micro_batch_cleans_up_only_its_own_scratch_files(table, rows, tmp_path):
    def input_file_exists(df) -> bool:
        return paths.is_file(table.spark, df.inputFiles()[0])

    def process_batch(batch_df, label) -> None:
        scratch_dfs.append(materialize(batch_df, "test"))
        assert input_file_exists(scratch_dfs[-1])

    scratch_dfs = [materialize(table.append(rows((1, 1))), "test")]
    state = str(tmp_path / "state")
    open_stream = partial(stream_table, table.spark, table.path, SCHEMA, state)
    run_batches(open_stream, process_batch, state, AVAILABLE_NOW)
    assert list(map(input_file_exists, scratch_dfs)) == [True, False]


def test_unused_folders_excludes_snapshot_needed_for_retry(table, rows):
    for batch_id in range(3):
        table.replace(rows((batch_id, 1)), f"batch-{batch_id}")
    assert [folder[-7:] for folder in table.unused_folders()] == ["batch-0"]


def test_plain_parquet_is_not_treated_as_empty_table(spark, table, rows):
    file_path = write_rows(f"{table.path}/history.parquet", SCHEMA, [(1, 1)])
    for location in (table.path, file_path):
        assert rows_of(read_table(spark, location, SCHEMA)) == [(1, 1)]
        with pytest.raises(ValueError, match="plain Parquet"):
            Table(spark, location, SCHEMA).read()
    with pytest.raises(ValueError, match="plain Parquet"):
        table.append(rows((2, 1)))


def test_append_rejects_missing_column_and_invalid_label(table, rows):
    with pytest.raises(ValueError, match="version"):
        table.append(rows((1, 1)).drop("version"))
    with pytest.raises(ValueError, match="label"):
        table.append(rows((1, 1)), "../elsewhere")


@pytest.mark.parametrize("merge_after", [None, 2])
def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(
    spark, tmp_path, merge_after
):
    schema = f"{SCHEMA}, note string"
    table_options = {"key": ["id"], "version": ["version"], "merge_after": merge_after}
    table = KeyedTable(spark, str(tmp_path), schema, **table_options)
    table.upsert(make_df(spark, schema, [(1, 5, "a"), (2, 1, "a")]))
    table.upsert(make_df(spark, schema, [(2, 1, "b"), (3, 1, "b")]))
    table.upsert(make_df(spark, schema, [(1, 4, "c"), (3, 1, "c")]))
    assert rows_of(table.read()) == [(1, 5, "a"), (2, 1, "b"), (3, 1, "c")]
    assert rows_of(read_table(spark, table.path, "note string")) == [
        ("a",),
        ("b",),
        ("c",),
    ]
    assert len(table.folders()) == (1 if merge_after else 3)


def test_small_cached_batch_is_written_as_single_file(spark, table):
    with cached(make_df(spark, SCHEMA, enumerate(range(100))).distinct()) as batch_df:
        assert len(table.append(batch_df).inputFiles()) == 1
    assert not batch_df.is_cached
    assert (
        spark.conf.get("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning")
        == "false"
    )


def test_materialize_writes_to_checkpoint_dir(spark, rows):
    files = materialize(rows((1, 1)), "test").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_temporary_result_is_deleted_but_derived_result_persists(spark, rows):
    with materialized_briefly(rows((1, 1)), "test") as temp_df:
        derived_df = materialize(temp_df, "test")
        temp_file = temp_df.inputFiles()[0]
    assert not paths.is_file(spark, temp_file) and rows_of(derived_df) == [(1, 1)]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "test")
