"""Tests for listing and reading raw file directories on executors. All files are synthetic."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fuelcast.operators.sizes import fits_broadcast
from fuelcast.sources import inputs
from fuelcast.sources.inputs import read_price_files, stream_price_files
from fuelcast.streaming.batches import Pace, run_batches
from tests.builders import write_landing_file, make_timestamp
from tests.comparing import rows_of
from tests.interruptions import Interruption


def collect_micro_batches(
    spark, tmp_path, limit=None, after_batch=lambda: None
) -> list[list[str]]:
    """Process all available files and return their bodies grouped by micro-batch."""
    batches, state_dir = [], str(tmp_path / "state")

    def process_batch(files_df, _) -> None:
        batches.append([body for (body,) in rows_of(files_df, "body")])
        after_batch()

    open_stream = partial(
        stream_price_files, spark, str(tmp_path / "landing"), state_dir, limit
    )
    run_batches(open_stream, process_batch, state_dir, Pace(batch_limit=limit))
    return batches


def count_indexed_files(spark) -> int:
    """Return the cumulative number of file statuses Spark has collected on the driver."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


@pytest.mark.parametrize("as_stream", [False, True])
def test_file_listing_is_not_collected_on_driver(spark, tmp_path, as_stream):
    bodies = sorted(map(str, range(40 * max(8, spark.sparkContext.defaultParallelism))))
    for body in bodies:
        write_landing_file(tmp_path / f"landing/{body[-1]}/{body}/prices.csv", body)
    initial_count = count_indexed_files(spark)
    if as_stream:
        assert collect_micro_batches(spark, tmp_path) == [bodies]
    else:
        assert rows_of(read_price_files(spark, str(tmp_path / "landing")), "body") == [
            *zip(bodies)
        ]
    assert count_indexed_files(spark) - initial_count < len(bodies) / 4


def test_small_file_listing_does_not_make_contents_broadcastable(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    write_landing_file(tmp_path / "landing/a/prices.csv", "x" * 1_000_000)
    assert not fits_broadcast(read_price_files(spark, str(tmp_path / "landing")))


def test_limited_batches_process_files_oldest_first_and_exactly_once(spark, tmp_path):
    for hour, name in enumerate(["e", "d", "_c", "b", "a"]):
        write_landing_file(
            tmp_path / "landing/feed" / name, name, make_timestamp(1, hour)
        )
    assert collect_micro_batches(spark, tmp_path, limit=2) == [
        ["d", "e"],
        ["_c", "b"],
        ["a"],
    ]
    assert collect_micro_batches(spark, tmp_path, limit=2) == []


def test_restart_skips_missing_file_and_discovers_new_files(spark, tmp_path):
    def fail_batch() -> None:
        raise Interruption

    for hour, name in enumerate("abcde"):
        write_landing_file(
            tmp_path / "landing/feed" / name, name, make_timestamp(1, hour)
        )
    with pytest.raises(StreamingQueryException, match="Interruption"):
        collect_micro_batches(spark, tmp_path, limit=2, after_batch=fail_batch)
    (tmp_path / "landing/feed/b").rename(tmp_path / "landing/feed/renamed")
    assert collect_micro_batches(spark, tmp_path, limit=2) == [
        ["a"],
        ["c", "d"],
        ["e"],
        ["b"],
    ]


def test_falls_back_to_spark_reader_when_arrow_cannot_access_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(inputs, "is_reachable", lambda *_: False)
    write_landing_file(tmp_path / "landing/feed/a.csv", "a")
    assert rows_of(read_price_files(spark, str(tmp_path / "landing")), "body") == [
        ("a",)
    ]
    assert collect_micro_batches(spark, tmp_path) == [["a"]]
