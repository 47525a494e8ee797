"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fuelcast.operators import joins, sizes
from fuelcast.session import build_session
from tests.odd_dataset import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone far from UTC, to catch time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_datasets() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dataset(sample_datasets) -> str:
    """Return the path to the smallest sample dataset."""
    return str(sample_datasets / "sf0.001")


@pytest.fixture(scope="session")
def medium_dataset(sample_datasets) -> str:
    """Return the path to a sample dataset large enough for model training."""
    return str(sample_datasets / "sf0.01")


@pytest.fixture(scope="session")
def odd_dataset(spark, tmp_path_factory) -> str:
    """Write a small dataset with many edge-case rows and return its path."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def at_scale(configure, monkeypatch) -> None:
    """Force operators to use the query plans they would choose for very large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(sizes, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 10)


@pytest.fixture
def places(tmp_path) -> Callable[..., dict[str, str]]:
    """Return a factory for keyword arguments that map each name to its own temporary path."""
    return lambda *names: {name: str(tmp_path / name) for name in names}
