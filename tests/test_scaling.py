"""Test skew handling, distributed operators and physical query plans."""

import itertools
import statistics
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelcast.operators.components import with_component
from fuelcast.operators.joins import join_lookup, salted_join
from fuelcast.operators.quantiles import median, value_counts, with_cumulative_counts
from fuelcast.operators.ranking import with_global_row_number
from fuelcast.plans import dashboard, forecasts, market
from tests.builders import make_df
from tests.comparing import assert_same_rows, rows_of


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows share one key and a few have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 50 != 1, row_id % 400)
    return spark.range(0, 6000, numPartitions=40).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("first_key", [0, 2])
def test_salted_join_matches_unsalted_join(spark, skewed, how, first_key):
    keys = [first_key, None, *range(first_key, 300, 2)]
    lookup = make_df(spark, "row int, key bigint", enumerate(keys))
    salted = salted_join(skewed, lookup, ["key"], how, rows_per_task=50)
    assert rows_of(salted) == rows_of(skewed.join(lookup, "key", how))


@pytest.mark.parametrize(("hot_key", "how"), [(0, "inner"), (None, "left")])
def test_hot_key_is_distributed_across_partitions(
    spark, skewed, at_scale, hot_key, how
):
    joined = join_lookup(
        skewed.replace(0, hot_key), spark.range(400).toDF("key"), ["key"], how
    )
    partition_sizes = [
        size for _, size in rows_of(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_only_small_lookups_are_broadcast(spark, skewed):
    for size, is_broadcast in ((400, True), (10**9, False)):
        joined = join_lookup(skewed, spark.range(size).toDF("key"), ["key"], "left")
        assert ("Broadcast" in get_query_plan(joined)) == is_broadcast


def test_bucketed_ranking_produces_exact_medians(spark, at_scale):
    rng = Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in range(501)],
        "close": [1.8 + rng.random() * 1e-4 for _ in range(400)],
        "around zero": [-5e-324, -0.0, 0.0, 0.0, 5e-324, -1.0],
        "negative": [-3.0, -2.0, -2.0, -1.0, -0.5],
        "single": [7.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    counts = value_counts(make_df(spark, "name string, v double", rows), ["name"], "v")
    assert rows_of(
        with_cumulative_counts(counts, ["name"]).groupBy("name").agg(median())
    ) == sorted((name, statistics.median(values)) for name, values in groups.items())


def test_global_row_numbers_are_consecutive_across_range_partitions(spark, at_scale):
    df = spark.range(0, 1000, numPartitions=7).withColumn("rank", F.col("id") % 3)
    expected = sorted(range(1000), key=lambda row_id: (-(row_id % 3), row_id))
    numbered = with_global_row_number(df, [F.desc("rank"), "id"])
    assert rows_of(numbered, "place", "id") == list(enumerate(expected, start=1))


def test_connected_components_handle_long_chains_with_small_arrow_batches(
    spark, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    shuffled = Random(4).sample(range(1000, 1600), 600)
    components = [list(range(600)), shuffled, [-5, -6], [5000]]
    edges = [edge for chain in components for edge in itertools.pairwise(chain)] + [
        (5000, 5000)
    ]
    nodes = make_df(spark, "node bigint", zip(itertools.chain(*components)))
    labelled = with_component(
        nodes, "node", make_df(spark, "a bigint, b bigint", edges)
    )
    actual = labelled.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert_same_rows(
        rows_of(actual, "nodes"), [(sorted(chain),) for chain in components]
    )


def test_forecast_avoids_python_udfs_and_pushes_down_filters(spark, small_dataset):
    plan = get_query_plan(forecasts.next_day_forecast(spark, small_dataset))
    for predicate in (
        "EqualTo(station_type,Stradale)",
        "EqualTo(is_self,1)",
        "In(fuel, [Benzina",
    ):
        assert predicate in plan
    for unexpected in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "reported_at",
        "address",
    ):
        assert unexpected not in plan


def test_dashboard_pushes_down_time_range_filter(spark, small_dataset):
    plan = get_query_plan(dashboard.fuel_price_timeline(spark, small_dataset))
    assert (
        "GreaterThanOrEqual(scored_at," in plan
        and "StringStartsWith(index_name" in plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_dataset):
    assert "row_number(), 5, Partial" in get_query_plan(
        market.cheapest_stations(spark, small_dataset)
    )
