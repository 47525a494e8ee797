"""Test that approximate aggregations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from fuelcast.plans.dashboard import approx_station_counts
from fuelcast.plans.market import approx_price_percentiles
from fuelcast.plans.shared_sql import DOCUMENTS
from fuelcast.reports import sketches
from tests.builders import day
from tests.comparing import assert_matches_sql, connect, rows_of


@pytest.fixture(params=["medium_dataset", "odd_dataset"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_small_station_counts_are_exact(spark, data_dir):
    exact_counts_sql = f"""
    WITH {DOCUMENTS}
    SELECT brand, coalesce(week, 'all') AS period, count(*) AS documents,
        count(DISTINCT station_id) AS stations
    FROM (SELECT *, strftime(date_trunc('week', snapshot_date), '%Y-%m-%d') AS week FROM documents)
    WHERE brand IS NOT NULL GROUP BY brand, ROLLUP (week)
    """
    assert_matches_sql(
        approx_station_counts(spark, data_dir), exact_counts_sql, connect(data_dir)
    )


def test_large_station_counts_are_within_tolerance_and_ignore_duplicates(spark):
    documents = spark.range(0, 300_000, numPartitions=5).select(
        F.lit("Alfa").alias("brand"),
        (F.col("id") % 200_000).cast("string").alias("station_id"),
        F.when(F.col("id") < 150_000, day(1)).otherwise(day(8)).alias("snapshot_date"),
    )
    estimates = rows_of(
        sketches.estimate_stations_per_brand(documents), "period", "stations"
    )
    assert dict(estimates) == pytest.approx(
        {"2024-01-01": 150_000, "2024-01-08": 150_000, "all": 200_000}, rel=0.03
    )
    duplicated = documents.unionByName(documents).repartition(3)
    assert (
        rows_of(sketches.estimate_stations_per_brand(duplicated), "period", "stations")
        == estimates
    )


def test_percentiles_are_observed_prices_within_rank_error_bounds(spark, data_dir):
    groups_sql = """
    SELECT snapshot_date, fuel, is_self, list(price ORDER BY price) FROM price_reports
    WHERE fuel IS NOT NULL AND is_self IN (0, 1) AND isfinite(price) GROUP BY ALL ORDER BY 1, 2, 3
    """
    expected = connect(data_dir).sql(groups_sql).fetchall()
    estimates = rows_of(approx_price_percentiles(spark, data_dir))
    for row, (*group_key, prices) in zip(estimates, expected, strict=True):
        assert row[:4] == (*group_key, len(prices))
        assert list(row[4:]) == sorted(row[4:])
        for percentile, estimate in zip(sketches.PERCENTILES, row[4:]):
            assert estimate in prices
            assert (
                bisect_left(prices, estimate)
                <= (percentile + 1) / 100 * len(prices) + 1
            )
            assert (
                bisect_right(prices, estimate)
                >= (percentile - 1) / 100 * len(prices) - 1
            )


def test_finds_term_at_frequency_threshold_in_long_tail(spark):
    row_id = F.col("id")
    brand = F.when(row_id % 100 == 0, "spread").when(row_id % 250 == 1, "rare")
    documents = spark.range(0, 50_000, numPartitions=6).select(
        brand.otherwise(row_id.cast("string")).alias("brand")
    )
    with_nulls = documents.unionByName(
        spark.range(200_000).select(F.lit(None).alias("brand"))
    )
    frequent_terms = sketches.find_frequent_terms(with_nulls, ["brand"])
    assert rows_of(frequent_terms) == [("brand", "spread", 500, 50_000)]
