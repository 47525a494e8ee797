"""Tests for the province price index: consistent results across query plans and minimal shuffles."""

import pytest

from fuelcast import schemas
from fuelcast.operators.cleaning import get_daily_prices
from fuelcast.plans.market import province_price_index
from fuelcast.plans.market_sql import PROVINCE_PRICE_INDEX
from fuelcast.reports import market
from tests.builders import INF, NAN, day, make_df, report, make_station
from tests.comparing import assert_matches_sql, connect, rows_of


@pytest.fixture(params=[None, "ROWS_PER_TASK", "_USUAL_DISTINCT_PRICES"])
def exceeded_limit(request, monkeypatch, at_scale) -> str | None:
    """Leave both size thresholds unchanged, or set one to zero to force the large-province plan."""
    if request.param:
        monkeypatch.setattr(market, request.param, 0)
    return request.param


def collect_province_index(
    spark, reports: list[dict], stations: list[dict]
) -> list[tuple]:
    daily_prices_df = get_daily_prices(make_df(spark, schemas.PRICE_REPORTS, reports))
    return rows_of(
        market.compute_province_index(
            daily_prices_df, make_df(spark, schemas.REGISTRY, stations)
        )
    )


def test_small_provinces_are_shuffled_once_after_join(spark, small_dataset, at_scale):
    index_df = province_price_index(spark, small_dataset)
    plan = index_df._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Join [station_id")[0].count("Exchange ") == 1
    assert_matches_sql(index_df, PROVINCE_PRICE_INDEX, connect(small_dataset))


def test_only_large_provinces_are_ranked_in_bands(spark, odd_dataset, exceeded_limit):
    index_df = province_price_index(spark, odd_dataset)
    plan = index_df._jdf.queryExecution().executedPlan().toString()
    assert ("band#" in plan) == bool(exceeded_limit)
    assert_matches_sql(index_df, PROVINCE_PRICE_INDEX, connect(odd_dataset))


def test_index_ignores_invalid_and_duplicate_rows(spark, exceeded_limit):
    provinces = [
        (1, "A"),
        (1, "B"),
        (2, "A"),
        (3, "A"),
        (4, "A"),
        (5, None),
        (5, "A"),
        (6, ""),
    ]
    stations = [
        make_station(row_no, station, province=name)
        for row_no, (station, name) in enumerate(provinces)
    ]
    invalid_prices = [
        (1, None),
        (1, NAN),
        (1, INF),
        (1, 0.0),
        (None, 9.0),
        (5, 9.0),
        (7, 9.0),
    ]
    prices = [
        *invalid_prices,
        (1, 1.0),
        (1, 9.0),
        (2, 1.0),
        (3, 2.0),
        (4, 4.0),
        (6, 3.0),
    ]
    reports = [
        report(1, line_no, station, "Benzina", price)
        for line_no, (station, price) in enumerate(prices)
    ]
    assert collect_province_index(spark, reports * 2, stations * 2) == [
        (day(1), "", "Benzina", 1, 3.0, 3.0, 3.0, 3.0),
        (day(1), "A", "Benzina", 4, 1.0, 4.0, 2.0, 1.5),
    ]


def test_empty_tables_produce_empty_index(spark, at_scale):
    assert not collect_province_index(spark, [report(1, 0, 1, "Benzina", 1.0)], [])
    assert not collect_province_index(spark, [], [make_station(0, 1, province="A")])
