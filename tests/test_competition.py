"""Tests for nearby-station search and local markets in dense clusters, against all-pairs SQL."""

from random import Random

import pytest
from pyspark.sql import functions as F

from fuelcast.operators.neighbours import SiteIndex
from fuelcast.plans import market, market_sql
from fuelcast.sources.dataset import REGISTRY, REPORTS
from tests.builders import make_df, report, make_station, write_rows
from tests.comparing import assert_matches_sql, connect, rows_of

SITES_SCHEMA = "layer int, lat double, lon double, weight bigint, value double"


def generate_random_points(
    rng: Random, count: int, lat: float, lon: float, span_degrees: float
) -> list:
    return [
        (lat + rng.uniform(0, span_degrees), lon + rng.uniform(0, span_degrees))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def crowded_dataset(spark, tmp_path_factory) -> str:
    rng = Random(6)
    positions = [
        *generate_random_points(rng, 200, 41.9, 12.5, 0.002),
        # Place a cluster at roughly each search radius from the first, so only some pairs are in range.
        *generate_random_points(rng, 100, 41.9105, 12.5, 0.001),
        *generate_random_points(rng, 100, 41.927, 12.5, 0.002),
        *[(41.901, 12.501)] * 150,
        *generate_random_points(rng, 150, 41.8, 12.4, 0.2),
        *[(-30 + step * 0.008, 20.0) for step in range(60)],
        *[(5.0, lon) for lon in (179.996, 180.0, -180.0, -179.997, -179.98)],
        *[(89.998, lon) for lon in (-120.0, 0.0, 110.0)],
    ]
    station_ids = rng.sample(range(10_000), len(positions))
    stations = [
        make_station(n, station_ids[n], lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(positions)
    ]
    fuels = ["Benzina"] * 4 + ["Gasolio"]
    prices = [
        report(1, n, station_id, rng.choice(fuels), rng.randint(170, 190) / 100)
        for n, station_id in enumerate(station_ids)
    ]
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    write_rows(REGISTRY.path(data_dir), REGISTRY.schema, stations)
    write_rows(REPORTS.path(data_dir), REPORTS.schema, prices)
    return data_dir


def test_cheaper_station_nearby_matches_sql_on_dense_clusters(spark, crowded_dataset):
    result_df = market.cheaper_station_nearby(spark, crowded_dataset)
    assert_matches_sql(
        result_df, market_sql.CHEAPER_STATION_NEARBY, connect(crowded_dataset)
    )


def test_local_markets_match_sql_on_dense_clusters_and_chains(spark, crowded_dataset):
    result_df = market.local_markets(spark, crowded_dataset)
    assert_matches_sql(result_df, market_sql.LOCAL_MARKETS, connect(crowded_dataset))


def test_dense_cluster_search_avoids_cartesian_product(spark):
    rng, num_sites = Random(8), 3000
    site_rows = [
        (0, *point, 1, rng.random())
        for point in generate_random_points(rng, num_sites, 45.0, 9.0, 0.005)
    ]
    sites = make_df(spark, SITES_SCHEMA, site_rows)
    probes = sites.select("layer", "lat", "lon", F.col("value").alias("price"))
    index = SiteIndex(sites, radius_km=3)

    [(row_count, total_weight)] = rows_of(
        index.within(probes).agg(F.count("*"), F.sum("near_weight"))
    )
    assert total_weight == num_sites**2
    assert row_count < num_sites**2 / 20
    assert index.nearest_below(probes, "price").count() < num_sites**2 / 20


def test_rejects_radius_unsupported_by_grid(spark):
    with pytest.raises(ValueError):
        SiteIndex(make_df(spark, SITES_SCHEMA, []), radius_km=0)
