"""Competition analysis based on the distance between stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.fuels import fuel_code, fuel_name
from fuelcast.functions.geo import is_valid_location
from fuelcast.operators.components import with_component
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.neighbours import SiteIndex
from fuelcast.operators.registry import get_station_attributes
from fuelcast.sources.scratch import materialize

_SITE_KEYS = ["layer", "lat", "lon"]


def get_station_positions(registry: DataFrame) -> DataFrame:
    """Return the stations whose first registry row has valid coordinates."""
    return get_station_attributes(registry, "lat", "lon").where(
        is_valid_location(F.col("lat"), F.col("lon"))
    )


def find_nearest_cheaper_station(
    daily_prices: DataFrame, registry: DataFrame, radius_km: float = 3.0
) -> DataFrame:
    """Count competitors (`rivals`) in the radius and find the nearest with a lower latest price.

    Returns one row per station and fuel. Stations with the same coordinates are indexed as one
    site, and those that also have the same price share a single index probe.
    """
    latest_prices = daily_prices.groupBy("station_id", fuel_code().alias("layer")).agg(
        F.max_by("price", "snapshot_date").alias("price")
    )
    stations = materialize(
        latest_prices.join(get_station_positions(registry), "station_id"), "stations"
    )
    probe_keys = [*_SITE_KEYS, "price"]
    offers = stations.groupBy(*probe_keys).agg(
        F.count("*").alias("stations"), F.min("station_id").alias("station_id")
    )
    index = SiteIndex(materialize(_aggregate_sites(offers), "priced-sites"), radius_km)
    probes = offers.select(*probe_keys)

    cheaper_offer = F.array_min(
        F.filter("site.offers", lambda offer: offer["price"] < F.col("price"))
    )
    candidate = F.struct(
        "distance_km",
        cheaper_offer["station_id"].alias("cheaper_station_id"),
        cheaper_offer["price"].alias("cheaper_price"),
    )
    candidates = index.nearest_below(probes, "price").select(
        *probe_keys, candidate.alias("cheaper")
    )
    nearest = candidates.groupBy(*probe_keys).agg(F.min("cheaper").alias("cheaper"))
    competitor_counts = (
        index.within(probes)
        .groupBy(*probe_keys)
        .agg((F.sum("near_weight") - 1).alias("rivals"))
    )
    return join_lookup(
        stations, competitor_counts.join(nearest, probe_keys, "left"), probe_keys
    ).select(
        "station_id",
        fuel_name("layer").alias("fuel"),
        "price",
        "rivals",
        "cheaper.cheaper_station_id",
        "cheaper.cheaper_price",
        "cheaper.distance_km",
    )


def assign_markets(registry: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Assign each station to a market: a connected component of stations linked within the radius.

    The graph's nodes are small grid cells whose stations are all within the radius of each other,
    which keeps the number of edges per node low regardless of station density.
    """
    stations = materialize(
        get_station_positions(registry).withColumn("layer", F.lit(0)), "positions"
    )
    sites = stations.groupBy(*_SITE_KEYS).agg(
        F.count("*").alias("weight"), F.lit(0).alias("value")
    )
    index = SiteIndex(sites, radius_km)
    edges = index.within(sites.select(*_SITE_KEYS)).select(
        index.patch().alias("a"), F.col("near_patch").alias("b")
    )
    station_cells = stations.select("station_id", index.patch().alias("patch"))
    members = materialize(
        with_component(station_cells, "patch", edges), "market-members"
    )
    markets = members.groupBy("component").agg(
        F.min("station_id").alias("market_id"), F.count("*").alias("market_size")
    )
    return join_lookup(members, markets, ["component"]).select(
        "station_id", "market_id", "market_size"
    )


def _aggregate_sites(offers: DataFrame) -> DataFrame:
    """Aggregate to one row per site, with its minimum price as `value` and its candidate `offers`.

    Ties are broken by lowest station ID, so an offer is a candidate only if no cheaper offer at
    the same site has a lower ID.
    """
    running_min_id = F.min("station_id").over(
        Window.partitionBy(*_SITE_KEYS).orderBy("price")
    )
    candidate_offer = F.when(
        F.col("station_id") == running_min_id, F.struct("station_id", "price")
    )
    return (
        offers.withColumn("offer", candidate_offer)
        .groupBy(*_SITE_KEYS)
        .agg(
            F.sum("stations").alias("weight"),
            F.min("price").alias("value"),
            F.collect_list("offer").alias("offers"),
        )
    )
