"""Price levels by province, brand, road type and service mode."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.fuels import is_main_fuel
from fuelcast.functions.numbers import is_positive
from fuelcast.functions.times import week_start
from fuelcast.operators.cleaning import DAILY_KEY
from fuelcast.operators.joins import ROWS_PER_TASK, join_lookup
from fuelcast.operators.quantiles import median, value_counts, with_cumulative_counts
from fuelcast.operators.ranking import top_rows_per_group
from fuelcast.operators.registry import (
    MOTORWAY,
    ROAD,
    is_road_station,
    get_station_attributes,
)
from fuelcast.operators.sizes import fits_one_task

_PROVINCE_DAY = ["snapshot_date", "province", "fuel"]
# Prices are quoted to a tenth of a cent and span about half a euro on any given day.
_USUAL_DISTINCT_PRICES = 500


def compute_province_index(daily_prices: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute station count and min, max, mean and median price per day, province and fuel."""
    province_prices = daily_prices.join(
        _get_stations_with_province(registry), "station_id"
    )
    if not fits_one_task(province_prices) and _has_small_provinces(registry):
        return _compute_index_single_shuffle(province_prices)
    ranked = with_cumulative_counts(
        value_counts(province_prices, _PROVINCE_DAY, "price"), _PROVINCE_DAY
    )
    return ranked.groupBy(*_PROVINCE_DAY).agg(
        F.sum("count").alias("stations"),
        F.min("value").alias("min_price"),
        F.max("value").alias("max_price"),
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean_price"),
        median().alias("median_price"),
    )


def get_cheapest_road_stations(
    daily_prices: DataFrame, registry: DataFrame, size: int = 5
) -> DataFrame:
    """Return the cheapest road stations per day, province and fuel, breaking ties by lowest ID."""
    stations = _get_stations_with_province(
        registry, "station_type", "brand", "municipality"
    )
    road_prices = daily_prices.join(stations.where(is_road_station()), "station_id")
    ranked = top_rows_per_group(
        road_prices, _PROVINCE_DAY, ["price", "station_id"], size
    )
    return ranked.select(
        *_PROVINCE_DAY, "place", "station_id", "price", "brand", "municipality"
    )


def compute_brand_price_ratios(
    daily_prices: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the mean ratio of price to the province's daily mean, per brand and fuel.

    Brand names are normalized by trimming spaces and converting to upper case.
    """
    stations = _get_stations_with_province(registry, "brand").withColumn(
        "brand", F.upper(F.trim("brand"))
    )
    province_prices = daily_prices.join(stations, "station_id")
    province_means = province_prices.groupBy(*_PROVINCE_DAY).agg(
        F.avg("price").alias("mean_price")
    )
    return (
        join_lookup(
            province_prices.where(F.col("brand") != ""), province_means, _PROVINCE_DAY
        )
        .groupBy("brand", "fuel")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("prices"),
            F.avg(F.col("price") / F.col("mean_price")).alias("price_level"),
        )
    )


def compute_service_premiums(reports: DataFrame, registry: DataFrame) -> DataFrame:
    """Compare attended and self-service prices for the same station and day, per brand and fuel."""

    def get_first_price(is_self: int) -> Column:
        return F.min_by("price", F.when(F.col("is_self") == is_self, F.col("line_no")))

    paired_prices = (
        reports.where(
            is_main_fuel() & F.col("is_self").isin(0, 1) & is_positive("price")
        )
        .groupBy(*DAILY_KEY)
        .agg(get_first_price(1).alias("self"), get_first_price(0).alias("attended"))
        .dropna(subset=["self", "attended"])
    )
    brands = get_station_attributes(registry, "brand").where(F.col("brand").isNotNull())
    return (
        paired_prices.join(brands, "station_id")
        .groupBy("brand", "fuel")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("attended") > F.col("self")).alias("dearer"),
            F.avg("self").alias("mean_self"),
            F.avg("attended").alias("mean_attended"),
        )
    )


def compute_motorway_premiums(
    daily_prices: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compare mean prices at motorway and ordinary road stations, per week and fuel."""
    station_type = F.col("station_type")
    stations = get_station_attributes(registry, "station_type").where(
        station_type.isin(ROAD, MOTORWAY)
    )
    road_price, motorway_price = (
        F.when(station_type == kind, F.col("price")) for kind in (ROAD, MOTORWAY)
    )
    return (
        daily_prices.join(stations, "station_id")
        .groupBy(week_start("snapshot_date").alias("week_start"), "fuel")
        .agg(
            F.count(road_price).alias("road_prices"),
            F.count(motorway_price).alias("motorway_prices"),
            F.avg(road_price).alias("road_mean"),
            F.avg(motorway_price).alias("motorway_mean"),
            (F.avg(motorway_price) / F.avg(road_price)).alias("ratio"),
        )
    )


def _compute_index_single_shuffle(province_prices: DataFrame) -> DataFrame:
    """Compute the province index with one shuffle, processing each group in a single task."""
    counts = value_counts(
        province_prices.repartition(*_PROVINCE_DAY), _PROVINCE_DAY, "price"
    )
    # Ranked rows are already sorted, so a window avoids the memory cost of another aggregation.
    window = Window.partitionBy(*_PROVINCE_DAY)
    stats = with_cumulative_counts(counts, _PROVINCE_DAY, small_groups=True).select(
        *_PROVINCE_DAY,
        F.col("n").alias("stations"),
        F.min("value").over(window).alias("min_price"),
        F.max("value").over(window).alias("max_price"),
        (F.sum(F.col("value") * F.col("count")).over(window) / F.col("n")).alias(
            "mean_price"
        ),
        median(window).alias("median_price"),
        (F.col("reached") == F.col("n")).alias("is_last"),
    )
    return stats.where("is_last").drop("is_last")


def _has_small_provinces(registry: DataFrame) -> bool:
    """Check that each province's daily prices fit in one task and few duplicates are expected.

    Otherwise, it is worth an extra shuffle to pre-aggregate equal prices before partitioning by
    group.
    """
    province_counts = registry.dropna(subset="province").groupBy("province").count()
    within_limits = (F.max("count") <= ROWS_PER_TASK) & (
        F.avg("count") <= _USUAL_DISTINCT_PRICES
    )
    return bool(province_counts.select(within_limits).first()[0])


def _get_stations_with_province(registry: DataFrame, *attributes: str) -> DataFrame:
    stations = get_station_attributes(registry, "province", *attributes)
    return stations.where(F.col("province").isNotNull())
