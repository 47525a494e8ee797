"""The station registry: listed stations, their attributes and their version history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators import snapshots
from fuelcast.operators.ranking import first_row_per_group, descending_sort_key

# Station type values used in the registry: road, motorway and other.
ROAD = "Stradale"
MOTORWAY = "Autostradale"
OTHER = "Altro"

VERSIONED_ATTRIBUTES = ["manager", "brand", "station_type"]


def is_road_station() -> Column:
    """Return whether a registry row describes a station on an ordinary road."""
    return F.col("station_type") == ROAD


def get_road_stations(registry: DataFrame) -> DataFrame:
    """Filter the registry to road stations, the only ones that get forecasts."""
    return registry.where(is_road_station())


def get_station_ids(registry: DataFrame) -> DataFrame:
    """Return the distinct station ids in the registry."""
    return registry.select("station_id").distinct()


def get_station_attributes(registry: DataFrame, *attributes: str) -> DataFrame:
    """Return the given attributes from each station's first registry row."""
    station_rows = registry.select("station_id", "row_no", *attributes)
    return first_row_per_group(station_rows, ["station_id"], ["row_no"]).drop("row_no")


def to_registry_entries(registry: DataFrame, extracts: DataFrame) -> DataFrame:
    """Union registry rows and extract rows into the schema that `merge_entries` expects."""
    existing = registry.withColumns(
        {"last_listed": F.lit(None).cast("date"), "is_new": F.lit(False)}
    )
    incoming = extracts.withColumnRenamed("extracted_on", "last_listed")
    return existing.unionByName(incoming.withColumn("is_new", F.lit(True)))


def merge_entries(entries: DataFrame) -> DataFrame:
    """Keep the latest entry per station, flagged `active` if it is in the latest extract.

    The merge is order-independent and idempotent, so its result can be merged again.
    """
    value_cols = [
        name for name in entries.columns if name not in ("station_id", "is_new")
    ]
    recency = F.struct("last_listed", descending_sort_key("row_no"))
    merged = entries.groupBy("station_id").agg(
        F.max_by(F.struct(*value_cols), recency).alias("entry"),
        F.bool_and("is_new").alias("is_new"),
    )
    is_current = F.col("entry.last_listed") == snapshots.max_value_subquery(
        entries, "last_listed"
    )
    is_active = F.coalesce(is_current, F.lit(False))
    return merged.select("station_id", "entry.*", is_active.alias("active"), "is_new")


def listings(extracts: DataFrame) -> DataFrame:
    """Return the manager, brand and type from each station's first row in each extract."""
    keys = ["station_id", "extracted_on"]
    station_rows = extracts.select(*keys, "row_no", *VERSIONED_ATTRIBUTES)
    return first_row_per_group(station_rows, keys, ["row_no"]).drop("row_no")


def build_version_history(extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per station and run of consecutive, unchanged listings."""
    dates = snapshots.with_next_snapshot(
        snapshots.build_calendar(extracts, "extracted_on"), "next_extract"
    )
    station_window = Window.partitionBy("station_id").orderBy("place")
    attributes = F.struct(*VERSIONED_ATTRIBUTES)
    is_unchanged = F.lag(attributes).over(station_window).eqNullSafe(attributes)
    is_consecutive = F.lag("place").over(station_window).eqNullSafe(F.col("place") - 1)
    return (
        snapshots.with_snapshot_rank(listings(extracts), dates)
        .withColumn("starts", ~(is_unchanged & is_consecutive))
        .withColumn("version_no", F.count_if("starts").over(station_window).cast("int"))
        .groupBy("station_id", "version_no", *VERSIONED_ATTRIBUTES)
        .agg(
            F.min("extracted_on").alias("valid_from"),
            F.max_by("next_extract", "place").alias("valid_to"),
        )
        .select(
            "station_id", "version_no", "valid_from", "valid_to", *VERSIONED_ATTRIBUTES
        )
    )


def join_attributes_as_of(daily_prices: DataFrame, extracts: DataFrame) -> DataFrame:
    """As-of join each daily price to its station's latest listing on or before that day.

    Listings are unioned with prices and forward-filled per station, so a price never matches
    more than one listing.
    """
    station_listings = listings(extracts).select(
        "station_id",
        F.col("extracted_on").alias("snapshot_date"),
        F.struct("extracted_on", *VERSIONED_ATTRIBUTES).alias("listing"),
    )
    is_price = F.col("price").isNotNull()
    fill_window = (
        Window.partitionBy("station_id")
        .orderBy("snapshot_date", is_price)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        daily_prices.unionByName(station_listings, allowMissingColumns=True)
        .withColumn("listing", F.last("listing", ignorenulls=True).over(fill_window))
        .where(is_price)
        .select(*daily_prices.columns, "listing.*")
    )
