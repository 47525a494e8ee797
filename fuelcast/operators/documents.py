"""Build, deduplicate and export the documents that the dashboard reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelcast.functions.fuels import fuel_name
from fuelcast.functions.geo import WORLD_BOUNDS
from fuelcast.functions.numbers import finite_or_null, is_finite
from fuelcast.functions.times import SECOND, floor_time, format_utc_timestamp
from fuelcast.operators.cleaning import DAILY_KEY, line_sort_key

# Columns that sort documents in source line order. Externally produced tables have only `doc_id`.
LINE_ORDER = ["arrival", "line_no", "doc_id"]

# Maps column names to search index field names.
INDEX_FIELDS = {
    "station_id": "idImpianto",
    "fuel": "carburante",
    "price": "prezzo",
    "prediction": "prediction",
    "stamp": "@timestamp",
    "manager": "Gestore",
    "brand": "Bandiera",
    "station_name": "Nome Impianto",
    "address": "Indirizzo",
    "municipality": "Comune",
    "lon_lat": "Location",
}


def longitude() -> Column:
    """Return a document's longitude, or null if it is missing."""
    return F.get("lon_lat", 0)


def latitude() -> Column:
    """Return a document's latitude, or null if it is missing."""
    return F.get("lon_lat", 1)


def with_location(df: DataFrame) -> DataFrame:
    """Replace `lat` and `lon` with a `lon_lat` array; map layers expect the longitude first."""
    return df.withColumn("lon_lat", F.array("lon", "lat")).drop("lat", "lon")


def with_scored_at(df: DataFrame, clock: Column) -> DataFrame:
    """Add `scored_at`, the `clock` timestamp truncated to whole seconds."""
    return df.withColumn("scored_at", floor_time(clock, SECOND))


def to_documents(scored_prices: DataFrame, clock: Column) -> DataFrame:
    """Convert enriched and scored prices to the serving schema."""
    serving_cols = {
        "station_id": F.col("station_id").cast("string"),
        "fuel": fuel_name(),
    }
    return (
        with_scored_at(with_location(scored_prices), clock)
        .withColumns(serving_cols)
        .drop("fuel_code")
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the earliest document per station, date, fuel and price, with the number of `copies`."""
    keys = ["station_id", "snapshot_date", "fuel", "price"]
    values = F.struct(*[name for name in documents.columns if name not in keys])
    deduplicated = documents.groupBy(*keys).agg(
        F.min_by(values, F.struct("scored_at", "doc_id")).alias("first"),
        F.count("*").alias("copies"),
    )
    return deduplicated.select(*keys, "first.*", "copies")


def daily_documents(documents: DataFrame) -> DataFrame:
    """Return the first document with a finite price per day and series, as in training."""
    order_by = [name for name in LINE_ORDER if name in documents.columns]
    value_cols = ["price", "prediction", *order_by]
    first_values = [
        F.min_by(name, line_sort_key(order_by)).alias(name) for name in value_cols
    ]
    return documents.where(is_finite("price")).groupBy(*DAILY_KEY).agg(*first_values)


def index_fields() -> list[Column]:
    """Return a prepared document's columns, aliased to their search index field names."""
    return [F.col(column).alias(field) for column, field in INDEX_FIELDS.items()]


def prepare_for_search_index(documents: DataFrame) -> DataFrame:
    """Conform documents to the index mapping, and add `accepted` and the JSON `document`.

    The index stores 32-bit floats and rejects documents whose location is not a valid geo point.
    """
    is_valid_geo_point = (F.size("lon_lat") == 2) & WORLD_BOUNDS.contains(
        latitude(), longitude()
    )
    prepared = documents.withColumns(
        {
            "accepted": F.col("lon_lat").isNull() | is_valid_geo_point,
            "stamp": format_utc_timestamp(floor_time("scored_at", SECOND)),
            "price": finite_or_null(F.col("price").cast("float")),
            "prediction": finite_or_null(F.col("prediction").cast("float")),
        }
    )
    document_json = F.to_json(F.struct(*index_fields()), {"ignoreNullFields": "true"})
    return prepared.withColumn("document", F.when(F.col("accepted"), document_json))
