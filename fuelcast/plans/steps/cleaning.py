"""Steps that filter price rows and join them to the station registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.fuels import fuel_code, fuel_name, is_main_fuel
from fuelcast.operators import cleaning, envelopes, registry
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.dataset import MESSAGES, PAIRS, REGISTRY, REPORTS
from fuelcast.sources.inputs import read_registry, stream_table
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.table import Table
from fuelcast.streaming.batches import AVAILABLE_NOW, run_batches
from fuelcast.streaming.intake import extract_file_prices

_LINE_KEYS = ["snapshot_date", "line_no"]


def registry_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the station registry with the same reader the jobs use."""
    return read_registry(spark, REGISTRY.path(data_dir))


def distinct_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station IDs in the registry."""
    return registry.get_station_ids(REGISTRY.read(spark, data_dir))


def filter_self_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to self-service price rows."""
    return _lines(spark, data_dir).where(cleaning.is_self_service())


def filter_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to petrol and diesel price rows."""
    return _lines(spark, data_dir).where(is_main_fuel())


def filter_road_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to price rows from road stations."""
    road_stations = registry.get_road_stations(REGISTRY.read(spark, data_dir))
    return cleaning.filter_registered(_lines(spark, data_dir), road_stations)


def encode_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fuel name to its code for each petrol and diesel row."""
    return filter_fuels(spark, data_dir).select(
        *_LINE_KEYS, "fuel", fuel_code().alias("fuel_code")
    )


def decode_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the fuel code to its name for each stored training pair."""
    return PAIRS.read(spark, data_dir).select(
        *SERIES_KEY, "seq", fuel_name().alias("fuel")
    )


def enrich_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to forecastable prices from registered stations of any type, as in a backfill."""
    prices = cleaning.filter_forecastable(_lines(spark, data_dir)).select(
        *SERIES_KEY, *_LINE_KEYS, "price"
    )
    return cleaning.filter_registered(prices, REGISTRY.read(spark, data_dir))


def first_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first forecastable price per snapshot and series for registered stations."""
    key_columns = ["snapshot_date", *SERIES_KEY]
    return cleaning.get_first_prices(
        enrich_history(spark, data_dir), key_columns, ["line_no"]
    )


def project_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring, serving and lineage columns from the cleaned price rows."""
    prices = cleaning.filter_forecastable(_lines(spark, data_dir))
    return cleaning.enrich(prices, REGISTRY.read(spark, data_dir)).select(
        *_LINE_KEYS,
        "registry_row",
        *SERIES_KEY,
        "price",
        *cleaning.SERVED_ATTRIBUTES,
        "lat",
        "lon"
    )


def enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join a stream of forecastable prices to the registry rows of road stations."""
    schema = """
        snapshot_date date, line_no bigint, registry_row bigint, station_id bigint, fuel string,
        price double, brand string, municipality string
    """
    enriched_table = Table(spark, new_scratch_path(spark, "enriched"), schema)
    stations = REGISTRY.read(spark, data_dir)
    reports_path = REPORTS.path(data_dir)
    state_path = new_scratch_path(spark, "state")
    run_batches(
        lambda: cleaning.filter_forecastable(
            stream_table(spark, reports_path, REPORTS.schema, state_path)
        ),
        lambda prices, label: enriched_table.append(
            cleaning.enrich(prices, stations), label
        ),
        state_path,
        AVAILABLE_NOW,
    )
    return enriched_table.read()


def batch_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows the live job scores per day, omitting days with no rows."""
    prices = extract_file_prices(
        envelopes.extract_distinct_files(MESSAGES.read(spark, data_dir))
    )
    enriched = cleaning.enrich(prices, REGISTRY.read(spark, data_dir))
    return enriched.groupBy("day").agg(F.count("*").alias("scored_rows"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return REPORTS.read(spark, data_dir).select(
        "station_id", *_LINE_KEYS, "fuel", "price", "is_self"
    )
