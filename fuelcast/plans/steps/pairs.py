"""Steps that build training pairs from snapshots and store them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.functions.fuels import DIESEL_CODE, PETROL_CODE
from fuelcast.operators import cleaning, history, price_files, snapshots
from fuelcast.operators.history import PAIR_COLUMNS
from fuelcast.plans.workspace import create_seeded_pair_store
from fuelcast.sources.dataset import FILES, PAIRS, REGISTRY, REPORTS
from fuelcast.sources.inputs import read_price_files, read_table


def snapshot_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the landed snapshots by file name, matching the backfill processing order."""
    files = read_price_files(spark, FILES.path(data_dir), price_files.SUFFIX)
    return snapshots.build_calendar(files, "file_name")


def snapshot_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the next snapshot date to each loaded snapshot."""
    calendar = snapshots.build_calendar(REPORTS.read(spark, data_dir), "snapshot_date")
    return snapshots.with_next_snapshot(calendar, "next_date")


def adjacent_snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair prices from consecutive snapshots for each station present in both."""
    price_columns = [
        F.col(f"{side}_prices")[code].alias(f"{side}_{fuel}")
        for side in "xy"
        for fuel, code in (("petrol", PETROL_CODE), ("diesel", DIESEL_CODE))
    ]
    return _read_adjacent_quotes(spark, data_dir).select(
        "station_id", "x_snapshot", "y_snapshot", *price_columns
    )


def pair_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, zero-based sequence numbers to each station's snapshot pairs."""
    return _read_adjacent_quotes(spark, data_dir).select(
        "station_id", "x_snapshot", "seq"
    )


def densify_fuels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each snapshot pair into a petrol row and a diesel row, even if a fuel has no price."""
    return history.explode_pairs_by_fuel(_read_adjacent_quotes(spark, data_dir)).select(
        *PAIR_COLUMNS
    )


def fill_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing prices with the backfill sentinel value."""
    return history.fill_missing(
        densify_fuels(spark, data_dir), history.BACKFILL_SENTINEL
    )


def latest_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last sequence number and price of each stored series."""
    return history.get_series_tails(PAIRS.read(spark, data_dir)).drop("last_day")


def roll_forward_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incremental training pairs from the loaded snapshots without writing them."""
    stations = REGISTRY.read(spark, data_dir)
    prices = history.get_daily_road_prices(REPORTS.read(spark, data_dir), stations)
    return history.build_daily_pairs(PAIRS.read(spark, data_dir), prices, stations)


def extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and new training pairs without writing the result."""
    new_pairs = roll_forward_pairs(spark, data_dir).select(*PAIR_COLUMNS)
    return PAIRS.read(spark, data_dir).unionByName(new_pairs)


def pair_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training pairs to a new pair store and read them back."""
    return create_seeded_pair_store(spark, data_dir).read().select(*PAIR_COLUMNS)


def pair_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored pairs of all registered stations in one scan."""
    pairs = read_table(
        spark, create_seeded_pair_store(spark, data_dir).path, PAIRS.schema
    )
    return cleaning.filter_registered(pairs, REGISTRY.read(spark, data_dir))


def pair_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new pairs to a seeded pair store and return all pairs with their date columns."""
    store = create_seeded_pair_store(spark, data_dir)
    store.append(roll_forward_pairs(spark, data_dir))
    return store.read()


def _read_adjacent_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    reports = REPORTS.read(spark, data_dir)
    quotes = history.report_quotes(reports, REGISTRY.read(spark, data_dir))
    return history.pair_adjacent_quotes(
        quotes, snapshots.build_calendar(reports, "snapshot_date")
    )
