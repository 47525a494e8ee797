"""Jobs that backfill, update and compact the pair store."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.operators import cleaning, history, price_files, snapshots
from fuelcast.operators.archives import (
    MANIFEST_SCHEMA,
    extract_csv_members,
    extract_ranked_members,
)
from fuelcast.operators.ranking import first_row_per_group, with_global_row_number
from fuelcast.sources.inputs import (
    read_archives,
    read_price_files,
    read_registry,
    read_table,
)
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached
from fuelcast.sources.stores import PairStore, read_station_files
from fuelcast.sources.table import Table

logger = logging.getLogger(__name__)


def backfill_archives(
    spark: SparkSession,
    *,
    archives: str,
    registry: str,
    pair_store: str,
    marker: float | None = history.BACKFILL_SENTINEL,
) -> DataFrame:
    """Overwrite the pair store with history from quarterly `tar.gz` archives of daily files.

    Archives that cannot be fully extracted are skipped. The `archive_manifest` table inside the
    store lists each archive's members or marks it as unreadable. A second pass uses the manifest to
    select the members to parse, so their contents are never persisted or shuffled.
    """
    manifest = Table(spark, join_path(pair_store, "archive_manifest"), MANIFEST_SCHEMA)
    stations = read_registry(spark, registry)
    archive_files = read_archives(spark, archives)
    members = manifest.replace(extract_csv_members(archive_files))
    if unreadable_count := members.where(~F.col("readable")).count():
        logger.warning(
            "Left out %d unreadable archives; see %s", unreadable_count, manifest.path
        )
    deduped = _deduplicate_files(
        members.where("readable"), ["archive_name", "member_no"]
    )
    pairs = file_pairs(
        extract_ranked_members(archive_files, deduped), deduped, stations, marker
    )
    return PairStore(spark, pair_store).replace(pairs)


def backfill_folder(
    spark: SparkSession,
    *,
    landing: str,
    registry: str,
    pair_store: str,
    marker: float | None = history.BACKFILL_SENTINEL,
) -> DataFrame:
    """Overwrite the pair store with history from a folder of daily CSV files.

    Files with the same name form one snapshot, and snapshots are ordered by file name.
    """
    files = read_price_files(spark, landing, price_files.SUFFIX)
    deduped = _deduplicate_files(
        files.withColumn("digest", F.sha2("body", 256)), ["file_path"]
    )
    ranked_files = files.join(deduped, ["file_path", "file_name"])
    pairs = file_pairs(ranked_files, deduped, read_registry(spark, registry), marker)
    return PairStore(spark, pair_store).replace(pairs)


def rebuild_pairs(
    spark: SparkSession, *, reports: str, registry: str, pair_store: str
) -> DataFrame:
    """Overwrite the pair store with dated pairs from loaded price lines, without sentinels.

    Snapshots are processed in date order, which repairs ordering errors from late-arriving files.
    """
    lines = read_table(spark, reports, schemas.PRICE_REPORTS)
    quotes = history.report_quotes(lines, read_registry(spark, registry))
    pairs = history.build_snapshot_pairs(
        quotes, snapshots.build_calendar(lines, "snapshot_date"), marker=None
    )
    dated_pairs = pairs.withColumnsRenamed(
        {"x_snapshot": "x_date", "y_snapshot": "y_date"}
    )
    return PairStore(spark, pair_store).replace(dated_pairs)


def roll_forward(
    spark: SparkSession,
    *,
    reports: str,
    registry: str,
    pair_store: str,
    marker: float | None = history.UPDATE_SENTINEL,
) -> DataFrame:
    """Append one pair per new snapshot to each registered series that has history.

    Uses road-station prices only and returns the appended pairs. Previously applied snapshots add
    nothing. A snapshot that arrives after newer ones were applied cannot be inserted in order, so
    it is skipped with a warning.
    """
    store = PairStore(spark, pair_store)
    stations = read_registry(spark, registry)
    lines = read_table(spark, reports, schemas.PRICE_REPORTS)
    with cached(history.get_daily_road_prices(lines, stations)) as prices:
        if skipped_days := history.find_skipped_days(
            store.read(), snapshots.collect_distinct_days(prices, "day")
        ):
            logger.warning(
                "Skipped the snapshots of %s, which the history has passed; run rebuild-pairs",
                ", ".join(map(str, skipped_days)),
            )
        return store.append(
            history.build_daily_pairs(store.read(), prices, stations, marker)
        )


def compact_pairs(
    spark: SparkSession,
    *,
    pair_store: str,
    source: str | None = None,
    positions: int = history.HALF_YEAR_DAYS,
) -> DataFrame:
    """Compact the pair store: deduplicate by position, and drop sentinels and old positions.

    Readers see the old store until the rewrite is complete. Pairs are read from `source` if given,
    otherwise from the store itself.
    """
    pairs = read_table(spark, source or pair_store, schemas.DATED_PAIRS)
    return PairStore(spark, pair_store).replace(history.compact(pairs, positions))


def import_pairs(spark: SparkSession, *, pairs: str, pair_store: str) -> DataFrame:
    """Initialise the pair store from a table of pairs. An existing store is left unchanged."""
    store = PairStore(spark, pair_store)
    if store.exists():
        return store.read()
    return store.replace(read_table(spark, pairs, schemas.DATED_PAIRS))


def import_station_files(
    spark: SparkSession, *, folder: str, pair_store: str
) -> DataFrame:
    """Overwrite the pair store with history stored as one Parquet file per station."""
    return PairStore(spark, pair_store).replace(read_station_files(spark, folder))


def file_pairs(
    files: DataFrame, names: DataFrame, registry: DataFrame, marker: float | None
) -> DataFrame:
    """Build pairs from files with a `rank` column. `names` lists every snapshot's `file_name`."""
    contents = price_files.strip_banner(files.select("file_name", "rank", "body"))
    prices = cleaning.filter_forecastable(
        price_files.parse_lines(contents, drop_overlong=True)
    )
    prices_with_position = prices.withColumn(
        "position", price_files.line_position("rank")
    )
    quotes = history.station_quotes(prices_with_position, "file_name", ["position"])
    calendar = snapshots.build_calendar(names, "file_name")
    return history.build_snapshot_pairs(
        cleaning.filter_registered(quotes, registry), calendar, marker
    )


def _deduplicate_files(files: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first file per name and content digest, and add a `rank` based on `order_by`.

    Only the first occurrence of a price is used, so later duplicates need not be parsed.
    """
    deduped = first_row_per_group(
        files.select("file_name", "digest", *order_by),
        ["digest", "file_name"],
        order_by,
    )
    return with_global_row_number(deduped.drop("digest"), order_by).withColumnRenamed(
        "place", "rank"
    )
