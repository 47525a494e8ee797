"""Consolidate prices from every ingestion source into one dated price history for all fuels.

The same daily file usually arrives several times from several sources, so texts are first listed by
digest, without their content. This manifest determines which copies are parsed and their priority.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.numbers import is_finite
from fuelcast.functions.times import utc_date
from fuelcast.operators import envelopes, price_files
from fuelcast.operators.archives import extract_csv_members, extract_ranked_members
from fuelcast.operators.joins import find_hot_keys
from fuelcast.operators.ranking import last_row_per_group, with_global_row_number

# Price sources, from lowest to highest priority.
SOURCES = ["report", "message", "file", "archive"]
PRICE_KEY = ["snapshot_date", "station_id", "fuel", "is_self"]
# The columns that `reconcile_prices` needs from each parsed line.
RANKED_PRICE_COLUMNS = [*PRICE_KEY, "price", "source", "position"]

PRICE_HISTORY_SCHEMA = """
    snapshot_date date, station_id bigint, fuel string, is_self int, price double, source string,
    distinct_prices bigint
"""
UNUSABLE_TEXTS_SCHEMA = """
    source string, defect string, archive_name string, member_name string, message_id bigint
"""

# Sort columns for texts within a source. Columns that belong to other sources are null.
_TEXT_ORDER = [
    "archive_name",
    "member_no",
    "fetched_at",
    "file_path",
    "arrival",
    "message_id",
]


class RawSources(NamedTuple):
    """The three raw sources that contain the full text of daily files."""

    archives: DataFrame
    files: DataFrame
    messages: DataFrame


def list_texts(sources: RawSources) -> DataFrame:
    """List each text's `source`, identifiers, `snapshot_date`, `digest` and `defect`, if invalid.

    An archive can be `unreadable` and a member `undated`; message defects come from decoding.
    """
    members = extract_csv_members(sources.archives).withColumn(
        "snapshot_date", _member_date()
    )
    defect = F.when(~F.col("readable"), "unreadable").when(
        F.isnull("snapshot_date"), "undated"
    )
    by_source = {
        "archive": members.withColumn("defect", defect),
        "file": _with_date_and_digest(sources.files, price_files.resolve_file_date()),
        "message": _with_date_and_digest(
            envelopes.decode(sources.messages), _message_date()
        ),
    }
    manifest_cols = [
        "source",
        "snapshot_date",
        "digest",
        "defect",
        "member_name",
        *_TEXT_ORDER,
    ]
    return _union_sources(by_source).select(*manifest_cols)


def rank_texts(manifest: DataFrame) -> DataFrame:
    """Deduplicate valid texts by digest and date, and `rank` by source priority, then latest first.

    Only the top-ranked copy is kept, as the others cannot supply a preferred or different price.
    """
    order_by = ["trust", *_TEXT_ORDER]
    valid_texts = manifest.where(F.isnull("defect")).withColumn(
        "trust", _source_priority()
    )
    deduplicated = last_row_per_group(
        valid_texts, ["digest", "snapshot_date"], order_by
    ).select("source", *order_by)
    return with_global_row_number(
        deduplicated, list(map(F.desc, order_by))
    ).withColumnRenamed("place", "rank")


def parse_ranked_lines(sources: RawSources, ranked_texts: DataFrame) -> DataFrame:
    """Parse the ranked texts into dated lines. The lowest `position` takes precedence."""

    def get_ranks(source: str, *id_cols: str) -> DataFrame:
        return ranked_texts.where(F.col("source") == source).select(*id_cols, "rank")

    def parse_texts(texts: DataFrame, snapshot_date: Column) -> DataFrame:
        dated_texts = texts.select(snapshot_date.alias("snapshot_date"), "rank", "body")
        return price_files.parse_lines(
            price_files.strip_banner(dated_texts), drop_overlong=False
        )

    members = extract_ranked_members(
        sources.archives, get_ranks("archive", "archive_name", "member_no")
    )
    files = sources.files.join(get_ranks("file", "file_path"), "file_path")
    messages = sources.messages.join(get_ranks("message", "message_id"), "message_id")
    by_source = {
        "archive": parse_texts(members, _member_date()),
        "file": parse_texts(files, price_files.resolve_file_date()),
        "message": parse_texts(envelopes.extract_files(messages), _message_date()),
    }
    return _union_sources(by_source).withColumn(
        "position", price_files.line_position("rank")
    )


def reconcile_prices(text_lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the preferred price, its source and `distinct_prices` per day, station, fuel and mode.

    `reports` is the fallback when no text has the price. Lines are shuffled once, range-partitioned
    by key, and the result is in key order. Materialize both inputs, as they are scanned repeatedly.
    """
    report_lines = reports.withColumn("source", F.lit("report"))
    lines = text_lines.unionByName(report_lines, allowMissingColumns=True)
    has_keys = F.col("station_id").isNotNull() & F.col("fuel").isNotNull()
    valid_lines = lines.where(
        has_keys & F.col("is_self").isin(0, 1) & is_finite("price")
    )
    # Adding zero turns -0.0 into 0.0.
    price = (F.col("price") + 0.0).alias("price")
    candidates = valid_lines.select(
        *PRICE_KEY, price, _source_priority().alias("trust"), "position", "line_no"
    )

    # The frame of a key's last row covers all its rows, and its dense rank counts distinct prices.
    price_window = Window.partitionBy(*PRICE_KEY).orderBy("price")
    running_window = price_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    first_prices = (
        F.min_by("price", col).over(running_window) for col in ("position", "line_no")
    )
    return (
        _preaggregate_skewed_stations(candidates)
        .repartitionByRange(*PRICE_KEY)
        .select(
            *PRICE_KEY,
            F.coalesce(*first_prices).alias("price"),
            F.element_at(F.lit(SOURCES), F.max("trust").over(running_window)).alias(
                "source"
            ),
            F.dense_rank().over(price_window).cast("bigint").alias("distinct_prices"),
            F.lead("price").over(price_window).isNull().alias("is_last"),
        )
        .where("is_last")
        .drop("is_last")
    )


def _preaggregate_skewed_stations(candidates: DataFrame) -> DataFrame:
    """Pre-aggregate hot stations to one row per key and price to limit partition skew."""
    hot_stations = F.broadcast(find_hot_keys(candidates, ["station_id"]))
    aggregated = (
        candidates.join(hot_stations, "station_id", "left_semi")
        .groupBy(*PRICE_KEY, "price")
        .agg(
            F.max("trust").alias("trust"),
            F.min("position").alias("position"),
            F.min("line_no").alias("line_no"),
        )
    )
    return candidates.join(hot_stations, "station_id", "left_anti").unionByName(
        aggregated
    )


def _source_priority() -> Column:
    return F.array_position(F.lit(SOURCES), F.col("source")).cast("int")


def _member_date() -> Column:
    return F.coalesce(
        price_files.parse_banner_date(), price_files.parse_file_name_date()
    )


def _message_date() -> Column:
    return F.coalesce(price_files.parse_banner_date(), utc_date("received_at"))


def _with_date_and_digest(texts: DataFrame, snapshot_date: Column) -> DataFrame:
    return texts.withColumns(
        {"snapshot_date": snapshot_date, "digest": F.sha2("body", 256)}
    )


def _union_sources(by_source: dict[str, DataFrame]) -> DataFrame:
    dfs = (df.withColumn("source", F.lit(source)) for source, df in by_source.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
