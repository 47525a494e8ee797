"""Jobs that ingest external data into tables."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.operators import consolidation, envelopes, price_files
from fuelcast.operators.archives import (
    DAILY_FILES_SCHEMA,
    MANIFEST_SCHEMA,
    extract_csv_members,
)
from fuelcast.operators.ranking import first_row_per_group
from fuelcast.operators.registry import to_registry_entries, merge_entries
from fuelcast.sources.inputs import (
    read_archives,
    read_price_files,
    read_published_stations,
    read_registry,
    read_table,
)
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import cached, materialize, materialized_briefly
from fuelcast.sources.table import Table
from fuelcast.sources.topic import open_topic

logger = logging.getLogger(__name__)

_LOADED_FILES_SCHEMA = (
    "digest string, file_path string, snapshot_date date, body string"
)
_LOADED_LINES_SCHEMA = (
    f"file_path string, line_no bigint, snapshot_date date, {schemas.PRICE_LINE}"
)
_REJECTED_LINES_SCHEMA = "file_path string, line_no bigint, line string"
_STORED_REGISTRY_SCHEMA = (
    f"{schemas.REGISTRY}, last_listed date, active boolean, is_new boolean"
)


def unpack(spark: SparkSession, *, archives: str, output: str) -> DataFrame:
    """Extract archives into the `files` and `manifest` tables in `output`; return the manifest.

    An archive that cannot be fully extracted adds no files, and one manifest row marked unreadable.
    """
    with cached(extract_csv_members(read_archives(spark, archives))) as members:
        Table(spark, join_path(output, "files"), DAILY_FILES_SCHEMA).replace(
            members.where("readable")
        )
        return Table(spark, join_path(output, "manifest"), MANIFEST_SCHEMA).replace(
            members
        )


def load_files(spark: SparkSession, *, landing: str, output: str) -> DataFrame:
    """Load each distinct CSV file once into the `lines` table in `output`, and return that table.

    The table is partitioned by `snapshot_date`. Lines with too many fields go to the `rejected`
    table. New files are staged in the `files` table first, so the next run can resume an
    interrupted load.
    """
    staged = Table(spark, join_path(output, "files"), _LOADED_FILES_SCHEMA)
    rejected = Table(spark, join_path(output, "rejected"), _REJECTED_LINES_SCHEMA)
    accepted = Table(
        spark,
        join_path(output, "lines"),
        _LOADED_LINES_SCHEMA,
        partition_by=["snapshot_date"],
    )

    landed_files = read_price_files(spark, landing, price_files.SUFFIX).drop("feed")
    hashed_files = landed_files.withColumn("digest", F.sha2("body", 256))
    deduped = first_row_per_group(hashed_files, ["digest"], ["fetched_at", "file_path"])
    new_files = deduped.join(staged.read().select("digest"), "digest", "left_anti")
    if not staged.exists() or not new_files.isEmpty():
        staged.append(
            new_files.withColumn("snapshot_date", price_files.resolve_file_date()),
            uuid.uuid4().hex,
        )

    for label in sorted(set(staged.labels()) - set(accepted.labels())):
        files = price_files.strip_banner(staged.read_write(label))
        lines = price_files.split_fields(price_files.explode_lines(files))
        has_extra_fields = price_files.has_extra_fields()
        rejected.append(lines.where(has_extra_fields), label)
        accepted.append(price_files.cast_fields(lines.where(~has_extra_fields)), label)
    return accepted.read()


def triage_topic(spark: SparkSession, *, topic: str, quarantine: str) -> DataFrame:
    """Return the status of every message, and write invalid messages unchanged to quarantine."""
    messages = open_topic(spark, topic).read()
    inspected = materialize(envelopes.inspect_messages(messages), "inspected-messages")
    invalid_messages = inspected.where(F.col("defect").isNotNull())
    Table(spark, quarantine, f"{schemas.MESSAGES}, defect string").replace(
        invalid_messages
    )
    return envelopes.classify_messages(inspected)


def consolidate_prices(
    spark: SparkSession,
    *,
    archives: str,
    landing: str,
    topic: str,
    reports: str,
    price_history: str,
) -> DataFrame:
    """Overwrite the price history with one price per day, station, fuel and mode from all sources.

    Source precedence is archives, landed files, messages, then loaded lines. Within a source, the
    latest file or message takes precedence so that corrections apply; within a file or message, the
    first line does. The table is partitioned by `snapshot_date`. Unreadable archives, undated
    members and invalid messages are skipped and recorded in the nested `unusable` table.
    """
    raw_sources = consolidation.RawSources(
        archives=read_archives(spark, archives),
        files=read_price_files(spark, landing, price_files.SUFFIX),
        messages=open_topic(spark, topic).read(),
    )
    loaded_lines = read_table(spark, reports, schemas.PRICE_REPORTS)
    manifest = materialize(consolidation.list_texts(raw_sources), "listed-texts")

    unusable = Table(
        spark, join_path(price_history, "unusable"), consolidation.UNUSABLE_TEXTS_SCHEMA
    )
    if count := unusable.replace(manifest.where(F.col("defect").isNotNull())).count():
        logger.warning(
            "Left out %d archives, members and messages; see %s", count, unusable.path
        )

    lines = consolidation.parse_ranked_lines(
        raw_sources, consolidation.rank_texts(manifest)
    )
    layout = {
        "partition_by": ["snapshot_date"],
        "sort_by": ["station_id"],
        "presorted": True,
    }
    history = Table(spark, price_history, consolidation.PRICE_HISTORY_SCHEMA, **layout)
    with materialized_briefly(
        lines.select(*consolidation.RANKED_PRICE_COLUMNS), "text-lines"
    ) as parsed:
        return history.replace(consolidation.reconcile_prices(parsed, loaded_lines))


def import_registry(spark: SparkSession, *, stations: str, registry: str) -> DataFrame:
    """Overwrite the registry from a Parquet file of stations in the publisher's schema."""
    table = Table(spark, registry, schemas.REGISTRY, sort_by=["station_id"])
    return table.replace(read_published_stations(spark, stations))


def update_registry(
    spark: SparkSession, *, registry: str, extracts: str, registry_store: str
) -> DataFrame:
    """Upsert station lists into a stored registry with one row per station, and return it.

    Each station keeps its most recently listed attributes, regardless of the order in which
    extracts arrive. The store can be passed to any other job as its registry.
    """
    store = Table(
        spark, registry_store, _STORED_REGISTRY_SCHEMA, sort_by=["station_id"]
    )
    incoming = to_registry_entries(
        read_registry(spark, registry),
        read_table(spark, extracts, schemas.REGISTRY_EXTRACTS),
    )
    return store.replace(
        merge_entries(incoming.unionByName(store.read().drop("active")))
    )
