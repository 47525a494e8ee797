"""Readers for upstream data: registries, price files, archives and reports."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from fuelcast import schemas
from fuelcast.operators.ranking import with_global_row_number
from fuelcast.sources import paths
from fuelcast.sources.cursors import advance_cursor, count_pending_writes
from fuelcast.sources.folders import (
    FILE_LISTING_SCHEMA,
    is_reachable,
    list_files,
    read_contents,
    stream_contents,
)
from fuelcast.sources.scratch import cached, materialize, short_lived_scratch
from fuelcast.sources.table import Table, open_table, build_folder_glob

# Maps the publisher's station list columns to registry column names.
_PUBLISHER_COLUMNS = {
    "idImpianto": "station_id",
    "Gestore": "manager",
    "Bandiera": "brand",
    "Tipo Impianto": "station_type",
    "Nome Impianto": "station_name",
    "Indirizzo": "address",
    "Comune": "municipality",
    "Provincia": "province",
    "Latitudine": "lat",
    "Longitudine": "lon",
}
_BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read plain Parquet data, or a table that one of the jobs wrote, with a declared schema."""
    table = Table(spark, location, schema)
    if not table.attempts():
        return spark.read.schema(schema).parquet(location)
    return open_table(spark, location, schema).read().to(table.schema)


def stream_table(
    spark: SparkSession,
    location: str,
    schema: str,
    state: str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a table written by a job, a folder of incoming Parquet files, or a single file.

    For a table, the stream covers the writes that are committed and current when it is opened.
    Writes are consumed whole and in order, so `max_files` counts writes rather than files.
    """
    table = Table(spark, location, schema)
    if table.attempts():
        folders = advance_cursor(table, state, max_files)
        pattern = paths.join_path(
            paths.escape_glob(location),
            build_folder_glob(folders) if folders else "{none}",
        )
        reader = (
            _create_stream_reader(spark, None)
            .schema(schema)
            .option("basePath", location)
        )
        return reader.parquet(pattern).select(*table.schema.names)
    reader = _create_stream_reader(spark, max_files).schema(schema)
    if paths.is_file(spark, location):
        # The file source accepts a folder or a glob pattern, but not a plain file path.
        folder, _, file_name = paths.qualify_path(spark, location).rpartition("/")
        return reader.parquet(f"{folder}/{{{file_name}}}")
    columns = ",".join(StructType.fromDDL(schema).names)
    is_partitioned = bool(paths.glob_paths(spark, location, f"{{{columns}}}=*"))
    return reader.parquet(location, recursiveFileLookup=not is_partitioned)


def read_registry(spark: SparkSession, location: str) -> DataFrame:
    """Read a station registry. A station may have several rows."""
    return read_table(spark, location, schemas.REGISTRY)


def read_published_stations(spark: SparkSession, file: str) -> DataFrame:
    """Read a Parquet station list with the publisher's column names into the registry schema."""
    stations_df = spark.read.parquet(file).withColumn(
        "row_no", F.col("_metadata.row_index")
    )
    registry_schema = StructType.fromDDL(schemas.REGISTRY)
    return stations_df.withColumnsRenamed(_PUBLISHER_COLUMNS).select(
        *[F.col(field.name).try_cast(field.dataType) for field in registry_schema]
    )


def read_price_files(spark: SparkSession, landing: str, suffix: str = "") -> DataFrame:
    """Return one row per fetched file whose name ends in `suffix`, with its full text.

    `landing` is a folder of files, with one subfolder per feed, or a `*.parquet` table into which
    such files were packed. Empty and hidden files are included.
    """
    if paths.is_parquet(landing):
        packed_df = read_table(spark, landing, schemas.PRICE_FILES)
        return packed_df.where(F.col("file_name").endswith(suffix))
    return _as_price_files(_read_all_files(spark, landing, suffix))


def stream_price_files(
    spark: SparkSession,
    landing: str,
    state: str,
    max_files: int | None = None,
    suffix: str = "",
) -> DataFrame:
    """Streaming version of `read_price_files`, with one record per new file.

    Files must land atomically, e.g. by rename. Executors record each new path in a manifest table
    under `state`. The manifest is streamed, and each micro-batch reads the files that it lists.
    """
    if paths.is_parquet(landing):
        packed_df = stream_table(spark, landing, schemas.PRICE_FILES, state, max_files)
        return packed_df.where(F.col("file_name").endswith(suffix))
    if not is_reachable(spark, landing):
        reader = _create_stream_reader(spark, max_files)
        return _as_price_files(_load_visible_files(reader, spark, landing, suffix))
    manifest = Table(spark, paths.join_path(state, "landed_files"), FILE_LISTING_SCHEMA)
    # Drain any backlog down to its last batch before listing the folder again.
    if not max_files or count_pending_writes(manifest, state) <= 1:
        _record_new_files(manifest, list_files(spark, landing, suffix), max_files)
    manifest_df = stream_table(
        spark, manifest.path, FILE_LISTING_SCHEMA, state, 1 if max_files else None
    )
    return _as_price_files(stream_contents(manifest_df, landing))


def read_archives(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per archive from a folder of `*.tar.gz` files or a `*.parquet` table of them."""
    if paths.is_parquet(location):
        return read_table(spark, location, schemas.ARCHIVES)
    files = _read_all_files(spark, location, ".tar.gz")
    return files.selectExpr("path AS archive_name", "content AS archive_bytes")


def _record_new_files(manifest: Table, files: DataFrame, max_files: int | None) -> None:
    """Append unseen paths to the manifest in one write, or oldest first in writes of `max_files`."""
    with cached(
        files.join(manifest.read(), "path", "left_anti")
    ) as new_df, short_lived_scratch():
        if new_df.isEmpty():
            manifest.create()
        elif not max_files:
            manifest.append(new_df)
        else:
            ranked_df = materialize(
                with_global_row_number(new_df, ["millis", "path"]), "new-files"
            )
            for start in range(1, ranked_df.count() + 1, max_files):
                manifest.append(
                    ranked_df.where(
                        F.col("place").between(start, start + max_files - 1)
                    )
                )


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    # By default, Spark ignores new files that are over a week older than the latest it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def _read_all_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    if not is_reachable(spark, folder):
        return _load_visible_files(spark.read, spark, folder, suffix)
    return read_contents(
        materialize(list_files(spark, folder, suffix), "listed-files"), folder
    )


def _load_visible_files(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    folder: str,
    suffix: str,
) -> DataFrame:
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}
    prefix = paths.join_path(paths.qualify_path(spark, folder), "")
    return reader.load(
        folder, format="binaryFile", schema=_BINARY_FILE, **options
    ).select(
        F.substr("path", F.lit(len(prefix) + 1)).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        "content",
    )


def _as_price_files(files: DataFrame) -> DataFrame:
    return files.select(
        F.col("path").alias("file_path"),
        F.regexp_extract("path", r"\A([^/]*)/", 1).alias("feed"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modified_at").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
