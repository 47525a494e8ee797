"""Distributed listing and reading of raw files, without collecting paths or contents to the driver.

Spark's file sources collect every file status on the driver and skip empty and hidden files. This
module lists and reads them all on the executors through Arrow file systems, one task per group of
subfolders. Hidden folders, Hadoop checksum files and in-progress copies are excluded.
"""

import logging
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fuelcast.sources import paths

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

FILE_LISTING_SCHEMA = "path string, millis bigint"
_RAW_FILE_SCHEMA = f"{FILE_LISTING_SCHEMA}, content binary"
_ENTRY_SCHEMA = f"{FILE_LISTING_SCHEMA}, is_folder boolean"
_ARROW_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "content": pa.binary()}
)
_ARROW_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "is_folder": pa.bool_()}
)
_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:]+):(?://(?P<host>[^/]*))?(?P<path>.*)", re.DOTALL
)
_IN_PROGRESS_SUFFIX = "._COPYING_"
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 10_000


def is_reachable(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder exists on a file system Arrow supports, as this module requires.

    Other folders fall back to Spark's file source, which fails fast on a missing path.
    """
    file_system, hadoop_path = paths.resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return False
    uri = paths.qualify_path(spark, folder)
    try:
        _open(uri)
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "Spark lists %s itself, without empty and hidden files: %s", uri, error
        )
        return False
    return True


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """List files ending in `suffix`, with their relative `path` and modification time in `millis`."""
    uri = paths.qualify_path(spark, folder)

    def expand_entries(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for chunk in batched(_expand_folders(uri, entries, recursive), _BATCH_ROWS):
                yield pa.RecordBatch.from_pylist(list(chunk), _ARROW_ENTRY_SCHEMA)

        return entries_df.mapInArrow(list_folders, _ENTRY_SCHEMA)

    root_df = spark.sql("SELECT '' AS path, 0L AS millis, true AS is_folder")
    files_df = expand_entries(
        _repartition_entries(expand_entries(root_df, recursive=False)), recursive=True
    )
    return files_df.where(F.col("path").endswith(suffix)).drop("is_folder")


def read_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the listed files of a folder into `path`, `modified_at` and `content` columns."""
    uri = paths.qualify_path(files_df.sparkSession, folder)

    def read_partition(rows: Iterable[Row]) -> Iterator[tuple[str, int, bytes]]:
        file_system, root = _open(uri)
        return (
            (path, millis, _read_bytes(file_system, root + path))
            for path, millis in rows
        )

    # Without the RDD, Spark would estimate the size of the contents from the small file listing
    # and might broadcast them in a join.
    contents_rdd = _repartition_entries(files_df).rdd.mapPartitions(read_partition)
    return _with_modified_at(
        files_df.sparkSession.createDataFrame(contents_rdd, _RAW_FILE_SCHEMA)
    )


def stream_contents(files_df: DataFrame, folder: str) -> DataFrame:
    """Streaming version of `read_contents`. Files removed since listing are logged and skipped."""
    uri = paths.qualify_path(files_df.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open(uri)
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            try:
                content = _read_bytes(file_system, root + file["path"])
            except FileNotFoundError:
                logger.warning("%s left %s before it was read", file["path"], uri)
                continue
            rows.append({**file, "content": content})
            buffered_bytes += len(content)
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _ARROW_FILE_SCHEMA)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_FILE_SCHEMA)

    return _with_modified_at(
        _repartition_entries(files_df).mapInArrow(read_partition, _RAW_FILE_SCHEMA)
    )


def _repartition_entries(entries_df: DataFrame) -> DataFrame:
    return entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism
    )


def _with_modified_at(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        "path", F.timestamp_millis("millis").alias("modified_at"), "content"
    )


def _read_bytes(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _expand_folders(
    uri: str, entries: Iterable[dict], recursive: bool
) -> Iterator[dict]:
    file_system, root = _open(uri)
    for entry in entries:
        if entry["is_folder"]:
            yield from _list_entries(file_system, root, entry["path"], recursive)
        else:
            yield entry


def _list_entries(
    file_system: FileSystem, root: str, subfolder: str, recursive: bool
) -> Iterator[dict]:
    for info in file_system.get_file_info(
        FileSelector(root + subfolder, recursive=recursive)
    ):
        path = info.path.removeprefix(root)
        if any(map(_is_hidden, path.split("/")[:-1])):
            continue
        if _is_data_file(info):
            yield {
                "path": path,
                "millis": info.mtime_ns // 1_000_000,
                "is_folder": False,
            }
        elif not (info.is_file or recursive or _is_hidden(info.base_name)):
            yield {"path": path, "is_folder": True}


def _is_data_file(info: FileInfo) -> bool:
    name = info.base_name
    is_checksum = name.endswith(".crc") and (info.size == 0 or _is_hidden(name))
    return info.is_file and not (is_checksum or name.endswith(_IN_PROGRESS_SUFFIX))


def _is_hidden(name: str) -> bool:
    has_hidden_prefix = name.startswith(".") or (
        name.startswith("_") and "=" not in name
    )
    return has_hidden_prefix or name.endswith(_IN_PROGRESS_SUFFIX)


def _open(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and root path prefix for a fully qualified Hadoop path."""
    parts = _URI_PATTERN.fullmatch(uri)
    scheme = parts["scheme"].replace("s3a", "s3")
    file_system, base_path = FileSystem.from_uri(f"{scheme}://{parts['host'] or ''}/")
    return file_system, f"{base_path.rstrip('/')}{parts['path'].rstrip('/')}/"
