"""Extract `tar.gz` archives of daily files in parallel, without writing them to disk."""

import gzip
import io
import sys
import tarfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fuelcast.operators.sizes import ONE_TASK_BYTES, estimate_input_bytes
from fuelcast.session import limit_python_batches

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MEMBER_SCHEMA = "archive_name string, member_no int, member_name string"
MANIFEST_SCHEMA = f"{_MEMBER_SCHEMA}, file_name string, readable boolean, size_bytes bigint, digest string"
DAILY_FILES_SCHEMA = f"{_MEMBER_SCHEMA}, file_name string, body string"

_UNPACKED_SCHEMA = f"{_MEMBER_SCHEMA}, content binary, rank bigint"
_UNREADABLE = -1
_CORRUPT_ARCHIVE_ERRORS = (tarfile.TarError, zlib.error, EOFError, OSError, ValueError)
_CHUNK_BYTES = 64 << 10
_MIN_TASK_BYTES = 256 << 10
# Keep batches small: output is in memory as raw bytes, as Arrow data and as a serialised message.
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 10_000

_Member = tuple[int, str | None, bytes | None]


def extract_csv_members(archives: DataFrame) -> DataFrame:
    """Return one row per CSV member of each fully readable archive, with its text unchanged.

    A corrupt archive produces a single row with `readable` false, even if part of it can be read.
    """
    null_ranks = F.lit(None).cast("array<array<bigint>>").alias("ranks")
    return _unpack_archives(
        archives.select("archive_name", "archive_bytes", null_ranks)
    ).select(
        "archive_name",
        "member_no",
        (F.col("member_no") != _UNREADABLE).alias("readable"),
        "member_name",
        F.substring_index("member_name", "/", -1).alias("file_name"),
        F.octet_length("content").cast("bigint").alias("size_bytes"),
        F.sha2("content", 256).alias("digest"),
        F.col("content").cast("string").alias("body"),
    )


def extract_ranked_members(archives: DataFrame, member_ranks: DataFrame) -> DataFrame:
    """Return the `rank`, `file_name` and `body` of each member listed in `member_ranks`.

    The ranks are joined to the compressed archives to avoid shuffling decompressed text.
    """
    ranks = F.sort_array(F.collect_list(F.array("member_no", "rank"))).alias("ranks")
    selected = archives.join(
        member_ranks.groupBy("archive_name").agg(ranks), "archive_name"
    )
    return _unpack_archives(selected).select(
        "rank",
        F.substring_index("member_name", "/", -1).alias("file_name"),
        F.col("content").cast("string").alias("body"),
    )


def _unpack_archives(archives: DataFrame) -> DataFrame:
    limit_python_batches(archives.sparkSession)
    # Input splits are sized by compressed bytes, which underestimates the work per task.
    cores = archives.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(archives)
    if _MIN_TASK_BYTES < input_bytes < cores * ONE_TASK_BYTES:
        archives = archives.repartition(
            min(cores, 1 + input_bytes // _MIN_TASK_BYTES), "archive_name"
        )
    unpack = partial(
        _unpack, schema=to_arrow_schema(StructType.fromDDL(_UNPACKED_SCHEMA))
    )
    return archives.mapInArrow(unpack, _UNPACKED_SCHEMA)


def _unpack(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        names = batch["archive_name"].to_pylist()
        rank_lists = batch["ranks"].to_pylist()
        for archive_name, data, rank_list in zip(
            names, batch["archive_bytes"], rank_lists
        ):
            ranks = dict(rank_list or ())
            for member_no, member_name, content in _read_validated_members(
                data.as_py()
            ):
                if rank_list is not None and member_no not in ranks:
                    continue
                rows.append(
                    (
                        archive_name,
                        member_no,
                        member_name,
                        content,
                        ranks.get(member_no),
                    )
                )
                buffered_bytes += len(content or b"")
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _read_validated_members(data: bytes) -> Iterable[_Member]:
    """Validate an archive, then return its members. Large archives are read twice, not buffered."""
    buffered_members, total_bytes = [], 0
    try:
        for member_no, member_name, content in _iter_members(data):
            total_bytes += len(content)
            if total_bytes <= _BATCH_BYTES:
                buffered_members.append((member_no, member_name, content))
    except _CORRUPT_ARCHIVE_ERRORS:
        return [(_UNREADABLE, None, None)]
    return buffered_members if total_bytes <= _BATCH_BYTES else _iter_members(data)


def _iter_members(data: bytes) -> Iterator[_Member]:
    with gzip.GzipFile(fileobj=io.BytesIO(data)) as stream:
        options = {"tarinfo": _StrictTarInfo, "encoding": "utf-8", "errors": "replace"}
        with tarfile.open(fileobj=stream, mode="r:", **options) as archive:
            csv_entries = (
                entry
                for entry in archive
                if entry.isfile() and entry.name.endswith(".csv")
            )
            for member_no, entry in enumerate(csv_entries):
                yield member_no, entry.name, archive.extractfile(entry).read()
        # Read to EOF, because gzip only verifies the checksum at the end of the stream.
        while stream.read(_CHUNK_BYTES):
            pass


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt header, which `tarfile` would treat as the end of the archive."""

    @classmethod
    def fromtarfile(cls, archive):
        try:
            return super().fromtarfile(archive)
        except (tarfile.TruncatedHeaderError, tarfile.InvalidHeaderError) as error:
            raise tarfile.ReadError(str(error)) from error
