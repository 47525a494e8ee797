"""File-based tables with atomic, retry-safe writes.

Every write goes to a new, numbered folder and is committed once Spark creates its `_SUCCESS`
marker. Readers see the latest full write and the appends after it. Nothing is modified in place or
deleted, so an interrupted write leaves the table unchanged, and a DataFrame remains a snapshot of
the table at read time. Concurrent writers are not supported.
"""

import json
import re
from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast.operators.joins import join_lookup
from fuelcast.sources import paths
from fuelcast.sources.scratch import materialize

_WRITE_COLUMN = "write"
_SUCCESS_MARKER = "_SUCCESS"
_KEY_FILE = "_key.json"
_WRITE_FOLDER_PATTERN = re.compile(
    rf"{_WRITE_COLUMN}=(?P<number>\d+)-(?P<kind>full|added)-(?P<label>[\w-]*)\Z"
)


class _Write(NamedTuple):
    folder: str
    number: str
    is_full: bool
    label: str


class Table:
    """A table with a declared schema that can be overwritten or appended to.

    A write may have a label, such as a micro-batch ID. A second write with the same label is
    skipped, which makes retries idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        optional: Sequence[str] = (),
        file_format: str = "parquet",
        presorted: bool = False,
    ):
        """`sort_by` sorts rows within each file; `optional` columns may be omitted from a write.

        Rows are shuffled by `partition_by`, unless `presorted` indicates that they are already
        evenly range-partitioned on those columns.
        """
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._partition_by = list(partition_by)
        self._sort_by = list(sort_by)
        self._optional = list(optional)
        self._format = file_format
        self._presorted = presorted

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(map(self._is_complete, reversed(self._attempts())))

    def attempts(self) -> list[str]:
        """Return the folders of all write attempts, committed or not, oldest first."""
        return paths.glob_paths(self.spark, self.path, f"{_WRITE_COLUMN}=*")

    def labels(self) -> list[str]:
        """Return the labels of the writes in the current snapshot, oldest first."""
        return [
            write.label
            for write in map(_parse_write_folder, self.folders())
            if write.label
        ]

    def folders(self, before: str | None = None) -> list[str]:
        """Return the table's folders as of now, or as of just before the write labelled `before`.

        Folders older than the last full write are not opened.
        """
        attempts = self._attempts()
        if cutoff_write := self._completed(attempts, before):
            attempts = attempts[: attempts.index(cutoff_write)]
        candidates = []
        for write in reversed(attempts):
            candidates.append(write.folder)
            if write.is_full and self._is_complete(write):
                break
        return [
            marker.rpartition("/")[0]
            for marker in self._inside(candidates, _SUCCESS_MARKER)
        ]

    def unused_folders(self) -> list[str]:
        """List superseded and abandoned writes for a retention job to delete while no job runs."""
        retained = set(folders := self.folders())
        if folders:
            retained.update(self.folders(before=_parse_write_folder(folders[-1]).label))
        return [folder for folder in self.attempts() if folder not in retained]

    def read(
        self,
        before: str | None = None,
        *,
        partitions: Collection | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled `before`.

        `partitions` prunes the scan to the given values of the first partition column.
        `keys` filters the scanned rows with a left semi join on its columns.
        """
        scan_paths = folders = self.folders(before)
        if partitions is not None:
            partition_values = ",".join(map(str, partitions))
            scan_paths = self._inside(
                folders, f"{self._partition_by[0]}={{{partition_values}}}"
            )
        if not scan_paths:
            return self.read_folders([])
        df = self._scan(scan_paths)
        if keys is not None:
            distinct_keys_df = materialize(keys.distinct(), "keys")
            df = join_lookup(df, distinct_keys_df, keys.columns, "left_semi")
        return (self._settle(df) if len(folders) > 1 else df).select(*self.schema.names)

    def read_write(self, label: str) -> DataFrame:
        """Read the rows of the write with the given label."""
        write = self._completed(self._attempts(), label)
        return self.read_folders([write.folder] if write else [])

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given write folders as stored, without deduplication."""
        if not folders:
            return self.spark.range(0).select().to(self.schema).limit(0)
        return self._scan(folders).select(*self.schema.names)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.replace(self.read_folders([]))

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table with `df` and return the written rows, read back from storage."""
        return self._write(df, "full", label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append `df` to the table and return the written rows, read back from storage."""
        return self._write(df, "added", label)

    def _write(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        attempts = self._attempts()
        if committed_write := self._completed(attempts, label):
            return self.read_folders([committed_write.folder])
        write_number = int(attempts[-1].number) + 1 if attempts else 0
        folder_name = f"{_WRITE_COLUMN}={write_number:010d}-{kind}-{label}"
        if not _WRITE_FOLDER_PATTERN.match(folder_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )

        df = self._conform(df)
        if self._partition_by and not self._presorted:
            # Unlike a repartition, a rebalance splits skewed partitions.
            df = df.hint("rebalance", *self._partition_by)
        if self._sort_by:
            df = df.sortWithinPartitions(*self._partition_by, *self._sort_by)
        folder = paths.join_path(self.path, folder_name)
        writer = df.write.format(self._format).partitionBy(*self._partition_by)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            folder
        )
        return self.read_folders([folder])

    def _conform(self, df: DataFrame) -> DataFrame:
        if missing_cols := set(self.schema.names) - {*df.columns, *self._optional}:
            raise ValueError(
                f"Rows for {self.path} lack the columns {sorted(missing_cols)}"
            )
        return df.to(self.schema)

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.format(self._format).schema(self.schema)
        return reader.option("basePath", self.path).load(list(folders))

    def _settle(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple writes. The base implementation keeps all rows."""
        return df

    def _attempts(self) -> list[_Write]:
        attempts = list(map(_parse_write_folder, self.attempts()))
        if not attempts and self._holds_other_data():
            raise ValueError(
                f"{self.path} holds plain Parquet data, which a table would ignore"
            )
        return attempts

    def _completed(self, attempts: list[_Write], label: str | None) -> _Write | None:
        matching_writes = (
            write for write in attempts if label and write.label == label
        )
        return next(filter(self._is_complete, matching_writes), None)

    def _is_complete(self, write: _Write) -> bool:
        return paths.is_file(self.spark, paths.join_path(write.folder, _SUCCESS_MARKER))

    def _inside(self, folders: Sequence[str], pattern: str) -> list[str]:
        if not folders:
            return []
        return paths.glob_paths(
            self.spark, self.path, f"{build_folder_glob(folders)}/{pattern}"
        )

    def _holds_other_data(self) -> bool:
        parquet_files = paths.glob_paths(self.spark, self.path, "*.parquet")
        return bool(parquet_files) or paths.is_file(self.spark, self.path)


class KeyedTable(Table):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only the incoming rows; reads deduplicate by key. The merge rule is stored
    with the table so that `open_table` can apply it too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        key: Sequence[str],
        version: Sequence[str] = (),
        merge_after: int | None = 16,
        partition_by: Sequence[str] = (),
        optional: Sequence[str] = (),
    ):
        """For each key, keep the row that ranks highest by the SQL expressions in `version`.

        Ties go to the latest write. Use `~column` to prefer the lowest integer. The table is
        compacted after `merge_after` writes; pass None if the key set keeps growing, in which case
        compaction costs more than it saves.
        """
        super().__init__(
            spark,
            path,
            schema,
            partition_by=partition_by,
            sort_by=key,
            optional=optional,
        )
        self._key = list(key)
        self._version = list(version)
        self._merge_after = merge_after
        self._rule = json.dumps(
            {"schema": schema, "key": self._key, "version": self._version}
        )

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or update the rows in `df`, which must be unique by key."""
        folders = self.folders()
        if self._merge_after is None or len(folders) < self._merge_after:
            self.append(df, label)
        else:
            # Stored write names start with digits, so "incoming" sorts last and wins ties.
            incoming_df = self._conform(df).withColumn(_WRITE_COLUMN, F.lit("incoming"))
            self.replace(
                self._settle(incoming_df.unionByName(self._scan(folders))), label
            )

    def _write(self, df: DataFrame, kind: str, label: str) -> DataFrame:
        if not self.exists():
            paths.write_text(
                self.spark, paths.join_path(self.path, _KEY_FILE), self._rule
            )
        return super()._write(df, kind, label)

    def _settle(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *[name for name in self.schema.names if name not in self._key]
        )
        latest = F.max_by(
            values, F.struct(*map(F.expr, self._version), _WRITE_COLUMN)
        ).alias("winner")
        deduplicated_df = (
            df.groupBy(*self._key).agg(latest).select(*self._key, "winner.*")
        )
        return deduplicated_df.select(*self.schema.names)


def open_table(spark: SparkSession, path: str, schema: str) -> Table:
    """Open the table at `path` for reading, as a `KeyedTable` if it was written as one."""
    key_file = paths.join_path(path, _KEY_FILE)
    if paths.is_file(spark, key_file):
        return KeyedTable(spark, path, **json.loads(paths.read_text(spark, key_file)))
    return Table(spark, path, schema)


def write_name(folder: str) -> str:
    """Return a write's identifier, which is unique within its table and valid as a label."""
    return folder.rpartition("=")[2]


def build_folder_glob(folders: Sequence[str]) -> str:
    """Build a glob that matches exactly the given write folders.

    Each group of ten write numbers that differ only in the last digit collapses to its prefix.
    """
    prefixes = {_parse_write_folder(folder).number for folder in folders}
    while collapsible := {
        stem for stem, n in Counter(p[:-1] for p in prefixes).items() if n == 10
    }:
        prefixes = {
            prefix[:-1] if prefix[:-1] in collapsible else prefix for prefix in prefixes
        }
    return f"{_WRITE_COLUMN}={{{','.join(sorted(prefixes))}}}*"


def _parse_write_folder(folder: str) -> _Write:
    match = _WRITE_FOLDER_PATTERN.search(folder)
    return _Write(folder, match["number"], match["kind"] == "full", match["label"])
