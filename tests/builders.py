"""Test data builders. All stations, prices and files built here are synthetic."""

import gzip
import io
import json
import os
import tarfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HEADER = "idImpianto;descCarburante;prezzo;isSelf;dtComu"
NAN = float("nan")
INF = float("inf")

Rows = Iterable[Mapping | Sequence]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def make_timestamp(day_number: int, hours: float = 0) -> datetime:
    """Return the UTC timestamp `hours` after the start of `day(day_number)`."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(
        days=day_number - 1, hours=hours
    )


def make_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing columns with null."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_rows(path: Path | str, schema: str, rows: Rows) -> str:
    """Write rows to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def append_stream_file(source_dir: Path | str, schema: str, rows: Rows) -> None:
    """Add a Parquet file to a streaming source, with a later mtime than the existing files."""
    file_index = len(list(Path(source_dir).glob("*.parquet")))
    path = write_rows(Path(source_dir) / f"delivery-{file_index}.parquet", schema, rows)
    os.utime(path, (make_timestamp(1, file_index).timestamp(),) * 2)


def write_landing_file(
    path: Path, content: str | bytes, fetched_at: datetime = make_timestamp(1)
) -> None:
    """Write a raw file to a landing directory, with `fetched_at` as its mtime."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    os.utime(path, (fetched_at.timestamp(),) * 2)


def make_price_file(snapshot_date: date, *lines: str) -> str:
    """Build the contents of a daily price file."""
    return "\n".join([f"Estrazione del {snapshot_date}", HEADER, *lines, ""])


def envelope(file_hash: str, body: str) -> bytes:
    """Wrap a file's contents in a JSON message envelope."""
    return json.dumps(
        {"hash": file_hash, "event": {"original": body}, "@version": 1}
    ).encode()


def tar(members: Iterable[tuple[str, str | bytes | None]]) -> bytes:
    """Build an uncompressed tar archive. Members whose content is None become directories."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as archive:
        for name, content in members:
            data = content.encode() if isinstance(content, str) else content or b""
            entry = tarfile.TarInfo(name)
            entry.size = len(data)
            entry.type = tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            archive.addfile(entry, io.BytesIO(data))
    return buffer.getvalue()


def make_tar_gz(members: Iterable[tuple[str, str | bytes | None]]) -> bytes:
    """Build a gzip-compressed tar archive."""
    return gzip.compress(tar(members))


def make_station(
    row_no: int, station_id: int, station_type: str = "Stradale", **attributes
) -> dict:
    """Build a station registry row."""
    return {
        "row_no": row_no,
        "station_id": station_id,
        "station_type": station_type,
        **attributes,
    }


def report(
    day_number: int, line_no: int, station_id: int, fuel: str, price: float, is_self=1
) -> dict:
    """Build a price record ingested at noon on its snapshot date."""
    record = {
        "station_id": station_id,
        "fuel": fuel,
        "price": price,
        "is_self": is_self,
    }
    return {
        **record,
        "snapshot_date": day(day_number),
        "line_no": line_no,
        "ingested_at": make_timestamp(day_number, 12),
    }
