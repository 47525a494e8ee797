"""Storage for a deployment's training pairs, models and serving documents."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fuelcast import schemas
from fuelcast.functions.times import utc_date
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources import paths
from fuelcast.sources.inputs import read_table, stream_table
from fuelcast.sources.table import KeyedTable, Table

SERVING_PREFIX = "prices"

# Maps the columns of per-station Parquet history files to internal column names.
_STATION_FILE_COLUMNS = {
    "carburante": "fuel_code",
    "X_prezzo": "x_price",
    "Y_prezzo": "y_price",
    "insertOrder": "seq",
}


class PairStore(Table):
    """The (today, tomorrow) price pairs that the models train on.

    Files are sorted by station, so reading one station skips the Parquet pages of all others.
    Pairs built from dated snapshots also include their dates.
    """

    def __init__(self, spark: SparkSession, path: str):
        date_cols = ["x_date", "y_date"]
        super().__init__(
            spark,
            path,
            schemas.DATED_PAIRS,
            sort_by=[*SERIES_KEY, "seq"],
            optional=date_cols,
        )


class ModelStore(KeyedTable):
    """One row of coefficients per series. Upserting a row with `n` = 0 soft-deletes a model."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, schemas.MODELS, key=SERIES_KEY, optional=["last_seq"]
        )

    def read(self, before: str | None = None, **filters) -> DataFrame:
        """Return the current model for each series, excluding soft-deleted models."""
        return super().read(before, **filters).where(F.col("n") > 0)

    def by_day(self) -> Table:
        """Return the table of models that the live job used for each day's forecasts."""
        schema = f"day date, {schemas.MODELS}"
        return Table(
            self.spark,
            paths.join_path(self.path, "by_day"),
            schema,
            optional=["last_seq"],
        )


class ServingTable(Table):
    """Scored documents, each with its source file or snapshot, line number and registry row.

    `n` is the number of training pairs behind a forecast. Documents are partitioned by `scored_on`,
    the UTC date of the timestamp that the dashboard filters on.
    """

    def __init__(self, spark: SparkSession, path: str):
        layout = {"partition_by": ["scored_on"], "sort_by": ["scored_at"]}
        optional_cols = ["hash", "arrival", "n"]
        super().__init__(
            spark, path, schemas.SERVING_TABLE, optional=optional_cols, **layout
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return super()._conform(df.withColumn("scored_on", utc_date("scored_at")))


def read_documents(
    spark: SparkSession, serving: str, prefix: str = SERVING_PREFIX
) -> DataFrame:
    """Read documents from only those serving tables whose names start with `prefix`.

    `serving` is a folder of serving tables, or a single `*.parquet` table with the table names in
    `index_name`. Files are listed once, at call time, so every query on the result sees the same
    snapshot even while a job is appending.

    Documents from a folder also have `scored_on`, the ordering columns `arrival` and `line_no`, and
    a unique `origin`. A missing `doc_id` defaults to a hash of `origin`.
    """
    return _union_serving_tables(spark, serving, prefix, partial(read_table, spark))


def stream_documents(
    spark: SparkSession,
    serving: str,
    state: str,
    max_files: int | None = None,
    prefix: str = SERVING_PREFIX,
) -> DataFrame:
    """Streaming version of `read_documents`, covering the tables that exist when it is opened."""
    read_fn = partial(stream_table, spark, state=state, max_files=max_files)
    return _union_serving_tables(spark, serving, prefix, read_fn)


def read_station_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read training pairs from a history stored as one `<station id>.parquet` file per station."""
    pairs_df = spark.read.parquet(folder, pathGlobFilter="*.parquet")
    station_id = F.substring_index("_metadata.file_name", ".", 1).cast("bigint")
    return pairs_df.withColumn("station_id", station_id).withColumnsRenamed(
        _STATION_FILE_COLUMNS
    )


def _union_serving_tables(
    spark: SparkSession,
    serving: str,
    prefix: str,
    read_fn: Callable[[str, str], DataFrame],
) -> DataFrame:
    if paths.is_parquet(serving):
        return read_fn(serving, schemas.SERVED_PRICES).where(
            F.col("index_name").startswith(prefix)
        )

    def read_with_ids(table_path: str) -> DataFrame:
        index_name = F.lit(table_path.rpartition("/")[2])
        origin_cols = ["doc_id", "hash", "snapshot_date", "line_no", "registry_row"]
        origin = F.concat_ws("/", index_name, *origin_cols)
        doc_id = F.coalesce("doc_id", F.xxhash64(origin))
        id_cols = {"doc_id": doc_id, "index_name": index_name, "origin": origin}
        df = read_fn(table_path, f"doc_id bigint, {schemas.SERVING_TABLE}").withColumns(
            id_cols
        )
        serving_cols = StructType.fromDDL(schemas.SERVED_PRICES).names
        return df.select(*serving_cols, "origin", "arrival", "line_no", "scored_on")

    table_paths = paths.glob_paths(spark, serving, f"{prefix}*")
    if not table_paths:
        raise FileNotFoundError(
            f"No table in {serving} has a name that starts with {prefix!r}"
        )
    return reduce(DataFrame.unionByName, map(read_with_ids, table_paths))
