"""Streaming jobs that incrementally update charts, a search index, accuracy metrics and models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.forecasting.evaluation import compute_forecast_accuracy
from fuelcast.forecasting.models import fit_recent
from fuelcast.forecasting.regression import DEFAULT_ELASTIC_NET, ElasticNet
from fuelcast.functions.times import DAY
from fuelcast.operators import history, snapshots
from fuelcast.operators.cleaning import DAILY_KEY
from fuelcast.operators.documents import (
    LINE_ORDER,
    daily_documents,
    prepare_for_search_index,
    index_fields,
)
from fuelcast.reports.dashboard import build_timeline
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.inputs import stream_table
from fuelcast.sources.paths import join_path
from fuelcast.sources.stores import SERVING_PREFIX, ModelStore, stream_documents
from fuelcast.sources.table import KeyedTable, Table
from fuelcast.streaming.batches import (
    AVAILABLE_NOW,
    Pace,
    run_batches,
    upsert_aggregates,
)

_TIMELINE_SCHEMA = "fuel string, bucket_start timestamp, documents bigint, price double, prediction double"
_TIMELINE_PARTITIONS = 4
_STATION_BUCKETS = 16
_DAILY_DOCUMENTS_SCHEMA = """
    snapshot_date date, station_id string, fuel string, arrival bigint, line_no bigint,
    doc_id bigint, price double, prediction double
"""
_ACCURACY_SCHEMA = """
    target_date date, fuel string, matches bigint, mae double, rmse double, naive_mae double
"""


def keep_timeline(
    spark: SparkSession,
    *,
    serving: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the document count and the latest price and forecast per fuel and minute.

    There is no watermark, so late documents are never dropped. The state grows by two rows a minute.
    """
    table = KeyedTable(spark, output, _TIMELINE_SCHEMA, key=["bucket_start", "fuel"])

    def open_stream() -> DataFrame:
        return build_timeline(
            stream_documents(spark, serving, state, pace.batch_limit), ["fuel"]
        )

    upsert_aggregates(open_stream, table, state, pace, _TIMELINE_PARTITIONS)
    return table.read()


def feed_search_index(
    spark: SparkSession,
    *,
    serving: str,
    nodes: str,
    state: str,
    index: str = SERVING_PREFIX,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Write new documents to an Elasticsearch index and return those it would reject.

    The origin is used as the document ID, so retries overwrite documents instead of duplicating
    them. The Elasticsearch connector for Spark must be on the classpath.
    """
    rejected_table = Table(spark, join_path(state, "refused"), schemas.SERVED_PRICES)
    options = {
        "es.nodes": nodes,
        "es.mapping.id": "origin",
        "es.mapping.exclude": "origin",
    }

    def process_batch(documents: DataFrame, label: str) -> None:
        prepared = prepare_for_search_index(documents)
        origin = F.col("origin" if "origin" in prepared.columns else "doc_id").alias(
            "origin"
        )
        accepted = prepared.where("accepted").select(origin, *index_fields())
        accepted.write.save(index, format="es", mode="append", **options)
        rejected_table.append(prepared.where(~F.col("accepted")), label)

    open_stream = partial(stream_documents, spark, serving, state, pace.batch_limit)
    run_batches(open_stream, process_batch, state, pace)
    return rejected_table.read()


def track_accuracy(
    spark: SparkSession,
    *,
    serving: str,
    output: str,
    state: str,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track served forecast error per target day and fuel against a naive last-price baseline.

    Forecasts are kept in a state table to be matched with the next day's price, however late it
    arrives. Each micro-batch reads and recomputes only the days its forecasts or actuals affect.
    """
    metrics = KeyedTable(spark, output, _ACCURACY_SCHEMA, key=["target_date", "fuel"])
    document_state = KeyedTable(
        spark,
        join_path(state, "daily_documents"),
        _DAILY_DOCUMENTS_SCHEMA,
        key=DAILY_KEY,
        version=[f"~{column}" for column in LINE_ORDER],
        merge_after=None,
        partition_by=["snapshot_date"],
        optional=LINE_ORDER,
    )

    def process_batch(documents: DataFrame, label: str) -> None:
        document_state.upsert(daily_documents(documents), label)
        days = snapshots.collect_distinct_days(
            document_state.read_write(label), "snapshot_date"
        )
        target_days = {*days, *[day + DAY for day in days]}
        required_days = {*target_days, *[day - DAY for day in days]}
        daily_docs = document_state.read(partitions=required_days)
        metrics.upsert(
            compute_forecast_accuracy(daily_docs).where(
                F.col("target_date").isin(target_days)
            ),
            label,
        )

    def open_stream() -> DataFrame:
        documents = stream_documents(spark, serving, state, pace.batch_limit)
        return documents.drop(
            *set(documents.columns).difference(document_state.schema.names)
        )

    run_batches(open_stream, process_batch, state, pace)
    return metrics.read().where(F.col("matches") > 0)


def update_models(
    spark: SparkSession,
    *,
    pairs: str,
    model_store: str,
    state: str,
    positions: int = history.HALF_YEAR_DAYS,
    trim_after: int = 16,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Refit each series' model on a sliding window of length `positions` as new pairs arrive.

    Only the series in a micro-batch are refitted and upserted, and only their stations' state
    buckets are read. Pairs outside their window are evicted every `trim_after` batches.
    """
    models = ModelStore(spark, model_store)
    pair_state = Table(
        spark,
        join_path(state, "recent_pairs"),
        f"{schemas.PAIRS}, bucket int",
        partition_by=["bucket"],
        sort_by=SERIES_KEY,
    )
    bucket = F.pmod(F.hash("station_id"), F.lit(_STATION_BUCKETS))

    def process_batch(new_pairs: DataFrame, label: str) -> None:
        new_pairs = pair_state.append(new_pairs.withColumn("bucket", bucket), label)
        buckets = [
            row.bucket for row in new_pairs.select("bucket").distinct().collect()
        ]
        prior_pairs = pair_state.read(
            before=label, partitions=buckets, keys=new_pairs.select(*SERIES_KEY)
        )
        models.upsert(
            fit_recent(new_pairs.unionByName(prior_pairs), positions, net), label
        )
        if len(pair_state.folders()) > trim_after:
            pair_state.replace(
                history.recent_pairs(pair_state.read(), positions), f"{label}-trimmed"
            )

    open_stream = partial(
        stream_table, spark, pairs, schemas.PAIRS, state, pace.batch_limit
    )
    run_batches(open_stream, process_batch, state, pace)
    return models.read()
