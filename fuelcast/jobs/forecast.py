"""Jobs that train the models and serve their forecasts in batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.forecasting.models import fit_series, score_at_road_stations
from fuelcast.forecasting.regression import DEFAULT_ELASTIC_NET, ElasticNet
from fuelcast.operators import cleaning
from fuelcast.operators.documents import to_documents
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.inputs import read_registry, read_table
from fuelcast.sources.stores import ModelStore, ServingTable


def train(
    spark: SparkSession,
    *,
    pair_store: str,
    registry: str,
    model_store: str,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Fit a model for every registered series, overwrite the model store, and return the models."""
    models = fit_series(read_table(spark, pair_store, schemas.PAIRS), net)
    registered = cleaning.filter_registered(models, read_registry(spark, registry))
    return ModelStore(spark, model_store).replace(registered)


def serve_forecasts(
    spark: SparkSession,
    *,
    reports: str,
    registry: str,
    pair_store: str,
    serving_table: str,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Score every loaded road-station price, append the documents, and return the serving table.

    Each document is timestamped with the ingestion time of its source line. Lines already in the
    serving table are skipped, so reruns are incremental.
    """
    table = ServingTable(spark, serving_table)
    existing = table.read().where(F.col("hash").isNull())
    table.create()

    prices = cleaning.filter_forecastable(
        read_table(spark, reports, schemas.PRICE_REPORTS)
    )
    lines = cleaning.distinct_lines(prices, *SERIES_KEY, "price", "ingested_at")
    new_lines = lines.join(existing, ["snapshot_date", "line_no"], "left_anti")
    models = fit_series(read_table(spark, pair_store, schemas.PAIRS), net)
    scored = score_at_road_stations(new_lines, models, read_registry(spark, registry))
    table.append(to_documents(scored, clock=F.col("ingested_at")))
    return table.read()
