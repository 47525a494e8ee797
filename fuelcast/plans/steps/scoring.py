"""Steps that fit and store models, score prices and serve the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.forecasting import models
from fuelcast.forecasting.models import MODEL_COLUMNS
from fuelcast.functions.fuels import FUEL_CODES, fuel_name
from fuelcast.operators import cleaning, documents, history
from fuelcast.plans.workspace import (
    read_line_forecasts,
    create_live_job_paths,
    create_seeded_topic,
    create_seeded_pair_store,
)
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.dataset import PAIRS, REGISTRY, REPORTS
from fuelcast.sources.paths import join_path
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.stores import (
    SERVING_PREFIX,
    ModelStore,
    ServingTable,
    read_documents,
)
from fuelcast.streaming import live


def fit_single_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one MLlib model per fuel, pooling the training pairs from all stations."""
    pairs = PAIRS.read(spark, data_dir).where(history.is_complete_pair())

    def fit_fuel_model(fuel_code: int) -> DataFrame:
        fuel_pairs = pairs.where(F.col("fuel_code") == fuel_code)
        model = None if fuel_pairs.isEmpty() else models.fit_mllib_model(fuel_pairs)
        return fuel_pairs.groupBy("fuel_code").agg(
            F.count("*").alias("n"),
            F.lit(model and float(model.coefficients[0])).cast("double").alias("slope"),
            F.lit(model and model.intercept).cast("double").alias("intercept"),
        )

    return reduce(DataFrame.unionByName, map(fit_fuel_model, FUEL_CODES))


def fit_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net model per stored series, including those of unregistered stations."""
    return models.fit_series(PAIRS.read(spark, data_dir))


def model_store_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-series models to a model store and return the written rows."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    return store.replace(fit_series_models(spark, data_dir)).select(*MODEL_COLUMNS)


def model_store_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved models for registered stations, mapping fuel codes to names."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    store.replace(fit_series_models(spark, data_dir))
    saved_models = cleaning.filter_registered(
        store.read(), REGISTRY.read(spark, data_dir)
    )
    return saved_models.select(
        "station_id", fuel_name().alias("fuel"), "slope", "intercept"
    )


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the models, then reload them, as the live job does when not retraining."""
    store_paths = PAIRS.path(data_dir), new_scratch_path(spark, "models")
    live.load_or_fit_models(spark, *store_paths)
    return live.load_or_fit_models(spark, *store_paths).select(*MODEL_COLUMNS)


def model_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the model for each forecastable price."""
    prices_with_models = models.with_model(
        _prices(spark, data_dir), fit_series_models(spark, data_dir)
    )
    return prices_with_models.select("snapshot_date", "line_no", *MODEL_COLUMNS)


def stamp_scored_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each forecastable price's `scored_at` to its ingestion time, truncated to seconds."""
    timestamped = documents.with_scored_at(
        _prices(spark, data_dir), F.col("ingested_at")
    )
    return timestamped.select("snapshot_date", "line_no", "scored_at")


def geo_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each registry row's coordinates to a `[lon, lat]` geo point for the map."""
    stations = documents.with_location(REGISTRY.read(spark, data_dir))
    return stations.select("row_no", "station_id", "lon_lat")


def serving_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project scored prices to the eleven serving fields without writing them."""
    fields = ["station_id", "fuel", "price", "prediction", *cleaning.SERVED_ATTRIBUTES]
    return _build_documents(spark, data_dir).select(*fields, "lon_lat", "scored_at")


def serving_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append scored prices to a serving table and read them back with the dashboard's reader."""
    serving_path = new_scratch_path(spark, "serving")
    ServingTable(spark, join_path(serving_path, SERVING_PREFIX)).append(
        _build_documents(spark, data_dir)
    )
    return read_documents(spark, serving_path).select(
        "index_name",
        "snapshot_date",
        "station_id",
        "fuel",
        "price",
        "prediction",
        "scored_at",
    )


def streaming_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline end to end: publish the landed files, retrain, forecast and serve."""
    served = live.forecast_and_retrain(
        spark,
        topic=create_seeded_topic(spark, data_dir),
        pair_store=create_seeded_pair_store(spark, data_dir).path,
        **create_live_job_paths(spark, data_dir),
    )
    return read_line_forecasts(served)


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = cleaning.filter_forecastable(REPORTS.read(spark, data_dir))
    return cleaning.distinct_lines(prices, *SERIES_KEY, "price", "ingested_at")


def _build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = models.score(_prices(spark, data_dir), fit_series_models(spark, data_dir))
    enriched = cleaning.enrich(scored, REGISTRY.read(spark, data_dir))
    return documents.to_documents(enriched, F.col("ingested_at"))
