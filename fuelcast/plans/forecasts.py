"""Queries for model training, forecasting and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from fuelcast.forecasting import (
    change_probability,
    evaluation,
    models,
    multi_lag,
    network,
    segments,
)
from fuelcast.forecasting.regression import LEAST_SQUARES
from fuelcast.jobs import forecast
from fuelcast.operators.cleaning import get_daily_prices
from fuelcast.operators.documents import daily_documents
from fuelcast.sources.dataset import PAIRS, REGISTRY, REPORTS, SERVED
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.sources.stores import read_documents


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each road station's prices for the day after the latest snapshot."""
    return models.forecast_latest_snapshot(
        REPORTS.read(spark, data_dir), REGISTRY.read(spark, data_dir)
    )


def next_day_forecast_unpenalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day prices by least squares without sentinels, so they track current prices."""
    return models.forecast_latest_snapshot(
        REPORTS.read(spark, data_dir),
        REGISTRY.read(spark, data_dir),
        LEAST_SQUARES,
        marker=None,
    )


def train_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save an elastic net for every registered station and fuel."""
    models_df = forecast.train(
        spark,
        pair_store=PAIRS.path(data_dir),
        registry=REGISTRY.path(data_dir),
        model_store=new_scratch_path(spark, "models"),
    )
    return models_df.select(*models.MODEL_COLUMNS)


def score_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score all loaded prices and write the results to the dashboard's serving table."""
    documents_df = forecast.serve_forecasts(
        spark,
        reports=REPORTS.path(data_dir),
        registry=REGISTRY.path(data_dir),
        pair_store=PAIRS.path(data_dir),
        serving_table=new_scratch_path(spark, "prices"),
    )
    return documents_df.drop("hash", "arrival", "n", "scored_on")


def train_unpenalised_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series without sentinels or the regularisation penalty, which flattens forecasts."""
    return models.fit_unpenalised(PAIRS.read(spark, data_dir))


def train_pooled_fuel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one elastic net per fuel on all stations' training pairs, with and without sentinels."""
    return models.fit_pooled(PAIRS.read(spark, data_dir))


def train_multi_lag_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic net per series using the last three prices as lag features."""
    return multi_lag.fit_multi_lag(PAIRS.read(spark, data_dir))


def week_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast seven days ahead for every series."""
    return models.forecast_ahead(PAIRS.read(spark, data_dir))


def cold_start_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast series with little or no history using a province-level pooled model."""
    return models.forecast_cold_starts(
        get_daily_prices(REPORTS.read(spark, data_dir)),
        PAIRS.read(spark, data_dir),
        REGISTRY.read(spark, data_dir),
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining over the full history against a naive last-price baseline."""
    return evaluation.evaluate_walk_forward(PAIRS.read(spark, data_dir))


def tune_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the penalty and L1 ratio by holdout error on each series' most recent pairs."""
    return evaluation.compare_penalties(PAIRS.read(spark, data_dir))


def marker_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much training on missing-price sentinels shifts each series' forecast."""
    return evaluation.evaluate_sentinel_impact(PAIRS.read(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% prediction interval for each series' latest forecast from past errors."""
    return evaluation.compute_prediction_intervals(
        daily_documents(read_documents(spark, SERVED.path(data_dir)))
    )


def price_change_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-fuel model of the probability that a station changes its price the next day."""
    return change_probability.fit_change_probability(
        get_daily_prices(REPORTS.read(spark, data_dir))
    )


def station_price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by price level and price change frequency."""
    return segments.with_segments(
        segments.pricing_profiles(PAIRS.read(spark, data_dir))
    )


def network_wide_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one random forest for all stations and compare it with the per-series models."""
    daily_prices_df = get_daily_prices(REPORTS.read(spark, data_dir))
    return network.compare_models(daily_prices_df, REGISTRY.read(spark, data_dir))
