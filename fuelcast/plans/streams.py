"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.operators.history import PAIR_COLUMNS, HALF_YEAR_DAYS
from fuelcast.plans.workspace import (
    read_line_forecasts,
    create_live_job_paths,
    create_seeded_pair_store,
    create_stream_paths,
)
from fuelcast.sources.dataset import (
    ARCHIVES,
    FILES,
    MESSAGES,
    PAIRS,
    REGISTRY,
    REPORTS,
    SERVED,
)
from fuelcast.sources.scratch import new_scratch_path
from fuelcast.streaming import intake, landing, live, prices, upkeep


def stream_clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate files from the topic and extract petrol and diesel prices for road stations."""
    return intake.clean_prices(
        spark,
        topic=MESSAGES.path(data_dir),
        registry=REGISTRY.path(data_dir),
        **create_stream_paths(spark),
    )


def stream_forecast_and_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job: retrain, forecast each day's prices, serve them and extend the history."""
    served = live.forecast_and_retrain(
        spark,
        topic=MESSAGES.path(data_dir),
        pair_store=create_seeded_pair_store(spark, data_dir).path,
        **create_live_job_paths(spark, data_dir),
    )
    return read_line_forecasts(served)


def stream_forecast_two_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job, retraining each series on a rolling two-quarter window."""
    served = live.forecast_and_retrain(
        spark,
        topic=MESSAGES.path(data_dir),
        pair_store=create_seeded_pair_store(spark, data_dir).path,
        positions=HALF_YEAR_DAYS,
        **create_live_job_paths(spark, data_dir),
    )
    return read_line_forecasts(served, "n")


def stream_forecast_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live job without retraining, scoring each new price with the saved models."""
    served = live.forecast_with_saved_models(
        spark,
        topic=MESSAGES.path(data_dir),
        pair_store=PAIRS.path(data_dir),
        **create_live_job_paths(spark, data_dir),
    )
    return read_line_forecasts(served)


def backfill_then_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a new deployment: backfill the history from the archives, then run the live job."""
    served = live.install(
        spark,
        archives=ARCHIVES.path(data_dir),
        topic=MESSAGES.path(data_dir),
        pair_store=new_scratch_path(spark, "pairs"),
        **create_live_job_paths(spark, data_dir),
    )
    return read_line_forecasts(served)


def stream_extend_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the training history from the topic and return the appended pairs."""
    stored_pairs = live.extend_history(
        spark,
        topic=MESSAGES.path(data_dir),
        registry=REGISTRY.path(data_dir),
        pair_store=create_seeded_pair_store(spark, data_dir).path,
        state=new_scratch_path(spark, "state"),
    )
    return stored_pairs.where(F.col("y_date").isNotNull()).select(*PAIR_COLUMNS)


def stream_dedup_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate files from the topic, expiring each hash two days after it was last seen."""
    return intake.drop_recent_repeats(
        spark, topic=MESSAGES.path(data_dir), **create_stream_paths(spark)
    )


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily prices from the landing directory so corrections overwrite earlier values."""
    stored_prices = landing.apply_corrections(
        spark, landing=FILES.path(data_dir), **create_stream_paths(spark)
    )
    return stored_prices.drop("fetched_at")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest price per station, fuel and service mode."""
    return prices.keep_latest_prices(
        spark, reports=REPORTS.path(data_dir), **create_stream_paths(spark)
    )


def stream_daily_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily price statistics, closing each day after 72 hours and counting late rows."""
    return prices.keep_daily_stats(
        spark,
        reports=REPORTS.path(data_dir),
        late_lines=new_scratch_path(spark, "late-lines"),
        **create_stream_paths(spark),
    )


def stream_price_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a price changes by more than 5% from its last known value."""
    return prices.alert_on_jumps(
        spark, reports=REPORTS.path(data_dir), **create_stream_paths(spark)
    )


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stations that stop reporting for at least three days, and record when they resume."""
    return prices.track_outages(
        spark, reports=REPORTS.path(data_dir), **create_stream_paths(spark)
    )


def stream_dashboard_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate per-minute counts and latest values so dashboard refreshes avoid a rescan."""
    return upkeep.keep_timeline(
        spark, serving=SERVED.path(data_dir), **create_stream_paths(spark)
    )


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each served forecast when the next day's actual price arrives."""
    return upkeep.track_accuracy(
        spark, serving=SERVED.path(data_dir), **create_stream_paths(spark)
    )


def stream_update_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each series' model on a rolling two-quarter window as new pairs arrive."""
    return upkeep.update_models(
        spark,
        pairs=PAIRS.path(data_dir),
        model_store=new_scratch_path(spark, "models"),
        state=new_scratch_path(spark, "state"),
    )
