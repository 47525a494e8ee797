"""Forecast evaluation: backtesting, penalty tuning, accuracy metrics and prediction intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.regression import (
    DEFAULT_ELASTIC_NET,
    ElasticNet,
    moment_aggregates,
    predicted,
    running_moments,
    with_coefficients,
)
from fuelcast.functions.numbers import is_finite
from fuelcast.operators.history import (
    is_complete_pair,
    is_real_pair,
    last_real_price,
    seq_bucket,
)
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.quantiles import (
    value_at_rank,
    value_counts,
    with_cumulative_counts,
)
from fuelcast.schemas import SERIES_KEY

PENALTIES = (0.0001, 0.001, 0.01, 0.1, 0.3)
L1_RATIOS = (0.0, 0.8, 1.0)
_ERROR_TOLERANCE = 1e-9


def evaluate_walk_forward(
    pairs: DataFrame,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    min_training_pairs: int = 10,
) -> DataFrame:
    """Compute the walk-forward MAE of the model and of a naive last-price baseline per series.

    The model is refitted before every real pair, using cumulative moments. Long series are split
    into `seq` buckets, each accumulated separately from the total of the preceding buckets.
    """
    pair_keys = [*SERIES_KEY, "seq"]
    bucket_keys = [*SERIES_KEY, "stretch"]
    complete_pairs = pairs.where(is_complete_pair()).withColumn(
        "stretch", seq_bucket(F.col("seq"))
    )
    bucket_moments = complete_pairs.groupBy(*bucket_keys).agg(*moment_aggregates())
    # These rows get a null `seq` in the union, so they sort first within their bucket.
    bucket_offsets = running_moments(
        bucket_moments, SERIES_KEY, "stretch", include_current=False
    ).dropna(subset="n")
    seq_moments = complete_pairs.groupBy(*bucket_keys, "seq").agg(*moment_aggregates())
    partial_moments = seq_moments.unionByName(bucket_offsets, allowMissingColumns=True)
    prior_moments = running_moments(
        partial_moments, bucket_keys, "seq", include_current=False
    )
    models = net.solve(prior_moments.where(F.col("n") >= min_training_pairs)).select(
        *pair_keys, "slope", "intercept"
    )
    return (
        join_lookup(pairs.where(is_real_pair()), models, pair_keys)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("tested"),
            F.avg(_absolute_error()).alias("model_mae"),
            F.avg(F.abs(F.col("x_price") - F.col("y_price"))).alias("naive_mae"),
        )
    )


def compare_penalties(
    pairs: DataFrame,
    penalties: Sequence[float] = PENALTIES,
    l1_ratios: Sequence[float] = L1_RATIOS,
    holdout_positions: int = 10,
    min_training_pairs: int = 10,
) -> DataFrame:
    """Grid-search the penalty and L1 ratio per fuel, holding out each series' latest real pairs.

    The moments do not depend on the penalty, so the history is aggregated once for the whole grid.
    `best` flags the lowest MAE, with ties broken by the smallest penalty and then L1 ratio.
    """
    real_pairs = pairs.where(is_real_pair()).select(
        *SERIES_KEY, "seq", "x_price", "y_price"
    )
    last_seqs = real_pairs.groupBy(*SERIES_KEY).agg(F.max("seq").alias("last_seq"))
    with_last_seq = join_lookup(real_pairs, last_seqs, SERIES_KEY)
    is_holdout = F.col("seq") > F.col("last_seq") - holdout_positions

    train_moments = (
        with_last_seq.where(~is_holdout).groupBy(*SERIES_KEY).agg(*moment_aggregates())
    )
    train_moments = train_moments.where(F.col("n") >= min_training_pairs)
    param_grid = [
        F.struct(
            F.lit(float(penalty)).alias("penalty"), F.lit(float(l1_ratio)).alias("mix")
        )
        for penalty in penalties
        for l1_ratio in l1_ratios
    ]
    trials = join_lookup(
        with_last_seq.where(is_holdout), train_moments, SERIES_KEY
    ).select("*", F.inline(F.array(*param_grid)))
    penalty, l1_ratio = F.col("penalty"), F.col("mix")
    errors = (
        with_coefficients(trials, penalty * l1_ratio, penalty * (1 - l1_ratio))
        .groupBy("fuel_code", "penalty", "mix")
        .agg(F.count("*").alias("tested"), F.avg(_absolute_error()).alias("mae"))
    )

    fuel_window = Window.partitionBy("fuel_code")
    params = F.struct(penalty, l1_ratio)
    is_lowest = F.col("mae") <= F.min("mae").over(fuel_window) + _ERROR_TOLERANCE
    best_params = F.min(F.when(F.col("is_lowest"), params)).over(fuel_window)
    ranked = errors.withColumn("is_lowest", is_lowest).withColumn(
        "best", params == best_params
    )
    return ranked.drop("is_lowest")


def evaluate_sentinel_impact(
    pairs: DataFrame, net: ElasticNet = DEFAULT_ELASTIC_NET
) -> DataFrame:
    """Compare each series' next forecast when trained with and without sentinel values.

    Only series with both sentinel and real pairs are included. Training treats a sentinel as a
    price, so a few missing days can bias a forecast sharply downwards.
    """
    series = pairs.groupBy(*SERIES_KEY).agg(
        last_real_price().alias("price"),
        F.struct(*moment_aggregates(is_complete_pair())).alias("stored"),
        F.struct(*moment_aggregates(is_real_pair())).alias("real"),
    )
    series = series.where(F.col("real.n").between(1, F.col("stored.n") - 1))
    for moments_col, output_col in (
        ("stored", "with_markers"),
        ("real", "without_markers"),
    ):
        fitted = net.solve(series.select("*", f"{moments_col}.*"))
        series = fitted.select(
            *series.columns, predicted(F.col("price")).alias(output_col)
        )
    return series.select(
        *SERIES_KEY,
        F.col("real.n").alias("real_pairs"),
        (F.col("stored.n") - F.col("real.n")).alias("marked_pairs"),
        "price",
        "with_markers",
        "without_markers",
        (F.col("with_markers") - F.col("without_markers")).alias("distortion"),
    )


def with_actuals(daily_docs: DataFrame) -> DataFrame:
    """Add the next calendar day's price as `actual`, and an `is_latest` flag, to daily documents."""
    window = Window.partitionBy("station_id", "fuel").orderBy("snapshot_date")
    next_date = F.lead("snapshot_date").over(window)
    actual = F.when(
        next_date == F.date_add("snapshot_date", 1), F.lead("price").over(window)
    )
    return daily_docs.withColumns({"actual": actual, "is_latest": next_date.isNull()})


def compute_forecast_accuracy(daily_docs: DataFrame) -> DataFrame:
    """Compute errors of the served forecasts and the naive baseline per `target_date` and fuel.

    A date with documents on the previous day but no matched forecast gets a row with 0 `matches`.
    """
    actual = F.when(is_finite("prediction"), F.col("actual"))
    error = F.col("prediction") - actual
    return (
        with_actuals(daily_docs)
        .groupBy(F.date_add("snapshot_date", 1).alias("target_date"), "fuel")
        .agg(
            F.count(error).alias("matches"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col("price") - actual)).alias("naive_mae"),
        )
    )


def compute_prediction_intervals(
    daily_docs: DataFrame, coverage_percent: int = 90
) -> DataFrame:
    """Return each series' latest forecast with an interval from exact per-fuel error quantiles."""
    # Filter null fuels up front. Otherwise the join would add the null check to only one of the two
    # branches, preventing them from reusing the same scan and shuffles.
    forecasts = with_actuals(daily_docs).where(
        is_finite("prediction") & F.col("fuel").isNotNull()
    )
    matched = forecasts.where(F.col("actual").isNotNull())
    error_counts = value_counts(
        matched, ["fuel"], F.col("actual") - F.col("prediction")
    )
    n = F.col("n")
    error_quantiles = (
        with_cumulative_counts(error_counts, ["fuel"])
        .groupBy("fuel", n)
        .agg(
            value_at_rank(F.ceil(n * (100 - coverage_percent) / 200)).alias(
                "low_error"
            ),
            value_at_rank(F.ceil(n * (100 + coverage_percent) / 200)).alias(
                "high_error"
            ),
        )
    )
    return join_lookup(
        forecasts.where("is_latest"), error_quantiles, ["fuel"], "left"
    ).select(
        "station_id",
        "fuel",
        "snapshot_date",
        "prediction",
        F.coalesce("n", F.lit(0)).alias("errors"),
        (F.col("prediction") + F.col("low_error")).alias("lo"),
        (F.col("prediction") + F.col("high_error")).alias("hi"),
    )


def _absolute_error() -> Column:
    return F.abs(predicted(F.col("x_price")) - F.col("y_price"))
