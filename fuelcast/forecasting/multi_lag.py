"""Elastic net regression on multiple lagged prices.

Spark aggregates each series into the correlations of its features and label. Vectorised coordinate
descent then fits thousands of series per batch.
"""

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.regression import DEFAULT_ELASTIC_NET, ElasticNet
from fuelcast.operators.history import (
    PAIR_COLUMNS,
    is_real_pair,
    deduplicate_pairs,
    seq_bucket,
)
from fuelcast.schemas import SERIES_KEY

_CONVERGENCE_TOLERANCE = 1e-12
_MAX_ITERATIONS = 100_000


def fit_multi_lag(
    pairs: DataFrame,
    lags: int = 3,
    min_examples: int = 20,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Fit per-series weights `w0`, `w1`, ... for the standardised current and lagged prices.

    Each training example requires real pairs at `lags` consecutive positions.
    """
    seq = F.col("seq")
    # Copy each bucket's last `lags - 1` pairs into the next bucket to supply its lag features. The
    # copies have too little history there to produce duplicate examples.
    buckets = F.sequence(seq_bucket(seq), seq_bucket(seq + (lags - 1)))
    window = Window.partitionBy(*SERIES_KEY, "stretch").orderBy(seq)
    features = {f"x{lag}": F.lag("x_price", lag).over(window) for lag in range(lags)}
    is_consecutive = F.lag(seq, lags - 1).over(window) == seq - (lags - 1)
    examples = (
        deduplicate_pairs(pairs.where(is_real_pair()).select(*PAIR_COLUMNS))
        .withColumn("stretch", F.explode(buckets))
        .withColumns({**features, "is_unbroken": is_consecutive})
        .where("is_unbroken")
    )

    label_corrs = [_correlation(feature, "y_price") for feature in features]
    feature_corrs = [
        _correlation(*feature_pair)
        for feature_pair in itertools.combinations(features, 2)
    ]
    series = examples.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"),
        F.array(*label_corrs, *feature_corrs).alias("correlations"),
    )
    fitted = series.where(F.col("n") >= min_examples).withColumn(
        "weights", _make_solver(lags, net.l1, net.l2)("correlations")
    )
    weight_columns = [F.col("weights")[lag].alias(f"w{lag}") for lag in range(lags)]
    return fitted.select(*SERIES_KEY, "n", *weight_columns)


def _correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation, or 0 if either column is constant."""
    both_non_constant = (F.min(x_col) < F.max(x_col)) & (F.min(y_col) < F.max(y_col))
    correlation = F.try_divide(
        F.covar_pop(x_col, y_col), F.stddev_pop(x_col) * F.stddev_pop(y_col)
    )
    return F.coalesce(F.when(both_non_constant, correlation), F.lit(0.0))


def _make_solver(num_features: int, l1: float, l2: float):
    """Build an Arrow UDF that computes weights from correlations by coordinate descent.

    The UDF is nested so that its code is serialized with the tasks.
    """

    @F.arrow_udf("array<double>")
    def solve(correlations: pa.Array) -> pa.Array:
        values = (
            correlations.flatten()
            .to_numpy()
            .reshape(-1, num_features * (num_features + 1) // 2)
        )
        label_corrs = values[:, :num_features]
        feature_corrs = np.zeros((len(values), num_features, num_features))
        rows, columns = np.triu_indices(num_features, 1)
        feature_corrs[:, rows, columns] = feature_corrs[:, columns, rows] = values[
            :, num_features:
        ]

        weights = np.zeros_like(label_corrs)
        for _ in range(_MAX_ITERATIONS):
            previous_weights = weights.copy()
            for feature in range(num_features):
                residual_corr = label_corrs[:, feature] - (
                    feature_corrs[:, feature] * weights
                ).sum(axis=1)
                weights[:, feature] = (
                    residual_corr - np.clip(residual_corr, -l1, l1)
                ) / (1 + l2)
            if not (np.abs(weights - previous_weights) > _CONVERGENCE_TOLERANCE).any():
                break
        offsets = np.arange(len(values) + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(offsets, weights.ravel())

    return solve
