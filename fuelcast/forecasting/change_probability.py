"""Per-fuel logistic regression that predicts whether a station changes its price the next day."""

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.functions.fuels import DIESEL, PETROL
from fuelcast.sources.scratch import materialize

FEATURES = ["changed", "saturday", "gap"]

_SATURDAY = 5
_GAP_LIMIT = 0.2
_GAP_SCALE = 10
# Newton's method converges quadratically, so the remaining error is about this value squared.
_CONVERGENCE_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
_MAX_STEP_SIZE = 2.0


def change_examples(daily_prices: DataFrame) -> DataFrame:
    """Build training examples, aggregated by fuel and feature values.

    An example requires a price on both the previous and the next day. The features are whether the
    price changed since the previous day, whether it is Saturday, and the distance from the daily
    mean. `n` counts the examples and `changes` counts those whose price changes the next day.
    """
    join_keys = ["snapshot_date", "fuel"]
    # Safe to broadcast: two rows per calendar day, regardless of the number of stations.
    daily_means = F.broadcast(
        daily_prices.groupBy(*join_keys).agg(F.avg("price").alias("mean_price"))
    )
    window = Window.partitionBy("station_id", "fuel").orderBy("snapshot_date")
    price = F.col("price")
    span_days = F.datediff(
        F.lead("snapshot_date").over(window), F.lag("snapshot_date").over(window)
    )
    examples = daily_prices.join(daily_means, join_keys).select(
        "fuel",
        span_days.alias("span"),
        (F.lag(price).over(window) != price).cast("double").alias("changed"),
        (F.weekday("snapshot_date") == _SATURDAY).cast("double").alias("saturday"),
        (
            _GAP_SCALE * F.least(F.abs(price - F.col("mean_price")), F.lit(_GAP_LIMIT))
        ).alias("gap"),
        (F.lead(price).over(window) != price).alias("changes_next"),
    )
    return (
        examples.where(F.col("span") == 2)
        .groupBy("fuel", *FEATURES)
        .agg(F.count("*").alias("n"), F.count_if("changes_next").alias("changes"))
    )


def fit_change_probability(
    daily_prices: DataFrame, l2_penalty: float = 0.001
) -> DataFrame:
    """Fit a logistic regression per fuel, minimising mean log-loss + l2_penalty * |w|^2 / 2.

    Fuels with only one class are omitted. Newton's method converges in a few iterations, each of
    which runs a single aggregation for both fuels.
    """
    examples = materialize(change_examples(daily_prices), "change-examples")
    penalty_matrix = np.diag([0.0] + [l2_penalty] * len(FEATURES))
    weights = {fuel: np.zeros(len(penalty_matrix)) for fuel in (PETROL, DIESEL)}

    derivatives = _gradient_hessian_aggregates()
    for _ in range(_MAX_ITERATIONS):
        largest_step = 0.0
        scored = examples.withColumn("chance", _predict_probability(weights))
        for fuel, n, changes, gradient_sum, hessian_sum in _aggregate_by_fuel(
            scored, *derivatives
        ).collect():
            if 0 < changes < n:
                gradient = np.array(gradient_sum) / n + penalty_matrix @ weights[fuel]
                step = np.linalg.solve(
                    _build_symmetric_matrix(hessian_sum) / n + penalty_matrix, gradient
                )
                step_size = np.abs(step).max()
                weights[fuel] -= step / max(1.0, step_size / _MAX_STEP_SIZE)
                largest_step = max(largest_step, step_size)
        if largest_step < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise ArithmeticError(
            f"The logistic model did not settle in {_MAX_ITERATIONS} steps"
        )

    weight_names = ["intercept", *[f"w_{feature}" for feature in FEATURES]]
    weight_columns = {
        name: _lookup_fuel_weights(weights)[index]
        for index, name in enumerate(weight_names)
    }
    return (
        _aggregate_by_fuel(examples)
        .where(F.col("changes").between(1, F.col("n") - 1))
        .withColumns(weight_columns)
    )


def _aggregate_by_fuel(examples: DataFrame, *aggregates: Column) -> DataFrame:
    totals = [F.sum("n").alias("n"), F.sum("changes").alias("changes")]
    return examples.groupBy("fuel").agg(*totals, *aggregates)


def _lookup_fuel_weights(weights: dict[str, np.ndarray]) -> Column:
    values = F.lit([vector.tolist() for vector in weights.values()])
    return F.map_from_arrays(F.lit(list(weights)), values)[F.col("fuel")]


def _predict_probability(weights: dict[str, np.ndarray]) -> Column:
    fuel_weights = _lookup_fuel_weights(weights)
    margin = sum(
        (fuel_weights[index] * F.col(name) for index, name in enumerate(FEATURES, 1)),
        fuel_weights[0],
    )
    return 1 / (1 + F.exp(-margin))


def _gradient_hessian_aggregates() -> list[Column]:
    """Return aggregates for the summed log-loss's gradient and its Hessian's upper triangle."""
    inputs = [F.lit(1.0), *map(F.col, FEATURES)]
    expected = F.col("n") * F.col("chance")
    residual = expected - F.col("changes")
    variance = expected * (1.0 - F.col("chance"))
    input_pairs = itertools.combinations_with_replacement(inputs, 2)
    return [
        F.array(*[F.sum(residual * x) for x in inputs]).alias("gradient"),
        F.array(*[F.sum(variance * x * y) for x, y in input_pairs]).alias("hessian"),
    ]


def _build_symmetric_matrix(upper_triangle: list[float]) -> np.ndarray:
    matrix = np.zeros((len(FEATURES) + 1,) * 2)
    rows, columns = np.triu_indices_from(matrix)
    matrix[rows, columns] = matrix[columns, rows] = upper_triangle
    return matrix
