"""Single-feature linear regression, computed from the moments of the training pairs.

With a single feature, the elastic net (Zou and Hastie, 2005) reduces to one soft-thresholding step
(Friedman, Hastie and Tibshirani, 2010). One grouped aggregation can therefore fit any number of
models while shuffling only a few values per model and task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.operators.joins import join_lookup

MOMENTS_SCHEMA = """
    n bigint, cov double, mean_x double, var_x double, min_x double, max_x double, mean_y double,
    var_y double, min_y double, max_y double
"""


@dataclass(frozen=True)
class ElasticNet:
    """Elastic net parameters: the penalty on the standardised slope and the L1 ratio.

    `penalty` and `mix` correspond to `regParam` and `elasticNetParam` in MLlib. With the defaults,
    a price that varies by only cents gets slope 0 and is forecast as its historical mean.
    """

    penalty: float = 0.3
    mix: float = 0.8

    def __post_init__(self):
        if not (self.penalty >= 0 and 0 <= self.mix <= 1):
            raise ValueError(
                "The penalty must not be negative, and the mix must be from 0 to 1"
            )

    @property
    def l1(self) -> float:
        """The weight of the L1 term (the absolute value of the slope)."""
        return self.penalty * self.mix

    @property
    def l2(self) -> float:
        """The weight of the L2 term (half the squared slope)."""
        return self.penalty * (1 - self.mix)

    def solve(self, moments: DataFrame) -> DataFrame:
        """Add the fitted `slope` and `intercept` to each row of moments."""
        return with_coefficients(moments, F.lit(self.l1), F.lit(self.l2))


DEFAULT_ELASTIC_NET = ElasticNet()
LEAST_SQUARES = ElasticNet(penalty=0.0)


def with_coefficients(moments: DataFrame, l1: Column, l2: Column) -> DataFrame:
    """Add `slope` and `intercept` columns, using per-row L1 and L2 penalties."""
    sd_x, sd_y = F.sqrt("var_x"), F.sqrt("var_y")
    scaled_cov = F.col("cov") / sd_x
    penalised = (
        F.signum(scaled_cov) * (F.abs(scaled_cov) - l1) / (sd_x * (1 + l2 / sd_y))
    )
    slope = (
        F.when(~both_non_constant(), 0.0)
        .when(F.abs(scaled_cov) > l1, penalised)
        .otherwise(0.0)
    )
    intercept = F.col("mean_y") - F.col("slope") * F.col("mean_x")
    return moments.withColumn("slope", slope).withColumn("intercept", intercept)


def predicted(price: Column) -> Column:
    """Predict the next price using the `slope` and `intercept` columns."""
    return F.col("intercept") + F.col("slope") * price


def both_non_constant() -> Column:
    """Check that neither x nor y is constant. Variance alone is unreliable due to rounding."""
    has_range = (F.col("min_x") < F.col("max_x")) & (F.col("min_y") < F.col("max_y"))
    return has_range & (F.col("var_x") > 0) & (F.col("var_y") > 0)


def moment_aggregates(condition: Column | None = None) -> list[Column]:
    """Return aggregate expressions for the population moments of `x_price` and `y_price`.

    If `condition` is given, only matching rows are included. Both columns must be finite in every
    included row.
    """
    x, y = F.col("x_price"), F.col("y_price")
    if condition is not None:
        x, y = F.when(condition, x), F.when(condition, y)
    aggregates = {"n": F.count(x), "cov": F.covar_pop(x, y)}
    for axis, value in (("x", x), ("y", y)):
        aggregates |= {
            f"mean_{axis}": F.avg(value),
            f"var_{axis}": F.var_pop(value),
            f"min_{axis}": F.min(value),
            f"max_{axis}": F.max(value),
        }
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def running_moments(
    partials: DataFrame, keys: Sequence[str], order_by: str, *, include_current: bool
) -> DataFrame:
    """Compute cumulative moments from the partial moments in each group.

    Each group is sorted in a single task, so it must have few rows, such as one per day.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    frame = (
        cumulative
        if include_current
        else window.rowsBetween(Window.unboundedPreceding, -1)
    )
    origins = {
        f"origin_{axis}": F.first(f"mean_{axis}").over(cumulative) for axis in "xy"
    }
    sums = _shifted_sums(lambda aggregate: aggregate.over(frame))
    return _finalize_moments(
        partials.withColumns(origins).select(*keys, order_by, *origins, *sums)
    )


def pooled_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the partial moments in each group without rescanning the pairs."""
    origins = {f"origin_{axis}": F.max_by(f"mean_{axis}", "n") for axis in "xy"}
    origins_df = partials.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in origins.items()]
    )
    groups = join_lookup(partials, origins_df, keys).groupBy(*keys, *origins)
    return _finalize_moments(groups.agg(*_shifted_sums(lambda aggregate: aggregate)))


def combined_moments(
    partials: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge moments like `pooled_moments`, but for small groups, and also compute `extra_aggs`."""
    window = Window.partitionBy(*keys)
    origins = {
        f"origin_{axis}": F.max_by(f"mean_{axis}", "n").over(window) for axis in "xy"
    }
    groups = partials.withColumns(origins).groupBy(*keys, *origins)
    return _finalize_moments(
        groups.agg(*_shifted_sums(lambda aggregate: aggregate), *extra_aggs)
    )


def _shifted_sums(apply_window: Callable[[Column], Column]) -> list[Column]:
    """Build sums shifted by an origin within the data range, to limit catastrophic cancellation."""
    n = F.col("n")
    dx, dy = (F.col(f"mean_{axis}") - F.col(f"origin_{axis}") for axis in "xy")
    aggregates = {"n": F.sum(n), "sum_xy": F.sum(n * (F.col("cov") + dx * dy))}
    for axis, offset in (("x", dx), ("y", dy)):
        aggregates |= {
            f"sum_{axis}": F.sum(n * offset),
            f"sum_{axis}{axis}": F.sum(n * (F.col(f"var_{axis}") + offset * offset)),
            f"min_{axis}": F.min(f"min_{axis}"),
            f"max_{axis}": F.max(f"max_{axis}"),
        }
    return [
        apply_window(aggregate).alias(name) for name, aggregate in aggregates.items()
    ]


def _finalize_moments(sums: DataFrame) -> DataFrame:
    terms = ("x", "y", "xx", "yy", "xy")
    x, y, xx, yy, xy = (F.col(f"sum_{term}") / F.col("n") for term in terms)
    moments = {
        "mean_x": F.col("origin_x") + x,
        "mean_y": F.col("origin_y") + y,
        "var_x": xx - x * x,
        "var_y": yy - y * y,
        "cov": xy - x * y,
    }
    return sums.withColumns(moments).drop(
        "origin_x", "origin_y", *[f"sum_{t}" for t in terms]
    )
