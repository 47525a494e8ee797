"""Fit and apply linear models that predict tomorrow's price from today's."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.regression import (
    DEFAULT_ELASTIC_NET,
    LEAST_SQUARES,
    ElasticNet,
    both_non_constant,
    moment_aggregates,
    pooled_moments,
    predicted,
    running_moments,
)
from fuelcast.functions.fuels import FUEL_CODES, fuel_code
from fuelcast.functions.times import DAY
from fuelcast.operators import cleaning, history, snapshots
from fuelcast.operators.history import is_complete_pair, is_real_pair
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.registry import get_station_attributes
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.scratch import materialize

MODEL_COLUMNS = [*SERIES_KEY, "n", "slope", "intercept"]


def fit_series(pairs: DataFrame, net: ElasticNet = DEFAULT_ELASTIC_NET) -> DataFrame:
    """Fit one model per series on its complete pairs, in a single aggregation."""
    fitted = net.solve(
        pairs.where(is_complete_pair()).groupBy(*SERIES_KEY).agg(*moment_aggregates())
    )
    return fitted.select(*MODEL_COLUMNS)


def fit_by_day(
    pairs: DataFrame,
    days: Sequence[date],
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Fit a point-in-time model per series and `day`, on pairs labelled before that day.

    The pairs are scanned once, regardless of the number of days. Undated pairs are included from
    the first day, as is `earlier`, which holds the pre-aggregated moments of older pairs.
    """
    known_on = _first_training_day(days).alias("known_on")
    moments = (
        pairs.where(is_complete_pair())
        .groupBy(*SERIES_KEY, known_on)
        .agg(*moment_aggregates())
    )
    if earlier is not None:
        initial_moments = earlier.where(F.col("n") > 0).withColumn(
            "known_on", F.lit(min(days) - DAY)
        )
        moments = moments.unionByName(initial_moments.select(*moments.columns))
    fitted = net.solve(
        running_moments(moments, SERIES_KEY, "known_on", include_current=True)
    )
    valid_until = F.lead("known_on").over(
        Window.partitionBy(*SERIES_KEY).orderBy("known_on")
    )
    valid_days = F.filter(
        F.lit(list(days)),
        lambda day: (day >= F.col("known_on"))
        & F.coalesce(day < F.col("until"), F.lit(True)),
    )
    model_versions = fitted.withColumn("until", valid_until)
    return model_versions.select(F.explode(valid_days).alias("day"), *MODEL_COLUMNS)


def fit_recent(
    pairs: DataFrame,
    positions: int = history.HALF_YEAR_DAYS,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Fit each series on its last `positions` positions; `n` is 0 if no pair there is complete."""
    recent = history.recent_pairs(pairs, positions)
    fitted = net.solve(
        recent.groupBy(*SERIES_KEY, "last_seq").agg(
            *moment_aggregates(is_complete_pair())
        )
    )
    return fitted.select(*SERIES_KEY, "n", "last_seq", "slope", "intercept")


def fit_recent_by_day(
    pairs: DataFrame,
    days: Sequence[date],
    positions: int,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
) -> DataFrame:
    """Fit like `fit_by_day`, on a rolling window of the last `positions` positions before each day.

    Takes two passes for any number of days: one to find the window ends and one to fit. Each window
    is aggregated from scratch, because subtracting an expired outlier would leave rounding error.
    """
    eligible_days = F.filter(F.lit(list(days)), lambda day: day >= F.col("known_on"))
    window_ends = (
        pairs.groupBy(*SERIES_KEY, _first_training_day(days).alias("known_on"))
        .agg(F.max("seq").alias("seq"))
        .withColumn("day", F.explode(eligible_days))
        .groupBy(*SERIES_KEY, "day")
        .agg(F.max("seq").alias("last_seq"))
    )
    is_in_window = (_first_training_day(days) <= F.col("day")) & (
        F.col("seq") > F.col("last_seq") - positions
    )
    window_pairs = join_lookup(
        pairs.where(is_complete_pair()), window_ends, SERIES_KEY
    ).where(is_in_window)
    return net.solve(
        window_pairs.groupBy(*SERIES_KEY, "day").agg(*moment_aggregates())
    ).select("day", *MODEL_COLUMNS)


def fit_unpenalised(pairs: DataFrame) -> DataFrame:
    """Fit ordinary least squares on each series' real pairs; `r2` is null if x or y is constant."""
    fitted = LEAST_SQUARES.solve(
        pairs.where(is_real_pair()).groupBy(*SERIES_KEY).agg(*moment_aggregates())
    )
    r2 = F.when(both_non_constant(), F.col("slope") * F.col("cov") / F.col("var_y"))
    return fitted.select(*MODEL_COLUMNS, r2.alias("r2"))


def fit_pooled(pairs: DataFrame, net: ElasticNet = DEFAULT_ELASTIC_NET) -> DataFrame:
    """Fit two models per fuel, on `all` complete pairs and on `real` pairs, and report their RMSE."""
    subsets = F.when(is_real_pair(), F.lit(["all", "real"])).otherwise(F.lit(["all"]))
    tagged_pairs = pairs.where(is_complete_pair()).withColumn(
        "pairs_used", F.explode(subsets)
    )
    fitted = net.solve(
        tagged_pairs.groupBy("fuel_code", "pairs_used").agg(*moment_aggregates())
    )
    slope = F.col("slope")
    mse = F.col("var_y") - 2 * slope * F.col("cov") + slope * slope * F.col("var_x")
    rmse = F.sqrt(F.greatest(mse, F.lit(0.0))).alias("rmse")
    return fitted.select("fuel_code", "pairs_used", "n", "slope", "intercept", rmse)


def fit_mllib_model(
    pairs: DataFrame, net: ElasticNet = DEFAULT_ELASTIC_NET
) -> LinearRegressionModel:
    """Fit one MLlib model on all complete pairs, for access to its diagnostics or file format."""
    assembler = VectorAssembler(inputCols=["x_price"], outputCol="features")
    estimator = LinearRegression(
        labelCol="y_price", regParam=net.penalty, elasticNetParam=net.mix, tol=1e-12
    )
    return estimator.fit(assembler.transform(pairs.where(is_complete_pair())))


def with_model(
    prices: DataFrame, models: DataFrame, join_keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the `n`, `slope` and `intercept` of each price's model, or nulls if no model matches."""
    return join_lookup(
        prices, models.select(*join_keys, "n", "slope", "intercept"), join_keys, "left"
    )


def score(
    prices: DataFrame, models: DataFrame, join_keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add each price's next-day `prediction` and `n`, the number of training pairs."""
    return _with_forecast(with_model(prices, models, join_keys))


def score_at_road_stations(
    prices: DataFrame, models: DataFrame, registry: DataFrame
) -> DataFrame:
    """Combine `score` and `enrich`, joining the lookups first so prices are shuffled only once."""
    fuel_codes = F.explode(F.lit(list(FUEL_CODES)))
    series = cleaning.road_station_attributes(registry).withColumn(
        "fuel_code", fuel_codes
    )
    lookup = series.join(models.select(*MODEL_COLUMNS), SERIES_KEY, "left")
    return _with_forecast(join_lookup(prices, lookup, SERIES_KEY))


def forecast_latest_snapshot(
    reports: DataFrame,
    registry: DataFrame,
    net: ElasticNet = DEFAULT_ELASTIC_NET,
    marker: float | None = history.BACKFILL_SENTINEL,
) -> DataFrame:
    """Forecast every road-station line in the latest snapshot, training on all earlier snapshots."""
    latest_date = snapshots.max_value_subquery(reports, "snapshot_date")
    prices = cleaning.filter_forecastable(reports)

    historical_prices = prices.where(F.col("snapshot_date") < latest_date)
    quotes = history.station_quotes(historical_prices, "snapshot_date", ["line_no"])
    pairs = history.build_snapshot_pairs(
        quotes, snapshots.build_calendar(reports, "snapshot_date"), marker
    )

    latest_prices = prices.where(F.col("snapshot_date") == latest_date)
    lines = cleaning.distinct_lines(latest_prices, *SERIES_KEY, "fuel", "price")
    return score_at_road_stations(lines, fit_series(pairs, net), registry).select(
        "line_no",
        "registry_row",
        "snapshot_date",
        "station_id",
        "fuel",
        "price",
        "n",
        "prediction",
    )


def forecast_ahead(
    pairs: DataFrame, horizon: int = 7, net: ElasticNet = DEFAULT_ELASTIC_NET
) -> DataFrame:
    """Recursively forecast the next `horizon` days from each series' last real price."""
    series = pairs.groupBy(*SERIES_KEY).agg(
        *moment_aggregates(is_complete_pair()),
        history.last_real_price().alias("start_price")
    )
    fitted = net.solve(
        series.where((F.col("n") > 0) & F.col("start_price").isNotNull())
    )
    forecasts = [predicted(F.col("start_price"))]
    while len(forecasts) < horizon:
        forecasts.append(predicted(forecasts[-1]))
    daily_forecasts = fitted.select(
        "*", F.posexplode(F.array(*forecasts)).alias("index", "prediction")
    )
    return daily_forecasts.select(
        *SERIES_KEY,
        (F.col("index") + 1).alias("days_ahead"),
        "start_price",
        "prediction"
    )


def forecast_cold_starts(
    daily_prices: DataFrame,
    pairs: DataFrame,
    registry: DataFrame,
    min_series_pairs: int = 10,
    min_province_pairs: int = 100,
) -> DataFrame:
    """Forecast series that have too few real pairs using a pooled least-squares model.

    Uses the model for the station's province if the province has enough pairs for that fuel, and
    otherwise falls back to a model fitted on all stations.
    """
    provinces = get_station_attributes(registry, "province")
    series_moments = (
        pairs.where(is_real_pair()).groupBy(*SERIES_KEY).agg(*moment_aggregates())
    )
    series_moments = materialize(
        series_moments.join(provinces, "station_id", "left"), "series-moments"
    )

    def fit_pooled_models(
        moments: DataFrame, group_keys: list[str], output_col: str, min_pairs: int
    ) -> DataFrame:
        fitted = LEAST_SQUARES.solve(
            pooled_moments(moments, group_keys).where(F.col("n") >= min_pairs)
        )
        return fitted.select(
            *group_keys, F.struct("n", "slope", "intercept").alias(output_col)
        )

    moments_with_province = series_moments.where(F.col("province").isNotNull())
    province_models = fit_pooled_models(
        moments_with_province, ["fuel_code", "province"], "local", min_province_pairs
    )
    global_models = fit_pooled_models(series_moments, ["fuel_code"], "overall", 1)

    cold_start_series = (
        daily_prices.groupBy("station_id", "fuel")
        .agg(F.max_by("price", "snapshot_date").alias("price"))
        .withColumn("fuel_code", fuel_code())
        .join(
            series_moments.where(F.col("n") >= min_series_pairs),
            SERIES_KEY,
            "left_anti",
        )
        .join(provinces, "station_id")
    )
    with_province_model = join_lookup(
        cold_start_series, province_models, ["fuel_code", "province"], "left"
    )
    pool = F.when(F.col("local").isNotNull(), "province").otherwise("all")
    return (
        join_lookup(with_province_model, global_models, ["fuel_code"], "left")
        .withColumns({"pool": pool, "model": F.coalesce("local", "overall")})
        .select("station_id", "fuel", "price", "pool", "model.*")
        .withColumns(
            {"n": F.coalesce("n", F.lit(0)), "prediction": predicted(F.col("price"))}
        )
        .drop("slope", "intercept")
    )


def _first_training_day(days: Sequence[date]) -> Column:
    """Return the first day a pair is available for training; `min(days)` if older or undated."""
    return F.greatest(F.date_add("y_date", 1), F.lit(min(days)))


def _with_forecast(prices: DataFrame) -> DataFrame:
    forecast_columns = {
        "prediction": predicted(F.col("price")),
        "n": F.coalesce("n", F.lit(0)),
    }
    return prices.withColumns(forecast_columns).drop("slope", "intercept")
