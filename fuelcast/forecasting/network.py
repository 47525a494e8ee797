"""A global random forest for the whole station network, evaluated against the per-series models.

Per-series models use only the current price. The forest also uses the price relative to its recent
history, the market and neighbouring stations, along with brand and province price premiums.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelcast.forecasting.regression import (
    DEFAULT_ELASTIC_NET,
    LEAST_SQUARES,
    moment_aggregates,
    predicted,
)
from fuelcast.functions.fuels import fuel_code, fuel_name
from fuelcast.functions.geo import is_valid_location
from fuelcast.operators.joins import join_lookup
from fuelcast.operators.registry import MOTORWAY, get_station_attributes
from fuelcast.schemas import SERIES_KEY
from fuelcast.sources.scratch import materialize

FEATURES = [
    "fuel_code",
    "weekday",
    "on_motorway",
    "lat",
    "lon",
    "brand_premium",
    "province_premium",
    "last_change",
    "days_unchanged",
    "gap_to_own_week",
    "gap_to_market",
    "drift_from_market",
    "gap_to_neighbours",
]
SERIES_MODELS = {
    "series_elastic_net": DEFAULT_ELASTIC_NET,
    "series_least_squares": LEAST_SQUARES,
}
MAX_RELATIVE_DEVIATION = 0.3
MAX_PRICE_CHANGE = 0.2

_DAY_FUEL_KEY = ["snapshot_date", "fuel_code"]
_GRID_CELLS_PER_DEGREE = 10


def price_levels(
    daily_prices: DataFrame, max_relative_deviation: float = MAX_RELATIVE_DEVIATION
) -> DataFrame:
    """Add `level`, the outlier-corrected price, and `gap_to_market`, its gap to the daily median.

    A price whose relative deviation from the median exceeds `max_relative_deviation` is treated as
    a data error, and its level is set to the median. Pass infinity to disable the correction.
    """
    prices = daily_prices.withColumn("fuel_code", fuel_code()).drop("fuel")
    daily_medians = prices.groupBy(*_DAY_FUEL_KEY).agg(
        F.percentile_approx("price", 0.5, 1000).alias("market")
    )
    price, median = F.col("price"), F.col("market")
    level = F.when(
        F.abs(price - median) <= max_relative_deviation * median, price
    ).otherwise(median)
    # Safe to broadcast: two rows per calendar day, regardless of the number of stations.
    with_median = prices.join(F.broadcast(daily_medians), _DAY_FUEL_KEY)
    return with_median.withColumns(
        {"level": level, "gap_to_market": level - median}
    ).drop("market")


def next_day_examples(
    levels: DataFrame, registry: DataFrame, train_end_date: date | None
) -> DataFrame:
    """Compute the `FEATURES` for each price level and add the next calendar day's price, if any.

    Brand and province premiums are estimated from data up to and including `train_end_date`. All
    other features are point-in-time and use no data after the row's date.
    """
    train_gap = F.when(
        F.col("snapshot_date") <= F.lit(train_end_date), F.col("gap_to_market")
    )
    series_premiums = levels.groupBy(*SERIES_KEY).agg(F.avg(train_gap).alias("premium"))
    series_features = materialize(
        series_premiums.join(_get_station_features(registry), "station_id", "left"),
        "series-traits",
    )
    static_features = _with_premium(
        _with_premium(series_features, series_features, "brand"),
        series_features,
        "province",
    )
    enriched_levels = _with_gap_to_neighbours(
        levels.join(series_features.select(*SERIES_KEY, "square"), SERIES_KEY)
    )

    day = F.unix_date("snapshot_date")
    level = F.col("level")
    gap = F.col("gap_to_market")
    window = Window.partitionBy(*SERIES_KEY).orderBy(day)
    last_change_day = F.max(F.when(~F.col("last_change").eqNullSafe(0.0), day)).over(
        window
    )
    features = {
        "weekday": F.weekday("snapshot_date"),
        "days_unchanged": day - last_change_day,
        "gap_to_own_week": level - F.avg(level).over(window.rangeBetween(-6, 0)),
        "drift_from_market": gap - F.avg(gap).over(window),
    }
    next_price = F.when(
        F.lead(day).over(window) == day + 1, F.lead("price").over(window)
    )
    return (
        enriched_levels.withColumn("last_change", level - F.lag(level).over(window))
        .withColumns({**features, "next_price": next_price})
        .join(static_features, SERIES_KEY)
        .select(
            "snapshot_date", "station_id", "price", "level", "next_price", *FEATURES
        )
        .fillna(0, FEATURES)
    )


def fit_forest(
    examples: DataFrame,
    num_trees: int = 16,
    max_depth: int = 6,
    largest_change: float = MAX_PRICE_CHANGE,
) -> RandomForestRegressionModel:
    """Fit a random forest that predicts the change from `level` to `next_price`.

    Labels are clipped to +/- `largest_change` to limit the effect of data entry errors. Pass
    infinity to disable clipping.
    """
    limit = F.lit(largest_change)
    clipped_change = F.greatest(
        -limit, F.least(limit, F.col("next_price") - F.col("level"))
    )
    estimator = RandomForestRegressor(
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=10,
        predictionCol="change",
        seed=1,
    )
    return estimator.fit(
        examples.select(
            _feature_vector().alias("features"), clipped_change.alias("label")
        )
    )


def with_forest_forecast(
    examples: DataFrame, forest: RandomForestRegressionModel
) -> DataFrame:
    """Add `network_forest`, the forest's forecast of the next day's price."""
    predictions = forest.transform(examples.withColumn("features", _feature_vector()))
    forecast = F.col("level") + F.col("change")
    return predictions.withColumn("network_forest", forecast).drop("features", "change")


def compare_models(
    daily_prices: DataFrame,
    registry: DataFrame,
    holdout_fraction: float = 0.2,
    max_relative_deviation: float = MAX_RELATIVE_DEVIATION,
    largest_change: float = MAX_PRICE_CHANGE,
) -> DataFrame:
    """Report error metrics per fuel and `model` on a chronological train/test split.

    All models are evaluated on the same test set. A model with no training data falls back to
    predicting the current price.
    """
    levels = materialize(
        price_levels(daily_prices, max_relative_deviation), "price-levels"
    )
    min_date = F.min("snapshot_date")
    max_date = F.max("snapshot_date")
    holdout_days = F.ceil(F.datediff(max_date, min_date) * holdout_fraction).cast("int")
    train_end_date = levels.agg(F.date_sub(max_date, holdout_days + 1)).first()[0]

    examples = next_day_examples(levels, registry, train_end_date).dropna(
        subset="next_price"
    )
    examples = materialize(examples, "next-day-examples")
    train_df = examples.where(F.col("snapshot_date") <= F.lit(train_end_date))
    test_df = examples.where(F.col("snapshot_date") > F.lit(train_end_date))
    if train_df.isEmpty():
        test_df = test_df.withColumn("network_forest", F.col("price"))
    else:
        test_df = with_forest_forecast(
            test_df, fit_forest(train_df, largest_change=largest_change)
        )

    model_names = ["network_forest", *SERIES_MODELS, "repeat_today"]
    error = F.abs(F.col("forecast") - F.col("next_price"))
    return (
        _with_series_forecasts(test_df, train_df)
        .withColumns({"repeat_today": F.col("price"), "fuel": fuel_name()})
        .unpivot(["fuel", "next_price"], model_names, "model", "forecast")
        .groupBy("fuel", "model")
        .agg(
            F.lit(train_end_date).cast("date").alias("trained_until"),
            F.count("*").alias("tested"),
            F.avg(error).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg((F.round(error, 6) <= 0.01).cast("double")).alias("within_a_cent"),
        )
    )


def _get_station_features(registry: DataFrame) -> DataFrame:
    lat, lon = (
        F.when(is_valid_location(F.col("lat"), F.col("lon")), F.col(c))
        for c in ("lat", "lon")
    )
    grid_y, grid_x = (
        F.floor(degrees * _GRID_CELLS_PER_DEGREE) for degrees in (lat, lon)
    )
    return get_station_attributes(
        registry, "brand", "province", "station_type", "lat", "lon"
    ).select(
        "station_id",
        F.upper(F.trim("brand")).alias("brand"),
        "province",
        (grid_y * 361 * _GRID_CELLS_PER_DEGREE + grid_x).alias("square"),
        (F.col("station_type") == MOTORWAY).cast("int").alias("on_motorway"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def _with_premium(
    df: DataFrame, series_features: DataFrame, group_col: str
) -> DataFrame:
    join_keys = ["fuel_code", group_col]
    premiums = series_features.groupBy(*join_keys).agg(
        F.avg("premium").alias(f"{group_col}_premium")
    )
    return join_lookup(df, premiums, join_keys, "left")


def _with_gap_to_neighbours(levels: DataFrame) -> DataFrame:
    """Add `gap_to_neighbours`: the level minus the daily mean of other stations in its grid cell."""
    join_keys = [*_DAY_FUEL_KEY, "square"]
    cell_totals = levels.groupBy(*join_keys).agg(
        F.sum("level").alias("total"), F.count("*").alias("members")
    )
    neighbour_mean = F.try_divide(F.col("total") - F.col("level"), F.col("members") - 1)
    with_totals = join_lookup(levels, cell_totals, join_keys, "left")
    return with_totals.withColumn("gap_to_neighbours", F.col("level") - neighbour_mean)


def _with_series_forecasts(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    pairs = train_df.withColumnsRenamed({"price": "x_price", "next_price": "y_price"})
    test_df = test_df.join(
        pairs.groupBy(*SERIES_KEY).agg(*moment_aggregates()), SERIES_KEY, "left"
    )
    for name, net in SERIES_MODELS.items():
        test_df = net.solve(test_df).withColumn(
            name, F.coalesce(predicted(F.col("price")), "price")
        )
    return test_df


def _feature_vector() -> Column:
    return array_to_vector(F.array(*[F.col(name).cast("double") for name in FEATURES]))
