"""Test models for MLlib parity, optimality conditions and holdout accuracy."""

import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fuelcast import schemas
from fuelcast.forecasting import evaluation, models, network, segments
from fuelcast.forecasting.change_probability import fit_change_probability
from fuelcast.forecasting.regression import LEAST_SQUARES, ElasticNet
from fuelcast.plans import forecasts
from fuelcast.plans.shared_sql import DAILY, IS_OBSERVED_PAIR
from tests.builders import day, make_df, make_station
from tests.comparing import assert_matches_sql, assert_same_rows, connect, rows_of

DAILY_PRICES_SCHEMA = "snapshot_date date, station_id bigint, fuel string, price double"
LOW_VARIANCE_PRICES = [1.80, 1.82, 1.81, 1.85, 1.87, 1.86]


@pytest.fixture(params=["medium_dataset", "odd_dataset"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def series(spark, prices: list[float]):
    pairs = [
        (1, 0, seq, *map(float, pair))
        for seq, pair in enumerate(itertools.pairwise(prices))
    ]
    return make_df(spark, schemas.PAIRS, pairs)


def standardise(values: np.ndarray) -> np.ndarray:
    varies = np.ptp(values, axis=0) > 0
    return np.where(varies, values - values.mean(0), 0) / np.where(
        varies, values.std(0), 1
    )


@pytest.mark.parametrize(
    ("prices", "net", "slope", "intercept"),
    [
        (LOW_VARIANCE_PRICES, ElasticNet(), 0.0, 1.842),
        (LOW_VARIANCE_PRICES, LEAST_SQUARES, 0.6176470588, 0.7117058824),
        (LOW_VARIANCE_PRICES, ElasticNet(mix=0), 0.0442503146, 1.7610219243),
        ([1, 2, 4, 5, 7, 8], ElasticNet(), 0.8377550289, 2.0165308901),
        ([1, 5, 2, 6, 1, 7], ElasticNet(), -0.9075197062, 6.9225591185),
        (
            [1.8, 1.82, -1, -1, -1, 1.85, 1.87, 1.86],
            ElasticNet(),
            0.2407197289,
            0.4793251967,
        ),
        ([1.7, 1.8, 1.8, 1.8], ElasticNet(), 0.0, 1.8),
        ([1.8, 1.8, 1.8, 1.9], ElasticNet(), 0.0, 1.8333333333),
        ([1.8, 1.9], ElasticNet(), 0.0, 1.9),
    ],
)
def test_closed_form_solution_matches_mllib(spark, prices, net, slope, intercept):
    pairs = series(spark, prices)
    closed_form = rows_of(models.fit_series(pairs, net), "slope", "intercept")
    assert_same_rows(closed_form, [(slope, intercept)])
    fitted = models.fit_mllib_model(pairs, net)
    assert (fitted.coefficients[0], fitted.intercept) == pytest.approx(
        (slope, intercept), abs=1e-9
    )


@pytest.mark.parametrize(
    "settings", [{"penalty": -0.1}, {"mix": 1.1}, {"penalty": float("nan")}]
)
def test_elastic_net_rejects_invalid_parameters(settings):
    with pytest.raises(ValueError):
        ElasticNet(**settings)


def test_walk_forward_is_numerically_stable_with_large_offset(spark):
    rng = Random(5)
    prices = [1 + rng.randrange(64) / 64 for _ in range(40)]
    baseline, shifted = (
        rows_of(
            evaluation.evaluate_walk_forward(
                series(spark, [p + shift for p in prices]), LEAST_SQUARES
            )
        )
        for shift in (0, 2**24)
    )
    assert_same_rows(shifted, baseline, tolerance=1e-7)


def test_multi_lag_weights_are_optimal(spark, data_dir):
    examples_sql = f"""
    WITH kept AS (
        FROM training_pairs WHERE {IS_OBSERVED_PAIR} QUALIFY row_number() OVER (
            PARTITION BY station_id, fuel_code, seq ORDER BY y_price DESC, x_price DESC
        ) = 1
    )
    SELECT station_id, fuel_code, list([a.y_price, a.x_price, b.x_price, c.x_price])
    FROM kept AS a JOIN kept AS b USING (station_id, fuel_code)
    JOIN kept AS c USING (station_id, fuel_code)
    WHERE b.seq = a.seq - 1 AND c.seq = a.seq - 2 GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1, 2
    """
    expected = connect(data_dir).sql(examples_sql).fetchall()
    fitted = rows_of(forecasts.train_multi_lag_models(spark, data_dir))
    assert fitted
    assert [row[:3] for row in fitted] == [(*row[:2], len(row[2])) for row in expected]

    for row, (_, _, values) in zip(fitted, expected):
        weights = np.array(row[3:])
        z_scores = standardise(np.array(values))
        label, features = z_scores[:, 0], z_scores[:, 1:]
        neg_gradient = (
            features.T @ (label - features @ weights) / len(label) - 0.06 * weights
        )
        is_active = weights != 0
        assert neg_gradient[is_active] == pytest.approx(
            0.24 * np.sign(weights[is_active]), abs=1e-8
        )
        assert (np.abs(neg_gradient[~is_active]) <= 0.24 + 1e-8).all()


@pytest.mark.parametrize(
    "run", [forecasts.walk_forward_backtest, forecasts.train_multi_lag_models]
)
def test_results_are_independent_of_series_chunk_size(
    spark, odd_dataset, monkeypatch, run
):
    expected = rows_of(run(spark, odd_dataset))
    monkeypatch.setattr("fuelcast.operators.history.STRETCH_BITS", 2)
    assert_same_rows(rows_of(run(spark, odd_dataset)), expected)


def test_logistic_loss_gradient_is_zero_at_fitted_weights(spark, data_dir):
    examples_sql = f"""
    WITH {DAILY},
    today AS (SELECT *, avg(price) OVER (PARTITION BY snapshot_date, fuel) AS mean_price FROM daily)
    SELECT fuel, list([
        (tomorrow.price <> today.price)::INT, 1, (yesterday.price <> today.price)::INT,
        (isodow(today.snapshot_date) = 6)::INT, 10 * least(abs(today.price - mean_price), 0.2)
    ])
    FROM today JOIN daily AS yesterday USING (station_id, fuel)
    JOIN daily AS tomorrow USING (station_id, fuel)
    WHERE yesterday.snapshot_date = today.snapshot_date - 1
        AND tomorrow.snapshot_date = today.snapshot_date + 1
    GROUP BY fuel HAVING count(DISTINCT tomorrow.price <> today.price) = 2 ORDER BY fuel
    """
    expected = connect(data_dir).sql(examples_sql).fetchall()
    fitted = rows_of(forecasts.price_change_probability(spark, data_dir))
    assert fitted

    for row, (fuel, values) in zip(fitted, expected, strict=True):
        weights = np.array(row[3:])
        examples = np.array(values)
        labels, features = examples[:, 0], examples[:, 1:]
        assert row[:3] == (fuel, len(labels), labels.sum())
        gradient = (
            features.T @ (1 / (1 + np.exp(-features @ weights)) - labels) / len(labels)
        )
        gradient[1:] += 0.001 * weights[1:]
        assert gradient == pytest.approx(0, abs=1e-8)


def test_logistic_model_skips_single_class_data_and_fits_separable_data(spark):
    never_changes = [(day(day_no), 1, "Gasolio", 1.7) for day_no in range(1, 60)]
    changes_on_sundays = [
        (day(day_no), 1, "Benzina", 1.7 + day_no // 7 / 100) for day_no in range(1, 60)
    ]
    daily = make_df(spark, DAILY_PRICES_SCHEMA, never_changes + changes_on_sundays)
    [(fuel, w_saturday)] = rows_of(fit_change_probability(daily), "fuel", "w_saturday")
    assert fuel == "Benzina" and w_saturday > 5


def test_segments_converge_and_are_no_worse_than_quadrant_baseline(spark, data_dir):
    result = forecasts.station_price_segments(spark, data_dir)
    profiles_sql = f"""
    SELECT station_id, fuel_code, median(y_price) AS price_level,
        avg((x_price <> y_price)::INT) AS change_rate
    FROM training_pairs WHERE {IS_OBSERVED_PAIR} GROUP BY ALL HAVING count(*) >= 10
    """
    assert_matches_sql(result.drop("segment"), profiles_sql, connect(data_dir))

    def squared_distances(
        points: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        clusters, assignments = np.unique(labels, return_inverse=True)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in clusters]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(points)), assignments], distances.min(axis=1)

    profiles = np.array(
        rows_of(result, "fuel_code", "segment", "price_level", "change_rate")
    )
    assert set(profiles[:, 1]) <= {0, 1, 2, 3}
    for fuel_code in (0, 1):
        rows = profiles[profiles[:, 0] == fuel_code]
        points = standardise(rows[:, 2:])
        assigned_dist, nearest_dist = squared_distances(points, rows[:, 1])
        assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.99
        assert (
            assigned_dist.sum()
            <= squared_distances(points, (points > 0) @ [2, 1])[0].sum() + 1e-9
        )


@pytest.mark.parametrize("count", [0, 1, 5])
def test_identical_profiles_share_a_segment(spark, count):
    schema = "station_id bigint, fuel_code int, price_level double, change_rate double"
    profiles = make_df(
        spark, schema, [(station_id, 0, 1.8, 0.1) for station_id in range(count)]
    )
    assert rows_of(segments.with_segments(profiles), "segment") == [(0,)] * count


def test_network_model_outperforms_series_models_on_holdout(spark, medium_dataset):
    report = forecasts.network_wide_price_model(spark, medium_dataset).collect()
    for fuel in ("Benzina", "Gasolio"):
        metrics = {row["model"]: row for row in report if row["fuel"] == fuel}
        forest = metrics.pop("network_forest")
        assert {row["tested"] for row in metrics.values()} == {forest["tested"]}
        assert forest["rmse"] < min(row["rmse"] for row in metrics.values())
        assert forest["mae"] < min(
            metrics[name]["mae"] for name in network.SERIES_MODELS
        )


def test_network_features_do_not_leak_future_data(spark):
    rng = Random(7)
    prices = [
        (day(day_no), station_id, "Benzina", rng.randint(170, 190) / 100)
        for day_no in range(1, 13)
        for station_id in range(5)
    ]
    location = {"province": "AA", "lat": 37.5, "lon": 15.0}
    stations = [make_station(i, i, brand=f"b{i % 2}", **location) for i in range(4)]
    registry = make_df(spark, schemas.REGISTRY, stations)

    def build_features(last_day: int) -> list[tuple]:
        daily = make_df(
            spark,
            DAILY_PRICES_SCHEMA,
            [row for row in prices if row[0] <= day(last_day)],
        )
        examples = network.next_day_examples(
            network.price_levels(daily), registry, day(8)
        )
        return rows_of(
            examples.where(F.col("snapshot_date") <= day(8)).drop("next_price")
        )

    assert_same_rows(build_features(last_day=12), build_features(last_day=8))
