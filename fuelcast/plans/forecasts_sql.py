"""DuckDB SQL for the forecasting queries."""

from fuelcast.plans.shared_sql import (
    IS_COMPLETE_PAIR,
    DAILY,
    FUEL_CODE,
    IS_FORECASTABLE_PRICE,
    MODELS,
    FORECAST_OUTCOMES,
    IS_OBSERVED_PAIR,
    IS_REGISTERED,
    REPORT_PAIRS,
    ROAD_ROWS,
    STATIONS,
    regression_aggregates,
    slope,
    to_utc,
)

SCORED_LINES = f"""{ROAD_ROWS},
scored_lines AS (
    SELECT *, {FUEL_CODE} AS fuel_code
    FROM (SELECT DISTINCT * FROM price_reports WHERE {IS_FORECASTABLE_PRICE}) JOIN road_rows USING (station_id)
)"""

_BEFORE_LATEST_SNAPSHOT = "y_snapshot < (SELECT max(snapshot) FROM snapshots)"
_LATEST_FORECASTS = """
SELECT line_no, registry_row, snapshot_date, station_id, fuel, price, coalesce(n, 0) AS n,
    intercept + slope * price AS prediction
FROM scored_lines LEFT JOIN models USING (station_id, fuel_code)
WHERE snapshot_date = (SELECT max(snapshot) FROM snapshots)
"""

NEXT_DAY_FORECAST = f"""
WITH {REPORT_PAIRS},{SCORED_LINES},
models AS (
    SELECT station_id, fuel_code, {regression_aggregates()}
    FROM marked_pairs JOIN adjacent USING (station_id, seq)
    WHERE {_BEFORE_LATEST_SNAPSHOT} GROUP BY station_id, fuel_code
){_LATEST_FORECASTS}"""

NEXT_DAY_FORECAST_UNPENALISED = f"""
WITH {REPORT_PAIRS},{SCORED_LINES},
models AS (
    SELECT station_id, fuel_code, {regression_aggregates("0", "0")}
    FROM pairs WHERE {_BEFORE_LATEST_SNAPSHOT} AND {IS_COMPLETE_PAIR} GROUP BY station_id, fuel_code
){_LATEST_FORECASTS}"""

TRAIN_SERIES_MODELS = f"WITH {MODELS} FROM models WHERE {IS_REGISTERED}"

SCORE_AND_SERVE = f"""
WITH {MODELS},{SCORED_LINES}
SELECT snapshot_date, line_no, registry_row, station_id::VARCHAR AS station_id, fuel, price,
    intercept + slope * price AS prediction, manager, brand, station_name, address, municipality,
    [lon, lat] AS lon_lat, date_trunc('second', {to_utc("ingested_at")}) AS scored_at
FROM scored_lines LEFT JOIN models USING (station_id, fuel_code)
"""

TRAIN_UNPENALISED_MODELS = f"""
WITH fits AS (
    SELECT station_id, fuel_code, count(*) AS n, avg(y_price) AS mean_y,
        count(DISTINCT x_price) > 1 AND count(DISTINCT y_price) > 1 AS varies,
        regr_slope(y_price, x_price) AS slope, regr_intercept(y_price, x_price) AS intercept,
        corr(y_price, x_price) ** 2 AS r2
    FROM training_pairs WHERE {IS_OBSERVED_PAIR} GROUP BY ALL
)
SELECT station_id, fuel_code, n, if(varies, slope, 0) AS slope,
    if(varies, intercept, mean_y) AS intercept, if(varies, r2, NULL) AS r2
FROM fits
"""

TRAIN_POOLED_FUEL_MODELS = f"""
WITH used AS (
    SELECT *, 'all' AS pairs_used FROM training_pairs WHERE {IS_COMPLETE_PAIR}
    UNION ALL SELECT *, 'real' FROM training_pairs WHERE {IS_OBSERVED_PAIR}
),
models AS (SELECT fuel_code, pairs_used, {regression_aggregates()} FROM used GROUP BY fuel_code, pairs_used)
SELECT models.*, sqrt(avg((y_price - intercept - slope * x_price) ** 2)) AS rmse
FROM models JOIN used USING (fuel_code, pairs_used) GROUP BY ALL
"""

WEEK_AHEAD_FORECAST = f"""
WITH RECURSIVE {MODELS},
starts AS (
    SELECT station_id, fuel_code, last(y_price ORDER BY seq, y_price) AS start_price
    FROM training_pairs WHERE isfinite(y_price) AND y_price > 0 GROUP BY ALL
),
forecasts AS (
    SELECT *, 0 AS days_ahead, start_price AS prediction
    FROM starts JOIN models USING (station_id, fuel_code)
    UNION ALL
    SELECT * REPLACE (days_ahead + 1 AS days_ahead, intercept + slope * prediction AS prediction)
    FROM forecasts WHERE days_ahead < 7
)
SELECT station_id, fuel_code, days_ahead, start_price, prediction
FROM forecasts WHERE days_ahead > 0
"""

COLD_START_FORECAST = f"""
WITH {DAILY},{STATIONS},
real_pairs AS (FROM training_pairs LEFT JOIN stations USING (station_id) WHERE {IS_OBSERVED_PAIR}),
provinces AS (
    SELECT fuel_code, province, {regression_aggregates("0", "0")}
    FROM real_pairs GROUP BY fuel_code, province HAVING count(*) >= 100
),
everywhere AS (SELECT fuel_code, {regression_aggregates("0", "0")} FROM real_pairs GROUP BY fuel_code),
established AS (SELECT station_id, fuel_code FROM real_pairs GROUP BY ALL HAVING count(*) >= 10),
latest AS (
    SELECT station_id, fuel, {FUEL_CODE} AS fuel_code, arg_max(price, snapshot_date) AS price
    FROM daily GROUP BY ALL
)
SELECT station_id, fuel, price, if(p.n IS NULL, 'all', 'province') AS pool,
    coalesce(p.n, e.n, 0) AS n,
    coalesce(p.intercept + p.slope * price, e.intercept + e.slope * price) AS prediction
FROM latest ANTI JOIN established USING (station_id, fuel_code)
JOIN stations USING (station_id)
LEFT JOIN provinces AS p USING (fuel_code, province) LEFT JOIN everywhere AS e USING (fuel_code)
"""

WALK_FORWARD_BACKTEST = f"""
WITH replayed AS (
    SELECT *, count(*) OVER past AS n, avg(x_price) OVER past AS mean_x,
        avg(y_price) OVER past AS mean_y, {slope(over="OVER past")} AS slope
    FROM training_pairs WHERE {IS_COMPLETE_PAIR}
    WINDOW past AS (
        PARTITION BY station_id, fuel_code ORDER BY seq
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT station_id, fuel_code, count(*) AS tested,
    avg(abs(mean_y + slope * (x_price - mean_x) - y_price)) AS model_mae,
    avg(abs(x_price - y_price)) AS naive_mae
FROM replayed WHERE n >= 10 AND {IS_OBSERVED_PAIR} GROUP BY ALL
"""

TUNE_PENALTIES = f"""
WITH split AS (
    SELECT *, seq > max(seq) OVER (PARTITION BY station_id, fuel_code) - 10 AS held_out
    FROM training_pairs WHERE {IS_OBSERVED_PAIR}
),
trials AS (
    SELECT *, unnest([0, 0.8, 1]::DOUBLE[]) AS mix
    FROM (SELECT *, unnest([0.0001, 0.001, 0.01, 0.1, 0.3]::DOUBLE[]) AS penalty FROM split)
    WHERE NOT held_out
),
models AS (
    SELECT station_id, fuel_code, penalty, mix,
        {regression_aggregates("penalty * mix", "penalty * (1 - mix)")}
    FROM trials GROUP BY station_id, fuel_code, penalty, mix HAVING count(*) >= 10
),
errors AS (
    SELECT fuel_code, penalty, mix, count(*) AS tested,
        avg(abs(intercept + slope * x_price - y_price)) AS mae
    FROM split JOIN models USING (station_id, fuel_code) WHERE held_out GROUP BY ALL
)
SELECT * EXCLUDE (is_worse),
    row_number() OVER (PARTITION BY fuel_code ORDER BY is_worse, penalty, mix) = 1 AS best
FROM (SELECT *, mae > min(mae) OVER (PARTITION BY fuel_code) + 1e-9 AS is_worse FROM errors)
"""

MARKER_DISTORTION = f"""
WITH {MODELS},
unmarked AS (
    SELECT station_id, fuel_code, {regression_aggregates()}
    FROM training_pairs WHERE {IS_OBSERVED_PAIR} GROUP BY station_id, fuel_code
),
latest AS (
    SELECT station_id, fuel_code, last(y_price ORDER BY seq, y_price) AS price
    FROM training_pairs WHERE isfinite(y_price) AND y_price > 0 GROUP BY ALL
)
SELECT station_id, fuel_code, u.n AS real_pairs, m.n - u.n AS marked_pairs, price,
    m.intercept + m.slope * price AS with_markers, u.intercept + u.slope * price AS without_markers,
    with_markers - without_markers AS distortion
FROM models AS m JOIN unmarked AS u USING (station_id, fuel_code)
JOIN latest USING (station_id, fuel_code) WHERE m.n > u.n
"""

FORECAST_INTERVALS = f"""
WITH {FORECAST_OUTCOMES},
spreads AS (SELECT fuel, list_sort(list(actual - prediction)) AS sorted FROM outcomes GROUP BY 1),
latest AS (
    FROM counted QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY station_id, fuel)
),
tails AS (
    SELECT fuel, len(sorted) AS errors, sorted[(len(sorted) + 19) // 20] AS low_error,
        sorted[(19 * len(sorted) + 19) // 20] AS high_error
    FROM spreads
)
SELECT station_id, fuel, snapshot_date, prediction, coalesce(errors, 0) AS errors,
    prediction + low_error AS lo, prediction + high_error AS hi
FROM latest LEFT JOIN tails USING (fuel) WHERE isfinite(prediction)
"""
