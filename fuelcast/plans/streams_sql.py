"""DuckDB SQL that computes the final output of each streaming query."""

from fuelcast.plans.dashboard_sql import LAST_VALUES
from fuelcast.plans.shared_sql import (
    IS_COMPLETE_PAIR,
    DOCUMENTS,
    ENVELOPES,
    FUEL_CODE,
    LIVE_FORECASTS,
    LIVE_PAIRS,
    LIVE_PRICES,
    IS_FORECASTABLE_PRICE,
    MODELS,
    FORECAST_OUTCOMES,
    PRICE_LINES,
    PREAMBLE_LINE_COUNT,
    regression_aggregates,
    to_utc,
)

STREAM_CLEAN_PRICES = f"""
WITH {ENVELOPES},{LIVE_PRICES}
SELECT hash, line_no, registry_row, station_id, fuel_code, price, manager, brand, station_name,
    address, municipality, lat, lon
FROM live_prices
"""

STREAM_FORECAST_AND_RETRAIN = f"WITH {ENVELOPES},{LIVE_FORECASTS}"

STREAM_FORECAST_TWO_QUARTERS = f"""
WITH {ENVELOPES},{LIVE_PRICES},{LIVE_PAIRS},
history AS (
    SELECT * RENAME (day AS learnt_on) FROM live_pairs UNION ALL BY NAME FROM training_pairs
),
windows AS (
    FROM (SELECT station_id, fuel_code, day FROM firsts) JOIN history USING (station_id, fuel_code)
    WHERE coalesce(learnt_on < day, true)
    QUALIFY seq > max(seq) OVER (PARTITION BY station_id, fuel_code, day) - 182
),
daily_models AS (
    SELECT station_id, fuel_code, day, {regression_aggregates()}
    FROM windows WHERE {IS_COMPLETE_PAIR} GROUP BY station_id, fuel_code, day
)
SELECT hash, line_no, registry_row, station_id, fuel, price, coalesce(n, 0) AS n,
    intercept + slope * price AS prediction
FROM live_prices LEFT JOIN daily_models USING (station_id, fuel_code, day)
"""

STREAM_FORECAST_SAVED_MODELS = f"""
WITH {ENVELOPES},{LIVE_PRICES},{MODELS}
SELECT hash, line_no, registry_row, station_id, fuel, price, intercept + slope * price AS prediction
FROM live_prices LEFT JOIN models USING (station_id, fuel_code)
"""

STREAM_EXTEND_HISTORY = f"""
WITH {ENVELOPES},{LIVE_PRICES},{LIVE_PAIRS}
SELECT * EXCLUDE (day) FROM live_pairs
"""

STREAM_DEDUP_WITH_EXPIRY = f"""
WITH {ENVELOPES}
SELECT message_id, hash, received_at, strlen(body) AS text_bytes
FROM carried WINDOW copies AS (PARTITION BY hash ORDER BY received_at, message_id)
QUALIFY coalesce(received_at > lag(received_at) OVER copies + INTERVAL 48 HOUR, true)
"""

STREAM_APPLY_CORRECTIONS = f"""
WITH texts AS (
    SELECT *, {PREAMBLE_LINE_COUNT} FROM price_files WHERE ends_with(file_name, '.csv')
),{PRICE_LINES}
SELECT file_name, station_id, {FUEL_CODE} AS fuel_code, price, file_path
FROM price_lines WHERE station_id IS NOT NULL AND {IS_FORECASTABLE_PRICE}
QUALIFY row_number() OVER (
    PARTITION BY file_name, station_id, fuel ORDER BY fetched_at DESC, file_path DESC, line_no
) = 1
"""

STREAM_LATEST_PRICES = """
SELECT station_id, fuel, is_self, price, snapshot_date, line_no, reported_at
FROM price_reports
WHERE station_id IS NOT NULL AND fuel IS NOT NULL AND is_self IN (0, 1) AND isfinite(price)
QUALIFY row_number() OVER (
    PARTITION BY station_id, fuel, is_self ORDER BY snapshot_date DESC, line_no
) = 1
"""

STREAM_DAILY_PRICE_STATS = f"""
WITH kept AS (
    SELECT DISTINCT *, {to_utc("ingested_at")} >= snapshot_date + INTERVAL 72 HOUR AS late
    FROM price_reports WHERE {IS_FORECASTABLE_PRICE}
)
SELECT snapshot_date, fuel, count(*) FILTER (NOT late) AS timely_lines,
    count(*) FILTER (late) AS late_lines, avg(price) FILTER (NOT late) AS mean_price,
    min(price) FILTER (NOT late) AS min_price, max(price) FILTER (NOT late) AS max_price
FROM kept GROUP BY ALL
"""

STREAM_PRICE_JUMP_ALERTS = f"""
WITH accepted AS (
    FROM price_reports WHERE station_id IS NOT NULL AND {IS_FORECASTABLE_PRICE} AND price > 0
    QUALIFY coalesce(snapshot_date > max(snapshot_date) OVER (
        PARTITION BY station_id, fuel ORDER BY ingested_at, snapshot_date, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT station_id, fuel, snapshot_date, price, lag(snapshot_date) OVER in_order AS previous_date,
    lag(price) OVER in_order AS previous_price
FROM accepted WINDOW in_order AS (PARTITION BY station_id, fuel ORDER BY snapshot_date)
QUALIFY abs(price - previous_price) > 0.05::DOUBLE * previous_price
"""

STREAM_STATION_OUTAGES = """
WITH seen AS (
    SELECT station_id, snapshot_date AS last_seen,
        lead(snapshot_date) OVER (PARTITION BY station_id ORDER BY snapshot_date) AS back_on
    FROM (SELECT DISTINCT station_id, snapshot_date FROM price_reports WHERE station_id IS NOT NULL)
)
SELECT *, (coalesce(back_on - 1, (SELECT max(snapshot_date) FROM price_reports)) - last_seen)::INT
    AS silent_days
FROM seen WHERE silent_days >= 3
"""

STREAM_DASHBOARD_TIMELINE = f"""
WITH {DOCUMENTS}
SELECT fuel, date_trunc('minute', scored_at) AS bucket_start, count(*) AS documents, {LAST_VALUES}
FROM documents GROUP BY ALL
"""

STREAM_FORECAST_ACCURACY = f"""
WITH {FORECAST_OUTCOMES}
SELECT target_date, fuel, count(*) AS matches, avg(abs(prediction - actual)) AS mae,
    sqrt(avg((prediction - actual) ** 2)) AS rmse, avg(abs(price - actual)) AS naive_mae
FROM outcomes GROUP BY ALL
"""

STREAM_UPDATE_MODELS = f"""
WITH ends AS (
    SELECT *, max(seq) OVER (PARTITION BY station_id, fuel_code) AS last_seq FROM training_pairs
),
models AS (
    SELECT station_id, fuel_code, last_seq, {regression_aggregates()}
    FROM ends WHERE seq > last_seq - 182 AND {IS_COMPLETE_PAIR}
    GROUP BY station_id, fuel_code, last_seq
)
SELECT station_id, fuel_code, n, last_seq, slope, intercept FROM models
"""
