"""DuckDB SQL equivalents of the scoring steps."""

from fuelcast.plans.forecasts_sql import SCORE_AND_SERVE
from fuelcast.plans.ingest_sql import ENCODED
from fuelcast.plans.shared_sql import (
    IS_COMPLETE_PAIR,
    FUEL_CODE,
    FUEL_NAME,
    LIVE_FORECASTS,
    IS_FORECASTABLE_PRICE,
    MODELS,
    IS_REGISTERED,
    regression_aggregates,
    to_utc,
)

_PRICES = f"(SELECT DISTINCT *, {FUEL_CODE} AS fuel_code FROM price_reports WHERE {IS_FORECASTABLE_PRICE})"

FIT_SINGLE_SERIES = f"""
SELECT fuel_code, {regression_aggregates()} FROM training_pairs WHERE {IS_COMPLETE_PAIR} GROUP BY fuel_code
"""

FIT_SERIES_MODELS = f"WITH {MODELS} FROM models"

MODEL_STORE_WRITE = FIT_SERIES_MODELS

MODEL_REFRESH = FIT_SERIES_MODELS

MODEL_STORE_READ = f"""
WITH {MODELS}
SELECT station_id, {FUEL_NAME} AS fuel, slope, intercept FROM models WHERE {IS_REGISTERED}
"""

MODEL_LOOKUP = f"""
WITH {MODELS}
SELECT snapshot_date, line_no, station_id, fuel_code, n, slope, intercept
FROM {_PRICES} LEFT JOIN models USING (station_id, fuel_code)
"""

STAMP_SCORED_AT = f"""
SELECT snapshot_date, line_no, date_trunc('second', {to_utc("ingested_at")}) AS scored_at
FROM {_PRICES}
"""

GEO_POINT = "SELECT row_no, station_id, [lon, lat] AS lon_lat FROM station_registry"

SERVING_DOCUMENTS = f"""
SELECT * EXCLUDE (snapshot_date, line_no, registry_row) FROM ({SCORE_AND_SERVE})
"""

SERVING_SINK = f"""
SELECT 'prices' AS index_name, snapshot_date, station_id, fuel, price, prediction, scored_at
FROM ({SCORE_AND_SERVE})
"""

STREAMING_FORECAST = f"""
WITH {ENCODED},
carried AS (
    SELECT row_number() OVER (ORDER BY ingested_at, hash) AS message_id, ingested_at AS received_at,
        hash, body
    FROM encoded WHERE strlen(envelope) <= 10485880
),{LIVE_FORECASTS}
"""
