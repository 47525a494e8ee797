"""DuckDB SQL equivalents of the cleaning steps."""

from fuelcast.plans.shared_sql import (
    ENVELOPES,
    FUEL_CODE,
    FUEL_NAME,
    LIVE_PRICES,
    IS_FORECASTABLE_PRICE,
    IS_ROAD_STATION,
    IS_REGISTERED,
    ROAD_ROWS,
)

_LINES = (
    "SELECT station_id, snapshot_date, line_no, fuel, price, is_self FROM price_reports"
)

REGISTRY_SCAN = "SELECT * FROM station_registry"

DISTINCT_STATIONS = "SELECT DISTINCT station_id FROM station_registry"

FILTER_SELF_SERVICE = f"{_LINES} WHERE is_self = 1"

FILTER_FUELS = f"{_LINES} WHERE fuel IN ('Benzina', 'Gasolio')"

FILTER_ROAD_STATIONS = f"{_LINES} WHERE {IS_ROAD_STATION}"

ENCODE_FUEL = f"SELECT snapshot_date, line_no, fuel, {FUEL_CODE} AS fuel_code FROM ({FILTER_FUELS})"

DECODE_FUEL = (
    f"SELECT station_id, fuel_code, seq, {FUEL_NAME} AS fuel FROM training_pairs"
)

ENRICH_HISTORY = f"""
SELECT station_id, {FUEL_CODE} AS fuel_code, snapshot_date, line_no, price
FROM price_reports WHERE {IS_FORECASTABLE_PRICE} AND {IS_REGISTERED}
"""

FIRST_PRICE = f"""
SELECT snapshot_date, station_id, fuel_code, arg_min(price, line_no) AS price
FROM ({ENRICH_HISTORY}) GROUP BY ALL
"""

PROJECT_CLEAN_PRICES = f"""
WITH {ROAD_ROWS}
SELECT snapshot_date, line_no, registry_row, station_id, {FUEL_CODE} AS fuel_code, price, manager,
    brand, station_name, address, municipality, lat, lon
FROM price_reports JOIN road_rows USING (station_id) WHERE {IS_FORECASTABLE_PRICE}
"""

ENRICH_STREAM = f"""
WITH {ROAD_ROWS}
SELECT snapshot_date, line_no, registry_row, station_id, fuel, price, brand, municipality
FROM price_reports JOIN road_rows USING (station_id) WHERE {IS_FORECASTABLE_PRICE}
"""

BATCH_ROW_COUNT = f"""
WITH {ENVELOPES},{LIVE_PRICES}
SELECT day, count(*) AS scored_rows FROM live_prices GROUP BY day
"""
