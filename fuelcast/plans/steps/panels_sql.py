"""DuckDB SQL equivalents of the individual dashboard filters and panels."""

from fuelcast.plans.dashboard_sql import BRAND_CLOUD, FUEL_PRICE_TIMELINE, IN_VIEWPORT
from fuelcast.plans.shared_sql import DOCUMENTS, RECENT_DOCUMENTS

_FUEL_TIMELINE = f"SELECT * EXCLUDE (fuel) FROM ({FUEL_PRICE_TIMELINE})"

FILTER_TIME_RANGE = f"WITH {RECENT_DOCUMENTS} FROM recent"

FILTER_BOUNDING_BOX = f"WITH {DOCUMENTS} FROM documents WHERE {IN_VIEWPORT}"

SELECT_SERIES = f"""
WITH {DOCUMENTS}
FROM documents WHERE fuel = 'Benzina' AND station_id = (
    SELECT station_id FROM documents GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
)
"""

PETROL_PRICE_TIMELINE = f"{_FUEL_TIMELINE} WHERE fuel = 'Benzina'"

DIESEL_PRICE_TIMELINE = f"{_FUEL_TIMELINE} WHERE fuel = 'Gasolio'"

BRAND_CARDINALITY = (
    f"SELECT brand, weight, place FROM ({BRAND_CLOUD}) WHERE counted = 'brand'"
)

TOP_TERMS = f"""
WITH {DOCUMENTS},
terms AS (
    SELECT municipality, count(*) AS documents, count(DISTINCT station_id) AS weight
    FROM documents WHERE municipality IS NOT NULL GROUP BY municipality
)
SELECT *, (row_number() OVER (ORDER BY weight DESC, municipality))::INT AS place
FROM terms QUALIFY place <= 59
"""
