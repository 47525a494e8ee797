"""DuckDB SQL for the registry queries."""

from fuelcast.plans.shared_sql import DAILY, HAS_POSITION, IS_REGISTERED

_LISTINGS = """
listings AS (
    SELECT station_id, extracted_on, manager, brand, station_type FROM registry_extracts
    QUALIFY row_number() OVER (PARTITION BY station_id, extracted_on ORDER BY row_no) = 1
)"""

REGISTRY_AUDIT = f"""
WITH checked AS (
    SELECT row_no, station_id,
        count(*) OVER (PARTITION BY station_id) > 1 AS repeated_id,
        list_contains([
            trim(coalesce(text, ''), ' ')
            FOR text IN [manager, brand, station_name, address, municipality, province]
        ], '') AS missing_text,
        coalesce(station_type, '') NOT IN ('Stradale', 'Autostradale', 'Altro') AS unknown_type,
        NOT {HAS_POSITION} AS bad_position,
        {HAS_POSITION} AND count(DISTINCT station_id) OVER (PARTITION BY lat, lon) > 1
            AS shared_position
    FROM station_registry
)
SELECT row_no, problem, station_id
FROM checked UNPIVOT (
    applies FOR problem IN (repeated_id, missing_text, unknown_type, bad_position, shared_position)
)
WHERE applies
"""

UNREGISTERED_STATIONS = f"""
SELECT station_id, count(DISTINCT (snapshot_date, line_no)) AS price_lines,
    count(DISTINCT snapshot_date) AS snapshots, min(snapshot_date) AS first_date,
    max(snapshot_date) AS last_date,
    (SELECT min(extracted_on) FROM registry_extracts WHERE station_id = r.station_id) AS listed_on
FROM price_reports AS r WHERE station_id IS NOT NULL AND NOT {IS_REGISTERED} GROUP BY station_id
"""

REFRESH_REGISTRY = f"""
SELECT station_id, manager, brand, station_type, station_name, address, municipality, province,
    lat, lon, extracted_on AS last_listed,
    coalesce(extracted_on = (SELECT max(extracted_on) FROM registry_extracts), false) AS active,
    NOT {IS_REGISTERED} AS is_new
FROM (FROM registry_extracts UNION ALL BY NAME FROM station_registry)
WINDOW newest_first AS (PARTITION BY station_id ORDER BY extracted_on DESC NULLS LAST, row_no)
QUALIFY row_number() OVER newest_first = 1
"""

REGISTRY_VERSIONS = f"""
WITH {_LISTINGS},
extracts AS (
    SELECT extracted_on, row_number() OVER in_order AS place,
        lead(extracted_on) OVER in_order AS next_extract
    FROM (SELECT DISTINCT extracted_on FROM registry_extracts)
    WINDOW in_order AS (ORDER BY extracted_on)
),
runs AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY station_id, manager, brand, station_type ORDER BY place
    ) AS run
    FROM listings JOIN extracts USING (extracted_on)
)
SELECT station_id,
    (row_number() OVER (PARTITION BY station_id ORDER BY min(place)))::INT AS version_no,
    min(extracted_on) AS valid_from, last(next_extract ORDER BY place) AS valid_to,
    manager, brand, station_type
FROM runs GROUP BY station_id, manager, brand, station_type, run
"""

PRICES_WITH_REGISTRY_AS_OF = f"""
WITH {DAILY},{_LISTINGS}
SELECT daily.*, listings.* EXCLUDE (station_id)
FROM daily ASOF LEFT JOIN listings
    ON daily.station_id = listings.station_id AND daily.snapshot_date >= listings.extracted_on
"""
