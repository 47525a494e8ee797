"""DuckDB SQL for the data quality queries."""

from fuelcast.plans.ingest_sql import FILE_DATE
from fuelcast.plans.shared_sql import (
    DAILY,
    IS_FORECASTABLE_PRICE,
    IS_ROAD_STATION,
    PRICE_LINES,
    IS_REGISTERED,
    ROAD_ROWS,
    PREAMBLE_LINE_COUNT,
    to_utc,
)

FILE_QUALITY_REPORT = rf"""
WITH texts AS (SELECT file_path, body, {PREAMBLE_LINE_COUNT} FROM price_files),{PRICE_LINES},
verdicts AS (
    SELECT file_path,
        CASE WHEN len(f) > 5 THEN 'many'
            WHEN len(f) < 4 THEN 'few'
            WHEN station_id IS NULL THEN 'station'
            WHEN NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN 'price'
            WHEN f[4] NOT IN ('0', '1') THEN 'self'
            ELSE 'good' END AS verdict
    FROM price_lines
)
SELECT file_path, skipped = 2 AS has_banner, count(verdict) AS data_lines,
    count(*) FILTER (verdict = 'many') AS too_many_fields,
    count(*) FILTER (verdict = 'few') AS too_few_fields,
    count(*) FILTER (verdict = 'station') AS bad_station,
    count(*) FILTER (verdict = 'price') AS bad_price,
    count(*) FILTER (verdict = 'self') AS bad_self,
    count(*) FILTER (verdict = 'good') AS good
FROM texts LEFT JOIN verdicts USING (file_path) GROUP BY file_path, skipped
"""

CORRECTED_FILE_CHANGES = f"""
WITH fetches AS (
    SELECT feed, file_name, body, 2 AS skipped,
        row_number() OVER (PARTITION BY feed, file_name ORDER BY fetched_at, file_path) AS fetch_no,
        count(*) OVER (PARTITION BY feed, file_name) AS fetch_count
    FROM price_files WHERE ends_with(file_name, '.csv') AND starts_with(body, 'Estrazione')
),
texts AS (FROM fetches WHERE fetch_no IN (1, fetch_count)),{PRICE_LINES},
prices AS (
    SELECT feed, file_name, fetch_no, fetch_count, station_id, fuel, is_self,
        arg_min(price, line_no) AS price
    FROM price_lines
    WHERE len(f) <= 5 AND station_id IS NOT NULL AND fuel IS NOT NULL AND price IS NOT NULL
        AND is_self IS NOT NULL
    GROUP BY ALL
)
SELECT feed, file_name, station_id, fuel, is_self,
    CASE WHEN earlier.price IS NULL THEN 'added' WHEN later.price IS NULL THEN 'removed'
        ELSE 'repriced' END AS change_kind,
    earlier.price AS old_price, later.price AS new_price
FROM (FROM prices WHERE fetch_no = 1) AS earlier
FULL JOIN (FROM prices WHERE fetch_no = fetch_count) AS later
    USING (feed, file_name, station_id, fuel, is_self)
WHERE earlier.price IS DISTINCT FROM later.price
"""

FEED_DELIVERIES = f"""
WITH dated AS (
    SELECT *, {FILE_DATE} AS snapshot_date FROM price_files WHERE ends_with(file_name, '.csv')
),
days AS (
    SELECT feed,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS snapshot_date
    FROM dated GROUP BY feed
)
SELECT feed, snapshot_date, count(body) AS fetches, count(DISTINCT body) AS versions,
    ({to_utc("min(fetched_at)")}::DATE - snapshot_date)::INT AS days_late
FROM days LEFT JOIN dated USING (feed, snapshot_date) GROUP BY feed, snapshot_date
"""

CLEANING_FUNNEL = f"""
WITH {ROAD_ROWS},
scored AS (
    SELECT snapshot_date, count(*) AS n
    FROM (SELECT DISTINCT * FROM price_reports) JOIN road_rows USING (station_id)
    WHERE {IS_FORECASTABLE_PRICE} GROUP BY ALL
)
SELECT snapshot_date, count(*) AS stored_rows, count(DISTINCT line_no) AS distinct_lines,
    count(DISTINCT line_no) FILTER (is_self = 1) AS self_service,
    count(DISTINCT line_no) FILTER (is_self = 1 AND fuel IN ('Benzina', 'Gasolio')) AS main_fuel,
    count(DISTINCT line_no) FILTER ({IS_FORECASTABLE_PRICE}) AS priced,
    count(DISTINCT line_no) FILTER ({IS_FORECASTABLE_PRICE} AND {IS_REGISTERED}) AS registered,
    count(DISTINCT line_no) FILTER ({IS_FORECASTABLE_PRICE} AND {IS_ROAD_STATION}) AS road,
    coalesce(max(n), 0) AS scored_rows
FROM price_reports LEFT JOIN scored USING (snapshot_date) GROUP BY snapshot_date
"""

SNAPSHOT_CALENDAR = """
WITH days AS (
    SELECT snapshot_date, row_number() OVER in_order AS place,
        lead(snapshot_date) OVER in_order AS next_date, ids, lead(ids) OVER in_order AS next_ids
    FROM (
        SELECT snapshot_date, list_distinct(list(station_id)) AS ids FROM price_reports GROUP BY 1
    )
    WINDOW in_order AS (ORDER BY snapshot_date)
)
SELECT snapshot_date, place::INT AS place, next_date,
    (next_date - snapshot_date - 1)::INT AS missing_days, len(ids) AS stations,
    CASE WHEN next_date IS NOT NULL THEN len(list_intersect(ids, next_ids)) END AS carried_over,
    len(next_ids) - len(list_intersect(ids, next_ids)) AS joining
FROM days
"""

STALE_PRICES = """
WITH parsed AS (
    SELECT DISTINCT snapshot_date, line_no, station_id, reported_at,
        try_strptime(reported_at, '%d/%m/%Y %H:%M:%S') AS reported
    FROM price_reports WHERE station_id IS NOT NULL
),
ages AS (
    SELECT station_id, CASE WHEN strftime(reported, '%d/%m/%Y %H:%M:%S') = reported_at
        THEN snapshot_date - reported::DATE END AS age
    FROM parsed
)
SELECT station_id, count(*) AS price_lines, count(*) - count(age) AS unreadable,
    count(*) FILTER (age < 0) AS future, count(*) FILTER (age > 7) AS stale,
    max(age)::INT AS max_age_days
FROM ages GROUP BY station_id
"""

PRICE_OUTLIERS = f"""
WITH {DAILY},
centred AS (
    SELECT *, median(price) OVER (PARTITION BY snapshot_date, fuel) AS median_price FROM daily
)
SELECT *, median(abs(price - median_price)) OVER (PARTITION BY snapshot_date, fuel) AS mad
FROM centred QUALIFY abs(price - median_price) > 7.413 * mad
"""
