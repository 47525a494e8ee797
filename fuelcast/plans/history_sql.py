"""DuckDB SQL for the history queries."""

from fuelcast.plans.shared_sql import (
    IS_COMPLETE_PAIR,
    FUEL_CODE,
    IS_FORECASTABLE_PRICE,
    IS_ROAD_STATION,
    PRICE_LINES,
    IS_OBSERVED_PAIR,
    IS_REGISTERED,
    REPORT_PAIRS,
    PREAMBLE_LINE_COUNT,
    SNAPSHOT_PAIRS,
    SERIES_TAILS,
)

BACKFILL_FROM_FOLDER = f"""
WITH texts AS (
    SELECT file_name, file_path, body, {PREAMBLE_LINE_COUNT}
    FROM price_files WHERE ends_with(file_name, '.csv')
),{PRICE_LINES},
snapshots AS (SELECT DISTINCT file_name AS snapshot FROM texts),
kept AS (
    SELECT file_name AS snapshot, (file_path, line_no) AS position, station_id, fuel, price
    FROM price_lines WHERE len(f) <= 5 AND {IS_FORECASTABLE_PRICE} AND {IS_REGISTERED}
),{SNAPSHOT_PAIRS}
FROM marked_pairs
"""

REBUILD_DATED_PAIRS = f"""
WITH {REPORT_PAIRS}
SELECT station_id, fuel_code, seq, x_snapshot AS x_date, y_snapshot AS y_date, x_price, y_price
FROM pairs
"""

ROLL_FORWARD_HISTORY = f"""
WITH {SERIES_TAILS},
firsts AS (
    SELECT snapshot_date, station_id, {FUEL_CODE} AS fuel_code, arg_min(price, line_no) AS price
    FROM price_reports WHERE {IS_FORECASTABLE_PRICE} AND {IS_ROAD_STATION} GROUP BY ALL
),
updates AS (
    SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM firsts)) AS snapshot_date
    FROM tails WHERE {IS_REGISTERED}
)
SELECT station_id, fuel_code, last_seq + row_number() OVER in_order AS seq,
    lag(coalesce(price, 0), 1, last_price) OVER in_order AS x_price, coalesce(price, 0) AS y_price,
    snapshot_date
FROM updates LEFT JOIN firsts USING (snapshot_date, station_id, fuel_code)
WINDOW in_order AS (PARTITION BY station_id, fuel_code ORDER BY snapshot_date)
"""

COMPACT_PAIR_STORE = """
WITH unmarked AS (
    SELECT station_id, fuel_code, seq,
        CASE WHEN isfinite(x_price) AND x_price > 0 THEN x_price END AS x_price,
        CASE WHEN isfinite(y_price) AND y_price > 0 THEN y_price END AS y_price
    FROM training_pairs
)
FROM unmarked
QUALIFY seq > max(seq) OVER (PARTITION BY station_id, fuel_code) - 182 AND row_number() OVER (
    PARTITION BY station_id, fuel_code, seq
    ORDER BY y_price DESC NULLS LAST, x_price DESC NULLS LAST
) = 1
"""

PAIR_STORE_AUDIT = f"""
WITH series AS (
    SELECT station_id, fuel_code FROM training_pairs
    UNION SELECT station_id, unnest([0, 1]) FROM station_registry
)
SELECT station_id, fuel_code, {IS_REGISTERED} AS registered, count(seq) AS pairs,
    count(seq) FILTER (NOT coalesce({IS_COMPLETE_PAIR}, false)) AS incomplete,
    count(seq) FILTER ({IS_COMPLETE_PAIR} AND least(x_price, y_price) <= 0) AS marked,
    count(seq) FILTER ({IS_OBSERVED_PAIR}) AS usable,
    count(seq) - count(DISTINCT seq) AS repeated,
    coalesce(max(seq) - min(seq) + 1 - count(DISTINCT seq), 0) AS missing_seqs,
    max(seq) AS last_seq
FROM series LEFT JOIN training_pairs USING (station_id, fuel_code) GROUP BY station_id, fuel_code
"""
