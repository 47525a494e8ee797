"""Shared CTEs and SQL expressions used to build the DuckDB queries."""

IS_FORECASTABLE_PRICE = (
    "is_self = 1 AND fuel IN ('Benzina', 'Gasolio') AND isfinite(price)"
)
FUEL_CODE = "CASE fuel WHEN 'Benzina' THEN 0 ELSE 1 END"
FUEL_NAME = "CASE fuel_code WHEN 0 THEN 'Benzina' ELSE 'Gasolio' END"
IS_REGISTERED = "station_id IN (SELECT station_id FROM station_registry)"
IS_ROAD_STATION = """station_id IN (
    SELECT station_id FROM station_registry WHERE station_type = 'Stradale'
)"""
IS_COMPLETE_PAIR = "isfinite(x_price) AND isfinite(y_price)"
IS_OBSERVED_PAIR = f"{IS_COMPLETE_PAIR} AND x_price > 0 AND y_price > 0"
HAS_POSITION = """coalesce(
    isfinite(lat + lon) AND abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false
)"""


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def slope(l1: str = "0.24", l2: str = "0.06", over: str = "") -> str:
    """Return the SQL aggregate for the elastic net slope of `y_price` on `x_price`."""
    sd_x = f"stddev_pop(x_price) {over}"
    sd_y = f"stddev_pop(y_price) {over}"
    scaled_cov = f"covar_pop(x_price, y_price) {over} / {sd_x}"
    return f"""
    CASE WHEN min(x_price) {over} = max(x_price) {over} OR min(y_price) {over} = max(y_price) {over}
    THEN 0 ELSE sign({scaled_cov}) * greatest(abs({scaled_cov}) - {l1}, 0) / ({sd_x} * (1 + {l2} / {sd_y})) END
    """


def regression_aggregates(l1: str = "0.24", l2: str = "0.06") -> str:
    """Return the SQL aggregates for `n`, `slope` and `intercept`."""
    return f"""
    count(*) AS n, {slope(l1, l2)} AS slope,
    avg(y_price) - {slope(l1, l2)} * avg(x_price) AS intercept
    """


def hmac_sha256(text_expr: str, key: str) -> str:
    """Return SQL for the HMAC-SHA256 of a text expression. The key must be at most 64 bytes."""
    padded_key = key.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({text_expr}))))"


DAILY = f"""
daily AS (
    SELECT snapshot_date, station_id, fuel, arg_min(price, line_no) AS price
    FROM price_reports WHERE station_id IS NOT NULL AND {IS_FORECASTABLE_PRICE} AND price > 0 GROUP BY ALL
)"""

STATIONS = """
stations AS (
    FROM station_registry QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY row_no) = 1
)"""

ROAD_ROWS = """
road_rows AS (
    SELECT row_no AS registry_row, * EXCLUDE (row_no, station_type, province)
    FROM station_registry WHERE station_type = 'Stradale'
)"""

MODELS = f"""
models AS (
    SELECT station_id, fuel_code, {regression_aggregates()}
    FROM training_pairs WHERE {IS_COMPLETE_PAIR} GROUP BY station_id, fuel_code
)"""

SERIES_TAILS = """
tails AS (
    SELECT station_id, fuel_code, seq AS last_seq,
        max(y_price) FILTER (isfinite(y_price)) AS last_price
    FROM training_pairs GROUP BY station_id, fuel_code, seq
    QUALIFY seq = max(seq) OVER (PARTITION BY station_id, fuel_code)
)"""

DOCUMENTS = f"""
documents AS (
    SELECT * REPLACE ({to_utc("scored_at")} AS scored_at)
    FROM served_prices WHERE starts_with(index_name, 'prices')
)"""

RECENT_DOCUMENTS = f"""{DOCUMENTS},
recent AS (
    FROM documents WHERE scored_at >= (SELECT max(scored_at) FROM documents) - INTERVAL 2 HOUR
)"""

FORECAST_OUTCOMES = f"""{DOCUMENTS},
counted AS (
    FROM documents WHERE isfinite(price)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, station_id, fuel ORDER BY doc_id) = 1
),
outcomes AS (
    SELECT tomorrow.snapshot_date AS target_date, fuel, today.price, today.prediction,
        tomorrow.price AS actual
    FROM counted AS today JOIN counted AS tomorrow USING (station_id, fuel)
    WHERE tomorrow.snapshot_date = today.snapshot_date + 1 AND isfinite(today.prediction)
)"""

ENVELOPES = f"""
envelopes AS (
    SELECT message_id, {to_utc("received_at")} AS received_at, message_value IS NULL AS is_empty,
        envelope, envelope ->> '$.hash' AS hash, envelope ->> '$.event.original' AS body
    FROM (
        SELECT *, CASE WHEN json_valid(content) AND regexp_matches(content, '^\\s*\\{{')
            THEN content END AS envelope
        FROM (SELECT *, try(decode(message_value)) AS content FROM price_messages)
    )
),
carried AS (
    SELECT message_id, received_at, hash, body
    FROM envelopes WHERE hash IS NOT NULL AND body IS NOT NULL
)"""

PREAMBLE_LINE_COUNT = (
    "CASE WHEN starts_with(body, 'Estrazione') THEN 2 ELSE 1 END AS skipped"
)

# Requires a `texts` CTE with `body` and `skipped` (the number of leading lines to skip).
PRICE_LINES = r"""
all_lines AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS line,
        generate_subscripts(parts, 1) - 1 - skipped AS line_no
    FROM (SELECT * EXCLUDE (body), regexp_split_to_array(body, '\r?\n') AS parts FROM texts)
),
price_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN try_cast(f[1] AS BIGINT) END
            AS station_id,
        nullif(f[2], '') AS fuel,
        CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?')
            AND isfinite(try_cast(f[3] AS DOUBLE)) THEN try_cast(f[3] AS DOUBLE) END AS price,
        CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INT) END AS is_self,
        nullif(f[5], '') AS reported_at
    FROM (SELECT *, string_split(line, ';') AS f FROM all_lines WHERE line_no >= 0 AND line <> '')
)"""

# Requires the `carried` CTE.
LIVE_PRICES = f"""
texts AS (
    SELECT *, 2 AS skipped
    FROM carried QUALIFY row_number() OVER (PARTITION BY hash ORDER BY message_id) = 1
),{PRICE_LINES},{ROAD_ROWS},
live_prices AS (
    SELECT *, {FUEL_CODE} AS fuel_code, received_at::DATE AS day
    FROM price_lines JOIN road_rows USING (station_id) WHERE {IS_FORECASTABLE_PRICE}
)"""

# Requires the `live_prices` CTE.
LIVE_PAIRS = f"""{SERIES_TAILS},
firsts AS (
    SELECT station_id, fuel_code, day, first(price ORDER BY message_id, line_no) AS y_price
    FROM live_prices GROUP BY ALL
),
series AS (
    SELECT station_id, fuel_code, last_seq, last_price, min(day) AS first_day
    FROM tails FULL JOIN firsts USING (station_id, fuel_code) GROUP BY ALL
),
live_pairs AS (
    SELECT station_id, fuel_code, day, coalesce(last_seq, -1) + row_number() OVER in_order AS seq,
        lag(y_price, 1, last_price) OVER in_order AS x_price, y_price
    FROM series JOIN (SELECT DISTINCT day FROM live_prices) AS days
        ON last_seq IS NOT NULL OR days.day >= first_day
    LEFT JOIN firsts USING (station_id, fuel_code, day)
    WINDOW in_order AS (PARTITION BY station_id, fuel_code ORDER BY day)
)"""

# Requires the `carried` CTE. Includes the final SELECT, so it must come last.
LIVE_FORECASTS = f"""{LIVE_PRICES},{LIVE_PAIRS},
history AS (
    SELECT station_id, fuel_code, day AS learnt_on, x_price, y_price FROM live_pairs
    UNION ALL BY NAME FROM training_pairs
),
daily_models AS (
    SELECT station_id, fuel_code, day, {regression_aggregates()}
    FROM (SELECT station_id, fuel_code, day FROM firsts) JOIN history USING (station_id, fuel_code)
    WHERE {IS_COMPLETE_PAIR} AND coalesce(learnt_on < day, true) GROUP BY station_id, fuel_code, day
)
SELECT hash, line_no, registry_row, station_id, fuel, price, intercept + slope * price AS prediction
FROM live_prices LEFT JOIN daily_models USING (station_id, fuel_code, day)
"""

# Requires two CTEs: `snapshots` (with `snapshot`) and `kept` (with `snapshot`, prices and `position`).
SNAPSHOT_PAIRS = """
quotes AS (
    SELECT snapshot, station_id,
        first(price ORDER BY position) FILTER (fuel = 'Benzina') AS petrol,
        first(price ORDER BY position) FILTER (fuel = 'Gasolio') AS diesel
    FROM kept GROUP BY ALL
),
adjacent AS (
    SELECT x.station_id, x.snapshot AS x_snapshot, y.snapshot AS y_snapshot,
        row_number() OVER (PARTITION BY x.station_id ORDER BY x.snapshot) - 1 AS seq,
        x.petrol AS x_petrol, x.diesel AS x_diesel, y.petrol AS y_petrol, y.diesel AS y_diesel
    FROM quotes AS x
    JOIN (SELECT *, lead(snapshot) OVER (ORDER BY snapshot) AS successor FROM snapshots) AS s
        ON s.snapshot = x.snapshot
    JOIN quotes AS y ON y.snapshot = s.successor AND y.station_id = x.station_id
),
pairs AS (
    SELECT *, 0 AS fuel_code, x_petrol AS x_price, y_petrol AS y_price FROM adjacent
    UNION ALL SELECT *, 1, x_diesel, y_diesel FROM adjacent
),
marked_pairs AS (
    SELECT station_id, fuel_code, seq, coalesce(x_price, -1) AS x_price,
        coalesce(y_price, -1) AS y_price
    FROM pairs
)"""

REPORT_PAIRS = f"""
snapshots AS (SELECT DISTINCT snapshot_date AS snapshot FROM price_reports),
kept AS (
    SELECT snapshot_date AS snapshot, line_no AS position, station_id, fuel, price
    FROM price_reports WHERE {IS_FORECASTABLE_PRICE} AND {IS_REGISTERED}
),{SNAPSHOT_PAIRS}"""
