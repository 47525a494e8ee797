"""DuckDB SQL for the ingestion queries."""

from fuelcast.plans.shared_sql import (
    ENVELOPES,
    PRICE_LINES,
    PREAMBLE_LINE_COUNT,
    hmac_sha256,
    to_utc,
)
from fuelcast.plans.workspace import FINGERPRINT_KEY

ENCODED = f"""
encoded AS (
    SELECT *, json_object(
        '@timestamp', replace(ingested_at::VARCHAR, ' ', 'T') || 'Z',
        'event', json_object('original', body), 'hash', hash, '@version', 1
    )::VARCHAR AS envelope
    FROM (
        SELECT file_path, body, {to_utc("fetched_at")} AS ingested_at,
            {hmac_sha256("body", FINGERPRINT_KEY)} AS hash
        FROM price_files
    )
)"""

PUBLISH_SNAPSHOTS = f"""
WITH {ENCODED}
SELECT file_path, hash, ingested_at, strlen(body) AS body_bytes,
    strlen(envelope) <= 10485880 AS published
FROM encoded
"""

FILE_DATE = rf"""coalesce(
    try_cast(regexp_extract(body, '^Estrazione del (\d{{4}}-\d\d-\d\d)(\r?\n|$)', 1) AS DATE),
    try_strptime(regexp_extract(file_name, '^prices-(\d{{8}})\.csv$', 1), '%Y%m%d')::DATE,
    {to_utc("fetched_at")}::DATE
)"""

LOAD_PRICE_FILES = f"""
WITH texts AS (
    SELECT file_path, body, {PREAMBLE_LINE_COUNT}, {FILE_DATE} AS snapshot_date
    FROM price_files WHERE ends_with(file_name, '.csv')
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY fetched_at, file_path) = 1
),{PRICE_LINES}
SELECT file_path, line_no, snapshot_date, station_id, fuel, price, is_self, reported_at
FROM price_lines WHERE len(f) <= 5
"""

TRIAGE_MESSAGES = rf"""
WITH {ENVELOPES},
usable AS (
    SELECT message_id, hash, min(message_id) OVER (PARTITION BY hash) AS first_message_id
    FROM carried
)
SELECT message_id,
    CASE WHEN is_empty THEN 'no_value'
        WHEN envelope IS NULL THEN 'not_json'
        WHEN first_message_id IS NULL THEN 'incomplete'
        WHEN first_message_id < message_id THEN 'repeat'
        WHEN NOT regexp_matches(body, '(?s)^[^\n]*\n[^\n]*\n.') THEN 'no_lines'
        ELSE 'new' END AS status,
    usable.hash, first_message_id
FROM envelopes LEFT JOIN usable USING (message_id)
"""
