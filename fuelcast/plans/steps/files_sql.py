"""DuckDB SQL equivalents of the file ingestion steps."""

from fuelcast.plans.ingest_sql import ENCODED
from fuelcast.plans.shared_sql import (
    ENVELOPES,
    PRICE_LINES,
    PREAMBLE_LINE_COUNT,
    to_utc,
)

_MESSAGE_LINES = (
    f"{ENVELOPES}, texts AS (SELECT *, 2 AS skipped FROM carried),{PRICE_LINES}"
)
_STRIPPED_BODY = "coalesce(array_to_string(string_split(body, chr(10))[skipped + 1:], chr(10)), '') AS body"

FINGERPRINT_SNAPSHOTS = f"WITH {ENCODED} SELECT file_path, hash FROM encoded"

ENCODE_ENVELOPES = f"WITH {ENCODED} SELECT file_path, envelope FROM encoded"

ENVELOPE_SINK = f"""
WITH {ENCODED}
SELECT hash AS message_key, ingested_at AS received_at, body
FROM encoded WHERE strlen(envelope) <= 10485880
"""

ENVELOPE_SOURCE = f"""
SELECT message_id, {to_utc("received_at")} AS received_at, octet_length(message_value) AS value_bytes
FROM price_messages
"""

DECODE_ENVELOPES = f"""
WITH {ENVELOPES}
SELECT message_id, hash, try_cast(envelope ->> '@timestamp' AS TIMESTAMP) AS published_at, body
FROM envelopes SEMI JOIN carried USING (message_id)
"""

DEDUP_SNAPSHOTS = f"""
WITH {ENVELOPES}
SELECT hash, message_id, received_at, body
FROM carried QUALIFY message_id = min(message_id) OVER (PARTITION BY hash)
"""

STRIP_PREAMBLE = f"WITH {_MESSAGE_LINES} SELECT message_id, {_STRIPPED_BODY} FROM texts"

STRIP_BANNER = f"SELECT file_path, {_STRIPPED_BODY} FROM (SELECT *, {PREAMBLE_LINE_COUNT} FROM price_files)"

EXPLODE_LINES = (
    f"WITH {_MESSAGE_LINES} SELECT message_id, line_no, line FROM price_lines"
)

PARSE_PRICE_ROWS = f"""
WITH {_MESSAGE_LINES}
SELECT message_id, line_no, station_id, fuel, price, is_self, reported_at FROM price_lines
"""
