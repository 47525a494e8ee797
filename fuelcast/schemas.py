"""Explicit schemas for data shared across jobs. Schema inference is never used."""

SERIES_KEY = ["station_id", "fuel_code"]

STATION_ATTRIBUTES = """
    manager string, brand string, station_type string, station_name string, address string,
    municipality string, province string, lat double, lon double
"""
REGISTRY = f"row_no bigint, station_id bigint, {STATION_ATTRIBUTES}"
REGISTRY_EXTRACTS = (
    f"row_no bigint, extracted_on date, station_id bigint, {STATION_ATTRIBUTES}"
)

ARCHIVES = "archive_name string, archive_bytes binary"
PRICE_FILES = (
    "file_path string, feed string, file_name string, fetched_at timestamp, body string"
)
MESSAGES = (
    "message_id bigint, message_key binary, message_value binary, received_at timestamp"
)
ENVELOPE = "struct<`@timestamp`: string, event: struct<original: string>, hash: string>"

PRICE_LINE = (
    "station_id bigint, fuel string, price double, is_self int, reported_at string"
)
PRICE_REPORTS = (
    f"{PRICE_LINE}, snapshot_date date, line_no bigint, ingested_at timestamp"
)

PAIRS = "station_id bigint, fuel_code int, seq bigint, x_price double, y_price double"
DATED_PAIRS = f"{PAIRS}, x_date date, y_date date"
MODELS = """
    station_id bigint, fuel_code int, n bigint, last_seq bigint, slope double, intercept double
"""

DOCUMENT = """
    station_id string, fuel string, price double, prediction double, manager string, brand string,
    station_name string, address string, municipality string, lon_lat array<double>,
    scored_at timestamp
"""
SERVED_PRICES = f"doc_id bigint, index_name string, {DOCUMENT}, snapshot_date date"
SERVING_TABLE = f"""
    hash string, arrival bigint, snapshot_date date, line_no bigint, registry_row bigint,
    {DOCUMENT}, n bigint, scored_on date
"""
