"""DuckDB SQL equivalents of the training pair steps."""

from fuelcast.plans.history_sql import ROLL_FORWARD_HISTORY
from fuelcast.plans.shared_sql import IS_REGISTERED, REPORT_PAIRS, SERIES_TAILS

_PAIR_COLUMNS = "station_id, fuel_code, seq, x_price, y_price"

SNAPSHOT_ORDER = """
SELECT file_name, (row_number() OVER (ORDER BY file_name))::INT AS place
FROM price_files WHERE ends_with(file_name, '.csv') GROUP BY file_name
"""

SNAPSHOT_SUCCESSOR = """
SELECT snapshot_date, (row_number() OVER in_order)::INT AS place,
    lead(snapshot_date) OVER in_order AS next_date
FROM price_reports GROUP BY snapshot_date WINDOW in_order AS (ORDER BY snapshot_date)
"""

ADJACENT_SNAPSHOT_PAIRS = f"WITH {REPORT_PAIRS} SELECT * EXCLUDE (seq) FROM adjacent"

PAIR_SEQUENCE = f"WITH {REPORT_PAIRS} SELECT station_id, x_snapshot, seq FROM adjacent"

DENSIFY_FUELS = f"WITH {REPORT_PAIRS} SELECT {_PAIR_COLUMNS} FROM pairs"

FILL_MISSING_PRICE = f"WITH {REPORT_PAIRS} FROM marked_pairs"

LATEST_PAIR = f"WITH {SERIES_TAILS} FROM tails"

ROLL_FORWARD_PAIRS = f"""
SELECT {_PAIR_COLUMNS}, lag(snapshot_date) OVER (PARTITION BY station_id, fuel_code ORDER BY seq) AS x_date,
    snapshot_date AS y_date
FROM ({ROLL_FORWARD_HISTORY})
"""

PAIR_STORE_WRITE = f"SELECT {_PAIR_COLUMNS} FROM training_pairs"

PAIR_STORE_SCAN = f"{PAIR_STORE_WRITE} WHERE {IS_REGISTERED}"

EXTEND_HISTORY = (
    f"{PAIR_STORE_WRITE} UNION ALL SELECT {_PAIR_COLUMNS} FROM ({ROLL_FORWARD_HISTORY})"
)

PAIR_STORE_APPEND = f"{PAIR_STORE_WRITE} UNION ALL BY NAME {ROLL_FORWARD_PAIRS}"
