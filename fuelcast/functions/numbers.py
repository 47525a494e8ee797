"""Numeric validity checks and strict parsing of numeric fields in price files."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelcast.functions import ColumnOrName, as_column

# Stricter than a cast, which would also accept spaces, a plus sign, exponents and "NaN".
INTEGER_PATTERN = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"

_MAX_FLOAT = sys.float_info.max


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite; null for null input.

    Uses a range predicate so that it can be pushed down to Parquet scans.
    """
    return as_column(value).between(-_MAX_FLOAT, _MAX_FLOAT)


def is_positive(value: ColumnOrName) -> Column:
    """Check that a value is finite and positive, which excludes missing-price sentinels."""
    value = as_column(value)
    return (value > 0) & (value <= _MAX_FLOAT)


def finite_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is finite and positive, otherwise null."""
    return F.when(is_positive(value), as_column(value))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign; null if malformed or out of range for the type."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and fraction; null if malformed or on overflow."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    may_overflow = F.octet_length(text) > sys.float_info.max_10_exp
    return F.when(may_overflow, finite_or_null(value)).otherwise(value)
