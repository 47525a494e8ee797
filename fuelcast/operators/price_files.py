"""Parsing of raw price file contents into typed price lines.

A file has a banner, a header and then `station;fuel;price;self;time` lines. Every `;` is a
delimiter; there is no quoting or trimming. The transforms preserve any other input columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from fuelcast import schemas
from fuelcast.functions.numbers import parse_decimal, parse_integer
from fuelcast.functions.times import parse_date_parts, utc_date

# File format: the suffix of a completed file, its banner prefix, delimiter and field count.
SUFFIX = ".csv"
BANNER_PREFIX = "Estrazione"
SEPARATOR = ";"
FIELD_COUNT = 5

# A file is smaller than 2 GB, so its line numbers fit in this many bits.
_LINE_BITS = 31


def is_csv() -> Column:
    """Return whether `file_name` has the suffix of a completed price file."""
    return F.col("file_name").endswith(SUFFIX)


def has_banner() -> Column:
    """Return whether `body` starts with the publisher's banner."""
    return F.col("body").startswith(BANNER_PREFIX)


def has_extra_fields() -> Column:
    """Return whether a line has more than the expected number of fields."""
    return F.size("fields") > FIELD_COUNT


def parse_banner_date() -> Column:
    """Parse the date from the first line of `body`; null if missing or invalid."""
    first_line = F.substring_index(F.substring_index("body", "\r\n", 1), "\n", 1)
    return _extract_date(
        first_line, rf"\A{BANNER_PREFIX} del ([0-9]{{4}})-([0-9]{{2}})-([0-9]{{2}})\z"
    )


def parse_file_name_date() -> Column:
    """Parse the date from a `file_name` like `prices-20240422.csv`; null if missing or invalid."""
    return _extract_date(
        F.col("file_name"), r"\Aprices-([0-9]{4})([0-9]{2})([0-9]{2})\.csv\z"
    )


def resolve_file_date() -> Column:
    """Resolve a landed file's date from its banner, falling back to its name, then fetch time."""
    return F.coalesce(
        parse_banner_date(), parse_file_name_date(), utc_date("fetched_at")
    )


def line_position(file_rank_col: str) -> Column:
    """Pack the file rank and `line_no` into one integer, to find first lines without sorting."""
    return F.shiftleft(file_rank_col, _LINE_BITS) + F.col("line_no")


def strip_preamble(files: DataFrame) -> DataFrame:
    """Remove the first two lines of `body` unconditionally. A shorter body becomes empty."""
    return files.withColumn("body", _skip_lines(2))


def strip_banner(files: DataFrame) -> DataFrame:
    """Remove the header from `body`, and the banner before it if there is one."""
    data_lines = F.when(has_banner(), _skip_lines(2)).otherwise(_skip_lines(1))
    return files.withColumn("body", data_lines)


def explode_lines(files: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Explode `body` into one row per `line`. The 0-based `line_no` counts dropped empty lines."""
    # Splitting on a single character avoids the regex engine.
    lines = F.split(F.replace("body", F.lit("\r\n"), F.lit("\n")), "\n")
    exploded = files.select("*", F.posexplode(lines).alias("line_no", "line")).drop(
        "body"
    )
    numbered = exploded.withColumn("line_no", F.col("line_no").cast("bigint"))
    return numbered if keep_empty else numbered.where(F.col("line") != "")


def split_fields(lines: DataFrame) -> DataFrame:
    """Add a `fields` array with the line's first five fields and any remainder as a sixth."""
    fields = F.split("line", SEPARATOR, FIELD_COUNT + 1)
    # The generator blocks predicate pushdown, so the line is split once, not once per filter.
    return lines.withColumn("fields", F.explode(F.array(fields)))


def cast_fields(lines: DataFrame) -> DataFrame:
    """Replace `line` and `fields` with typed schema columns. Empty or malformed fields are null."""
    typed_cols = {
        field.name: _cast_field(F.get("fields", position), field.dataType)
        for position, field in enumerate(StructType.fromDDL(schemas.PRICE_LINE))
    }
    return lines.withColumns(typed_cols).drop("line", "fields")


def parse_lines(files: DataFrame, *, drop_overlong: bool) -> DataFrame:
    """Parse files into typed lines. The preamble must already be stripped.

    Lines with more than five fields are dropped if `drop_overlong` is set, or else truncated.
    """
    lines = split_fields(explode_lines(files))
    return cast_fields(lines.where(~has_extra_fields()) if drop_overlong else lines)


def _skip_lines(count: int) -> Column:
    prefix_length = F.length(F.substring_index("body", "\n", count))
    return F.substr("body", prefix_length + 2)


def _extract_date(text: Column, pattern: str) -> Column:
    year, month, day = (F.regexp_extract(text, pattern, group) for group in (1, 2, 3))
    return parse_date_parts(year, month, day)


def _cast_field(text: Column, data_type: DataType) -> Column:
    if data_type == StringType():
        return F.when(text != "", text)
    if data_type == DoubleType():
        return parse_decimal(text)
    return parse_integer(text, data_type.simpleString())
