"""Test price file parsing. The malformed lines in these tests are synthetic."""

from datetime import date
from random import Random

from pyspark.sql import functions as F

from fuelcast.functions.times import parse_report_date
from fuelcast.operators import price_files
from tests import brute_force
from tests.builders import HEADER, day, make_df, make_timestamp, make_price_file
from tests.comparing import assert_same_rows, rows_of


def texts(spark, *bodies: str):
    return make_df(spark, "file int, body string", enumerate(bodies))


def test_fields_are_parsed_strictly(spark):
    expected = {
        "1;Benzina;1.859;1;x": (1, "Benzina", 1.859, 1, "x"),
        "-007;GPL;-2;00;": (-7, "GPL", -2.0, 0, None),
        "1;Benzina;1.8": (1, "Benzina", 1.8, None, None),
        "1; Benzina;1,8;1 ;x": (1, " Benzina", None, None, "x"),
        "+1;;NaN;2147483648;x": (None, None, None, None, "x"),
        "9223372036854775808;a;1e3;1\r;x": (None, "a", None, None, "x"),
        f"1;a;{'9' * 400};1;x": (1, "a", None, 1, "x"),
        '1;"a;b";1;x': (1, '"a', None, 1, "x"),
        "1;a;1.5;1;x;extra;more": (1, "a", 1.5, 1, "x"),
    }
    lines = price_files.parse_lines(
        texts(spark, "\n".join(expected)), drop_overlong=False
    )
    assert [row[2:] for row in rows_of(lines)] == list(expected.values())


def test_line_numbers_are_preserved_when_lines_are_dropped(spark):
    body = make_price_file(
        day(1), "1;a;1;1;x", "", "2;a;1;1;x;extra", "3;a;1;1;x"
    ).replace("\n", "\r\n")
    files = price_files.strip_banner(texts(spark, body))
    lines = price_files.parse_lines(files, drop_overlong=True)
    assert rows_of(lines, "line_no", "station_id", "reported_at") == [
        (0, 1, "x"),
        (3, 3, "x"),
    ]


def test_strip_banner_drops_two_lines_only_when_banner_is_present(spark):
    files = texts(
        spark, f"{HEADER}\nfirst\nsecond", "Estrazione è\nà\nfirst", "one\ntwo", ""
    )
    assert rows_of(price_files.strip_banner(files)) == list(
        enumerate(["first\nsecond", "first", "two", ""])
    )
    assert rows_of(price_files.strip_preamble(files)) == list(
        enumerate(["second", "first", "", ""])
    )


def test_parsing_continues_after_oversized_malformed_line(spark):
    body = make_price_file(day(1), "7" * 11_000_000, "1;Benzina;1.8;1;x")
    files = price_files.strip_banner(texts(spark, body))
    lines = price_files.parse_lines(files, drop_overlong=True)
    assert rows_of(lines, "line_no", "station_id") == [(0, None), (1, 1)]


def test_parser_matches_python_reference_on_random_input(spark):
    rng = Random(3)
    tokens = [
        "Estrazione",
        "\n",
        "\n",
        "\r\n",
        "\r",
        *";;;;",
        *"1122",
        "-",
        ".",
        " ",
        "é",
        "😀",
    ]
    bodies = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(400)]
    files = price_files.strip_banner(texts(spark, *bodies))
    assert_same_rows(
        rows_of(price_files.parse_lines(files, drop_overlong=True)),
        [
            (n, *line)
            for n, body in enumerate(bodies)
            for line in brute_force.price_lines(body)
        ],
    )


def test_file_date_prefers_banner_then_file_name_then_fetch_time(spark):
    cases = [
        ("Estrazione del 2024-01-02\r\nx", "prices-20240103.csv", day(2)),
        ("Estrazione del 2024-01-02", "prices-20240103.csv", day(2)),
        ("Estrazione del 2024-01-02\r", "prices-20240103.csv", day(3)),
        ("Estrazione del 2024-01-02 \nx", "prices-20240103.csv", day(3)),
        ("Estrazione del 2024-02-30\nx", "prices-20240103.csv", day(3)),
        ("x\nEstrazione del 2024-01-02\n", "prices-20241301.csv", day(4)),
        ("", "prices-latest.csv", day(4)),
    ]
    schema = "body string, file_name string, expected date, fetched_at timestamp"
    files = make_df(spark, schema, [(*case, make_timestamp(4, 23.9)) for case in cases])
    assert not rows_of(
        files.where(~price_files.resolve_file_date().eqNullSafe(F.col("expected")))
    )


def test_report_timestamps_must_be_valid_and_zero_padded(spark):
    invalid_timestamps = [
        "29/02/2023 00:00:00",
        "1/02/2024 00:00:00",
        "01/02/2024 00:00:60",
    ]
    timestamps = [*invalid_timestamps, "29/02/2024 23:59:59"]
    parsed = make_df(spark, "text string", zip(timestamps)).select(
        parse_report_date("text")
    )
    assert rows_of(parsed) == [(None,)] * 3 + [(date(2024, 2, 29),)]
