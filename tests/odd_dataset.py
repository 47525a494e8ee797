"""Generate a deterministic dataset with nulls, duplicates, ties, extreme values and malformed input.

All of it, including the corrupted files and messages, is synthetic test data.
"""

import hashlib
from datetime import timedelta
from pathlib import Path
from random import Random

from fuelcast.sources import dataset
from tests.builders import (
    HEADER,
    INF,
    NAN,
    day,
    envelope,
    make_timestamp,
    make_tar_gz,
    write_rows,
)

HOT_STATION = 1000
STATIONS = [HOT_STATION, -5, 0, 7, 8, 9, 10, 11, 12, 13, 2**40, 2**63 - 1]
UNREGISTERED_STATIONS = [77, 78]

_FUELS = ["Benzina", "Gasolio"] * 8 + ["GPL", "benzina", " Gasolio", "", None]
_EDGE_CASE_PRICES = [None, NAN, INF, -INF, 0.0, -0.0, -1.0, 0.001, 9.999, 18.5]
_NAMES = [
    "Alfa",
    "Alfa",
    "alfa",
    " Alfa ",
    "Città",
    "Citta\u0300",
    "Ａ",
    "😀",
    "",
    "  ",
    None,
]
_TYPES = ["Stradale"] * 8 + ["Autostradale"] * 2 + ["Altro", "stradale", None]
_POSITIONS = [
    *[(37.5 + step * 0.006, 15.0) for step in (0, 0, 0, 1, 2, 3, 6)] * 2,
    (37.43997, 14.58984),
    (-12.0, 179.999),
    (-12.0, -180.0),
    (90.0, 180.0),
    (0.0, 0.0),
    (91.0, 15.0),
    (NAN, 15.0),
    (37.5, None),
]
_REPORT_TIMES = [
    "01/01/2024 07:00:00",
    "10/01/2024 23:59:59",
    "29/02/2024 00:00:00",
    "29/02/2023 00:00:00",
    "01/01/2024 24:00:00",
    "1/01/2024 07:00:00",
    "01/01/2024 07:00:00\n",
    "2024-01-01 07:00:00",
    None,
]
_MALFORMED_LINES = [
    "",
    "\r",
    " ",
    ";;;;",
    HEADER,
    "7;Benzina",
    "7;Benzina;1.5;1",
    "7;Gasolio;1.4;1;x;extra",
    "7;Benzina;1,8;1;x",
    "8;Benzina;NaN;1;x",
    "8;Benzina;1e0;1;x",
    "8;Benzina;1.;1;x",
    "8;Benzina;.5;1;x",
    "8;Benzina;-1;01;x",
    f"8;Benzina;{'9' * 400};1;x",
    "+9;Benzina;1.8;1;x",
    " 9;Benzina;1.8;1;x",
    "009;Benzina;01.80;1;",
    '9;"Benzina";1.8;1;"x;y"',
    "9223372036854775808;Benzina;1.8;1;x",
    "9;Benzina;1.8;4294967297;x",
    "9;Benzina;1.8;1\u2028;x",
    "٩;Benzina;1.8;1;x",
]
_MALFORMED_BODIES = [
    "",
    "\n",
    "<html>busy</html>",
    "Estrazione",
    f"Estrazione del x\n{HEADER}\n",
]
_MALFORMED_MESSAGE_VALUES = [
    None,
    b"",
    b"connection test",
    b"null",
    b"{}",
    b'[{"hash":"h","event":{"original":"a"}}]',
    b'{"hash":"h","event":{"original":"a"}} trailing',
    b'{"hash":"h","event":{"original":"cut',
    b'{"hash":"h","event":{"original":"\xff"}}',
    b'{"hash":"h","event":"text"}',
    b'{"hash":null,"event":{"original":"a"}}',
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Generate all tables and write them to the output directory."""
    builders = {
        dataset.REGISTRY: _generate_registry,
        dataset.EXTRACTS: _generate_extracts,
        dataset.ARCHIVES: _generate_archives,
        dataset.FILES: _generate_files,
        dataset.MESSAGES: _generate_messages,
        dataset.REPORTS: _generate_reports,
        dataset.PAIRS: _pairs,
        dataset.SERVED: _generate_served_prices,
    }
    for table, build_rows in builders.items():
        rng = Random(seed)
        rows = build_rows(rng)
        rng.shuffle(rows)
        write_rows(table.path(str(output_dir)), table.schema, rows)


def _random_station_id(chance: Random) -> int:
    return (
        HOT_STATION
        if chance.random() < 1 / 3
        else chance.choice(STATIONS + UNREGISTERED_STATIONS)
    )


def _random_price(chance: Random) -> float | None:
    typical_price = chance.choice(
        [1.8, chance.randint(170, 190) / 100, chance.randint(170, 190) / 100]
    )
    return chance.choice(_EDGE_CASE_PRICES) if chance.random() < 0.15 else typical_price


def _random_attributes(chance: Random) -> tuple:
    manager, brand, name, address, town = (chance.choice(_NAMES) for _ in range(5))
    province = chance.choice(["AA", "AA", "AA", "aa", "BB", None])
    position = chance.choice(_POSITIONS)
    return (
        manager,
        brand,
        chance.choice(_TYPES),
        name,
        address,
        town,
        province,
        *position,
    )


def _generate_registry(chance: Random) -> list:
    station_ids = [*STATIONS, HOT_STATION, HOT_STATION, 7, 99]
    row_numbers = chance.sample(range(-5, 50), len(station_ids))
    return [
        (row_no, station_id, *_random_attributes(chance))
        for row_no, station_id in zip(row_numbers, station_ids)
    ]


def _generate_extracts(chance: Random) -> list:
    rows = []
    for station_id in [*STATIONS[:-2], UNREGISTERED_STATIONS[0], 500]:
        variants = [_random_attributes(chance)] * 3 + [_random_attributes(chance)]
        for day_no in (3, 5, 9, 12, 16, 30):
            num_rows = chance.choice([0, 1, 1, 1, 2])
            rows += [
                (day(day_no), station_id, *chance.choice(variants))
                for _ in range(num_rows)
            ]
    chance.shuffle(rows)
    return [(row_no, *row) for row_no, row in enumerate(rows)]


def _generate_file_body(chance: Random, day_no: int) -> str:
    if chance.random() < 0.1:
        return chance.choice(_MALFORMED_BODIES)
    lines = chance.sample(_MALFORMED_LINES, 5)
    for _ in range(18):
        service_mode = chance.choice("1110")
        fields = (
            _random_station_id(chance),
            chance.choice(_FUELS),
            _random_price(chance),
            service_mode,
        )
        lines.append(";".join(map(str, fields)) + ";01/01/2024 07:00:00")
    chance.shuffle(lines)
    banners = [[f"Estrazione del {day(day_no)}"]] * 4 + [
        ["Estrazione del 2024-02-30"],
        [],
    ]
    line_separator = chance.choice(["\n", "\n", "\r\n"])
    trailing_newline = chance.choice([line_separator, line_separator, "", "\r"])
    return (
        line_separator.join([*chance.choice(banners), HEADER, *lines])
        + trailing_newline
    )


def _generate_fetches(chance: Random) -> list:
    """Return (feed, day_no, fetched_at, body) tuples, including duplicate, corrected and late files."""
    fetches = []
    for feed in ("north", "south"):
        for day_no in (1, 2, 3, 5, 6):
            body = _generate_file_body(chance, day_no)
            for hours in chance.sample([0, 11, 11, 22, 48, 59, 96.001], 3):
                body = (
                    _generate_file_body(chance, day_no)
                    if chance.random() < 0.45
                    else body
                )
                fetches.append((feed, day_no, make_timestamp(day_no, hours), body))
    return fetches


def _generate_files(chance: Random) -> list:
    rows = [
        (
            "empty/prices-20240104.csv",
            "north",
            "prices-20240104.csv",
            make_timestamp(4),
            "",
        )
    ]
    for fetch_no, (feed, day_no, fetched_at, body) in enumerate(
        _generate_fetches(chance)
    ):
        dated_name = f"prices-{day(day_no):%Y%m%d}.csv"
        name = chance.choice(
            [dated_name] * 10 + [f"{dated_name}.tmp", "prices-latest.csv", "P.CSV"]
        )
        rows.append(
            (f"{feed}/{fetch_no * 7 % 31}/{name}", feed, name, fetched_at, body)
        )
    return rows


def _generate_archives(chance: Random) -> list:
    def generate_members() -> list:
        days = chance.sample([1, 2, 2, 3, 5, 6, 7], 6)
        files = [
            (
                f"part{day_no % 2}/prices-{day(day_no):%Y%m%d}.csv",
                _generate_file_body(chance, day_no),
            )
            for day_no in days
        ]
        return [
            ("part0", None),
            ("notes.txt", "none"),
            *files,
            ("old.csv.bak", _generate_file_body(chance, 1)),
        ]

    duplicated_archive = make_tar_gz(generate_members())
    return [
        ("b/1.tar.gz", duplicated_archive),
        ("b/1 (copy).tar.gz", duplicated_archive),
        ("a/1.tar.gz", make_tar_gz([*generate_members(), ("prices-20240104.csv", "")])),
        (
            "cut.tar.gz",
            make_tar_gz(
                [
                    ("prices-20240102b.csv", _generate_file_body(chance, 2)),
                    *generate_members(),
                ]
            )[:-30],
        ),
        ("page.tar.gz", b"<html>busy</html>"),
    ]


def _generate_messages(chance: Random) -> list:
    messages = [
        (received_at, envelope(hashlib.sha256(body.encode()).hexdigest(), body))
        for _, _, received_at, body in _generate_fetches(chance)
    ]
    messages += [
        (
            make_timestamp(day_no, 5),
            envelope("one hash, two texts", _generate_file_body(chance, day_no)),
        )
        for day_no in (2, 3)
    ]
    messages += [
        (make_timestamp(chance.randint(1, 6), 3), value)
        for value in _MALFORMED_MESSAGE_VALUES
    ]
    # Add jitter so offsets only roughly follow timestamps and can be out of order across midnight.
    messages.sort(
        key=lambda message: message[0] + timedelta(hours=chance.uniform(0, 20))
    )
    return [
        (2**40 + 3 * offset, None, value, received_at)
        for offset, (received_at, value) in enumerate(messages)
    ]


def _generate_reports(chance: Random) -> list:
    rows = [
        (None, None, None, None, None, day(day_no), 999, make_timestamp(day_no))
        for day_no in (7, 21)
    ]
    for day_no in (1, 2, 3, 4, 6, 8, 9, 10, 14, 15, 16, 17, 21):
        for line_no in chance.sample(range(-70, 200), 60):
            station_id = None if chance.random() < 0.03 else _random_station_id(chance)
            service_mode = chance.choice([1, 1, 1, 1, 1, 0, 0, 2, None])
            fields = (
                station_id,
                chance.choice(_FUELS),
                _random_price(chance),
                service_mode,
            )
            received_at = make_timestamp(
                day_no, chance.choice([11.0001] * 8 + [30, 71.9999, 72, 150])
            )
            row = (
                *fields,
                chance.choice(_REPORT_TIMES),
                day(day_no),
                line_no,
                received_at,
            )
            rows += [row] * chance.choice([1, 1, 1, 1, 2, 3])
    return rows


def _pairs(chance: Random) -> list:
    rows = [(12, 0, seq, 1.8, 1.7 + seq % 3 / 10) for seq in range(30)]
    rows += [(12, 1, seq, 1.7 + seq % 3 / 10, 1.8) for seq in range(30)]
    rows += [(13, 0, 0, 1.8, 1.9), (13, 1, 0, 1.8, 1.9), (13, 1, 400, NAN, None)]
    for station_id in [*STATIONS[:7], UNREGISTERED_STATIONS[0]]:
        for fuel_code in (0, 1):
            series_length = (
                200 if station_id == HOT_STATION else chance.choice([1, 8, 25, 60])
            )
            for seq in range(series_length):
                for _ in range(chance.choice([0, *[1] * 16, 2, 2])):
                    pair = (
                        station_id,
                        fuel_code,
                        seq,
                        _random_price(chance),
                        _random_price(chance),
                    )
                    rows += [pair] * chance.choice([1, 1, 1, 2])
    return rows


def _generate_served_prices(chance: Random) -> list:
    latest_timestamp = make_timestamp(9, 12.505)
    ages_seconds = [0, 0, 20, 60, 3600, 7199, 7200, 7200, 7201, 86_400, 200_000]
    names = [*_NAMES, 'say "\\\n\u2028', "Stazione", "Località NORD"]
    points = [[lon, lat] for lat, lon in _POSITIONS] + [
        None,
        [],
        [15.0],
        [15.0, 37.5, 1.0],
    ]
    return [
        (
            doc_id,
            chance.choice(
                ["prices"] * 5 + ["prices-000001"] * 3 + ["Prices", "trial-prices"]
            ),
            chance.choice([str(_random_station_id(chance))] * 15 + ["07", ""]),
            chance.choice(_FUELS[:-1]),
            _random_price(chance),
            _random_price(chance),
            *(chance.choice(names) for _ in range(5)),
            chance.choice(points),
            latest_timestamp - timedelta(seconds=chance.choice(ages_seconds)),
            day(chance.choice([1, 2, 3, 5, 6, 7, 8, 9])),
        )
        for doc_id in chance.sample(range(-100, 2000), 700)
    ]
