"""Pure Python reference implementations of parsing and pairing, used to verify the Spark code."""

import gzip
import io
import itertools
import math
import re
import tarfile
import zlib
from collections import Counter
from collections.abc import Iterable
from datetime import date


def csv_members(data: bytes) -> list[tuple[str, bytes]] | None:
    """Return an archive's CSV members, or None if it cannot be extracted."""
    try:
        with tarfile.open(fileobj=io.BytesIO(gzip.decompress(data))) as archive:
            csv_entries = [
                entry
                for entry in archive
                if entry.isfile() and entry.name.endswith(".csv")
            ]
            return [
                (entry.name, archive.extractfile(entry).read()) for entry in csv_entries
            ]
    except (EOFError, OSError, zlib.error, tarfile.TarError):
        return None


def price_lines(text: str, keep_overlong: bool = False) -> list[tuple]:
    """Parse data lines into a line number and five typed fields, skipping overlong lines by default."""
    lines = re.split(r"\r?\n", text)[2 if text.startswith("Estrazione") else 1 :]
    parsed = []
    for line_no, line in enumerate(lines):
        if line and (keep_overlong or line.count(";") < 5):
            station, fuel, price, mode, reported_at = (line + ";;;;").split(";")[:5]
            numbers = (
                _parse_int(station, 64),
                _parse_float(price),
                _parse_int(mode, 32),
            )
            parsed.append(
                (line_no, numbers[0], fuel or None, *numbers[1:], reported_at or None)
            )
    return parsed


def history(files: Iterable[tuple[str, str]], registered_ids: set[int]) -> list[tuple]:
    """Build training pairs from (snapshot name, text) files, given in order of precedence."""
    snapshots = {}
    for name, text in files:
        station_prices = snapshots.setdefault(name, {})
        for _, station, fuel, price, mode, _ in price_lines(text):
            is_forecastable = (
                mode == 1 and fuel in ("Benzina", "Gasolio") and price is not None
            )
            if is_forecastable and station in registered_ids:
                station_prices.setdefault(station, {}).setdefault(fuel, price)

    pairs, counts = [], Counter()
    for previous, current in itertools.pairwise(
        snapshots[name] for name in sorted(snapshots)
    ):
        for station in previous.keys() & current.keys():
            for fuel_code, fuel in enumerate(("Benzina", "Gasolio")):
                prices = previous[station].get(fuel, -1.0), current[station].get(
                    fuel, -1.0
                )
                pairs.append((station, fuel_code, counts[station], *prices))
            counts[station] += 1
    return pairs


def parse_dated_lines(files: Iterable[tuple]) -> list[tuple]:
    """Parse (source, name, day, text) files into (day, station, fuel, mode, price, source) rows."""
    lines = []
    for source, name, arrival_date, text in files:
        banner_date = _parse_date(
            r"Estrazione del (\d{4})-(\d\d)-(\d\d)", re.split(r"\r?\n", text)[0]
        )
        if (
            day := banner_date
            or _parse_date(r"prices-(\d{4})(\d\d)(\d\d)\.csv", name)
            or arrival_date
        ):
            for _, station, fuel, price, mode, _ in price_lines(
                text, keep_overlong=True
            ):
                lines.append((day, station, fuel, mode, price, source))
    return lines


def deduplicate_lines(lines: Iterable[tuple]) -> list[tuple]:
    """Return the first valid `parse_dated_lines` row per key, with the key's distinct price count."""
    prices_by_key = {}
    for *key, price, source in lines:
        if None not in (*key, price) and key[-1] in (0, 1) and math.isfinite(price):
            prices_by_key.setdefault(tuple(key), {}).setdefault(price, source)
    return [
        (*key, *next(iter(prices.items())), len(prices))
        for key, prices in prices_by_key.items()
    ]


def _parse_date(pattern: str, text: str) -> date | None:
    match = re.fullmatch(pattern, text, re.ASCII)
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def _parse_int(text: str, bits: int) -> int | None:
    is_valid = re.fullmatch("-?[0-9]+", text) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)
    return int(text) if is_valid else None


def _parse_float(text: str) -> float | None:
    is_valid = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) and math.isfinite(float(text))
    return float(text) if is_valid else None
