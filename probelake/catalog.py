"""The tests and delivery months that the lake covers."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Supported test names, exactly as reported by probes.
HTTP_REQUESTS = "http_requests"
MEEK = "meek_fronted_requests_test"
PSIPHON = "psiphon"
TOR = "tor"
VANILLA_TOR = "vanilla_tor"
TESTS = (HTTP_REQUESTS, MEEK, PSIPHON, TOR, VANILLA_TOR)

# Sentinel values a probe sends when it cannot determine its country or network.
UNKNOWN_COUNTRY = "ZZ"
UNKNOWN_NETWORK = "AS0"


def _month_number(month: str) -> int:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"a month is written YYYY-MM, not {month!r}")
    return int(month[:4]) * 12 + int(month[5:]) - 1


def month_range(first: str, last: str) -> tuple[str, ...]:
    """Return the months from ``first`` to ``last`` inclusive, formatted as ``YYYY-MM``."""
    month_numbers = range(_month_number(first), _month_number(last) + 1)
    if not month_numbers:
        raise ValueError(f"{first} comes after {last}")
    return tuple(f"{number // 12:04}-{number % 12 + 1:02}" for number in month_numbers)


# The months that have a manifest. Deliveries were sporadic until September 2013.
MONTHS = ("2013-01", "2013-05", *month_range("2013-09", "2020-06"))

# Every month in the same period, including those without a manifest.
CALENDAR_MONTHS = month_range(MONTHS[0], MONTHS[-1])


class LoadUnit(NamedTuple):
    """A (test, delivery month) partition, the smallest unit that a load overwrites."""

    test_name: str
    bucket_month: str


def build_load_units(
    tests: Iterable[str] = TESTS, months: Iterable[str] = MONTHS
) -> list[LoadUnit]:
    """Return one load unit per distinct (test, month) pair, oldest month first."""
    names = sorted(set(tests))
    if unknown := [name for name in names if name not in TESTS]:
        raise ValueError(
            f"no schema for {', '.join(unknown)}; the tests are {', '.join(TESTS)}"
        )
    return [
        LoadUnit(name, month)
        for month in sorted(set(months), key=_month_number)
        for name in names
    ]
