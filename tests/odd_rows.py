"""Generate a small edge-case dataset. All data, including the corrupt lines, is synthetic.

Values are sampled from short lists so that nulls, duplicates, ties and boundary values are common.
"""

import json
from datetime import date, datetime, timedelta
from itertools import product
from random import Random

from probelake.catalog import HTTP_REQUESTS, MEEK, TESTS, VANILLA_TOR
from probelake.schemas import (
    ALL_RESULT_FIELDS,
    BOOLEAN,
    DOUBLE,
    INT,
    LONG,
    STAR_TABLES,
    STRING,
)
from tests.builders import (
    make_raw_line,
    make_measurement,
    make_packed_tables,
    make_time_row,
)

_TEST_NAMES = [
    *TESTS,
    *[HTTP_REQUESTS, MEEK, VANILLA_TOR] * 3,
    "TOR",
    " tor",
    "dns",
    None,
]
_COUNTRIES = [
    *["NA", "AA", "BB", "ZZ"] * 4,
    "na",
    "AA ",
    "AA\n",
    "",
    "Ａ",
    "\U00010400",
    None,
]
_NETWORKS = [*["AS1", "AS2", "AS13"] * 4, "AS0", "as1", "13", "", None]
_MONTHS = ["2016-04", "2016-04", "2016-05", "2019-12", "2021-01"]

# Covers January 1 in ISO week 53, a DST gap, period boundaries and timestamps from stuck clocks.
_DAYS = [
    datetime(2016, 1, 1),
    datetime(2016, 3, 13, 2),
    datetime(1970, 1, 1),
    datetime(2016, 4, 1),
    datetime(2019, 7, 1),
    datetime(2020, 1, 1),
    datetime(2036, 2, 7),
]

_LOG_LINES = [
    "0.10 [notice] progress 0%: start",
    "2.50 [notice] progress 25%: on the way\r",
    "1.25 [notice] progress 025%: once more",
    "0.75 [notice] progress 100%: done early",
    "3.5 [notice] progress 50%: too few digits",
    " 3.50 [notice] progress 50%: indented",
    "note\r4.00 [notice] progress 60%: after a bare return",
    "5.77 [warn] relay 192.0.2.1:443  refused\t\r",
    "5.78 [warn] relay 192.0.2.99:80 refused",
    "6.00 [warn] узел ٣ [warn] 7 не найден",
    "7.00 [warn] \t",
    "8.00 [wa",
    "",
]

_RESULT_VALUES_BY_TYPE = {
    BOOLEAN: [True, True, False, False, False, None],
    INT: [0, 0, 3, 10, 10, -1, 2**31 - 1, None],
    LONG: [0, 25, 100, 100, 101, -5, None],
    DOUBLE: [0.0, 0.5, 0.55, 0.8, 0.8, 0.95, 1.0, 1.5, -0.1, None],
    STRING: [
        "Timeout: 3 s",
        " timeout ",
        "",
        ":",
        "ÉCHEC: tôt",
        "узел",
        "a\tb",
        None,
        None,
    ],
}

_BAD_VALUES = {
    "bucket_date": ["2016-02-30", 20160101, "", []],
    "measurement_start_time": ["2016-01-01 25:00:00", "soon", 1451606400, True],
    "test_start_time": ["", {}, "2016-13-01T00:00:00Z"],
    "test_runtime": ["1.5", "", False, [1.5]],
    "test_keys": [[], "none", 3, {"success": "yes", "factor": "x", "obfs4_total": 1.5}],
}
_NON_OBJECT_LINES = [
    b"",
    b" \t",
    b"null",
    b"[1]",
    b'"text"',
    b"<html>",
    b"\xff\xfe",
    b'{"id": "cut',
]


def _random_timestamp(rng: Random, days: list[datetime]) -> datetime | None:
    if rng.random() < 0.05:
        return None
    return rng.choice(days) + timedelta(
        days=rng.choice([0, 0, 0, 1, 1, 2, 29, 30]),
        minutes=30 * rng.randint(-2, 2),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


_URLS = [
    "http://A.example/x",
    "https://a.example:8",
    "x://É?y",
    "://",
    "a",
    ["http://b"],
    None,
]


def _random_measurement(rng: Random, days: list[datetime]) -> dict:
    results = {
        name: rng.choice(_RESULT_VALUES_BY_TYPE[dtype])
        for name, dtype in ALL_RESULT_FIELDS.items()
    }
    log = "\n".join(rng.choices(_LOG_LINES, k=rng.randint(0, 7)))
    return make_measurement(
        id=rng.choice([None, "hot", *(f"m{rng.randrange(3000)}" for _ in range(9))]),
        bucket_date=rng.choice(
            [date(2016, 1, 1), date(2016, 4, 2), date(2020, 2, 1), None]
        ),
        test_name=rng.choice(_TEST_NAMES),
        measurement_start_time=_random_timestamp(rng, days),
        test_start_time=_random_timestamp(rng, days),
        test_runtime=rng.choice(
            [0.0, -1.0, 86400.0, None, *[round(rng.random(), 2)] * 4]
        ),
        test_version=rng.choice(["1.0", "1.0", "1.1", "1.0 ", "", None]),
        probe_cc=rng.choice(_COUNTRIES),
        probe_asn=rng.choice(_NETWORKS),
        report_filename=rng.choice(["a.json", "é.json", "", None]),
        report_id=rng.choice([None, "", *(f"r{rng.randrange(900)}" for _ in range(9))]),
        test_keys=rng.choice([None, results, *[results | {"tor_log": log}] * 12]),
        bucket_month=rng.choice(_MONTHS),
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return ``rows`` shuffled together with some exact or single-field near-duplicates."""
    overrides = [
        {},
        {},
        {"bucket_month": "2016-05"},
        {"probe_cc": None},
        {"report_id": "again"},
    ]
    all_rows = rows + [
        row | rng.choice(overrides) for row in rng.sample(rows, len(rows) // 4)
    ]
    return rng.sample(all_rows, len(all_rows))


def _generate_measurements(rng: Random) -> list[dict]:
    rows = [_random_measurement(rng, _DAYS) for _ in range(2000)]
    for row, special_float in zip(rows, [float("nan"), float("inf"), -0.0] * 10):
        results = {
            "body_length_match": True,
            "body_proportion": special_float,
            "factor": 0.8,
        }
        row |= {"test_runtime": special_float, "test_keys": results}
    return _with_duplicates(
        rng, [*rows, make_measurement(id="no month", bucket_month="")]
    )


def _random_raw_line(rng: Random, test_name: str) -> bytes:
    if rng.random() < 0.12:
        return rng.choice(_NON_OBJECT_LINES)
    fields = _random_measurement(rng, _DAYS[:2]) | rng.choice(
        [{"test_name": test_name}] * 6 + [{}]
    )
    for name in ("measurement_start_time", "test_start_time"):
        if fields[name]:
            tz_suffix = rng.choice(["", "", "Z", "+05:30", "-00:30"])
            fields[name] = fields[name].isoformat(rng.choice(" T")) + tz_suffix
    fields["ID"] = rng.choice([None, True, 7, 0.5, 1e30, "7", [], {"id": 1}])
    for name in rng.sample(sorted(_BAD_VALUES), rng.choice([0, 0, 0, 0, 1, 2])):
        fields[name] = rng.choice(_BAD_VALUES[name])
    sampled_fields = dict(
        rng.sample(sorted(fields.items()), len(fields) - rng.randint(0, 1))
    )
    text = json.dumps(sampled_fields, default=str, ensure_ascii=rng.random() < 0.3)
    return text.encode(rng.choice(["utf-8", "latin-1"]), "replace")


def _source(rng: Random) -> dict[str, list[dict]]:
    objects = {}
    for index, name in enumerate([*TESTS, "tor-vanilla_tor", "tor_bridges", "dns"] * 6):
        lines = [
            _random_raw_line(rng, rng.choice(name.split("-")))
            for _ in range(rng.randint(0, 9))
        ]
        objects[f"day {index % 3}/a+b%20c-{name}-{index}.json"] = lines + lines[:2]
    keys = [*objects, "", " ", "gone-tor-1.json", "gone-http_requests-2.json"]
    manifests = {month: rng.choices(keys, k=30) for month in sorted(set(_MONTHS))}
    tables = make_packed_tables(manifests, objects)
    backup_manifest = {"manifest_name": "keys/object_keys_2016-06.dat.bak"}
    tables["manifest_lines"] += [
        backup_manifest | {"object_key": key} for key in objects
    ]
    for entry in tables["object_listing"]:
        entry["size_bytes"] += rng.choice([0, 0, 0, 1])
        entry["modified_at"] = datetime(2020, 1, 1) + timedelta(
            microseconds=rng.randint(-1, 1)
        )
    http_cases = product(_URLS, ("AA", "", None), (True, False, None))
    http_lines = [
        make_raw_line(input=url, probe_cc=cc, body_length_match=ok)
        for url, cc, ok in http_cases
    ]
    tables["object_lines"] += make_packed_tables(
        {}, {"web-http_requests-": http_lines[::2]}
    )["object_lines"]
    orphan_keys = [
        "jsonl/2016-04-tor-1",
        "jsonl/2016-04-tor-\n",
        "jsonl/2021-01-tor-1",
        "jsonl/2016-05",
    ]
    empty_object = {"size_bytes": 0, "modified_at": datetime(2016, 1, 1)}
    tables["object_listing"] += [
        empty_object | {"object_key": key} for key in orphan_keys
    ]
    return tables


def _lake(rng: Random) -> dict[str, list[dict]]:
    partitions = [
        *product(TESTS, ["2016-04", "2016-06", "2021-01"]),
        ("a/b=c 1%", "07"),
        ("", ""),
    ]
    partitions.append((HTTP_REQUESTS, "2016-4"))
    facts, times, reports = [], [], []
    for test_name, month in partitions:
        partition_values = {"test_name": test_name, "bucket_month": month}
        row_count = 60 if test_name == HTTP_REQUESTS else 8
        rows = [
            _random_measurement(rng, _DAYS[:3]) | partition_values
            for _ in range(row_count)
        ]
        utc_offsets = rng.choice([[0], [0], [0, 3], [-12], [12], [14], [5.5]])
        skipped_table = (
            None
            if test_name == HTTP_REQUESTS
            else rng.choice([None, None, facts, times, reports])
        )
        time_rows = [
            make_time_row(
                ts,
                ts and ts + timedelta(hours=rng.choice(utc_offsets)),
                **partition_values,
            )
            for row in rows
            for ts in (row["measurement_start_time"], row["test_start_time"])
        ]
        for table, new_rows in ((facts, rows), (times, time_rows), (reports, rows)):
            if table is not skipped_table:
                table.extend(new_rows)
    times += [row | rng.choice([{"hour": None}, {"year": None}]) for row in times[:9]]
    star_tables = {"lake_facts": facts, "lake_times": times, "lake_reports": reports}
    return {name: _with_duplicates(rng, rows) for name, rows in star_tables.items()}


def _generate_load_log(rng: Random) -> list[dict]:
    writes = product(
        TESTS, ["2016-04", "2016-06", "2021-01"], [*STAR_TABLES, "other"], [1, 2]
    )
    return [
        dict(zip(("test_name", "bucket_month", "table_name", "attempt"), write))
        | {"entry_no": entry_no, "logged_at": datetime(2020, 7, 1)}
        | {"outcome": rng.choice(["written", "written", "error", "Written"])}
        for entry_no, write in enumerate(writes, 1)
    ]


def _generate_country_tables(rng: Random) -> dict[str, list[dict]]:
    codes = [*dict.fromkeys(_COUNTRIES), *(f"C{letter}" for letter in "ABCDE")]
    names = [
        "Plain",
        'With "quotes", and a comma',
        "Île\nen deux",
        "back\\slash",
        "",
        None,
    ]
    countries = [
        {"alpha_2": alpha_2, "alpha_3": alpha_3, "country_name": rng.choice(names)}
        | {"region": rng.choice(["East", "West", "", None])}
        for index, alpha_2 in enumerate(codes)
        for alpha_3 in (f"X{index}", rng.choice([f"X{index}", None]))
    ]
    population = [
        {
            "iso_code_3": code,
            "year": year,
            "value": rng.choice([0, 5, 5, 9, 2**40, -1, None]),
        }
        for code in [*(f"X{index}" for index in range(len(codes))), "WLD", None]
        for year in (2012, 2016, 2019, 2019, None)
    ]
    return {"country_codes": countries, "population": population}


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows for every table, keyed by table name."""
    rng = Random(seed)
    data_tables = {
        "measurements": _generate_measurements(rng),
        **_source(rng),
        **_lake(rng),
    }
    return {
        **data_tables,
        "load_log": _generate_load_log(rng),
        **_generate_country_tables(rng),
    }
