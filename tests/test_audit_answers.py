"""Test the source, delivery and lake audits against hand-computed expected rows."""

from datetime import date, datetime, timedelta

from probelake.catalog import HTTP_REQUESTS, TOR
from probelake.plans.audits import accounting, deliveries, lake
from probelake.plans.ingest import manifests, profiles, rebuild
from tests.builders import (
    NOON,
    make_raw_line,
    measured,
    make_measurement,
    make_packed_tables,
    make_time_row,
)
from tests.compare import assert_rows

APRIL_PARTITION = (HTTP_REQUESTS, "2016-04")
LATER = NOON + timedelta(hours=1)


def test_object_fetch_audit(answer):
    objects = {
        key: [b"ab"]
        for key in ("fine-tor-", "twice-tor-", "short-tor-", "lost-tor-", "dns")
    }
    keys_by_month = {
        "2016-04": [
            "fine-tor-",
            "fine-tor-",
            "twice-tor-",
            "short-tor-",
            "empty-tor-",
            "gone-tor-",
        ],
        "2016-05": ["twice-tor-", "gone-tor-", "gone-tor"],
        "2020-07": ["lost-tor-", "fine-tor-"],
    }
    tables = make_packed_tables(keys_by_month, objects | {"empty-tor-": []})
    tables["object_listing"][2]["size_bytes"] = 4
    expected = [
        ("twice-tor-", "several_months", 3, 3),
        ("short-tor-", "size_mismatch", 4, 3),
        ("lost-tor-", "forgotten", 3, 3),
        ("empty-tor-", "empty", 0, 0),
        ("gone-tor-", "missing", None, 0),
        ("gone-tor-", "several_months", None, 0),
    ]
    assert_rows(answer(manifests.object_fetch_audit, **tables), expected)


def test_unit_workload(answer):
    objects = {"a-tor-": [b"abc"], "b-tor-": [b""], "unlisted-tor-": [b"abcdef"]}
    tables = make_packed_tables(
        {"2016-04": ["a-tor-", "a-tor-", "b-tor-", "gone-tor-"]}, objects
    )
    workload_df = answer(manifests.unit_workload, **tables)
    assert_rows(
        workload_df.filter("object_count > 0"), [(TOR, "2016-04", 3, 1, 5, 4, NOON)]
    )
    empty_units_df = workload_df.filter("object_count = 0").drop(
        "test_name", "bucket_month"
    )
    assert_rows(empty_units_df, [(0, 0, 0, None, None)] * 419)


def test_manifest_rebuild(answer):
    valid_key = "jsonl/2016-04-01/a-tor-1"
    wrong_month_key = "jsonl/2016-05-01/b-tor-2"
    ineligible_keys = [
        "jsonl/2016-04-dns-",
        "jsonl/2016-04-tor-\r",
        "JSONL/2016-04-tor-",
        "jsonl/2020-07-tor-",
    ]
    keys_by_month = {
        "2016-04": [valid_key, valid_key, wrong_month_key, ""],
        "2020-07": [valid_key],
    }
    tables = make_packed_tables(
        keys_by_month, dict.fromkeys([valid_key, wrong_month_key, *ineligible_keys], [])
    )
    expected = [
        ("2016-04", valid_key, "kept", 2),
        ("2016-04", wrong_month_key, "dropped", 1),
        ("2016-04", "", "dropped", 1),
        ("2016-05", wrong_month_key, "added", 0),
    ]
    assert_rows(answer(rebuild.manifest_rebuild, **tables), expected)


def test_schema_drift_profile(answer):
    duplicate_line = b'{"test_name": "tor", "ID": "7", "id": 7, "test_keys": {"factor": {"deep": 1}}}'
    # The last line is intentionally truncated.
    other_lines = [
        b'{"test_name": "tor", "ID": 7.5, "x": null, "y": [], "z": true, "test_keys": [{"a": 1}]}',
        b'{"test_name": "Tor", "x": 1}',
        b'{"test_name": "tor", "x": 1',
    ]
    expected = [
        (TOR, "ID", "string", 3, 2),
        (TOR, "test_keys.factor", "object", 3, 2),
        (TOR, "ID", "number", 1, 1),
        (TOR, "x", "null", 1, 1),
        (TOR, "y", "array", 1, 1),
        (TOR, "z", "boolean", 1, 1),
    ]
    tables = make_packed_tables(
        {}, {"a": [duplicate_line, duplicate_line], "b": [duplicate_line, *other_lines]}
    )
    assert_rows(answer(profiles.schema_drift_profile, **tables), expected)


def test_encoding_audit(answer):
    # The last two lines of the first object are intentionally invalid UTF-8.
    lines = [b"", b"\\u00e9", b"caf\xc3\xa9", b"caf\xe9", b"\xc3\xa9\xc3"]
    objects = {"a-tor-": lines, "b-tor-psiphon-": [b"\x7f"], "c-dns-": [b"\xff"]}
    expected = [
        (TOR, "ascii", 3, 2, 7, 0),
        (TOR, "utf8", 1, 1, 5, 2),
        (TOR, "other", 2, 1, 7, 4),
        ("psiphon", "ascii", 1, 1, 1, 0),
    ]
    assert_rows(
        answer(profiles.encoding_audit, **make_packed_tables({}, objects)), expected
    )


def test_source_to_report_accounting(answer):
    counted_line = make_raw_line(probe_cc="ZZ")
    null_time_line = make_raw_line(measurement_start_time=None)
    # The blank line and the type mismatch are intentional.
    invalid_lines = [
        b"",
        make_raw_line(factor="x", test_name=TOR),
        make_raw_line(test_name=None),
    ]
    objects = {
        "a-http_requests-": [
            counted_line,
            null_time_line,
            null_time_line,
            make_raw_line(),
            make_raw_line(probe_cc=None),
            *invalid_lines,
        ],
        "b-http_requests-": [counted_line],
        "c-http_requests-": [counted_line, b""],
    }
    keys_by_month = {
        "2016-04": ["a-http_requests-"] * 2,
        "2016-05": ["b-http_requests-"],
    }
    counts_df = answer(
        accounting.source_to_report_accounting,
        **make_packed_tables(keys_by_month, objects)
    )
    expected = zip(
        [HTTP_REQUESTS] * 7, accounting.LINE_DISPOSITIONS, [2, 2, 1, 2, 1, 2, 1]
    )
    assert_rows(counts_df.filter("line_count > 0"), expected)
    assert counts_df.count() == 35


def test_time_zone_audit(answer):
    def make_offset_row(month, hours, **overrides):
        return make_time_row(
            NOON, NOON + timedelta(hours=hours), bucket_month=month, **overrides
        )

    rows = [
        *(
            make_offset_row(month, hours)
            for month, hours in (("west", -12), ("east", 14), ("beyond", 15))
        ),
        *(
            make_offset_row("utc", 0),
            make_offset_row("utc", 0),
            make_time_row(None, bucket_month="utc"),
        ),
        *(make_offset_row("mixed", 0), make_offset_row("mixed", 3)),
        make_offset_row("holed", 0, week=None),
        make_time_row(None, bucket_month="timeless"),
    ]
    expected = [
        ("west", 1, 1, -12),
        ("east", 1, 1, 14),
        ("beyond", 1, 1, None),
        ("utc", 2, 0, 0),
        ("mixed", 2, 1, None),
        ("holed", 1, 1, None),
    ]
    assert_rows(
        answer(lake.time_zone_audit, lake_times=rows).drop("test_name"), expected
    )


def test_source_lake_reconcile(answer):
    source_lines = [
        make_raw_line(id=None),
        make_raw_line(id=None),
        make_raw_line(id="moved"),
        make_raw_line(id="new"),
        make_raw_line(id=None, probe_cc="X"),
    ]
    lake_rows = [
        make_measurement(id=None),
        *(make_measurement(id=id_, probe_cc="BB") for id_ in ("moved", None)),
    ]
    lake_rows += [make_measurement(bucket_month="2016-05")] * 2 + [
        make_measurement(bucket_month="2020-07")
    ]
    tables = make_packed_tables(
        {"2016-04": ["a-http_requests-"]}, {"a-http_requests-": source_lines}
    )
    units_df = answer(lake.source_lake_reconcile, lake_facts=lake_rows, **tables)
    expected = [
        (*APRIL_PARTITION, 1, 3, 2, 1, True),
        (HTTP_REQUESTS, "2016-05", 0, 0, 1, 0, True),
    ]
    assert_rows(units_df.filter("needs_reload"), expected)
    assert units_df.count() == 420


def test_repeated_id_audit(answer):
    rows = [
        *[make_measurement(id="copied")] * 2,
        *(
            make_measurement(id="moved", bucket_month=month)
            for month in ("2016-05", "2016-04", "2016-04")
        ),
        make_measurement(id="torn"),
        make_measurement(id="torn", report_id="r2", test_start_time=None),
        *(make_measurement(id=None, probe_cc=code) for code in ("AA", "BB")),
        make_measurement(id="copied", test_name=TOR, probe_cc="BB"),
    ]
    expected = [
        (HTTP_REQUESTS, "moved", 3, 1, 2, "2016-04", "2016-05", ""),
        (
            HTTP_REQUESTS,
            "torn",
            2,
            2,
            1,
            "2016-04",
            "2016-04",
            "test_start_time,report_id",
        ),
    ]
    assert_rows(answer(lake.repeated_id_audit, lake_facts=rows), expected)


def test_star_integrity_audit_reports_violations(answer):
    facts = [
        *[make_measurement(id=None, measurement_start_time=LATER)] * 2,
        make_measurement(test_start_time=LATER, report_id="lost"),
        make_measurement(measurement_start_time=None, report_id=None),
    ]
    times = [
        make_time_row(NOON),
        make_time_row(None),
        *[make_time_row(datetime(1999, 1, 1))] * 2,
    ]
    times.append(make_time_row(LATER, bucket_month="2016-05"))
    reports = [
        make_measurement(report_id=report_id) for report_id in ("r1", "idle", None)
    ]
    audit_df = answer(
        lake.star_integrity_audit,
        lake_facts=facts,
        lake_times=times,
        lake_reports=reports,
    )
    expected = [
        (*APRIL_PARTITION, 4, 2, 1, 2, 1, 1, 2, 1, False),
        (HTTP_REQUESTS, "2016-05", 0, 0, 0, 0, 0, 0, 1, 0, False),
    ]
    assert_rows(audit_df, expected)


def test_record_quality_audit(answer):
    rows = [
        measured("2016-04-06 23:59:59", test_runtime=0.0),
        make_measurement(bucket_date=None),
        make_measurement(id=None, test_name="Tor"),
        make_measurement(test_name=None, test_start_time=None),
        measured("2016-04-05 11:59:59"),
        measured("2016-04-07"),
        *(make_measurement(probe_cc=code) for code in ("aa", "AA\n", None)),
        *(make_measurement(probe_asn=asn) for asn in ("AS", " AS7")),
        *(
            make_measurement(test_runtime=runtime)
            for runtime in (-0.1, float("nan"), float("inf"), None)
        ),
    ]
    expected = [("2016-04", 15, 1, 2, 1, 1, 1, 3, 2, 4, 2)]
    assert_rows(answer(deliveries.record_quality_audit, measurements=rows), expected)


def test_arrival_lag(answer):
    rows = [
        make_measurement(),
        make_measurement(bucket_date=date(2017, 1, 1)),
        measured("2016-04-05 23:59:59"),
        measured("2016-04-06"),
        measured("2016-04-08"),
        *(
            make_measurement(**{column: None})
            for column in ("id", "bucket_date", "test_name")
        ),
    ]
    lags_df = answer(deliveries.arrival_lag, measurements=rows).drop("test_name")
    assert_rows(lags_df, [(-2, 1, 0.25), (0, 1, 0.5), (1, 2, 1.0)])


def test_wrong_clock_reports(answer):
    rows = [
        *(
            measured(ts, report_id="plausible")
            for ts in ("2016-04-07 23:59", "2013-04-06")
        ),
        *(measured(ts) for ts in ("2016-04-08", "2013-04-05", "2016-04-05", None)),
        measured("2016-04-05", bucket_date=date(2020, 1, 1)),
    ]
    expected = [("r1", date(2016, 4, 6), 3, 2, -1097, 2)]
    assert_rows(answer(deliveries.wrong_clock_reports, measurements=rows), expected)
