"""Tests for validating and parsing raw lines. The corrupted lines are synthetic."""

import json
from datetime import datetime

import pytest

from probelake.catalog import HTTP_REQUESTS, MEEK, PSIPHON, TOR, VANILLA_TOR
from probelake.plans.ingest.lines import (
    repair_text_encoding,
    quarantine,
    rejected_lines,
    recover_rejected_facts,
    parse_accepted_lines,
)
from tests.builders import NOON, make_dataframe, make_raw_line, make_packed_tables
from tests.compare import assert_rows

# Case name -> (test name in the object key, raw line, rejection reason or None if accepted).
CASES = {
    "ordinary": (HTTP_REQUESTS, make_raw_line(factor=0.8), None),
    "only the test name": (TOR, b'{"test_name": "tor"}', None),
    "null results": (HTTP_REQUESTS, make_raw_line(test_keys=None), None),
    "unknown nested field": (HTTP_REQUESTS, make_raw_line(notes={"id": [1]}), None),
    "whole number for a double": (HTTP_REQUESTS, make_raw_line(test_runtime=3), None),
    "bad member of another test": (HTTP_REQUESTS, make_raw_line(success="yes"), None),
    "largest int": (TOR, make_raw_line(test_name=TOR, obfs4_total=2**31 - 1), None),
    "large long": (
        VANILLA_TOR,
        make_raw_line(test_name=VANILLA_TOR, timeout=2**31),
        None,
    ),
    "padded": (HTTP_REQUESTS, b" \t" + make_raw_line() + b" ", None),
    "empty": (TOR, b"", "blank"),
    "spaces and tabs": (TOR, b" \t ", "blank"),
    "bare return": (TOR, b"\r", "not_object"),
    "cut off": (HTTP_REQUESTS, make_raw_line()[:-1], "not_object"),
    "cut off after a bad field": (
        HTTP_REQUESTS,
        make_raw_line(test_runtime="x")[:-9],
        "not_object",
    ),
    "null": (TOR, b"null", "not_object"),
    "number": (TOR, b"17", "not_object"),
    "empty array": (TOR, b"[]", "not_object"),
    "error page": (TOR, b"<html>503</html>", "not_object"),
    "quoted number": (HTTP_REQUESTS, make_raw_line(test_runtime="1.5"), "bad_field"),
    "empty text for a number": (HTTP_REQUESTS, make_raw_line(factor=""), "bad_field"),
    "number for a boolean": (
        MEEK,
        make_raw_line(test_name=MEEK, success=1),
        "bad_field",
    ),
    "fraction for an int": (
        TOR,
        make_raw_line(test_name=TOR, obfs4_total=3.0),
        "bad_field",
    ),
    "int out of range": (
        TOR,
        make_raw_line(test_name=TOR, obfs4_total=2**31),
        "bad_field",
    ),
    "long out of range": (
        VANILLA_TOR,
        make_raw_line(test_name=VANILLA_TOR, timeout=2**63),
        "bad_field",
    ),
    "array for the results": (HTTP_REQUESTS, make_raw_line(test_keys=[]), "bad_field"),
    "impossible date": (
        HTTP_REQUESTS,
        make_raw_line(bucket_date="2015-02-29"),
        "bad_field",
    ),
    "number for a time": (
        HTTP_REQUESTS,
        make_raw_line(test_start_time=1459857600),
        "bad_field",
    ),
    "bad field and other test": (TOR, make_raw_line(test_runtime=[]), "bad_field"),
    "similar test name": (TOR, make_raw_line(test_name=VANILLA_TOR), "other_test"),
    "upper case": (TOR, make_raw_line(test_name="TOR"), "other_test"),
    "empty object": (TOR, b"{}", "other_test"),
}


def create_lines_df(spark, test_name, *lines):
    return make_dataframe(
        spark,
        "object_lines",
        make_packed_tables({}, {f"a-{test_name}-1": lines})["object_lines"],
    )


@pytest.fixture(scope="module")
def cases(spark):
    objects = {
        f"{name}-{test_name}-1": [raw_line]
        for name, (test_name, raw_line, _) in CASES.items()
    }
    return make_dataframe(
        spark, "object_lines", make_packed_tables({}, objects)["object_lines"]
    )


@pytest.fixture(scope="module")
def verdicts(cases):
    accepted_df = parse_accepted_lines(cases).selectExpr("object_key", "null")
    return accepted_df.union(
        rejected_lines(cases).select("object_key", "reason")
    ).collect()


@pytest.mark.parametrize("name", CASES)
def test_line_is_accepted_or_rejected_with_expected_reason(verdicts, name):
    assert [reason for key, reason in verdicts if key.startswith(f"{name}-")] == [
        CASES[name][2]
    ]


def test_column_pruning_does_not_change_accepted_count(cases):
    records_df = parse_accepted_lines(cases)
    expected_count = sum(not reason for *_, reason in CASES.values())
    assert records_df.count() == len(records_df.collect()) == expected_count
    assert len(records_df.select("id").collect()) == expected_count


def test_timestamps_are_converted_to_utc(spark):
    expected_by_text = {
        "2016-03-13 02:30:00": datetime(2016, 3, 13, 2, 30),
        "2016-03-13T02:30:00.25Z": datetime(2016, 3, 13, 2, 30, 0, 250_000),
        "2016-01-01T05:00:00+05:30": datetime(2015, 12, 31, 23, 30),
        "1969-12-31 23:59:59.000001-00:30": datetime(1970, 1, 1, 0, 29, 59, 1),
    }
    lines = [make_raw_line(id=text, test_start_time=text) for text in expected_by_text]
    records_df = parse_accepted_lines(create_lines_df(spark, HTTP_REQUESTS, *lines))
    assert_rows(records_df.select("id", "test_start_time"), expected_by_text.items())


def test_lines_are_decoded_as_latin1_and_utf8_can_be_restored(spark):
    text = '{"test_name": "psiphon", "test_keys": {"failure": "é \\u00e9"}}'
    lines_df = create_lines_df(
        spark, PSIPHON, text.encode("latin-1"), text.encode("utf-8")
    )
    assert_rows(
        parse_accepted_lines(lines_df).select("line_no", "failure"),
        [(1, "é é"), (2, "Ã© é")],
    )
    expected_repairs = [(2, PSIPHON, "test_keys.failure", "Ã© é", "é é")]
    assert_rows(repair_text_encoding(lines_df).drop("object_key"), expected_repairs)


def test_long_log_is_not_truncated(spark):
    log = "0.01 [warn] again\n" * 60_000
    raw_line = json.dumps(
        {"test_name": VANILLA_TOR, "test_keys": {"tor_log": log}}
    ).encode()
    assert (
        parse_accepted_lines(create_lines_df(spark, VANILLA_TOR, raw_line))
        .first()
        .tor_log
        == log
    )


def test_quarantine_preserves_raw_bytes_and_overwrites_previous_run(spark, tmp_path):
    quarantine(create_lines_df(spark, TOR, b""), str(tmp_path))
    quarantined_df = quarantine(
        create_lines_df(spark, TOR, make_raw_line(test_name=TOR), b"\xff\x00{"),
        str(tmp_path),
    )
    assert_rows(quarantined_df, [("a-tor-1", 2, TOR, "not_object", 3, b"\xff\x00{")])


def test_recovery_keeps_valid_fields_and_lists_all_invalid_fields(spark):
    invalid_line = make_raw_line(
        test_start_time="soon", factor="0.8", body_length_match=0, bucket_date=1
    )
    recovered_df = recover_rejected_facts(
        create_lines_df(
            spark, HTTP_REQUESTS, make_raw_line(), invalid_line, invalid_line[:-1]
        )
    )
    invalid_fields = (
        "bucket_date,test_keys.body_length_match,test_keys.factor,test_start_time"
    )
    expected_fact = ("m1", NOON, None, "AA", "AS7", "r1")
    assert_rows(
        recovered_df.drop("object_key"),
        [(2, HTTP_REQUESTS, *expected_fact, invalid_fields)],
    )
