"""Tests for measurement outcome analyses against hand-computed expected rows."""

from datetime import date, datetime

from probelake.catalog import HTTP_REQUESTS, MEEK, PSIPHON, TOR, VANILLA_TOR
from probelake.plans.failures import countries, networks
from probelake.plans.models.effects import network_version_effects
from probelake.plans.results import circumvention, sites, tor_logs, web
from probelake.streaming.monitors import stream_failure_windows
from tests.builders import (
    make_raw_line,
    measured,
    make_measurement,
    make_packed_tables,
    make_outcomes,
)
from tests.compare import assert_rows


def test_http_body_mismatch_rates(answer):
    results = [(True, 1.0), (True, 1.0), (False, 0.0), (False, 1.5), (None, 0.2)]
    rows = [
        make_measurement(body_length_match=is_match, body_proportion=ratio)
        for is_match, ratio in results
    ]
    rows += [
        make_measurement(probe_cc=None),
        measured(None),
        make_measurement(test_name=TOR),
    ]
    expected = [("AA", 2016, 1, 2, 1, 2 / 3, 0.4), (None, 2016, 0, 0, 1, None, None)]
    assert_rows(answer(web.http_body_mismatch_rates, measurements=rows), expected)


def test_http_factor_sweep_threshold_is_exclusive(answer):
    results = [
        (True, 0.85),
        (True, 0.85),
        (False, 0.55),
        (True, 1.0),
        (None, 0.1),
        (True, 1.1),
    ]
    rows = [
        make_measurement(body_length_match=is_match, body_proportion=ratio, factor=0.8)
        for is_match, ratio in results
    ]
    expected = [(0.8, 50, 3, 0, 0, 1)]
    expected += [(0.8, percent, 3, 1, 0, 0) for percent in range(55, 85, 5)]
    expected += [(0.8, percent, 3, 2, 1, 0) for percent in (85, 90, 95)]
    assert_rows(answer(web.http_factor_sweep, measurements=rows), expected)


def test_site_blocking_by_country(answer):
    requests = [
        ("http://A.example/x", "AA", False),
        ("https://a.example:8", "AA", False),
        ("x://a.example?next=http://b", "AA", True),
        ("http://a.example#top", "ZZ", True),
        ("http://É.example", "AA", False),
        *((url, "AA", False) for url in ("a.example", "http:///x", ["http://b"], None)),
        ("http://a.example", None, False),
        ("http://a.example", "BB", None),
    ]
    lines = [
        make_raw_line(input=url, probe_cc=code, body_length_match=is_match)
        for url, code, is_match in requests
    ]
    expected = [
        ("a.example", "AA", 2, 0.5, 1, 0.0),
        ("a.example", "ZZ", 1, 0.0, 0, 0.5),
        ("É.example", "AA", 1, 1.0, 1, None),
    ]
    tables = make_packed_tables({}, {"a-http_requests-": lines})
    assert_rows(answer(sites.site_blocking_by_country, **tables), expected)


def test_circumvention_scorecard(answer):
    rows = [
        *(
            make_measurement(test_name=MEEK, success=success)
            for success in (True, True, False, None)
        ),
        *(
            make_measurement(test_name=PSIPHON, id=str(message), failure=message)
            for message in (None, "", "x")
        ),
        make_measurement(test_name=PSIPHON, test_keys=None),
        *(
            make_measurement(test_name=TOR, or_port_dirauth_accessible=count)
            for count in (0, -1, None)
        ),
        make_measurement(test_name=VANILLA_TOR, probe_cc=None, success=True),
        make_measurement(probe_cc="BB", success=True),
    ]
    expected = [
        ("AA", 2016, 2, 0.5, 3, 1 / 3, 1, 0.0, 0, None),
        (None, 2016, 0, None, 0, None, 0, None, 1, 1.0),
    ]
    assert_rows(
        answer(circumvention.circumvention_scorecard, measurements=rows), expected
    )


def test_psiphon_failure_reasons(answer):
    failures = [
        (" Time Out : a:b", "AS1"),
        ("time out", "AS1"),
        ("TIME OUT", None),
        (" :x", "AS1"),
    ]
    failures += [("\tÉCHEC", "AS1"), (None, "AS1")]
    rows = [
        make_measurement(test_name=PSIPHON, failure=message, probe_asn=network)
        for message, network in failures
    ]
    reasons_df = answer(circumvention.psiphon_failure_reasons, measurements=rows).drop(
        "probe_cc"
    )
    assert_rows(
        reasons_df,
        [("time out", 2, 1, 0.5), ("unspecified", 1, 1, 0.25), ("\tÉchec", 1, 1, 0.25)],
    )


def test_tor_target_reachability(answer):
    target_counts = [(4, 4), (4, 4), (6, 0), (0, 0), (3, 4), (3, -1), (None, 1)]
    rows = [
        make_measurement(test_name=TOR, obfs4_total=total, obfs4_accessible=accessible)
        for total, accessible in target_counts
    ]
    expected_unmeasured = [
        ("AA", target_type, 0, 1, 0, 0, 0, None)
        for target_type in ("dir_port", "or_port_dirauth", "or_port")
    ]
    reachability_df = answer(circumvention.tor_target_reachability, measurements=rows)
    assert_rows(
        reachability_df, [("AA", "obfs4", 2, 4, 10, 4, 1, 0.4), *expected_unmeasured]
    )


def test_tor_bootstrap_funnel(answer):
    final_stages = [
        ("a", 0),
        ("b", 25),
        ("b", 25),
        (None, 25),
        ("c", 100),
        ("d", 101),
        ("e", -1),
        ("f", None),
    ]
    rows = [
        make_measurement(test_name=VANILLA_TOR, id=id_, tor_progress=stage)
        for id_, stage in final_stages
    ]
    expected = [
        ("AA", None, 0, 1, 4, 1.0),
        ("AA", None, 25, 2, 3, 0.75),
        ("AA", None, 100, 1, 1, 0.25),
    ]
    assert_rows(answer(circumvention.tor_bootstrap_funnel, measurements=rows), expected)


def test_tor_log_stage_times(answer):
    repeated_stage_log = (
        "2.00 [notice] progress 5%: a\r\n1.50 [notice] progress 5%: a\n"
    )
    repeated_stage_log += "4.00 [notice] progress 80%:"
    out_of_order_log = "3.50 [notice] progress 005%: a\n3.00 [notice] progress 80%: b"
    malformed_log = " 1.00 [notice] progress 9%:\n1.0 [notice] progress 9%:\nx\r1.00 [notice] progress 9%:"
    logs = [
        repeated_stage_log,
        repeated_stage_log,
        out_of_order_log,
        malformed_log,
        None,
    ]
    rows = [make_measurement(test_name=VANILLA_TOR, tor_log=log) for log in logs]
    expected = [(None, 5, 2, 2.5, 2.5, 3.5), (None, 80, 2, 3.5, 1.0, 2.5)]
    assert_rows(answer(tor_logs.tor_log_stage_times, measurements=rows), expected)


def test_tor_log_warning_templates(answer):
    noisy_log = "1.00 [warn] Try 12 \t of 3.5\r\n[warn]Try 4 of 5.60 \n"
    noisy_log += "2.00 [warn] \r\n[warn] a [warn] b"
    logs = [
        (False, noisy_log),
        (False, noisy_log),
        (None, "[warn] Try 1 of 2.3"),
        (True, "[warn] try 1"),
    ]
    rows = [
        make_measurement(test_name=VANILLA_TOR, success=success, tor_log=log)
        for success, log in logs
    ]
    expected = [("Try # of #.#", 3, 2, 1), ("a [warn] b", 1, 1, 1), ("try #", 1, 1, 0)]
    assert_rows(answer(tor_logs.tor_log_warning_templates, measurements=rows), expected)


def test_failure_streaks_end_when_daily_failure_rate_is_exactly_half(answer):
    daily_counts = {
        "01": (1, 0),
        "09": (2, 1),
        "10": (1, 1),
        "11": (1, 0),
        "12": (0, 1),
        "13": (1, 0),
        "20": (1, 0),
    }
    rows = [
        row
        for day, counts in daily_counts.items()
        for row in make_outcomes(f"2016-04-{day}", *counts)
    ]
    expected = [
        (date(2016, 4, 1), date(2016, 4, 9), 2, 4, 3, date(2016, 4, 10)),
        (date(2016, 4, 13), date(2016, 4, 20), 2, 2, 2, None),
    ]
    streaks_df = answer(networks.failure_streaks, measurements=rows * 2)
    assert_rows(streaks_df, [(HTTP_REQUESTS, "AA", "AS7", *row) for row in expected])


def test_monthly_failure_spikes_include_increase_equal_to_threshold(answer):
    # In floating point, 0.35 - 0.1 is slightly below the 0.25 threshold.
    rows = (
        make_outcomes("2014-12-31", 4, 0)
        + make_outcomes("2015-01-01", 1, 9)
        + make_outcomes("2016-01-31", 7, 13)
    )
    rows += make_outcomes("2016-02-01", 4, 3) + make_outcomes("2016-03-01", 4, 0)
    expected = [
        (HTTP_REQUESTS, "AA", date(2016, 1, 1), 20, 0.35, 10, 0.1, True),
        (HTTP_REQUESTS, "AA", date(2016, 2, 1), 7, 4 / 7, 20, 0.35, False),
    ]
    assert_rows(answer(countries.monthly_failure_spikes, measurements=rows), expected)


def test_network_failure_outliers(answer):
    network_counts = {
        ("AA", "AS1"): (6, 2),
        ("AA", "AS2"): (1, 3),
        ("AA", "AS3"): (1, 3),
        ("BB", "AS1"): (0, 5),
        ("BB", "AS2"): (0, 5),
        ("CC", "AS1"): (5, 0),
        ("CC", "AS2"): (0, 4),
    }
    rows = [
        row
        for (code, network), counts in network_counts.items()
        for row in make_outcomes(
            "2016-04-05", *counts, probe_cc=code, probe_asn=network
        )
    ]
    expected = [("AA", "AS1", 8, 0.75, 8, 0.25, 2.0)]
    expected += [("BB", network, 5, 0.0, 5, 0.0, None) for network in ("AS1", "AS2")]
    assert_rows(
        answer(networks.network_failure_outliers, measurements=rows).drop("test_name"),
        expected,
    )


def test_failure_change_points_break_ties_by_earliest_day(answer):
    rows = (
        make_outcomes("2016-04-01", 0, 10)
        + make_outcomes("2016-04-02", 10, 0)
        + make_outcomes("2016-04-03", 0, 10)
    )
    rows += make_outcomes("2016-04-01", 0, 9, probe_cc="BB") + make_outcomes(
        "2016-04-02", 20, 0, probe_cc="BB"
    )
    rows += make_outcomes("2016-04-01", 5, 5, probe_cc="CC") + make_outcomes(
        "2016-04-02", 6, 6, probe_cc="CC"
    )
    expected = [(HTTP_REQUESTS, "AA", date(2016, 4, 2), 10, 20, 0.0, 0.5, 5 / 3)]
    assert_rows(answer(countries.failure_change_points, measurements=rows), expected)


def test_country_failure_correlation(answer):
    failures = {
        "AA": [0, 2, 0, 2],
        "ZZ": [2, 0, 2, 0],
        "BB": [0, 2, 1, 1],
        "CC": [1] * 4,
        "DD": [0, 2, 0],
    }
    rows = [
        row
        for code, counts in failures.items()
        for month, count in zip(("03", "04", "09", "10"), counts)
        for row in make_outcomes(f"2016-{month}-01", count, 2 - count, probe_cc=code)
    ]
    expected = [
        ("AA", "ZZ", 4, -1.0),
        ("AA", "BB", 4, 0.707106781),
        ("BB", "ZZ", 4, -0.707106781),
    ]
    assert_rows(
        answer(countries.country_failure_correlation, measurements=rows), expected
    )


def test_stream_failure_windows_across_year_boundary(answer):
    rows = make_outcomes("2015-12-31 23:59:59", 1, 0) + make_outcomes(
        "2016-01-01", 0, 3
    )
    expected = [(datetime(2015, 12, 31), 1, 1, 1.0), (datetime(2016, 1, 1), 3, 0, 0.0)]
    expected += [(datetime(2015, 12, 31, hour), 4, 1, 0.25) for hour in (6, 12, 18)]
    windows_df = answer(stream_failure_windows, measurements=rows * 2)
    assert_rows(windows_df, [(HTTP_REQUESTS, "AA", *row) for row in expected])


def test_network_version_effects(answer):
    rows = make_outcomes("2016-04-05", 10, 0, probe_asn="AS1", test_version="bad")
    rows += make_outcomes("2016-04-05", 0, 10, probe_asn="AS2", test_version="good")
    rows += make_outcomes("2016-04-05", 3, 0, test_version=None)
    # Relative to the mean of 1/2, each effect converges to e = 10 * (1/2 - e) / 20, so e = 1/6.
    expected = [
        ("network", "AS1", 10, 2 / 3),
        ("version", "bad", 10, 2 / 3),
        ("network", "AS2", 10, 1 / 3),
        ("version", "good", 10, 1 / 3),
    ]
    assert_rows(
        answer(network_version_effects, measurements=rows * 2).drop("test_name"),
        expected,
    )
