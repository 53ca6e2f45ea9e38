"""Tests for measurement volume reports against hand-computed expected rows."""

from datetime import date, datetime, timedelta

from probelake.catalog import HTTP_REQUESTS, TOR
from probelake.plans.models.raking import population_raking_weights
from probelake.plans.networks import activity, history
from probelake.plans.reports import geography, star_joins, timeline
from probelake.streaming.population import stream_population_report
from tests.builders import (
    NOON,
    measured,
    make_measurement,
    make_time_row,
    make_outcomes,
)
from tests.compare import assert_rows

LATER = NOON + timedelta(hours=1)


def countries(*populations: tuple[str, int, int | None]) -> dict[str, list[dict]]:
    """Build the country code and population tables from (code, year, population) tuples."""
    return {
        "country_codes": [
            {"alpha_2": code, "alpha_3": f"{code}X"} for code, _, _ in populations
        ],
        "population": [
            {"iso_code_3": f"{code}X", "year": year, "value": value}
            for code, year, value in populations
        ],
    }


def test_start_weekday_hours(answer):
    facts = [
        *(make_measurement(bucket_month=month) for month in ("2016-04", "2016-05")),
        measured("2001-01-01", report_id=None),
        make_measurement(test_start_time=LATER, report_id="r2"),
        make_measurement(test_start_time=None),
        make_measurement(test_start_time=datetime(1999, 1, 1)),
        make_measurement(test_name=TOR),
    ]
    times = [
        make_time_row(NOON),
        make_time_row(NOON, bucket_month="2020-07"),
        make_time_row(NOON, LATER),
    ]
    times += [
        make_time_row(LATER),
        make_time_row(LATER, hour=None),
        make_time_row(None),
    ]
    counts_df = answer(
        star_joins.start_weekday_hours, lake_facts=facts, lake_times=times
    )
    expected = [(3, 12, 2, 1), (3, 13, 3, 2), (3, None, 1, 1)]
    assert_rows(counts_df, [(HTTP_REQUESTS, *row) for row in expected])


def test_report_summary(answer):
    facts = [
        *(make_measurement(bucket_month=month) for month in ("2016-04", "2016-05")),
        make_measurement(measurement_start_time=LATER, probe_asn=None),
        measured(None, report_id="nameless"),
        *(make_measurement(report_id=report_id) for report_id in ("only facts", None)),
        make_measurement(test_name=TOR),
    ]
    files = [
        ("r1", "b"),
        ("r1", "B"),
        ("r1", "b"),
        ("nameless", None),
        ("idle", "c"),
        (None, "d"),
    ]
    reports = [
        make_measurement(report_id=id_, report_filename=name) for id_, name in files
    ]
    summary_df = answer(
        star_joins.report_summary, lake_facts=facts, lake_reports=reports
    )
    expected = [
        ("r1", 2, 1, NOON, LATER, 2, "B"),
        ("nameless", 1, 1, None, None, 0, None),
    ]
    assert_rows(summary_df, [(HTTP_REQUESTS, *row) for row in expected])


def test_measurements_per_capita(answer):
    populations = [
        ("BB", 2016, 4_000_000),
        ("AA", 2016, 4_000_000),
        ("AA", 2016, 1),
        ("AA", 2020, 5),
    ]
    tables = countries(
        *populations,
        ("AA", 2012, 5),
        ("AA", 2021, 5),
        ("CC", 2016, 0),
        ("DD", 2016, None),
    )
    facts = [
        measured(time)
        for time in ("2016-01-01", "2016-01-01", "2016-12-31 23:59", "2017-01-01")
    ]
    expected = [
        ("AA", 2016, 4_000_000, 2, 0.5, 1),
        ("BB", 2016, 4_000_000, 0, 0.0, 2),
        ("AA", 2020, 5, 0, 0.0, 1),
    ]
    assert_rows(
        answer(geography.measurements_per_capita, lake_facts=facts, **tables), expected
    )


def test_region_rollup(answer):
    regions = [
        ("AA", "West"),
        ("AA", "East"),
        ("AA", None),
        ("BB", "East"),
        (None, "North"),
    ]
    codes = [{"alpha_2": code, "region": region} for code, region in regions]
    country_networks = [
        ("AA", "AS1"),
        ("AA", "AS1"),
        ("BB", "AS1"),
        ("ZZ", "AS2"),
        (None, None),
    ]
    facts = [
        make_measurement(probe_cc=code, probe_asn=network)
        for code, network in country_networks
    ]
    expected = [
        ("country", 2016, "East", "AA", 1, 1),
        ("country", 2016, "East", "BB", 1, 1),
        ("country", 2016, "unknown", "ZZ", 1, 1),
        ("country", 2016, "unknown", None, 1, 0),
        ("region", 2016, "East", None, 2, 1),
        ("region", 2016, "unknown", None, 2, 1),
        ("world", 2016, None, None, 4, 2),
    ]
    rollup_df = answer(
        geography.region_rollup,
        lake_facts=[*facts, measured(None)],
        country_codes=codes,
    )
    assert_rows(rollup_df, expected)


def test_top_networks_per_country_with_a_tie_at_rank_three(answer):
    counts = {"AS0": 4, "AS5": 2, "AS9": 1, "AS10": 1, None: 9}
    facts = [
        row
        for network, count in counts.items()
        for row in make_outcomes("2016-04-05", count, 0, probe_asn=network)
    ]
    ranked_df = answer(geography.top_networks_per_country, lake_facts=facts * 2)
    expected = [(1, "AS0", 4, 0.5), (2, "AS5", 2, 0.25), (3, "AS10", 1, 0.125)]
    assert_rows(ranked_df, [("AA", 2016, *row, 4) for row in expected])


def test_country_coverage_gaps(answer):
    times = (
        "2012-12-31",
        "2013-01-31 23:59",
        "2013-03-01",
        "2020-05-01",
        "2020-07-01",
        None,
    )
    codes = [{"alpha_2": code} for code in ("AA", "AA", None)]
    gaps_df = answer(
        timeline.country_coverage_gaps,
        lake_facts=map(measured, times),
        country_codes=codes,
    )
    expected = [
        ("AA", HTTP_REQUESTS, date(2013, 2, 1), date(2013, 2, 1), 1),
        ("AA", HTTP_REQUESTS, date(2013, 4, 1), date(2020, 4, 1), 85),
        ("AA", HTTP_REQUESTS, date(2020, 6, 1), date(2020, 6, 1), 1),
    ]
    assert_rows(gaps_df.filter("month_count < 90"), expected)
    no_coverage_df = gaps_df.filter("month_count = 90").drop("test_name")
    assert_rows(no_coverage_df, [("AA", date(2013, 1, 1), date(2020, 6, 1), 90)] * 4)


def test_monthly_volume_trend(answer):
    counts = {
        "2012-12-31": 9,
        "2013-01-01": 2,
        "2014-01-31": 3,
        "2014-02-01": 1,
        "2020-07-01": 9,
    }
    facts = [
        row for time, count in counts.items() for row in make_outcomes(time, count, 0)
    ]
    trend_df = answer(timeline.monthly_volume_trend, lake_facts=facts * 2)
    expected = [
        (date(2013, 1, 1), 2, None, None, 2),
        (date(2013, 2, 1), 0, -2, None, 2),
        (date(2014, 1, 1), 3, 3, 1.5, 5),
        (date(2014, 2, 1), 1, -2, None, 6),
        (date(2014, 3, 1), 0, -1, None, 6),
        (date(2015, 1, 1), 0, 0, 0.0, 6),
        (date(2015, 2, 1), 0, 0, 0.0, 6),
    ]
    filtered_df = trend_df.filter(
        "fact_count > 0 OR month_change <> 0 OR year_ratio IS NOT NULL"
    )
    assert_rows(filtered_df, [(HTTP_REQUESTS, *row) for row in expected])
    assert trend_df.count() == 450


def test_version_adoption(answer):
    test_runs = [
        ("1.0", "a", 3),
        ("1.0", "a", 4),
        (None, "b", 1),
        ("2", "a", 4),
        ("2", "c", 6),
    ]
    test_runs += [("1.0", "d", 5), ("1.0", None, 5)]
    rows = [
        make_measurement(
            test_version=version,
            report_id=report_id,
            test_start_time=datetime(2016, month, 30),
        )
        for version, report_id, month in test_runs
    ]
    expected = [
        (date(2016, 1, 1), "1.0", 1, 0.5, True),
        (date(2016, 1, 1), None, 1, 0.5, True),
        (date(2016, 4, 1), "2", 2, 2 / 3, True),
        (date(2016, 4, 1), "1.0", 1, 1 / 3, False),
    ]
    assert_rows(
        answer(timeline.version_adoption, measurements=rows).drop("test_name"), expected
    )


def test_network_cohort_retention(answer):
    observations = [
        ("AS0", "2015-10-01"),
        ("AS1", "2015-12-31"),
        ("AS1", "2016-04-01"),
        ("AS1", "2016-06-30"),
    ]
    observations += [("AS2", "2016-01-01"), ("AS3", None), (None, "2016-01-01")]
    facts = [measured(time, probe_asn=network) for network, time in observations]
    expected = [
        (date(2015, 10, 1), 0, 2, 2, 1.0),
        (date(2015, 10, 1), 2, 1, 2, 0.5),
        (date(2016, 1, 1), 0, 1, 1, 1.0),
    ]
    assert_rows(answer(activity.network_cohort_retention, lake_facts=facts), expected)


def test_network_country_history(answer):
    observations = [
        (1, "BB"),
        (1, "BB"),
        (1, "AA"),
        (3, "AA"),
        (4, "ZZ"),
        (5, "BB"),
        (9, "AA"),
    ]
    rows = [
        measured(f"2016-0{month}-15", probe_cc=code) for month, code in observations
    ]
    periods_df = answer(
        history.network_country_history,
        measurements=[*rows, make_measurement(probe_asn="AS0")],
    )
    expected = [
        ("AS7", date(2016, 1, 1), date(2016, 5, 1), "AA", 2),
        ("AS7", date(2016, 5, 1), date(2016, 9, 1), "BB", 1),
        ("AS7", date(2016, 9, 1), None, "AA", 1),
    ]
    assert_rows(periods_df, expected)


def test_rolling_active_networks_lookback_is_exactly_29_days(answer):
    observations = [
        ("AS1", "01"),
        ("AS2", "01"),
        ("AS2", "30"),
        ("AS2", "30"),
        ("AS0", "31"),
        (None, "15"),
    ]
    rows = [
        measured(f"2016-01-{day}", probe_asn=network) for network, day in observations
    ]
    expected = [
        (date(2016, 1, 1), 2, 2),
        (date(2016, 1, 30), 1, 2),
        (date(2016, 1, 31), 1, 2),
    ]
    assert_rows(
        answer(activity.rolling_active_networks, measurements=rows).drop("probe_cc"),
        expected,
    )


def test_unknown_country_attribution(answer):
    observations = [
        ("2015-12", "ZZ"),
        ("2016-01", "BB"),
        ("2016-01", "AA"),
        ("2016-01", None),
        ("2017-03", "ZZ"),
    ]
    facts = [measured(f"{month}-01", probe_cc=code) for month, code in observations]
    facts += [make_measurement(probe_cc=code, probe_asn="AS0") for code in ("BB", "ZZ")]
    expected = [
        ("ZZ", 2015, 0, 1),
        ("AA", 2016, 1, 1),
        ("BB", 2016, 2, 0),
        ("ZZ", 2016, 0, 1),
        ("AA", 2017, 0, 1),
    ]
    assert_rows(answer(history.unknown_country_attribution, lake_facts=facts), expected)


def test_stream_population_report_with_a_tie_at_rank_ten(answer):
    tables = countries(*((f"C{letter}", 2019, 5) for letter in "KJIHGFEDCBA"))
    rows = [make_measurement(probe_cc=code) for code in ("CJ", "CJ", "CK", "ZZ")]
    rows += [
        measured(time, probe_cc="CJ", id=None)
        for time in ("2016-12-31 23:59", "1970-01-01", None)
    ]
    rows.append(make_measurement(probe_cc="CA", test_name=TOR))
    report_df = answer(stream_population_report, measurements=rows, **tables)
    assert_rows(report_df, [("CJ", 1970, 1), ("CJ", 2016, 2), ("ZZ", 2016, 1)])


def test_population_raking_weights(answer):
    counts = {
        ("AA", HTTP_REQUESTS): 1,
        ("AA", TOR): 2,
        ("BB", HTTP_REQUESTS): 3,
        ("BB", TOR): 6,
    }
    facts = [
        row
        for (code, test_name), count in (counts | {("CC", TOR): 5}).items()
        for row in make_outcomes(
            "2016-04-05", count, 0, probe_cc=code, test_name=test_name
        )
    ]
    tables = countries(
        ("AA", 2019, 30), ("AA", 2019, 1), ("BB", 2019, 10), ("CC", 2019, 0)
    )
    # Of 12 facts, the target totals are 9 for AA and 3 for BB, each split evenly across both tests.
    weights = [4.5, 2.25, 0.5, 0.25]
    expected = [
        (*cell, count, weight) for (cell, count), weight in zip(counts.items(), weights)
    ]
    assert_rows(
        answer(population_raking_weights, lake_facts=facts * 2, **tables), expected
    )
