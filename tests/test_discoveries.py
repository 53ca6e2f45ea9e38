"""Test that synthetic incidents and failure modes are detected without false positives."""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelake.catalog import HTTP_REQUESTS, MEEK, PSIPHON, VANILLA_TOR
from probelake.plans.failures.incidents import (
    infer_blocked_states,
    blocking_incidents,
    find_incidents,
)
from probelake.plans.models.failure_modes import (
    EMPTY_LOG_MODE,
    STALLED_MODE,
    tor_log_failure_modes,
)
from tests.builders import make_dataframe, measured, make_measurement, write_dataset
from tests.compare import assert_rows, query_duckdb

LOG_TEMPLATES_BY_CAUSE = {
    "refused": ["relay {} refused", "greeting {} cut short", "el relé {} cerró"],
    "clock": ["clock is {} s off", "list is {} hours stale"],
    "disk": [
        "no room for file {}",
        "диск {} полон",
        "cannot lock state {}",
        "folder {} is gone",
    ],
}


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-6, 6), st.integers(-6, 6)), max_size=5),
    st.integers(0, 5),
)
def test_inferred_blocked_states_match_brute_force_optimum(daily_evidence, switch_cost):
    evidence = np.array(daily_evidence).reshape(-1, 2)
    unblocked = (False, False)

    def score_path(path):
        switches = sum(
            tuple(a) != tuple(b) for a, b in pairwise([unblocked, *path, unblocked])
        )
        return (evidence * np.reshape(path, (-1, 2))).sum() - switches * switch_cost

    state_paths = product(product([False, True], repeat=2), repeat=len(daily_evidence))
    assert score_path(infer_blocked_states(evidence, switch_cost)) == max(
        map(score_path, state_paths)
    )


def test_incident_requires_new_failures_on_multiple_networks_in_one_country(spark):
    failure_rules = {
        "AA": lambda day, network, test: 20 <= day < 27 and network != "AS4",
        "BB": lambda day, network, test: network in ("AS1", "AS2"),
        "CC": lambda day, network, test: 20 <= day < 27 and network == "AS1",
        "DD": lambda day, network, test: 5 <= day < 12 and test == MEEK,
        "ZZ": lambda day, network, test: 20 <= day < 27,
    }
    rng, rows = Random(1), []
    networks = ("AS1", "AS2", "AS3", "AS4")
    tests = (HTTP_REQUESTS, MEEK, PSIPHON)
    for country, day, network, test in product(
        failure_rules, range(60), networks, tests
    ):
        random_failure = network != "AS4" and rng.random() < 0.05
        global_outage = 42 <= day < 49 and test == PSIPHON
        ok = not (
            failure_rules[country](day, network, test)
            or random_failure
            or global_outage
        )
        start_time = datetime(2018, 12, 10) + timedelta(day)
        fields = {
            "probe_cc": country,
            "probe_asn": network,
            "measurement_start_time": start_time,
        }
        results = {
            "success": ok,
            "body_length_match": ok,
            "failure": None if ok else "",
        }
        rows.append(make_measurement(test_name=test, **fields, **results))
    failed_row = rows[0] | {"test_keys": {"body_length_match": False}}
    failure_burst = [failed_row | {"id": str(index)} for index in range(999)]
    rows_with_nulls = [failed_row | {column: None} for column in failed_row]
    incidents_df = find_incidents(
        make_dataframe(
            spark, "measurements", rows + failure_burst + rows_with_nulls + rows[:500]
        )
    )
    expected = [
        ("AA", date(2018, 12, 30), date(2019, 1, 5), "AS1,AS2,AS3", ",".join(tests)),
        ("DD", date(2018, 12, 15), date(2018, 12, 21), "AS1,AS2,AS3,AS4", MEEK),
    ]
    assert_rows(
        incidents_df.select("probe_cc", "first_day", "last_day", "networks", "tests"),
        expected,
    )


def test_long_noisy_incident_is_detected_with_pre_incident_baseline(spark):
    rng = Random(3)
    first_day = date(2018, 1, 1)
    rows = []
    for day, network in product(range(400), ("AS0", "AS1", "AS2", "AS3", "AS4")):
        ok = rng.random() > (0.1 if day < 40 else 0.75)
        start_time = str(first_day + timedelta(day))
        rows.append(measured(start_time, test_name=MEEK, probe_asn=network, success=ok))
    (incident,) = find_incidents(make_dataframe(spark, "measurements", rows)).collect()
    assert abs((incident.first_day - first_day).days - 40) <= 2
    assert (incident.last_day - first_day).days >= 397
    assert (incident.usual_rate, incident.incident_rate) == pytest.approx(
        (0.1, 0.75), abs=0.04
    )
    assert incident.networks == "AS1,AS2,AS3,AS4"
    assert incident.outcome_count == 5 * (
        (incident.last_day - incident.first_day).days + 1
    )


@pytest.mark.parametrize("dataset", ["large_data", "odd_data", "empty_data"])
def test_incidents_exceed_baseline_rate_and_do_not_overlap(spark, dataset, request):
    incidents = sorted(
        blocking_incidents(spark, request.getfixturevalue(dataset)).collect()
    )
    assert incidents or dataset != "large_data"
    for row in incidents:
        assert row.first_day <= row.last_day and row.incident_rate > row.usual_rate
    assert all(
        a.probe_cc != b.probe_cc or a.last_day < b.first_day
        for a, b in pairwise(incidents)
    )


@pytest.mark.parametrize("weights", [(1, 1, 1), (18, 1, 1)])
def test_each_injected_cause_maps_to_one_failure_mode(spark, tmp_path, weights):
    rng, logs = Random(2), {}
    for index, cause in enumerate(
        rng.choices(list(LOG_TEMPLATES_BY_CAUSE), weights, k=1500)
    ):
        warnings = rng.choices(LOG_TEMPLATES_BY_CAUSE[cause], k=rng.randint(1, 5))
        if rng.random() < 0.3:
            warnings.insert(rng.randrange(len(warnings)), "still trying, attempt {}")
        lines = [
            f"1.00 [warn] {template.format(rng.randrange(999))}"
            for template in warnings
        ]
        logs[f"{cause} {index}"] = "\r\n".join(lines)
    edge_case_logs = {
        "no log": None,
        "quiet": "0.01 [notice] progress 0%: start",
        "cut": "1.00 [warn] clo",
    }
    rows = [
        make_measurement(id=id_, test_name=VANILLA_TOR, success=False, tor_log=log)
        for id_, log in (logs | edge_case_logs).items()
    ]
    successful_row = make_measurement(
        test_name=VANILLA_TOR, success=True, tor_log="1.00 [warn] relay 1 refused"
    )
    data_dir = write_dataset(tmp_path, measurements=[*rows, *rows[:99], successful_row])
    assignments = tor_log_failure_modes(spark, data_dir).collect()
    mode_by_id = {row.id: row.mode for row in assignments}
    assert len(assignments) == len(mode_by_id) == len(rows)
    assert [mode_by_id[id_] for id_ in edge_case_logs] == [
        EMPTY_LOG_MODE,
        STALLED_MODE % 0,
        "clo",
    ]
    for cause, templates in LOG_TEMPLATES_BY_CAUSE.items():
        mode_counts = Counter(
            mode for id_, mode in mode_by_id.items() if id_.startswith(cause)
        )
        ((mode, count),) = mode_counts.most_common(1)
        assert (
            mode in [template.format("#") for template in templates]
            and count >= 0.95 * mode_counts.total()
        )


def test_merges_logs_per_attempt_and_uses_last_stage_when_no_warnings(answer):
    logs = [
        ("twice", "1.00 [warn] first\n2.00 [warn] second"),
        ("twice", "1.00 [warn] third"),
        ("early", "1.00 [notice] progress 10%: a"),
        ("late", "1.00 [notice] progress 10%: a"),
        ("late", "1.00 [notice] progress 10%: a\n2.00 [notice] progress 80%: b"),
    ]
    rows = [
        make_measurement(id=id_, test_name=VANILLA_TOR, success=False, tor_log=log)
        for id_, log in logs
    ]
    results_by_id = {
        row.id: row
        for row in answer(tor_log_failure_modes, measurements=rows).collect()
    }
    assert results_by_id["twice"].template_count == 3
    assert (results_by_id["early"].mode, results_by_id["late"].mode) == (
        STALLED_MODE % 10,
        STALLED_MODE % 80,
    )


@pytest.mark.parametrize("dataset", ["sample_data", "odd_data", "empty_data"])
def test_every_failed_attempt_is_assigned_one_mode(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    key_columns = ("id", "probe_cc", "probe_asn", "measurement_start_time")
    sql = f"""SELECT DISTINCT {", ".join(key_columns)} FROM measurements
        WHERE test_name = 'vanilla_tor' AND NOT test_keys.success"""
    assignments_df = tor_log_failure_modes(spark, data_dir).filter("mode IS NOT NULL")
    assert_rows(assignments_df.select(*key_columns), query_duckdb(data_dir, sql))


def test_failure_modes_match_held_out_error_codes(spark, large_data):
    sql = "SELECT id, test_keys.error FROM measurements WHERE test_keys.error NOTNULL"
    error_by_id = dict(query_duckdb(large_data, sql))
    error_counts_by_mode = {}
    for row in (
        tor_log_failure_modes(spark, large_data).filter("mode_share > 0").collect()
    ):
        if row.id and row.id in error_by_id:
            error_counts_by_mode.setdefault(row.mode, Counter())[
                error_by_id[row.id]
            ] += 1
    attempt_count = sum(counts.total() for counts in error_counts_by_mode.values())
    frequent_modes = [
        counts
        for counts in error_counts_by_mode.values()
        if counts.total() >= attempt_count / 200
    ]
    assert (
        3 <= len(frequent_modes) <= 6
        and sum(counts.total() for counts in frequent_modes) >= 0.99 * attempt_count
    )
    assert all(
        max(counts.values()) >= 0.9 * counts.total() for counts in frequent_modes
    )
