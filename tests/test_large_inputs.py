"""Force the large-input code paths on the edge-case dataset and check results are unchanged."""

import pytest

from probelake.operators import groups, skew, units
from probelake.queries import discover_queries
from tests.compare import assert_matches_statement


@pytest.mark.parametrize(
    "name",
    [
        "fact_upsert",
        "fallback_at_failure",
        "repeated_id_audit",
        "resubmitted_report_groups",
        "source_to_report_accounting",
        "star_load_past_unreadable",
        "star_reload_months",
        "star_wide_export",
        "start_weekday_hours",
        "stream_joint_failures",
        "stream_star_load",
    ],
)
def test_salted_joins_and_split_writes_preserve_results(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(skew, "SMALL_KEY_ROWS", 3)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _session: 1000)
    monkeypatch.setattr(units, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(groups, "BROADCAST_HASHES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    assert_matches_statement(session, discover_queries()[name], odd_data)
