"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from probelake.catalog import build_load_units
from probelake.operators import groups, units
from probelake.operators.countries import reported_countries
from probelake.plans.ingest.lines import parse_accepted_lines
from probelake.plans.loading.restore import restore_lake
from probelake.plans.loading.star_tables import (
    fact_table,
    report_dimension,
    time_dimension,
)
from probelake.plans.maintenance.current_facts import compute_upsert_changes
from probelake.plans.reports.geography import top_networks_per_country
from probelake.plans.results.tor_logs import (
    tor_log_stage_times,
    tor_log_warning_templates,
)
from probelake.plans.results.web import http_body_mismatch_rates, http_factor_sweep
from probelake.queries import discover_queries
from probelake.schemas import TIME_TABLE
from probelake.sources.dataset import read_table, read_tables
from probelake.sources.raw import PackedSource


@pytest.fixture
def plan(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize("query", [fact_table, time_dimension, report_dimension])
def test_star_table_uses_one_pruned_scan_and_one_shuffle(
    spark, sample_data, plan, query
):
    plan_text = plan(query(spark, sample_data))
    assert plan_text.count(") Scan parquet") == plan_text.count(") Exchange") == 1
    assert "PushedFilters: [In(test_name" in plan_text and "test_keys" not in plan_text


@pytest.mark.parametrize("query", [http_body_mismatch_rates, http_factor_sweep])
def test_unused_nested_fields_are_pruned(spark, sample_data, plan, query):
    (schema,) = re.findall("ReadSchema: .*", plan(query(spark, sample_data)))
    assert "body_proportion" in schema and "tor_log" not in schema


def test_lines_are_parsed_once_without_shuffle_or_python_udf(spark, sample_data, plan):
    plan_text = plan(
        parse_accepted_lines(read_table(spark, sample_data, "object_lines")).filter(
            "id > 'a'"
        )
    )
    assert (
        plan_text.count("from_json") == 5
        and "Exchange" not in plan_text
        and "Python" not in plan_text
    )


@pytest.mark.parametrize("query", [tor_log_stage_times, tor_log_warning_templates])
def test_logs_are_searched_once_and_never_shuffled(spark, sample_data, plan, query):
    plan_text = plan(query(spark, sample_data))
    assert plan_text.count("regexp_extract_all") == 1
    assert not any(
        "test_keys#" in exchange
        for exchange in re.findall(r"\) Exchange\n.*", plan_text)
    )


def test_keys_and_hashes_are_broadcast_only_within_thresholds(
    spark, sample_data, plan, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    source = PackedSource(session, sample_data)

    def get_broadcast_columns():
        plan_text = plan(source.records(source.keys(build_load_units())))
        return "".join(re.findall(r"\) BroadcastExchange\n(.*)", plan_text))

    assert "object_key" in get_broadcast_columns()
    monkeypatch.setattr(units, "BROADCAST_BYTES", 1000)
    assert "[1]: [_digest" in get_broadcast_columns()
    monkeypatch.setattr(groups, "BROADCAST_HASHES", 10)
    assert get_broadcast_columns() == ""


def test_upsert_shuffles_only_existing_rows_matching_the_batch(
    spark, sample_data, plan
):
    existing_df, incoming_df = read_tables(
        spark, sample_data, "lake_facts", "measurements"
    )
    plan_lines = plan(
        compute_upsert_changes(existing_df, incoming_df.filter("probe_cc = 'ZZ'")),
        "simple",
    ).splitlines()
    (semi_join_index,) = [
        index for index, line in enumerate(plan_lines) if "LeftSemi" in line
    ]
    assert "BroadcastHashJoin" in plan_lines[semi_join_index]
    assert not any(
        "Exchange hashpartitioning" in line for line in plan_lines[semi_join_index:]
    )


def test_rankings_avoid_full_sort(spark, sample_data, plan):
    countries_df = reported_countries(
        *read_tables(spark, sample_data, "population", "country_codes")
    )
    assert "TakeOrderedAndProject" in plan(
        countries_df
    ) and "EqualTo(year,2019)" in plan(countries_df)
    assert "WindowGroupLimit" in plan(top_networks_per_country(spark, sample_data))


def test_lake_filters_prune_partitions(spark, odd_data, plan):
    times_df = restore_lake(spark, odd_data, [TIME_TABLE]).times.read()
    plan_text = plan(times_df.filter("test_name = 'tor' AND year = 2016"))
    (partition_filters,) = re.findall("PartitionFilters: .*", plan_text)
    assert "tor" in partition_filters and "2016" in partition_filters


@pytest.mark.parametrize(
    "name",
    [
        "country_coverage_gaps",
        "country_failure_correlation",
        "fallback_at_failure",
        "monthly_volume_trend",
        "network_failure_outliers",
        "rolling_active_networks",
        "source_lake_reconcile",
    ],
)
def test_grid_and_range_queries_avoid_cross_joins(spark, sample_data, plan, name):
    plan_text = plan(discover_queries()[name](spark, sample_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|SinglePartition", plan_text)
