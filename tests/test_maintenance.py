"""Tests for merging, compacting, repairing, exporting and purging lake tables."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, nvl, udf

from probelake.catalog import TOR
from probelake.operators import groups
from probelake.operators.star import build_star
from probelake.plans.audits.lake import audit_integrity
from probelake.plans.maintenance.compaction import (
    CompactionError,
    validate_compaction,
    compact_facts,
)
from probelake.plans.maintenance.current_facts import CurrentFacts, fact_upsert
from probelake.plans.maintenance.retention import purge
from probelake.plans.maintenance.shared_times import merge_times
from probelake.plans.maintenance.time_repair import repair_times
from probelake.plans.maintenance.wide_export import export_wide, denormalise_facts
from probelake.sources.lake import Lake
from probelake.sources.tables import KeyedTable, PartitionedTable
from tests.builders import (
    NOON,
    data_file_mtimes,
    data_folders,
    make_dataframe,
    make_measurement,
    make_time_row,
)
from tests.compare import assert_rows

EXISTING_ROWS = [
    make_measurement(id=measurement_id)
    for measurement_id in ("same", "changed", "moved", "idle", None)
]
INCOMING_ROWS = [
    make_measurement(id="same"),
    make_measurement(id="changed", probe_cc=None),
    make_measurement(id="moved", bucket_month="2016-05"),
    make_measurement(id="idle", bucket_month="2016-03", probe_cc="BB"),
    make_measurement(id="new"),
    make_measurement(id=None),
    make_measurement(id=None, probe_cc="BB"),
]
EXPECTED_MERGED_ROWS = [
    ("same", "AA", "2016-04", "kept"),
    ("changed", None, "2016-04", "updated"),
    ("moved", "AA", "2016-05", "updated"),
    ("idle", "AA", "2016-04", "kept"),
    ("new", "AA", "2016-04", "inserted"),
]
COMPARED_COLUMNS = ("id", "probe_cc", "bucket_month")


@pytest.fixture
def facts(spark, tmp_path):
    current_facts = CurrentFacts(spark, str(tmp_path))
    current_facts.merge(make_dataframe(spark, "lake_facts", EXISTING_ROWS))
    return current_facts


def test_merge_upserts_batch_and_rerun_rewrites_no_files(spark, facts, tmp_path):
    incoming_df = make_dataframe(spark, "measurements", INCOMING_ROWS)
    assert_rows(
        facts.merge(incoming_df).select(*COMPARED_COLUMNS, "action"),
        EXPECTED_MERGED_ROWS,
    )
    assert_rows(
        facts.current.read().select(*COMPARED_COLUMNS),
        [row[:-1] for row in EXPECTED_MERGED_ROWS],
    )
    assert_rows(facts.without_id.read().select("probe_cc"), [("AA",), ("BB",)])
    mtimes_before = data_file_mtimes(tmp_path)
    assert {row.action for row in facts.merge(incoming_df).collect()} == {"kept"}
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_interrupted_merge_can_be_retried(spark, facts, monkeypatch):
    def clear_and_fail(table, df, scope):
        PartitionedTable.replace(table, df.limit(0), scope)
        raise OSError("made-up outage")

    incoming_df = make_dataframe(spark, "measurements", INCOMING_ROWS)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace", clear_and_fail)
        facts.merge(incoming_df)
    facts.merge(incoming_df)
    assert_rows(
        facts.current.read().select(*COMPARED_COLUMNS),
        [row[:-1] for row in EXPECTED_MERGED_ROWS],
    )
    assert facts.without_id.read().count() == 2


def test_merge_reads_incoming_batch_once_per_target_table(spark, facts):
    read_count = spark.sparkContext.accumulator(0)

    def count_read(report_id):
        read_count.add(1)
        return report_id

    incoming_df = make_dataframe(spark, "measurements", INCOMING_ROWS)
    facts.merge(
        incoming_df.withColumn("report_id", udf(count_read)("report_id"))
    ).collect()
    # The two tables read disjoint subsets: rows with an id and rows with a null id.
    assert read_count.value == len(INCOMING_ROWS)


@pytest.mark.parametrize("hashes", [0, groups.BROADCAST_HASHES])
def test_merge_returns_full_table_without_shuffle(
    spark, tmp_path, monkeypatch, capsys, hashes
):
    monkeypatch.setattr(groups, "BROADCAST_HASHES", hashes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    facts = CurrentFacts(session, str(tmp_path))
    unmatched_rows = [
        make_measurement(id="beside"),
        make_measurement(id="apart", bucket_month="2016-06"),
    ]
    facts.merge(make_dataframe(session, "lake_facts", EXISTING_ROWS + unmatched_rows))
    june_mtimes = data_file_mtimes(tmp_path, "=2016-06")
    merged_df = facts.merge(make_dataframe(session, "measurements", INCOMING_ROWS * 2))
    merged_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = [
        *EXPECTED_MERGED_ROWS,
        ("beside", "AA", "2016-04", "kept"),
        ("apart", "AA", "2016-06", "kept"),
    ]
    assert_rows(merged_df.select(*COMPARED_COLUMNS, "action"), expected)
    assert_rows(facts.current.read(), merged_df.drop("action").collect())
    assert data_file_mtimes(tmp_path, "=2016-06") == june_mtimes


def test_upsert_of_empty_batch_deduplicates_existing_edge_case_rows(answer):
    edge_case_rows = [
        make_measurement(test_name=None),
        make_measurement(id="", bucket_month=""),
        make_measurement(id=None),
    ]
    merged_df = answer(fact_upsert, lake_facts=edge_case_rows * 2).select(
        "id", "bucket_month", "action"
    )
    assert_rows(merged_df, [("m1", "2016-04", "kept"), ("", "", "kept")])


def test_merge_preserves_existing_rows_on_hash_collision(spark, facts, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda first_col, *_: length(nvl(first_col, lit("")))
    )
    merged_df = facts.merge(
        make_dataframe(spark, "measurements", [make_measurement(id="four")])
    )
    unchanged_rows = [
        (measurement_id, "kept")
        for measurement_id in ("same", "changed", "moved", "idle")
    ]
    assert_rows(
        merged_df.select("id", "action"), [*unchanged_rows, ("four", "inserted")]
    )
    assert_rows(facts.current.read(), merged_df.drop("action").collect())


def test_time_dimension_merge_corrects_rows_and_inserts_each_timestamp_once(
    spark, tmp_path
):
    month_end = datetime(2016, 4, 30, 23)
    new_time = datetime(2017, 1, 1)
    rows = [
        make_time_row(NOON),
        make_time_row(month_end),
        make_time_row(month_end, month_end + timedelta(hours=2)),
    ]
    existing_df = make_dataframe(spark, "lake_times", [*rows, make_time_row(None)])
    incoming_df = make_dataframe(
        spark, "measurements", [make_measurement(test_start_time=new_time)]
    )
    actions_df = merge_times(existing_df, incoming_df, str(tmp_path)).select(
        "start_time", "month", "action"
    )
    assert_rows(
        actions_df,
        [(NOON, 4, "kept"), (month_end, 4, "corrected"), (new_time, 1, "inserted")],
    )
    assert data_folders(tmp_path) == {"year=2016/month=4", "year=2017/month=1"}
    mtimes_before = data_file_mtimes(tmp_path)
    merge_times(existing_df, incoming_df, str(tmp_path))
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_compaction_deduplicates_facts_and_keeps_earliest_bucket_month(spark, tmp_path):
    rows = [
        make_measurement(bucket_month=month)
        for month in ("2016-06", "2016-05", "2016-05")
    ]
    existing_df = make_dataframe(
        spark, "lake_facts", [*rows, make_measurement(measurement_start_time=None)]
    )
    summary_df = compact_facts(existing_df, str(tmp_path)).drop("test_name")
    assert_rows(summary_df, [(2016, 4, 3, 1, 1), (None, None, 1, 1, 0)])
    compacted_df = spark.read.parquet(str(tmp_path))
    assert_rows(
        compacted_df.select("year", "bucket_month"),
        [(2016, "2016-05"), (None, "2016-04")],
    )
    with pytest.raises(CompactionError, match="1 rows short"):
        validate_compaction(existing_df, compacted_df.filter("year = 2016"))
    with pytest.raises(CompactionError, match="0 rows short"):
        validate_compaction(existing_df, compacted_df.replace("AA", "BB"))


def test_time_repair_rebuilds_only_invalid_partitions(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    months = ("2016-04", "2016-05", "2016-06")
    lake.facts.append(
        make_dataframe(
            spark, "lake_facts", [make_measurement(bucket_month=m) for m in months]
        )
    )
    shifted_row = make_time_row(NOON, NOON + timedelta(hours=3), bucket_month="2016-05")
    orphan_row = make_time_row(NOON, bucket_month="2016-07")
    lake.times.append(
        make_dataframe(
            spark, "lake_times", [make_time_row(NOON), shifted_row, orphan_row]
        )
    )
    april_mtimes = data_file_mtimes(tmp_path, "=2016-04")
    assert_rows(
        repair_times(lake).drop("test_name"),
        [("2016-05", 1, 1, 1), ("2016-06", 1, 0, 1)],
    )
    hours_df = lake.times.read().select("bucket_month", "hour")
    assert_rows(hours_df, [(month, 12) for month in (*months, "2016-07")])
    assert data_file_mtimes(tmp_path, "=2016-04") == april_mtimes
    assert repair_times(lake).isEmpty()


def test_new_star_schema_passes_integrity_audit_and_exports_partitioned_by_test(
    spark, tmp_path
):
    rows = [
        make_measurement(),
        make_measurement(report_filename="a.json"),
        make_measurement(test_name=TOR),
    ]
    star_tables = build_star(make_dataframe(spark, "measurements", rows)).values()
    assert_rows(audit_integrity(*star_tables).select("sound"), [(True,), (True,)])
    countries_df = make_dataframe(
        spark, "country_codes", [{"alpha_2": "AA", "country_name": "Aland"}] * 2
    )
    wide_df = export_wide(denormalise_facts(*star_tables, countries_df), str(tmp_path))
    dimension_values_df = wide_df.select(
        "started_hour", "report_filename", "country_name"
    )
    assert_rows(
        dimension_values_df, [(12, "a.json", "Aland"), (12, "r1.json", "Aland")]
    )
    assert data_folders(tmp_path) == {"test_name=http_requests", "test_name=tor"}


def test_retried_purge_deletes_dimension_rows_used_only_by_expired_facts(
    spark, tmp_path, monkeypatch
):
    def clear_facts_and_fail(table, df, scope):
        original_replace(table, df.limit(0) if table is lake.facts else df, scope)
        if table is lake.facts:
            raise OSError("made-up outage")

    lake = Lake(spark, str(tmp_path))
    original_replace = PartitionedTable.replace
    expired_time = NOON - timedelta(microseconds=1)
    rows = [
        make_measurement(measurement_start_time=expired_time, report_id=None),
        make_measurement(measurement_start_time=expired_time),
        make_measurement(measurement_start_time=None),
        make_measurement(bucket_month="2016-05"),
    ]
    lake.append(build_star(make_dataframe(spark, "measurements", rows)))
    lake.times.append(
        make_dataframe(spark, "lake_times", [make_time_row(datetime(1999, 1, 1))])
    )
    may_mtimes = data_file_mtimes(tmp_path, "=2016-05")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(PartitionedTable, "replace", clear_facts_and_fail)
        purge(lake, NOON)
    expected_summary = [("2016-04", 0, 0, 0, 1, 3, 1), ("2016-05", 0, 0, 0, 1, 1, 1)]
    assert_rows(purge(lake, NOON).drop("test_name"), expected_summary)
    timestamps_df = lake.times.read().select("start_time").distinct()
    assert_rows(timestamps_df, [(NOON,), (None,), (datetime(1999, 1, 1),)])
    assert data_file_mtimes(tmp_path, "=2016-05") == may_mtimes
