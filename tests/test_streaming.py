"""Streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import csv
import os
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from probelake.catalog import VANILLA_TOR
from probelake.plans.loading.load import load
from probelake.sources.lake import Lake
from probelake.sources.raw import PackedSource
from probelake.streaming.alerts import stream_joint_failures
from probelake.streaming.monitors import stream_failure_windows, stream_network_status
from probelake.streaming.population import stream_population_report
from probelake.streaming.star_load import stream_star_load
from tests.builders import (
    add_file,
    make_raw_line,
    make_measurement,
    make_packed_tables,
    write_dataset,
)
from tests.compare import assert_matches_statement, assert_rows
from tests.odd_rows import generate_edge_case_tables


@pytest.fixture
def replay(spark, tmp_path, monkeypatch):
    """Stream the edge-case rows in three overlapping batches, restarting the query for each.

    The second run fails after writing its batch but before committing it to the checkpoint.
    """
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, sink):
        def write_then_fail(batch_df, batch_id):
            sink(batch_df, batch_id)
            raise OSError("made-up outage")

        return original_foreach_batch(writer, write_then_fail)

    def run(query, table_name):
        tables = generate_edge_case_tables()
        job_dir = f"{tmp_path}/job"
        rows = tables.pop(table_name)
        Random(1).shuffle(rows)
        data_dir = write_dataset(tmp_path / "data", **tables, **{table_name: rows[::3]})
        query(spark, data_dir, job_dir)
        add_file(data_dir, table_name, rows[1::3] + rows[:30])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="outage"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            query(spark, data_dir, job_dir)
        add_file(data_dir, table_name, rows[2::3] + rows[:60])
        return query(spark, data_dir, job_dir)

    return run


@pytest.mark.parametrize(
    "query", [stream_failure_windows, stream_network_status, stream_joint_failures]
)
def test_monitor_output_is_unaffected_by_batching_and_restarts(
    spark, replay, odd_data, query
):
    assert_matches_statement(spark, query, odd_data, replay(query, "measurements"))


def test_streaming_report_writes_single_sorted_file(spark, replay, odd_data, tmp_path):
    report_df = replay(stream_population_report, "measurements")
    assert_matches_statement(spark, stream_population_report, odd_data, report_df)
    (csv_path,) = Path(tmp_path, "job/report.csv").glob("*.csv")
    rows = [list(map(str, row)) for row in sorted(report_df.collect())]
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        assert rows and list(csv.reader(csv_file)) == [
            ["probe_cc", "year", "count"],
            *rows,
        ]


def test_streaming_star_load_matches_batch_load(spark, replay, odd_data, tmp_path):
    replay(stream_star_load, "object_lines")
    stream_lake = Lake(spark, f"{tmp_path}/job/lake")
    batch_lake = Lake(spark, f"{tmp_path}/loaded")
    load(PackedSource(spark, odd_data), batch_lake)
    for actual_df, expected_df in zip(stream_lake.read_star(), batch_lake.read_star()):
        assert_rows(actual_df, expected_df.collect())


def test_joint_failures_match_across_restart_and_year_boundary(spark, tmp_path):
    def make_failure(asn, start_time, **overrides):
        results = {"success": False, "body_length_match": False}
        return make_measurement(
            probe_asn=asn, measurement_start_time=start_time, **results, **overrides
        )

    year_end = datetime(2015, 12, 31, 23, 45)
    tor_fields = {"test_name": VANILLA_TOR}
    window_end = year_end + timedelta(minutes=30)
    after_window = year_end + timedelta(minutes=30, microseconds=1)
    first_batch = [
        make_failure("AS1", year_end, **tor_fields),
        make_failure("AS2", year_end),
        make_failure("AS3", year_end, **tor_fields),
    ]
    second_batch = [
        make_failure("AS1", window_end),
        make_failure("AS2", window_end, **tor_fields),
        make_failure("AS3", after_window),
    ]
    data_dir = write_dataset(tmp_path / "data", measurements=first_batch)
    assert stream_joint_failures(spark, data_dir, f"{tmp_path}/job").isEmpty()
    add_file(data_dir, "measurements", second_batch)
    alerts_df = stream_joint_failures(spark, data_dir, f"{tmp_path}/job")
    assert_rows(
        alerts_df.select("probe_asn", "failed_at"),
        [("AS1", year_end), ("AS2", window_end)],
    )


def test_file_with_old_mtime_is_not_skipped(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data", measurements=[make_measurement(success=True)]
    )
    stream_network_status(spark, data_dir, f"{tmp_path}/job")
    os.utime(
        add_file(data_dir, "measurements", [make_measurement(success=False)]), (0, 0)
    )
    assert (
        stream_network_status(spark, data_dir, f"{tmp_path}/job").first().status
        == "mixed"
    )


@pytest.mark.parametrize("query", [stream_population_report, stream_failure_windows])
def test_heavily_duplicated_row_is_counted_once_without_state_store(
    spark, tmp_path, query
):
    rows = [
        make_measurement(id=row_id, probe_cc="ZZ", success=True)
        for row_id in [None] * 50_000 + [*"aba"]
    ]
    result_df = query(
        spark, write_dataset(tmp_path / "data", measurements=rows), f"{tmp_path}/job"
    )
    count_column = "count" if query is stream_population_report else "outcome_count"
    assert {row[count_column] for row in result_df.collect()} == {3}
    assert not (tmp_path / "job/checkpoint/state").exists()


@pytest.mark.parametrize("with_more_lines", [False, True])
def test_lines_are_buffered_until_manifest_arrives_for_new_month(
    spark, tmp_path, with_more_lines
):
    objects = {
        f"{name}-http_requests-1": [make_raw_line(id=name)]
        for name in ("early", "never", "later")
    }
    tables = make_packed_tables(
        {"2020-07": ["early-http_requests-1", "later-http_requests-1"]}, objects
    )
    data_dir = write_dataset(tmp_path / "data", object_lines=tables["object_lines"][:2])
    assert stream_star_load(spark, data_dir, f"{tmp_path}/job", months=None).isEmpty()
    add_file(data_dir, "manifest_lines", tables["manifest_lines"])
    if with_more_lines:
        add_file(data_dir, "object_lines", tables["object_lines"][2:])
    facts_df = stream_star_load(spark, data_dir, f"{tmp_path}/job", months=None)
    expected = [("2020-07", "early"), ("2020-07", "later")][: 1 + with_more_lines]
    assert_rows(facts_df.select("bucket_month", "id"), expected)
    buffered_df = spark.read.parquet(f"{tmp_path}/job/lake/waiting_lines")
    assert_rows(buffered_df.select("object_key"), [("never-http_requests-1",)])


def test_stream_preserves_caller_session_config(spark, empty_data):
    original_conf = spark.conf.getAll
    stream_network_status(spark, empty_data)
    assert spark.conf.getAll == original_conf
