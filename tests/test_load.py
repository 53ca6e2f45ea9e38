"""Tests for loading, reloading, resuming and appending from files and packed tables."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from probelake.catalog import (
    HTTP_REQUESTS,
    TESTS,
    TOR,
    VANILLA_TOR,
    LoadUnit,
    build_load_units,
)
from probelake.operators import groups, skew, units
from probelake.plans.loading import load as loading
from probelake.plans.loading.datasets import pack
from probelake.plans.loading.incremental import append_new_objects, resume
from probelake.plans.loading.load import (
    LoadError,
    UnreadableObjectsError,
    load,
    load_units,
)
from probelake.schemas import FACT_TABLE, REPORT_TABLE, TIME_TABLE
from probelake.sources.dataset import read_table
from probelake.sources.lake import Lake
from probelake.sources.load_log import WRITTEN, WriteAttempt
from probelake.sources.raw import FileSource, PackedSource
from probelake.sources.tables import PartitionedTable
from tests.builders import (
    NOON,
    add_file,
    data_file_mtimes,
    data_folders,
    make_raw_line,
    make_packed_tables,
    write_dataset,
    write_files,
)
from tests.compare import assert_rows

APRIL = LoadUnit(HTTP_REQUESTS, "2016-04")
MAY = LoadUnit(HTTP_REQUESTS, "2016-05")
NEW_YEAR = datetime(2016, 1, 1)

# The truncated line and the line with a type mismatch are synthetic.
OBJECTS = {
    "a b+c%-http_requests-1": [
        make_raw_line(),
        make_raw_line(),
        make_raw_line(id="cut")[:40],
        make_raw_line(id="bad", factor="x"),
    ],
    "d-http_requests-2": [
        make_raw_line(id=None, measurement_start_time=None, test_start_time=NEW_YEAR)
    ],
    "e-vanilla_tor-3": [
        make_raw_line(test_name=TOR),
        make_raw_line(test_name=VANILLA_TOR),
    ],
    "unlisted-http_requests-4": [make_raw_line(id="unlisted")],
}
FIRST, SECOND, OTHER, _ = OBJECTS
MANIFESTS = {
    "2016-04": [FIRST, FIRST, SECOND, OTHER, "gone-http_requests-5"],
    "2016-05": [FIRST],
}
EXPECTED_COUNTS = [(*APRIL, 2, 3, 1), (*MAY, 1, 1, 1)]
ABSENT_OBJECT_ROW = (*APRIL, "gone-http_requests-5", "absent")


@pytest.fixture
def files(spark, tmp_path):
    return FileSource(spark, *write_files(tmp_path, MANIFESTS, OBJECTS))


@pytest.fixture
def packed(spark, tmp_path):
    return PackedSource(
        spark, write_dataset(tmp_path, **make_packed_tables(MANIFESTS, OBJECTS))
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, f"{tmp_path}/lake")


@pytest.fixture
def outages(monkeypatch):
    """Return a queue of flags, one per upcoming time table write; True makes that write fail."""
    failure_flags = []
    original_replace = PartitionedTable.replace

    def flaky_replace(table, df, scope):
        if table.path.endswith(TIME_TABLE) and failure_flags and failure_flags.pop(0):
            raise OSError("made-up outage")
        return original_replace(table, df, scope)

    monkeypatch.setattr(PartitionedTable, "replace", flaky_replace)
    monkeypatch.setattr(loading, "FIRST_PAUSE_SECONDS", 0)
    return failure_flags


@pytest.mark.parametrize("source", ["files", "packed"])
def test_load_writes_star_schema_and_audits_every_unit(lake, source, request):
    audit_df = load(
        request.getfixturevalue(source), lake, [HTTP_REQUESTS, TOR], ["2016-04"]
    )
    expected_audit = [
        (*APRIL, 4, 3, 1, 0, 5, 2, 3, 1),
        (TOR, "2016-04", 0, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(audit_df.drop("logged_at"), expected_audit)
    assert_rows(lake.audit.read(), audit_df.collect())
    assert_rows(lake.skipped_objects.read().drop("logged_at"), [ABSENT_OBJECT_ROW])
    common_values = ("AA", "AS7", "r1", *APRIL)
    assert_rows(
        lake.facts.read(),
        [("m1", NOON, NOON, *common_values), (None, None, NEW_YEAR, *common_values)],
    )
    expected_times = [
        (NOON, 12, 5, 3, 14, 4, 2016),
        (NEW_YEAR, 0, 1, 6, 53, 1, 2016),
        (None,) * 7,
    ]
    assert_rows(lake.times.read(), [(*row, *APRIL) for row in expected_times])
    assert_rows(lake.reports.read(), [("r1", "r1.json", *APRIL)])
    january_partition = "test_name=http_requests/bucket_month=2016-04/year=2016/month=1"
    assert january_partition in data_folders(lake.times.path)


def test_reload_is_idempotent_and_leaves_other_partitions_untouched(packed, lake):
    load_units(packed, lake, [APRIL, MAY])
    initial_tables = [df.collect() for df in lake.read_star()]
    may_mtimes = data_file_mtimes(lake.root, "=2016-05")
    load_units(packed, lake, [APRIL])
    for reloaded_df, expected in zip(lake.read_star(), initial_tables):
        assert_rows(reloaded_df, expected)
    assert data_file_mtimes(lake.root, "=2016-05") == may_mtimes


def test_reload_removes_stale_rows(spark, packed, lake, tmp_path):
    load_units(packed, lake, [APRIL, MAY])
    reduced_data_dir = write_dataset(
        tmp_path / "later", **make_packed_tables({"2016-04": [FIRST]}, OBJECTS)
    )
    load_units(PackedSource(spark, reduced_data_dir), lake, [APRIL, MAY])
    assert_rows(lake.slice_sizes(), [(*APRIL, 1, 1, 1)])


def test_missing_manifest_or_object_store_fails_without_deleting_data(
    spark, packed, lake, tmp_path
):
    load_units(packed, lake, [APRIL, MAY])
    incomplete_source = FileSource(
        spark, *write_files(tmp_path / "later", {"2016-04": []}, {})
    )
    with pytest.raises(AnalysisException):
        load_units(incomplete_source, lake, [APRIL, MAY])
    with pytest.raises(FileNotFoundError):
        load_units(incomplete_source, lake, [APRIL])
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS)


def test_failed_write_is_logged_and_retried(packed, lake, outages):
    outages += [True, True]
    load_units(packed, lake, [APRIL])
    retried_writes = [
        (TIME_TABLE, 1, "error"),
        (TIME_TABLE, 2, "error"),
        (TIME_TABLE, 3, "written"),
    ]
    single_attempt_writes = [(FACT_TABLE, 1, "written"), (REPORT_TABLE, 1, "written")]
    assert_rows(
        lake.log.entries.read().select(*WriteAttempt._fields),
        retried_writes + single_attempt_writes,
    )
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS[:1])


def test_resume_loads_only_unfinished_units(packed, lake, outages):
    outages += [False] + [True] * loading.MAX_WRITE_ATTEMPTS
    with pytest.raises(LoadError):
        resume(packed, lake, [APRIL, MAY], step_bytes=1)
    april_mtimes = data_file_mtimes(lake.root, "=2016-04")
    assert resume(packed, lake, [APRIL, MAY]) == [MAY]
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS)
    assert data_file_mtimes(lake.root, "=2016-04") == april_mtimes

    final_mtimes = data_file_mtimes(lake.root)
    assert resume(packed, lake, [APRIL, MAY]) == []
    assert data_file_mtimes(lake.root) == final_mtimes
    entry_numbers = sorted(
        entry.entry_no for entry in lake.log.entries.read().collect()
    )
    assert entry_numbers == list(range(1, len(entry_numbers) + 1))


def test_two_partial_loads_do_not_mark_unit_finished(packed, lake, outages):
    lake.log.record([APRIL], [WriteAttempt(TIME_TABLE, 1, WRITTEN)])
    outages += [True] * loading.MAX_WRITE_ATTEMPTS
    with pytest.raises(LoadError):
        resume(packed, lake, [APRIL])
    assert lake.log.finished([APRIL]) == set()


def test_resume_restores_partition_cleared_by_failed_reload(packed, lake, outages):
    load_units(packed, lake, [APRIL, MAY])
    lake.times.replace(lake.times.read().limit(0), [APRIL])
    outages += [True] * loading.MAX_WRITE_ATTEMPTS
    with pytest.raises(LoadError):
        load_units(packed, lake, [APRIL])
    assert_rows(lake.slice_sizes([APRIL]), [(*APRIL, 2, 0, 1)])
    assert lake.log.finished([APRIL, MAY]) == {APRIL, MAY}
    assert resume(packed, lake, [APRIL, MAY]) == [APRIL]
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS)


def test_truncated_in_progress_marker_falls_back_to_previous_version(lake, tmp_path):
    lake.in_progress.begin([APRIL, MAY])
    lake.in_progress.end([MAY])
    (tmp_path / "lake/_in_progress/000000003").write_text("[[")
    assert lake.in_progress.units() == {APRIL}


def test_small_batches_are_logged_separately_and_produce_same_tables(
    spark, packed, lake, tmp_path
):
    batched_lake = Lake(spark, f"{tmp_path}/stepped")
    expected_audit = load_units(packed, lake, [APRIL, MAY]).drop("logged_at").collect()
    assert_rows(
        load_units(packed, batched_lake, [APRIL, MAY], step_bytes=1).drop("logged_at"),
        expected_audit,
    )
    for actual_df, expected_df in zip(batched_lake.read_star(), lake.read_star()):
        assert_rows(actual_df, expected_df.collect())
    assert [
        len(data_file_mtimes(target.log.entries.path))
        for target in (lake, batched_lake)
    ] == [1, 2]


def test_partial_packed_dataset_leaves_other_months_untouched(
    spark, files, lake, tmp_path
):
    load_units(files, lake, [APRIL, MAY])
    pack(files, ["2016-05"], f"{tmp_path}/may")
    with pytest.raises(FileNotFoundError, match="2016-04"):
        load(PackedSource(spark, f"{tmp_path}/may"), lake)
    load_units(PackedSource(spark, f"{tmp_path}/may"), lake, [MAY])
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS)


def test_append_raises_when_listing_is_missing(spark, lake, tmp_path):
    for table_name in ("manifest_lines", "object_lines"):
        add_file(
            tmp_path, table_name, make_packed_tables(MANIFESTS, OBJECTS)[table_name]
        )
    with pytest.raises(FileNotFoundError, match="object_listing"):
        append_new_objects(
            PackedSource(spark, str(tmp_path)), lake, [APRIL], datetime(1970, 1, 1)
        )


@pytest.mark.parametrize("kind", [FileSource, PackedSource])
def test_unreadable_object_leaves_only_its_own_unit_unfinished(
    files, packed, lake, monkeypatch, kind
):
    size_checked_source = PackedSource(packed.spark, packed.data_dir, check_sizes=True)
    source = files if kind is FileSource else size_checked_source
    original_describe = kind.describe
    inflated_size = col("size_bytes") + (col("object_key") == SECOND).cast("long")

    def describe_with_inflated_size(self, keys):
        return original_describe(self, keys).withColumn("size_bytes", inflated_size)

    with monkeypatch.context() as patch, pytest.raises(
        UnreadableObjectsError
    ) as exc_info:
        patch.setattr(kind, "describe", describe_with_inflated_size)
        load_units(source, lake, [APRIL, MAY])
    assert exc_info.value.units == [APRIL] and lake.log.finished([APRIL, MAY]) == {MAY}
    assert_rows(lake.slice_sizes(), [(*APRIL, 1, 1, 1), EXPECTED_COUNTS[1]])
    skipped_df = lake.skipped_objects.read().drop("logged_at")
    assert_rows(skipped_df, [ABSENT_OBJECT_ROW, (*APRIL, SECOND, "unreadable")])
    assert resume(source, lake, [APRIL, MAY]) == [APRIL]
    assert_rows(lake.slice_sizes(), EXPECTED_COUNTS)


def test_truncated_objects_are_filtered_once_for_all_tables(
    spark, lake, tmp_path, monkeypatch, capsys
):
    def explain_and_build_star(records_df):
        records_df.explain()
        return original_build_star(records_df)

    empty_key = "f-http_requests-6"
    truncated_key = "g-http_requests-7"
    original_build_star = loading.build_star
    manifests = {**MANIFESTS, "2016-05": [FIRST, empty_key, truncated_key]}
    tables = make_packed_tables(
        manifests,
        {**OBJECTS, SECOND: OBJECTS[SECOND] * 2, empty_key: [], truncated_key: []},
    )
    # Simulate truncated objects by inflating their listed sizes.
    for listing_row in tables["object_listing"]:
        listing_row["size_bytes"] += listing_row["object_key"] in (FIRST, truncated_key)
    source = PackedSource(spark, write_dataset(tmp_path, **tables), check_sizes=True)
    monkeypatch.setattr(loading, "build_star", explain_and_build_star)
    with pytest.raises(UnreadableObjectsError) as exc_info:
        load_units(source, lake, [APRIL, MAY])
    expected_audit = [(*APRIL, 4, 3, 1, 1, 2, 1, 2, 1), (*MAY, 3, 3, 0, 2, 0, 0, 0, 0)]
    assert_rows(exc_info.value.audit.drop("logged_at"), expected_audit)
    per_table_plan, cache_scan, cached_plan = capsys.readouterr().out.partition(
        "InMemoryTableScan"
    )
    assert (
        cache_scan
        and "Join" not in per_table_plan
        and "packed_bytes" not in cached_plan
    )


def test_append_loads_only_new_objects_without_rewriting_files(files, lake):
    load_units(files, lake, [APRIL, MAY])
    mtimes_before = data_file_mtimes(lake.root)
    since = datetime(2020, 1, 1, tzinfo=timezone.utc)
    for key, mtime in ((FIRST, since.timestamp() - 1), (SECOND, since.timestamp())):
        os.utime(f"{files.object_root}/{key}", (mtime, mtime))
    append_new_objects(files, lake, [APRIL, MAY], since)
    assert_rows(lake.slice_sizes(), [(*APRIL, 3, 5, 2), EXPECTED_COUNTS[1]])
    assert mtimes_before.items() < data_file_mtimes(lake.root).items()


def test_file_and_packed_sources_return_same_edge_case_records(
    spark, odd_data, tmp_path
):
    packed_source = PackedSource(spark, odd_data)
    objects = {}
    for key, _, raw_line in read_table(spark, odd_data, "object_lines").collect():
        objects.setdefault(key, []).append(raw_line)
    manifests = {
        month: [key for _, key in packed_source.listed([month]).collect()]
        for month in MANIFESTS
    }
    file_source = FileSource(spark, *write_files(tmp_path, manifests, objects))
    requested_units = build_load_units(TESTS, MANIFESTS)
    expected = packed_source.records(packed_source.keys(requested_units)).collect()
    assert len(expected) > 50
    assert_rows(file_source.records(file_source.keys(requested_units)), expected)


def test_records_are_unchanged_when_keys_exceed_broadcast_threshold(
    spark, odd_data, monkeypatch
):
    source = PackedSource(spark, odd_data)
    expected = source.records(source.keys(build_load_units())).collect()
    monkeypatch.setattr(units, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "SMALL_KEY_ROWS", 0)
    assert_rows(source.records(source.keys(build_load_units())), expected)
    monkeypatch.setattr(groups, "BROADCAST_HASHES", 0)
    assert_rows(source.records(source.keys(build_load_units())), expected)
