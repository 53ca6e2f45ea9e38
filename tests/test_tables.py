"""Tests for replace, append and upsert on partitioned Parquet tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from probelake.operators import groups
from probelake.schemas import INT, STRING
from probelake.sources.csv_files import write_report
from probelake.sources.literals import literal_frame
from probelake.sources.tables import KeyedTable, PartitionedTable
from tests.builders import data_file_mtimes, data_folders
from tests.compare import assert_rows

FIELDS = {"shelf": STRING, "box": INT, "name": STRING, "value": INT}
EXISTING_ROWS = [
    ("a", 1, "x", 1),
    ("a", None, "y", 2),
    ("b/ %", 1, None, 3),
    ("", 2, "z", 4),
]


@pytest.fixture
def rows(spark):
    return lambda *values: literal_frame(spark, values, FIELDS)


@pytest.fixture
def table(spark, rows, tmp_path):
    keyed_table = KeyedTable(
        spark, f"{tmp_path}/table", FIELDS, ("shelf", "box"), ("shelf", "name")
    )
    keyed_table.append(rows(*EXISTING_ROWS))
    return keyed_table


def test_unwritten_table_reads_as_empty(table, tmp_path):
    unwritten_table = replace(table, path=f"{tmp_path}/other")
    assert unwritten_table.read().dtypes == table.read().dtypes
    assert unwritten_table.read().isEmpty() and unwritten_table.read([("a",)]).isEmpty()


def test_scoped_read_scans_only_requested_partitions(table):
    scoped_df = table.read([("a", None), ("b/ %", 1), ("", 2), ("c", 1)])
    assert_rows(scoped_df, EXISTING_ROWS[1:])
    assert len(scoped_df.inputFiles()) == 3


def test_replace_clears_scoped_partitions_with_no_new_rows(table, rows):
    original_mtimes = data_file_mtimes(table.path, "box=2")
    table.replace(rows(("a", 1, "new", 9)), [("a",), ("b/ %",), ("c",)])
    assert_rows(table.read(), [("a", 1, "new", 9), EXISTING_ROWS[3]])
    assert data_file_mtimes(table.path, "box=2") == original_mtimes


def test_replace_rejects_rows_outside_scope(table, rows):
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(rows(("c", 1, "stray", 9)), [("a",)])
    assert_rows(table.read(), EXISTING_ROWS)


def test_replace_with_empty_scope_is_noop(table, rows):
    original_mtimes = data_file_mtimes(table.path)
    table.replace(rows(), [])
    assert data_file_mtimes(table.path) == original_mtimes


def test_overwrite_ignores_session_partition_overwrite_mode(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.overwrite(literal_frame(session, EXISTING_ROWS[:1], FIELDS))
    assert_rows(table.read(), EXISTING_ROWS[:1])


def test_overwrite_rejects_directory_with_unexpected_contents(table, rows, tmp_path):
    for misconfigured_table in (
        replace(table, path=str(tmp_path)),
        replace(table, partition_by=("shelf",)),
    ):
        for overwrite in (
            misconfigured_table.overwrite,
            misconfigured_table.overwrite_directly,
        ):
            with pytest.raises(FileExistsError):
                overwrite(rows())
    with pytest.raises(FileExistsError):
        write_report(rows(), table.path, ["name"])
    assert_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("hashes", [groups.BROADCAST_HASHES, 0])
def test_append_new_is_idempotent_and_null_safe(table, rows, monkeypatch, hashes):
    monkeypatch.setattr(groups, "BROADCAST_HASHES", hashes)
    for _ in range(2):
        table.append_new(rows(*EXISTING_ROWS, ("a", 1, None, None)))
    assert_rows(table.read(), [*EXISTING_ROWS, ("a", 1, None, None)])


def test_append_does_not_commit_orphaned_files_from_interrupted_write(table, rows):
    (data_file,) = data_file_mtimes(table.path, "box=2")
    orphan_path = Path(
        table.path, "_temporary/0/task_1_0000_m_000000/shelf=k/box=1/part-0.parquet"
    )
    orphan_path.parent.mkdir(parents=True)
    orphan_path.write_bytes(Path(table.path, data_file).read_bytes())
    table.append(rows(EXISTING_ROWS[0]))
    assert_rows(table.read(), [*EXISTING_ROWS, EXISTING_ROWS[0]])


def test_upsert_replaces_by_key_and_rewrites_only_affected_partitions(table, rows):
    original_mtimes = data_file_mtimes(table.path, "box=2")
    changes = [("a", 1, "new", 7), ("b/ %", 1, None, 8), ("c", 5, "x", 9)]
    table.upsert(rows(*changes))
    assert_rows(table.read(), [*EXISTING_ROWS[:2], EXISTING_ROWS[3], *changes])
    assert table.spark.read.parquet(f"{table.path}/_pending/rows").isEmpty()
    assert data_file_mtimes(table.path, "box=2") == original_mtimes


def test_upsert_interrupted_after_clearing_partitions_recovers_on_retry(
    table, rows, monkeypatch
):
    def clear_then_fail(self, _df, scope):
        PartitionedTable.replace(self, rows(), scope)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "replace", clear_then_fail)
        table.upsert(rows(("a", 1, "new", 7)))
    assert_rows(table.read(), EXISTING_ROWS[1:])
    table.upsert(rows(("a", 1, "new", 7)))
    assert_rows(table.read(), [*EXISTING_ROWS, ("a", 1, "new", 7)])


def test_only_skewed_partitions_are_split_across_tasks(spark, table):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    shelf_expr = "if(id % 10 = 0, string(id % 300), 'hot') AS shelf"
    ids_df = session.range(0, 40_000, numPartitions=8)
    table.overwrite(
        ids_df.selectExpr(shelf_expr, "1 AS box", "'x' AS name", "int(id) AS value")
    )
    files = data_file_mtimes(table.path)
    row_counts = [pq.read_metadata(f"{table.path}/{name}").num_rows for name in files]
    assert sum(row_counts) == 40_000 and max(row_counts) <= 40_000 / 3
    assert len(files) < 2 * len(data_folders(table.path))
