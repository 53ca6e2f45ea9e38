"""Purge expired facts from the lake, along with the dimension rows they leave orphaned."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, every, explode

from probelake.catalog import LoadUnit
from probelake.functions.times import timestamp_literal
from probelake.operators.groups import sum_by_key, join_null_safe
from probelake.parallel import run_concurrently
from probelake.plans.loading.restore import restore_lake
from probelake.schemas import LONG, TIME_ROLES, UNIT_COLUMNS, UNIT_FIELDS
from probelake.scratch import stage_as_parquet
from probelake.sources.lake import Lake
from probelake.sources.literals import literal_frame
from probelake.sources.tables import PartitionedTable

# Default cutoff: facts measured before this time are deleted.
RETENTION_CUTOFF = datetime(2016, 1, 1)

_DELETED_COUNT_COLUMNS = ("facts_deleted", "times_deleted", "reports_deleted")


def _count_by_partition(df: DataFrame) -> Counter[LoadUnit]:
    counts = df.groupBy(*UNIT_COLUMNS).count().collect()
    return Counter({LoadUnit(test, month): count for test, month, count in counts})


def _purge_dimension(
    table: PartitionedTable,
    key: str,
    roles: Sequence[str],
    facts: DataFrame,
    is_old: Column,
) -> Counter[LoadUnit]:
    """Delete rows whose ``key`` only expired facts in their partition reference via ``roles``."""
    join_keys = [*UNIT_COLUMNS, key]
    foreign_key = explode(array(*roles)).alias(key)
    references = facts.select(*UNIT_COLUMNS, foreign_key, is_old.alias("is_old"))
    orphans = (
        references.groupBy(*join_keys)
        .agg(every("is_old").alias("is_old"))
        .filter("is_old")
    )
    orphans = stage_as_parquet(orphans.drop("is_old"), "orphans")
    deleted_counts = _count_by_partition(
        join_null_safe(
            table.read(_count_by_partition(orphans)), orphans, join_keys, "left_semi"
        )
    )
    table.rewrite(
        join_null_safe(table.read(deleted_counts), orphans, join_keys, "left_anti"),
        deleted_counts,
    )
    return deleted_counts


def purge(lake: Lake, cutoff: datetime) -> DataFrame:
    """Delete facts measured before ``cutoff`` and count deleted and retained rows per partition.

    Facts with a null time and already unreferenced dimension rows are retained. Unaffected
    partitions are not rewritten. Facts are deleted last, so an interrupted purge is safe to rerun.
    """
    lake.recover()
    is_old = (col("measurement_start_time") < timestamp_literal(cutoff)).eqNullSafe(
        True
    )
    facts_deleted = _count_by_partition(lake.facts.read().filter(is_old))
    affected_facts = lake.facts.read(facts_deleted)
    purge_tasks = [
        partial(
            _purge_dimension,
            lake.times,
            "start_time",
            TIME_ROLES,
            affected_facts,
            is_old,
        ),
        partial(
            _purge_dimension,
            lake.reports,
            "report_id",
            ["report_id"],
            affected_facts,
            is_old,
        ),
    ]
    times_deleted, reports_deleted = run_concurrently(lake.spark, purge_tasks)
    lake.facts.rewrite(affected_facts.filter(~is_old), facts_deleted)
    rows = [
        (*unit, facts_deleted[unit], times_deleted[unit], reports_deleted[unit])
        for unit in facts_deleted
    ]
    deleted_counts = literal_frame(
        lake.spark, rows, UNIT_FIELDS | dict.fromkeys(_DELETED_COUNT_COLUMNS, LONG)
    )
    return sum_by_key([deleted_counts, lake.slice_sizes()], UNIT_COLUMNS)


def star_retention_purge(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Purge a copy of the stored lake and return deleted and retained row counts per partition.

    Enforces a retention period while preserving referential integrity for the remaining facts.
    """
    return purge(restore_lake(spark, data_dir), cutoff)
