"""Incremental loads into an existing lake: backfills, restarts and appends."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probelake.catalog import LoadUnit, build_load_units
from probelake.functions.times import timestamp_literal
from probelake.plans.loading.load import BATCH_BYTES, UnitCounts, load_units, run_load
from probelake.plans.loading.restore import restore_lake
from probelake.schemas import BOOLEAN, STRING, UNIT_COLUMNS, UNIT_FIELDS
from probelake.sources.dataset import read_table
from probelake.sources.lake import Lake, Star, count_star_rows
from probelake.sources.literals import literal_frame
from probelake.sources.object_store import UNKNOWN_SIZE
from probelake.sources.raw import PackedSource, RawSource

# Default months to backfill, and the default watermark for detecting new objects.
BACKFILL_MONTHS = ("2016-04", "2016-05", "2016-06")
LAST_RUN = datetime(2020, 1, 1)


def resume(
    source: RawSource,
    lake: Lake,
    units: Sequence[LoadUnit],
    step_bytes: int = BATCH_BYTES,
) -> list[LoadUnit]:
    """Load and return the ``units`` that never completed or whose reload was interrupted.

    A partially written unit is reloaded in all three tables.
    """
    completed = lake.log.finished(units) - lake.in_progress.units()
    if pending := [unit for unit in units if unit not in completed]:
        load_units(source, lake, pending, step_bytes)
    return pending


def append_new_objects(
    source: RawSource, lake: Lake, units: Sequence[LoadUnit], since: datetime
) -> DataFrame:
    """Append objects modified at or after ``since`` to the star tables and return the audit rows.

    Existing files are not read or rewritten, so previously loaded rows are duplicated; reports
    deduplicate on read. A failed append is not retried, as that could add more duplicates.
    Use ``resume`` to reload any partially written units.
    """

    def append_batch(star: Star, batch: UnitCounts) -> DataFrame:
        started_units = {
            unit for unit in batch if batch[unit]["object_count"]
        } - lake.in_progress.units()
        lake.in_progress.begin(started_units)
        lake.append(star)
        lake.in_progress.end(
            unit for unit in started_units if not batch[unit]["unreadable_count"]
        )
        return count_star_rows(star)

    source.require_write_times()
    lake.recover()
    is_new = (col("modified_at") >= timestamp_literal(since)) | (
        col("size_bytes") == UNKNOWN_SIZE
    )
    return run_load(
        source,
        lake,
        source.describe(source.keys(units)).filter(is_new),
        units,
        append_batch,
    )


def star_reload_months(
    spark: SparkSession, data_dir: str, months: Iterable[str] = BACKFILL_MONTHS
) -> DataFrame:
    """Reload ``months`` in a copy of the stored lake and return the new row counts per partition.

    The backfill picks up late-arriving or corrected objects without affecting other months.
    """
    lake = restore_lake(spark, data_dir)
    units = build_load_units(months=months)
    load_units(PackedSource(spark, data_dir), lake, units)
    flags = [(*unit, True) for unit in units]
    reloaded = literal_frame(spark, flags, {**UNIT_FIELDS, "reloaded": BOOLEAN})
    return (
        reloaded.join(lake.slice_sizes(), list(UNIT_COLUMNS), "full")
        .fillna(False)
        .fillna(0)
    )


def star_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the interrupted load in a copy of the stored lake and return the action per unit.

    A full load is long-running and should not have to restart from scratch after an interruption.
    """
    lake = restore_lake(spark, data_dir)
    units = build_load_units()
    lake.log.entries.append(read_table(spark, data_dir, "load_log"))
    loaded_units = set(resume(PackedSource(spark, data_dir), lake, units))
    action_rows = [
        (*unit, "loaded" if unit in loaded_units else "kept") for unit in units
    ]
    actions = literal_frame(spark, action_rows, {**UNIT_FIELDS, "action": STRING})
    return actions.join(lake.slice_sizes(units), list(UNIT_COLUMNS), "left").fillna(0)


def star_append_new_objects(
    spark: SparkSession, data_dir: str, since: datetime = LAST_RUN
) -> DataFrame:
    """Append new objects to a copy of the stored lake and return the added row counts per unit.

    This keeps the lake up to date between reloads while reading only new objects.
    """
    lake = restore_lake(spark, data_dir)
    audit = append_new_objects(
        PackedSource(spark, data_dir), lake, build_load_units(), since
    )
    added_counts = audit.filter(col("object_count") > 0).select(
        *UNIT_COLUMNS,
        col("object_count").alias("new_objects"),
        col("fact_rows").alias("facts_added"),
        col("time_rows").alias("times_added"),
        col("report_rows").alias("reports_added"),
    )
    updated_units = [
        LoadUnit(*row) for row in added_counts.select(*UNIT_COLUMNS).collect()
    ]
    return added_counts.join(
        lake.slice_sizes(updated_units), list(UNIT_COLUMNS), "left"
    ).fillna(0)
