"""Restore a lake from star tables stored in a different layout."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import SparkSession

from probelake.catalog import LoadUnit
from probelake.operators.measurements import filter_by_tests
from probelake.parallel import run_concurrently
from probelake.schemas import STAR_TABLES
from probelake.scratch import new_scratch_path
from probelake.sources.dataset import STAR_EXPORTS, read_table
from probelake.sources.lake import Lake
from probelake.sources.monthly_folders import MonthlyFolders


def import_monthly_folders(
    source: MonthlyFolders, lake: Lake, units: Collection[LoadUnit]
) -> None:
    """Copy the rows of each unit's ``source`` folder unchanged into its lake partition.

    Partitions are overwritten, so the import is idempotent. Those without a folder are untouched.
    """

    def copy_table(table: str) -> None:
        if available_units := source.stored(table, units):
            lake.star[table].replace(
                source.read(table, available_units), available_units
            )

    run_concurrently(lake.spark, [partial(copy_table, table) for table in STAR_TABLES])


def restore_lake(
    spark: SparkSession,
    data_dir: str,
    tables: Collection[str] = STAR_TABLES,
    test: str | None = None,
) -> Lake:
    """Create a writable lake from a dataset's star ``tables``, optionally filtered to one test."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    exports = {
        table: read_table(spark, data_dir, STAR_EXPORTS[table]) for table in tables
    }
    lake.append(
        {
            table: filter_by_tests(exports[table], test) if test else exports[table]
            for table in tables
        }
    )
    return lake
