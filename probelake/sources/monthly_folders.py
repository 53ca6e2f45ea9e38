"""Star tables stored in a separate directory for each test and month.

::

    TEST/test_table/MONTH.parquet/
    TEST/start_time_table/MONTH.parquet/year=Y/month=N/
    TEST/report_table/MONTH.parquet/

Spark's partition discovery does not support this layout, so partition values are parsed from each
file's path. This allows a single scan instead of a union of one read per month.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, regexp_extract, substring_index

from probelake.catalog import LoadUnit
from probelake.parallel import run_concurrently
from probelake.schemas import INT, STAR_FIELDS, TIME_TABLE, UNIT_FIELDS, struct_of
from probelake.sources import filesystem
from probelake.sources.lake import Lake, Star
from probelake.sources.literals import literal_frame


def _extract_partition_value(column: str) -> Column:
    """Return the integer from the innermost ``column=value`` directory in the file path, or null.

    This is evaluated per row, so a regular expression would cost far more than the scan itself.
    """
    path = col("_metadata.file_path")
    parent_dir = left(path, length(path) - length("_metadata.file_name"))
    return substring_index(
        substring_index(parent_dir, f"/{column}=", -1), "/", 1
    ).try_cast(INT)


@dataclass(frozen=True)
class MonthlyFolders:
    """Reads and writes star tables in the monthly directory layout under ``root``."""

    spark: SparkSession
    root: str

    def months(self, test_name: str, table: str) -> list[str]:
        """List the months for which ``test_name`` has a ``table`` directory."""
        names = filesystem.names_in(self.spark, f"{self.root}/{test_name}/{table}")
        return [
            name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
        ]

    def stored(self, table: str, units: Collection[LoadUnit]) -> list[LoadUnit]:
        """Return the subset of ``units`` that have a ``table`` directory."""
        months_by_test = {
            name: self.months(name, table)
            for name in {unit.test_name for unit in units}
        }
        return [
            unit
            for unit in units
            if unit.bucket_month in months_by_test[unit.test_name]
        ]

    def read(self, table: str, units: Collection[LoadUnit]) -> DataFrame:
        """Read the rows for ``units`` from a star ``table``, using the lake's schema.

        Timestamps stored as instants are returned in UTC.
        """
        fields = {**STAR_FIELDS[table], **UNIT_FIELDS}
        stored_units = self.stored(table, units)
        if not stored_units:
            return literal_frame(self.spark, [], fields)
        partition_columns = {
            name: regexp_extract(
                "_metadata.file_path", rf".*/(\w+)/{table}/([\d-]+)\.", group
            )
            for group, name in enumerate(UNIT_FIELDS, 1)
        }
        if table == TIME_TABLE:
            partition_columns |= {
                name: _extract_partition_value(name) for name in ("year", "month")
            }
        reader = self.spark.read.schema(struct_of(fields)).option(
            "recursiveFileLookup", True
        )
        paths = [
            f"{self.root}/{test_name}/{table}/{month}.parquet"
            for test_name, month in stored_units
        ]
        return reader.parquet(*paths).withColumns(partition_columns)

    def write(self, star: Star) -> None:
        """Write a lake's star tables in this layout, for consumers that expect it.

        Each table is staged in one job and its partitions are then moved into place. Fails if a
        month's directory already exists.
        """
        staging_lake = Lake(self.spark, f"{self.root}/_{uuid4().hex}")
        staging_lake.append(star)

        def move_partitions(table: str, test_name: str) -> None:
            filesystem.make_folder(
                self.spark, target_dir := f"{self.root}/{test_name}/{table}"
            )
            source_dir = f"{staging_lake.star[table].path}/test_name={test_name}"
            for name in filesystem.names_in(self.spark, source_dir):
                month = name.partition("=")[2]
                filesystem.rename(
                    self.spark, f"{source_dir}/{name}", f"{target_dir}/{month}.parquet"
                )

        pairs = [
            (table, test_name)
            for table in star
            for test_name in staging_lake.star[table].values_under(())
        ]
        run_concurrently(
            self.spark, [partial(move_partitions, *pair) for pair in pairs]
        )
