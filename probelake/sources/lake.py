"""Storage layout of the star-schema lake.

::

    test_table/test_name=T/bucket_month=M/
    start_time_table/test_name=T/bucket_month=M/year=Y/month=N/
    report_table/test_name=T/bucket_month=M/
    load_log/  load_audit/  skipped_objects/  _in_progress/

A *slice* is the partition of a star table for one load unit (a test and delivery month).
"""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from probelake.catalog import LoadUnit
from probelake.operators.groups import sum_by_key
from probelake.parallel import run_concurrently
from probelake.schemas import (
    FACT_TABLE,
    LONG,
    REPORT_TABLE,
    STAR_FIELDS,
    STRING,
    TIME,
    TIME_TABLE,
    UNIT_COLUMNS,
    UNIT_FIELDS,
)
from probelake.sources.load_log import ENTRY_FIELDS, InProgressTracker, LoadLog
from probelake.sources.tables import PartitionedTable, Table

# Star table DataFrames, keyed by table name.
Star = Mapping[str, DataFrame]

# Maps each star table to the audit column that holds its row count.
SIZE_COLUMNS = {
    FACT_TABLE: "fact_rows",
    TIME_TABLE: "time_rows",
    REPORT_TABLE: "report_rows",
}

AUDIT_FIELDS = {
    **UNIT_FIELDS,
    "key_count": LONG,
    "object_count": LONG,
    "absent_count": LONG,
    "unreadable_count": LONG,
    "record_count": LONG,
    **dict.fromkeys(SIZE_COLUMNS.values(), LONG),
    "logged_at": TIME,
}
_SKIPPED_FIELDS = {
    **UNIT_FIELDS,
    "object_key": STRING,
    "reason": STRING,
    "logged_at": TIME,
}


def count_star_rows(star: Star) -> DataFrame:
    """Count the rows in each star table per load unit, omitting units with no rows."""
    count_dfs = [
        df.select(*UNIT_COLUMNS, lit(1).alias(SIZE_COLUMNS[name]))
        for name, df in star.items()
    ]
    return sum_by_key(count_dfs, UNIT_COLUMNS)


class Lake:
    """The tables under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        def build_star_table(name: str, *subpartitions: str) -> PartitionedTable:
            fields = {**STAR_FIELDS[name], **UNIT_FIELDS}
            return PartitionedTable(
                spark, f"{root}/{name}", fields, (*UNIT_COLUMNS, *subpartitions)
            )

        self.spark = spark
        self.root = root
        self.facts = build_star_table(FACT_TABLE)
        self.times = build_star_table(TIME_TABLE, "year", "month")
        self.reports = build_star_table(REPORT_TABLE)
        self.star = {
            FACT_TABLE: self.facts,
            TIME_TABLE: self.times,
            REPORT_TABLE: self.reports,
        }
        self.log = LoadLog(Table(spark, f"{root}/load_log", ENTRY_FIELDS))
        self.audit = Table(spark, f"{root}/load_audit", AUDIT_FIELDS)
        self.skipped_objects = Table(spark, f"{root}/skipped_objects", _SKIPPED_FIELDS)
        self.in_progress = InProgressTracker(spark, f"{root}/_in_progress")

    def append(self, star: Star) -> None:
        """Append rows to the star tables as new files, without reading existing data."""
        append_tasks = [
            partial(self.star[name].append, df) for name, df in star.items()
        ]
        run_concurrently(self.spark, append_tasks)

    def recover(self) -> None:
        """Complete any interrupted rewrite of a star table."""
        for table in self.star.values():
            table.recover()

    def read_star(self, units: Collection[LoadUnit] | None = None) -> list[DataFrame]:
        """Read the fact, time and report tables, optionally restricted to ``units``."""
        return run_concurrently(
            self.spark, [partial(table.read, units) for table in self.star.values()]
        )

    def slice_sizes(self, units: Collection[LoadUnit] | None = None) -> DataFrame:
        """Return each star table's row count per load unit, optionally restricted to ``units``."""
        return count_star_rows(dict(zip(self.star, self.read_star(units))))
