"""Standalone star-schema transforms for typed records, and reads over a range of months."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from probelake.catalog import HTTP_REQUESTS
from probelake.operators.measurements import filter_by_tests
from probelake.operators.star import fact_rows, report_rows, time_rows
from probelake.plans.loading.restore import restore_lake
from probelake.schemas import TIME_COLUMNS, TIME_TABLE
from probelake.sources.dataset import read_table
from probelake.sources.lake import Lake


def read_times(
    lake: Lake, test: str, months: Iterable[str], year: int | None = None
) -> DataFrame:
    """Read and deduplicate a test's time dimension across the given delivery ``months``.

    A calendar ``year`` prunes the read to that year's partitions. Months without data are skipped.
    """
    partitions = [
        (test, month) if year is None else (test, month, year) for month in months
    ]
    return lake.times.read(partitions).select(*TIME_COLUMNS).distinct()


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct facts per test and delivery month from typed records.

    A fact records a measurement's id, time, location and report.
    """
    return fact_rows(filter_by_tests(read_table(spark, data_dir, "measurements")))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct start times per test and delivery month, with their calendar fields.

    This is a role-playing dimension: facts reference it for measurement start and report start.
    """
    return time_rows(filter_by_tests(read_table(spark, data_dir, "measurements")))


def report_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reports and file names per test and delivery month.

    This dimension links each fact to its source upload.
    """
    return report_rows(filter_by_tests(read_table(spark, data_dir, "measurements")))


def time_month_range_read(
    spark: SparkSession,
    data_dir: str,
    test: str = HTTP_REQUESTS,
    first_month: str = "2016-01",
    last_month: str = "2017-06",
    year: int = 2016,
) -> DataFrame:
    """Restore the partitioned time table and read one test and year over a delivery month range.

    Deliveries contain timestamps from other months, so one year's rows span many deliveries.
    """
    lake = restore_lake(spark, data_dir, [TIME_TABLE])
    stored_months = lake.times.values_under((test,))
    return read_times(
        lake, test, [m for m in stored_months if first_month <= m <= last_month], year
    )
