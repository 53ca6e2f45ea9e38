"""Star schema: a fact table with time and report dimensions, stored per load unit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from probelake.functions.times import calendar_fields
from probelake.schemas import (
    FACT_COLUMNS,
    FACT_TABLE,
    REPORT_COLUMNS,
    REPORT_TABLE,
    TIME_ROLES,
    TIME_TABLE,
    UNIT_COLUMNS,
)


def fact_rows(records: DataFrame) -> DataFrame:
    """Return distinct facts per load unit. Rows that share an ID but differ otherwise are kept."""
    return records.select(*UNIT_COLUMNS, *FACT_COLUMNS).distinct()


def time_rows(records: DataFrame) -> DataFrame:
    """Return each unit's distinct ``TIME_ROLES`` timestamps, including null, with calendar fields."""
    timestamps_df = records.select(
        *UNIT_COLUMNS, explode(array(*TIME_ROLES)).alias("start_time")
    )
    return timestamps_df.distinct().withColumns(calendar_fields("start_time"))


def report_rows(records: DataFrame) -> DataFrame:
    """Return the distinct (report, filename) pairs per load unit."""
    return records.select(*UNIT_COLUMNS, *REPORT_COLUMNS).distinct()


def build_star(records: DataFrame) -> dict[str, DataFrame]:
    """Build the fact and dimension tables from ``records``, keyed by table name."""
    return {
        FACT_TABLE: fact_rows(records),
        TIME_TABLE: time_rows(records),
        REPORT_TABLE: report_rows(records),
    }


def deduplicate_facts(facts_df: DataFrame) -> DataFrame:
    """Deduplicate each test's stored facts across monthly loads."""
    return facts_df.select("test_name", *FACT_COLUMNS).distinct()
