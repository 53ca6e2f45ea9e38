"""Measurement trends over time: volume, coverage gaps and version adoption."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    try_divide,
)

from probelake.catalog import CALENDAR_MONTHS, TESTS
from probelake.functions.times import month_number, month_start, quarter_start
from probelake.operators.groups import with_group_aggregates
from probelake.operators.measurements import filter_by_tests
from probelake.operators.star import deduplicate_facts
from probelake.schemas import DATE, STRING
from probelake.sources.dataset import read_table, read_tables
from probelake.sources.literals import literal_frame


def _first_day(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def volume_trend(
    facts: DataFrame, months: Sequence[str] = CALENDAR_MONTHS
) -> DataFrame:
    """Compute monthly fact counts and trend metrics per test. ``months`` must be consecutive."""
    test_months = [(test, _first_day(month)) for test in TESTS for month in months]
    spine = literal_frame(
        facts.sparkSession, test_months, {"test_name": STRING, "month_start": DATE}
    )
    counts = (
        deduplicate_facts(filter_by_tests(facts))
        .groupBy(
            "test_name", month_start("measurement_start_time").alias("month_start")
        )
        .agg(F.count("*").alias("fact_count"))
    )
    count = col("fact_count")
    window = Window.partitionBy("test_name").orderBy("month_start")
    trend_columns = {
        "month_change": count - lag(count).over(window),
        "year_ratio": try_divide(count, lag(count, 12).over(window)),
        "running_total": F.sum(count).over(window),
    }
    return (
        spine.join(counts, spine.columns, "left").fillna(0).withColumns(trend_columns)
    )


def coverage_gaps(
    facts: DataFrame, countries: DataFrame, months: Sequence[str] = CALENDAR_MONTHS
) -> DataFrame:
    """Find month ranges with no facts per country and test. ``months`` must be consecutive.

    Gaps are detected between successive covered months. Every known country gets a sentinel month
    on either side of the period, so leading and trailing gaps need no special handling.
    """
    start = _first_day(months[0])
    end = _first_day(months[-1])
    month = col("month")
    known_countries = (
        countries.select(col("alpha_2").alias("probe_cc")).dropna().distinct()
    )
    covered_months = (
        filter_by_tests(facts)
        .select(
            "probe_cc",
            "test_name",
            month_start("measurement_start_time").alias("month"),
        )
        .filter(month.between(start, end))
        .distinct()
        .join(known_countries, "probe_cc")
    )
    sentinel_months = array(add_months(lit(start), -1), add_months(lit(end), 1))
    sentinels = known_countries.withColumn("test_name", explode(lit(list(TESTS))))
    sentinels = sentinels.withColumn("month", explode(sentinel_months))
    next_covered = lead(month).over(
        Window.partitionBy("probe_cc", "test_name").orderBy(month)
    )
    gaps = covered_months.unionByName(sentinels).select(
        "probe_cc",
        "test_name",
        add_months(month, 1).alias("first_month"),
        add_months(next_covered, -1).alias("last_month"),
        (month_number(next_covered) - month_number(month) - 1).alias("month_count"),
    )
    return gaps.filter(col("month_count") > 0)


def version_shares(measurements: DataFrame) -> DataFrame:
    """Compute each version's share of the reports started per test and quarter."""
    count = col("report_count")
    counts = (
        filter_by_tests(measurements)
        .filter(isnotnull("report_id") & isnotnull("test_start_time"))
        .groupBy("test_name", "test_version", "report_id")
        .agg(quarter_start(F.min("test_start_time")).alias("quarter_start"))
        .groupBy("test_name", "quarter_start", "test_version")
        .agg(F.count("*").alias("report_count"))
    )
    group_keys = ["test_name", "quarter_start"]
    return with_group_aggregates(
        counts, group_keys, total=F.sum(count), most=F.max(count)
    ).select(
        *counts.columns,
        (count / col("total")).alias("share"),
        (count == col("most")).alias("is_leader"),
    )


def monthly_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fact counts per test, with month-over-month and year-over-year comparisons.

    Months with no facts are included so that drops in volume are as visible as growth.
    """
    return volume_trend(read_table(spark, data_dir, "lake_facts"))


def country_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country, test and range of consecutive months with no facts.

    No claim about blocking can be made for these periods.
    """
    return coverage_gaps(*read_tables(spark, data_dir, "lake_facts", "country_codes"))


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reports per test, quarter and version, flagging the most used versions.

    Shows how long old versions stay in use, and therefore how long their bugs affect results.
    """
    return version_shares(read_table(spark, data_dir, "measurements"))
