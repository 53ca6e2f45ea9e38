"""Reports that join the star schema on its other two keys: test start time and report ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from probelake.operators.skew import find_hot_keys, salted_join
from probelake.operators.star import deduplicate_facts
from probelake.sources.dataset import read_tables


def count_by_start_hour(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Count facts and reports by test and by test start weekday and hour from ``times``."""
    join_keys = ["test_start_time", "test_name"]
    fact_counts = deduplicate_facts(facts).groupBy(*join_keys, "report_id").count()
    hours = times.withColumnRenamed("start_time", "test_start_time")
    hours = hours.select(*join_keys, "weekday", "hour").distinct()
    return (
        salted_join(fact_counts, hours, join_keys, *find_hot_keys(facts, join_keys))
        .groupBy("test_name", "weekday", "hour")
        .agg(
            F.sum("count").alias("fact_count"),
            count_distinct("report_id").alias("report_count"),
        )
    )


def summarise_reports(facts: DataFrame, reports: DataFrame) -> DataFrame:
    """Summarise the size, time span and files of each report present in both tables."""
    report_keys = ["report_id", "test_name"]
    fact_stats = (
        deduplicate_facts(facts)
        .groupBy(*report_keys)
        .agg(
            count("*").alias("fact_count"),
            count_distinct("probe_asn").alias("network_count"),
            F.min("measurement_start_time").alias("first_at"),
            F.max("measurement_start_time").alias("last_at"),
        )
    )
    file_stats = reports.groupBy(*report_keys).agg(
        count_distinct("report_filename").alias("file_count"),
        F.min("report_filename").alias("first_filename"),
    )
    summary = fact_stats.join(file_stats, report_keys)
    return summary.select("test_name", *summary.drop("test_name").columns)


def start_weekday_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact and report counts per test, start weekday and start hour.

    Sharp peaks indicate scheduled probes, while a daily curve indicates manual runs.
    """
    return count_by_start_hour(
        *read_tables(spark, data_dir, "lake_facts", "lake_times")
    )


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored report's fact and network counts, measurement time range and files.

    Helps identify reports that are unusually large, long-running or spread across networks.
    """
    return summarise_reports(
        *read_tables(spark, data_dir, "lake_facts", "lake_reports")
    )
