"""Pre-load audits of typed records: data quality and arrival lag."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnull,
    to_date,
    when,
)

from probelake.catalog import TESTS
from probelake.operators.measurements import filter_by_tests
from probelake.sources.dataset import read_table

# A measurement date is plausible from three years before delivery to one day after, which
# allows for late uploads and for clocks set to local time.
PLAUSIBLE_DAYS_AHEAD = (-1096, 1)


def quality_violation_conditions() -> dict[str, Column]:
    """Return the violation condition for each data quality rule. Conditions are never null."""

    def is_true(condition: Column) -> Column:
        return condition.eqNullSafe(True)

    measurement_start = col("measurement_start_time")
    test_start = col("test_start_time")
    runtime = col("test_runtime")
    return {
        "null_id": isnull("id"),
        "other_test": ~is_true(col("test_name").isin(*TESTS)),
        "null_time": measurement_start.isNull() | test_start.isNull(),
        "time_order": is_true(measurement_start < test_start),
        "future_time": is_true(to_date(measurement_start) > col("bucket_date")),
        "bad_country": ~is_true(col("probe_cc").rlike(r"\A[A-Z]{2}\z")),
        "bad_network": ~is_true(col("probe_asn").rlike(r"\AAS[0-9]+\z")),
        "bad_runtime": ~is_true((runtime >= 0) & (runtime < float("inf"))),
    }


def audit_quality(measurements: DataFrame) -> DataFrame:
    """Count the violations of each data quality rule, and the clean rows, per delivery month."""
    violations = quality_violation_conditions()
    return (
        measurements.withColumns(violations)
        .groupBy("bucket_month")
        .agg(
            count("*").alias("row_count"),
            *(count_if(rule).alias(rule) for rule in violations),
            count_if(~greatest(*violations)).alias("clean_rows"),
        )
    )


def lag_distribution(measurements: DataFrame) -> DataFrame:
    """Count measurements per test and first-arrival lag in days, with the cumulative share."""
    lag = datediff(F.min("bucket_date"), to_date("measurement_start_time"))
    test_window = Window.partitionBy("test_name")
    arrival_count = F.sum("measurement_count")
    return (
        filter_by_tests(measurements)
        .dropna(subset=["id", "measurement_start_time", "bucket_date"])
        .groupBy("test_name", "id", "measurement_start_time")
        .agg(lag.alias("lag_days"))
        .groupBy("test_name", "lag_days")
        .agg(count("*").alias("measurement_count"))
        .withColumn(
            "arrived_share",
            arrival_count.over(test_window.orderBy("lag_days"))
            / arrival_count.over(test_window),
        )
    )


def find_clock_skew(
    measurements: DataFrame, plausible_range: tuple[int, int] = PLAUSIBLE_DAYS_AHEAD
) -> DataFrame:
    """Return reports with measurements dated too far from first delivery, and the skew in days."""
    days_ahead = datediff(to_date("measurement_start_time"), "received_on")
    skew_days = when(~days_ahead.between(*plausible_range), days_ahead)
    return (
        measurements.dropna(
            subset=["report_id", "measurement_start_time", "bucket_date"]
        )
        .groupBy("report_id", "id", "measurement_start_time")
        .agg(F.min("bucket_date").alias("received_on"))
        .groupBy("report_id")
        .agg(
            F.min("received_on").alias("received_on"),
            count("*").alias("measurement_count"),
            count(skew_days).alias("wrong_count"),
            F.min(skew_days).alias("least_days_ahead"),
            F.max(skew_days).alias("most_days_ahead"),
        )
        .filter(col("wrong_count") > 0)
    )


def record_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of records that violate each data quality rule, per delivery month.

    Records that match the schema can still be invalid, and a bad month is best caught pre-load.
    """
    return audit_quality(read_table(spark, data_dir, "measurements"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test and delivery lag in days, with the cumulative share delivered.

    Shows how long to wait for late-arriving data before treating a month's figures as final.
    """
    return lag_distribution(read_table(spark, data_dir, "measurements"))


def wrong_clock_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per report with implausible timestamps, with its actual delivery date.

    These reports cause years such as 1970 and 2036 to appear in the yearly counts.
    """
    return find_clock_skew(read_table(spark, data_dir, "measurements"))
