"""Network activity metrics: cohort retention, rolling counts and testing sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    isnotnull,
    lead,
    least,
    lit,
    months_between,
    stack,
    to_date,
)

from probelake.functions.times import quarter_start
from probelake.operators.measurements import NETWORK_KEYS, SERIES_KEYS
from probelake.operators.runs import sessionize
from probelake.sources.dataset import read_table

ACTIVE_DAYS = 30
SESSION_GAP_MINUTES = 30


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute quarterly retention for cohorts of networks first seen in the same quarter."""
    first_quarter = F.min("quarter").over(Window.partitionBy("probe_asn"))
    quarters_since = (months_between("quarter", "cohort_start") / 3).cast("int")
    # Every member is active in the cohort's first quarter, so the maximum is the cohort size.
    cohort_size = F.max("active_networks").over(Window.partitionBy("cohort_start"))
    return (
        facts.filter(isnotnull("probe_asn") & isnotnull("measurement_start_time"))
        .select("probe_asn", quarter_start("measurement_start_time").alias("quarter"))
        .distinct()
        .withColumn("cohort_start", first_quarter)
        .groupBy("cohort_start", quarters_since.alias("quarters_since"))
        .agg(count("*").alias("active_networks"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_networks") / col("cohort_size"))
    )


def active_networks(measurements: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Count distinct networks per country for each day with data and over the trailing ``days``.

    A network emits +1 on each active day, and -1 when it is next active or its window expires.
    The running sum of these deltas gives the exact count without collecting sets of networks.
    """
    day = col("day")
    network_days = measurements.select(
        *NETWORK_KEYS, to_date("measurement_start_time").alias("day")
    )
    next_active_day = lead(day).over(Window.partitionBy(*NETWORK_KEYS).orderBy(day))
    deltas = stack(lit(2), day, lit(1), col("leaves"), lit(-1))
    rolling_count = F.sum("change").over(
        Window.partitionBy("probe_cc").orderBy("measured_on")
    )
    return (
        network_days.dropna()
        .distinct()
        .withColumn("leaves", least(next_active_day, date_add(day, days)))
        .select("probe_cc", deltas.alias("measured_on", "step"))
        .groupBy("probe_cc", "measured_on")
        .agg(
            count_if(col("step") > 0).alias("networks_today"),
            F.sum("step").alias("change"),
        )
        .withColumn(f"networks_{days}d", rolling_count)
        .filter(col("networks_today") > 0)
        .drop("change")
    )


def sessionise_measurements(
    measurements: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each network's sessions across reports and tests, with time ranges and counts."""
    required_columns = [*SERIES_KEYS, "measurement_start_time"]
    events = (
        measurements.select("id", *required_columns)
        .dropna(subset=required_columns)
        .distinct()
    )
    sessions = sessionize(
        events, NETWORK_KEYS, "measurement_start_time", "test_name", gap_minutes
    )
    return sessions.withColumnsRenamed(
        {"event_count": "measurement_count", "kind_count": "test_count"}
    )


def network_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cohort and active quarter, with the number of retained networks.

    This distinguishes sustained coverage from campaigns that add probes for only a few weeks.
    """
    return cohort_retention(read_table(spark, data_dir, "lake_facts"))


def rolling_active_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 30-day active network counts per country and day with data.

    A country's results are more reliable when more networks are active.
    """
    return active_networks(read_table(spark, data_dir, "measurements"))


def network_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per network measurement session, using a 30-minute inactivity timeout.

    A session is often uploaded as several reports, and is the natural unit of activity.
    """
    return sessionise_measurements(read_table(spark, data_dir, "measurements"))
