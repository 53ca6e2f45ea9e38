"""Results of the four censorship circumvention tests."""

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    struct,
    substring_index,
    translate,
    trim,
    try_divide,
    when,
    year,
)

from probelake.catalog import MEEK, PSIPHON, TOR, VANILLA_TOR
from probelake.functions.verdicts import derived_verdict
from probelake.operators.groups import with_group_aggregates
from probelake.operators.measurements import filter_by_tests
from probelake.sources.dataset import read_table

# Maps each tool's scorecard column prefix to its test name.
TOOLS = {"meek": MEEK, "psiphon": PSIPHON, "tor": TOR, "vanilla_tor": VANILLA_TOR}

# Target types that the tor test tries to reach.
TARGET_KINDS = ("dir_port", "obfs4", "or_port_dirauth", "or_port")


def scorecard(measurements: DataFrame) -> DataFrame:
    """Compute each tool's verdict count and success rate per country and year."""
    aggregates = []
    for tool, test in TOOLS.items():
        success = when(col("test_name") == test, col("ok").cast("int"))
        aggregates += [
            count(success).alias(f"{tool}_count"),
            avg(success).alias(f"{tool}_rate"),
        ]
    return (
        filter_by_tests(measurements, *TOOLS.values())
        .withColumn("ok", derived_verdict())
        .select("id", "test_name", "probe_cc", "measurement_start_time", "ok")
        .filter(isnotnull("ok") & isnotnull("measurement_start_time"))
        .distinct()
        .groupBy("probe_cc", year("measurement_start_time").alias("year"))
        .agg(*aggregates)
    )


def failure_reasons(measurements: DataFrame) -> DataFrame:
    """Count psiphon failures by country and reason (the failure text before the first colon)."""
    prefix = trim(substring_index("test_keys.failure", ":", 1))
    reason = translate(prefix, string.ascii_uppercase, string.ascii_lowercase)
    reason = when(prefix == "", "unspecified").otherwise(reason)
    counts = (
        filter_by_tests(measurements, PSIPHON)
        .filter(isnotnull("test_keys.failure"))
        .select("id", "probe_cc", "probe_asn", reason.alias("reason"))
        .distinct()
        .groupBy("probe_cc", "reason")
        .agg(
            count("*").alias("failure_count"),
            count_distinct("probe_asn").alias("network_count"),
        )
    )
    share = (col("failure_count") / col("total")).alias("share")
    counts_with_totals = with_group_aggregates(
        counts, ["probe_cc"], total=F.sum("failure_count")
    )
    return counts_with_totals.select(*counts.columns, share)


def target_reachability(measurements: DataFrame) -> DataFrame:
    """Count attempted and reachable tor targets per country and target type.

    Invalid readings, such as more targets reached than tried, only count towards ``skipped_count``.
    """
    target_structs = [
        struct(
            lit(kind).alias("target_kind"),
            col(f"test_keys.{kind}_total").alias("total"),
            col(f"test_keys.{kind}_accessible").alias("accessible"),
        )
        for kind in TARGET_KINDS
    ]
    total = col("total")
    accessible = col("accessible")
    is_valid = ((total > 0) & accessible.between(0, total)).eqNullSafe(True)
    return (
        filter_by_tests(measurements, TOR)
        .select("id", "probe_cc", inline(array(*target_structs)))
        .distinct()
        .groupBy("probe_cc", "target_kind")
        .agg(
            count_if(is_valid).alias("valid_count"),
            count_if(~is_valid).alias("skipped_count"),
            F.sum(when(is_valid, total).otherwise(0)).alias("tried"),
            F.sum(when(is_valid, accessible).otherwise(0)).alias("reached"),
            count_if(is_valid & (accessible == 0)).alias("none_reached"),
        )
        .withColumn("reach_rate", try_divide("reached", "tried"))
    )


def bootstrap_funnel(measurements: DataFrame) -> DataFrame:
    """Count vanilla_tor attempts that reach and end at each stage, per country and transport."""
    window = Window.partitionBy("probe_cc", "transport_name")
    ended_sum = F.sum("ended_here")
    return (
        filter_by_tests(measurements, VANILLA_TOR)
        .select("id", "probe_cc", "test_keys.transport_name", "test_keys.tor_progress")
        .filter(col("tor_progress").between(0, 100))
        .distinct()
        .groupBy("probe_cc", "transport_name", "tor_progress")
        .agg(count("*").alias("ended_here"))
        .withColumn("reached", ended_sum.over(window.orderBy(desc("tor_progress"))))
        .withColumn("reached_share", col("reached") / ended_sum.over(window))
    )


def circumvention_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attempt counts and success rates for the four tools per country and year.

    Helps decide which tool to recommend in each country.
    """
    return scorecard(read_table(spark, data_dir, "measurements"))


def psiphon_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each psiphon failure reason's count and share of failures per country.

    Timeouts, resets and failed lookups each indicate a different type of interference.
    """
    return failure_reasons(read_table(spark, data_dir, "measurements"))


def tor_target_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of attempted and reachable tor targets per country and target type.

    Censors often block the public directory but not the bridges, or vice versa.
    """
    return target_reachability(read_table(spark, data_dir, "measurements"))


def tor_bootstrap_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of attempts reaching each bootstrap stage per country and transport.

    The stage where attempts drop off indicates which step is being interfered with.
    """
    return bootstrap_funnel(read_table(spark, data_dir, "measurements"))
