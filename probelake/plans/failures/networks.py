"""Network-level failure analysis: streaks, fallbacks and outliers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    least,
    sqrt,
    to_date,
    try_divide,
    when,
)

from probelake.catalog import MEEK, VANILLA_TOR
from probelake.operators.groups import with_group_aggregates
from probelake.operators.measurements import (
    NETWORK_KEYS,
    SERIES_KEYS,
    count_failures,
    filter_by_tests,
    outcomes,
    select_verdicts,
)
from probelake.operators.runs import assign_run_ids
from probelake.operators.time_joins import as_of_join
from probelake.sources.dataset import read_table

FALLBACK_LOOKBACK = timedelta(hours=24)


def find_failure_streaks(measurements: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of days on which a test mostly failed on a network, ignoring days without data."""
    day = to_date("measurement_start_time").alias("day")
    daily_counts = count_failures(
        outcomes(measurements), *SERIES_KEYS, day
    ).withColumns(
        {
            "bad": col("failure_count") * 2 > col("outcome_count"),
            "next_day": lead("day").over(
                Window.partitionBy(*SERIES_KEYS).orderBy("day")
            ),
        }
    )
    next_observed_day = F.max("next_day")
    return (
        assign_run_ids(daily_counts, SERIES_KEYS, "day", "bad")
        .filter("bad")
        .groupBy(*SERIES_KEYS, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("bad_days"),
            F.sum("outcome_count").alias("outcome_count"),
            F.sum("failure_count").alias("failure_count"),
            when(next_observed_day > F.max("day"), next_observed_day).alias(
                "recovered_on"
            ),
        )
        .filter(col("bad_days") >= min_days)
        .drop("run")
    )


def fallback_states(
    measurements: DataFrame, lookback: timedelta = FALLBACK_LOOKBACK
) -> DataFrame:
    """Join each vanilla_tor failure to its network's latest meek result within ``lookback``."""
    verdicts = select_verdicts(measurements).withColumnRenamed(
        "measurement_start_time", "at"
    )
    tor_failures = (
        filter_by_tests(verdicts, VANILLA_TOR)
        .filter(~col("ok"))
        .select("id", *NETWORK_KEYS, "at")
    )
    return as_of_join(
        tor_failures,
        filter_by_tests(verdicts, MEEK),
        NETWORK_KEYS,
        "at",
        "ok",
        lookback,
    ).select(
        "id",
        *NETWORK_KEYS,
        col("at").alias("failed_at"),
        col("latest.time").alias("fallback_at"),
        col("latest.value").alias("fallback_ok"),
    )


def peer_z_scores(measurements: DataFrame, min_outcomes: int = 5) -> DataFrame:
    """Run a two-proportion z-test of each network against the rest of its country, per test."""
    outcome_count = col("outcome_count")
    failure_count = col("failure_count")
    counts = count_failures(outcomes(measurements), *SERIES_KEYS)
    counts = with_group_aggregates(
        counts,
        ["test_name", "probe_cc"],
        all=F.sum(outcome_count),
        all_failures=F.sum(failure_count),
    )
    peer_count = col("all") - outcome_count
    pooled_rate = col("all_failures") / col("all")
    rate = failure_count / outcome_count
    peer_rate = (col("all_failures") - failure_count) / peer_count
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / outcome_count + 1 / peer_count)
    )
    return counts.filter(least(outcome_count, peer_count) >= min_outcomes).select(
        *SERIES_KEYS,
        outcome_count,
        rate.alias("failure_rate"),
        peer_count.alias("peer_count"),
        peer_rate.alias("peer_rate"),
        try_divide(rate - peer_rate, standard_error).alias("z_score"),
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of days on which a test mostly failed on a network, with its recovery date.

    A single failing day is noise, but several in a row are worth investigating.
    """
    return find_failure_streaks(read_table(spark, data_dir, "measurements"))


def fallback_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vanilla_tor failure with its network's latest meek result in the prior 24 hours.

    Shows whether users who could not connect had a working fallback.
    """
    return fallback_states(read_table(spark, data_dir, "measurements"))


def network_failure_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a failure rate z-score per test and network, against the country's other networks.

    A high score suggests operator-level blocking; failures without one suggest state-level blocking.
    """
    return peer_z_scores(read_table(spark, data_dir, "measurements"))
