"""Run detection (gaps and islands) and sessionization.

Window functions here only run on data pre-aggregated by day, month or time bucket. Partition size
is therefore bounded by the time range, regardless of how many measurements a key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lag

from probelake.functions.times import time_bucket


def assign_run_ids(
    periods_df: DataFrame, keys: Sequence[str], period_col: str, value_col: str
) -> DataFrame:
    """Add a per-key ``run`` ID that increments when ``value_col`` differs from the prior period."""
    window = Window.partitionBy(*keys).orderBy(period_col)
    has_changed = ~col(value_col).eqNullSafe(lag(value_col).over(window))
    return periods_df.withColumn("run", count_if(has_changed).over(window))


def sessionize(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    kind_col: str,
    gap_minutes: int,
) -> DataFrame:
    """Group each key's events into sessions separated by more than ``gap_minutes`` of inactivity.

    Returns ``first_at``, ``last_at``, ``event_count`` and ``kind_count`` (the distinct count of
    ``kind_col``). Events within a time bucket as wide as the gap always share a session, so they
    are pre-aggregated per bucket and only the aggregates are sorted. With a 30-minute gap, a key
    has at most 17,568 buckets per kind and year.
    """
    buckets_df = events_df.groupBy(
        *keys, kind_col, time_bucket(time_col, gap_minutes)
    ).agg(
        F.min(time_col).alias("first_at"),
        F.max(time_col).alias("last_at"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(*keys).orderBy("first_at", kind_col)
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_at") > previous_end + timedelta(minutes=gap_minutes)
    return (
        buckets_df.withColumn("session", count_if(is_new_session).over(window))
        .groupBy(*keys, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("events").alias("event_count"),
            count_distinct(kind_col).alias("kind_count"),
        )
        .drop("session")
    )
