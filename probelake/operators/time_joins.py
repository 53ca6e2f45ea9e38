"""As-of and time range joins that avoid a per-key cross product.

Both sides must use the same time column name and have no nulls in that column or the join keys.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    exists,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from probelake.functions.times import time_bucket
from probelake.operators.groups import union_by_name
from probelake.operators.skew import find_hot_keys, salted_join

# Each key's timeline is split into buckets of this width, which are sorted independently. At
# millisecond precision, neither one bucket nor a decade's list of buckets exceeds 600,000 rows.
_BUCKET_MINUTES = 10


def as_of_join(
    events_df: DataFrame,
    readings_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each distinct event to its key's latest reading at or before the event time.

    Adds the struct ``latest`` with the reading's ``time`` and ``value``, or null if there is no
    reading within ``tolerance``. Timestamp ties are resolved by taking the greatest value.
    """
    join_keys = [*keys, time_col]
    tagged_dfs = [
        events_df.select(*join_keys, lit(True).alias("asked")),
        readings_df.select(*join_keys, value_col, lit(True).alias("read")),
    ]
    reading = struct(col(time_col).alias("time"), F.max(value_col).alias("value"))
    timeline_df = (
        union_by_name(tagged_dfs)
        .groupBy(*join_keys)
        .agg(
            F.max("asked").alias("asked"), when(F.max("read"), reading).alias("reading")
        )
        .withColumn("piece", time_bucket(time_col, _BUCKET_MINUTES))
    )

    # Carry the latest reading from earlier buckets forward into each bucket. The added row has a
    # null timestamp, so it sorts first.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_forward_df = (
        timeline_df.groupBy(*keys, "piece")
        .agg(F.max("reading").alias("reading"), F.max("asked").alias("needed"))
        .withColumn("reading", F.max("reading").over(preceding_window))
        .filter(col("needed") & isnotnull("reading"))
        .drop("needed")
    )
    bucket_window = Window.partitionBy(*keys, "piece").orderBy(
        asc_nulls_first(time_col)
    )
    latest_readings_df = (
        union_by_name([timeline_df, carry_forward_df])
        .withColumn("latest", F.max("reading").over(bucket_window))
        .filter(col("asked") & (col("latest.time") >= col(time_col) - tolerance))
        .select(*join_keys, "latest")
    )
    (hot_keys,) = find_hot_keys(events_df, join_keys)
    return salted_join(
        events_df.distinct(), latest_readings_df, join_keys, hot_keys, "left"
    )


def get_time_bucket_bounds(
    df: DataFrame, keys: Sequence[str], time_col: str, minutes: int
) -> DataFrame:
    """Return the ``earliest`` and ``latest`` time per key and ``minutes``-wide bucket (``slot``)."""
    return df.groupBy(*keys, time_bucket(time_col, minutes).alias("slot")).agg(
        F.min(time_col).alias("earliest"), F.max(time_col).alias("latest")
    )


def range_semi_join(
    events_df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    minutes: int,
) -> DataFrame:
    """Return distinct events at most ``minutes`` before or after a reference row with the same key.

    The reference rows in a bucket of that width cover one contiguous interval, which extends only
    into the adjacent buckets. Each event is therefore compared with at most three intervals.
    """
    tolerance = timedelta(minutes=minutes)
    bucket = col("slot")
    interval = struct(
        (col("earliest") - tolerance).alias("start"),
        (col("latest") + tolerance).alias("end"),
    )
    intervals_df = (
        get_time_bucket_bounds(reference_df, keys, time_col, minutes)
        .withColumn("slot", explode(array(bucket - 1, bucket, bucket + 1)))
        .groupBy(*keys, "slot")
        .agg(collect_list(interval).alias("spans"))
    )
    bucketed_df = events_df.withColumn("slot", time_bucket(time_col, minutes))
    (hot_keys,) = find_hot_keys(bucketed_df, [*keys, "slot"])
    is_in_range = exists(
        "spans", lambda bounds: col(time_col).between(bounds["start"], bounds["end"])
    )
    candidates_df = salted_join(
        bucketed_df.distinct(), intervals_df, [*keys, "slot"], hot_keys
    )
    return candidates_df.filter(is_in_range).select(*events_df.columns)
