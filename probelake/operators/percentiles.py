"""Exact percentiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    floor,
    isnotnull,
    log1p,
    signum,
    spark_partition_id,
    when,
)

from probelake.operators.groups import join_null_safe
from probelake.scratch import checkpoint_dataframe, stage_as_parquet

# Log-scale bucket resolution: each bucket has a relative width of about 1 / _FINENESS.
_FINENESS = 50


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute each group's ``size`` and nearest-rank percentiles of ``value_col`` (``p50``, etc.).

    To avoid collecting a group in one task, the distinct values, which must be finite, are
    range-partitioned and then split into log-scale buckets. Cumulative counts identify the ranges
    that contain a target rank, and only those ranges are sorted.
    """
    log_bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * _FINENESS)
    value_counts_df = checkpoint_dataframe(
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
        .repartitionByRange(*keys, value_col)
        .withColumn("range", spark_partition_id().cast("long") * 2**32 + log_bucket)
    )

    def contains_percentile(percentile: int) -> Column:
        rank = expr(f"(size * {percentile:d} + 99) div 100")
        return rank.between(col("before") + 1, col("before") + col("rows"))

    group_window = Window.partitionBy(*keys)
    ranges_df = (
        value_counts_df.groupBy(*keys, "range")
        .agg(F.sum("rows").alias("rows"))
        .withColumn("size", F.sum("rows").over(group_window))
        .withColumn(
            "before", F.sum("rows").over(group_window.orderBy("range")) - col("rows")
        )
        .filter(array_contains(array(*map(contains_percentile, percentiles)), True))
        .drop("rows")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*keys, "range").orderBy(value_col)
    )
    percentile_exprs = [
        F.max(when(contains_percentile(p), col(value_col))).alias(f"p{p}")
        for p in percentiles
    ]
    return (
        join_null_safe(
            value_counts_df, stage_as_parquet(ranges_df, "ranges"), [*keys, "range"]
        )
        .withColumn("before", col("before") + cumulative_count - col("rows"))
        .groupBy(*keys, "size")
        .agg(*percentile_exprs)
    )
