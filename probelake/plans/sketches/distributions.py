"""Approximate quantiles and heavy hitters, without a full sort or exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
)

from probelake.catalog import HTTP_REQUESTS
from probelake.operators.groups import task_group
from probelake.operators.measurements import filter_by_tests
from probelake.sources.dataset import read_table

# KLL sketch size (k). At this size, the rank error rarely exceeds 0.15%.
SKETCH_SIZE = 2000


def proportion_quantiles(
    measurements: DataFrame, percentiles: Sequence[int] = (5, 10, 25, 50, 75)
) -> DataFrame:
    """Estimate ``percentiles`` of fetched page length relative to the control, per country."""
    proportion = col("test_keys.body_proportion")
    sketch = kll_sketch_agg_double(proportion, SKETCH_SIZE).alias("sketch")
    merged = kll_merge_agg_double("sketch", SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        merged, lit([p / 100 for p in percentiles])
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "quantiles"))
    return (
        filter_by_tests(measurements, HTTP_REQUESTS)
        .filter(proportion.between(0, 1))
        .groupBy("probe_cc", task_group())
        .agg(count("*").alias("value_count"), sketch)
        .groupBy("probe_cc")
        .agg(F.sum("value_count").alias("value_count"), quantiles.alias("quantiles"))
        .select("probe_cc", "value_count", estimates.alias("percentile", "estimate"))
        .select("probe_cc", "percentile", "value_count", "estimate")
    )


def find_heavy_hitter_networks(
    measurements: DataFrame, share: float = 0.01
) -> DataFrame:
    """Find all networks with at least ``share`` of the rows, and none below ``share / 2``.

    A frequent-items sketch with ``n`` counters has an error below ``3.5 / n`` of the row count.
    It is sized to keep the error well under ``share / 4``, and the cutoff is ``0.75 * share``.
    """
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(100 / share)
    sketch = expr(f"approx_top_k_accumulate(probe_asn, {num_counters})")
    top_networks = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    return (
        measurements.filter(isnotnull("probe_asn"))
        .groupBy(task_group())
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so empty input yields no rows. A global combine would fail on it.
        .groupBy(lit("all"))
        .agg(top_networks.alias("top"), F.sum("rows").alias("total_rows"))
        .select(inline("top").alias("probe_asn", "estimated_rows"), "total_rows")
        .filter(col("estimated_rows") >= col("total_rows") * share * 0.75)
    )


def approx_body_proportion_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated page length relative to the control, per country and percentile.

    Block pages are short, so they pull the lowest percentiles down.
    """
    return proportion_quantiles(read_table(spark, data_dir, "measurements"))


def approx_heavy_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated counts for networks that account for roughly 1% or more of all records.

    These networks dominate any unweighted metric.
    """
    return find_heavy_hitter_networks(read_table(spark, data_dir, "measurements"))
