"""Results of ``http_requests``, which compares a fetched page with a control copy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnotnull,
    lit,
    posexplode,
    when,
    year,
)

from probelake.catalog import HTTP_REQUESTS
from probelake.operators.measurements import filter_by_tests
from probelake.sources.dataset import read_table

THRESHOLD_PERCENTS = tuple(range(50, 100, 5))


def mismatch_rates(measurements: DataFrame) -> DataFrame:
    """Compute the body length mismatch rate and mean body proportion per country and year."""
    is_match = col("body_length_match")
    proportion = col("body_proportion")
    result_columns = ("test_keys.body_length_match", "test_keys.body_proportion")
    return (
        filter_by_tests(measurements, HTTP_REQUESTS)
        .filter(isnotnull("measurement_start_time"))
        .select("id", "probe_cc", "measurement_start_time", *result_columns)
        .distinct()
        .groupBy("probe_cc", year("measurement_start_time").alias("year"))
        .agg(
            count_if(is_match).alias("match_count"),
            count_if(~is_match).alias("mismatch_count"),
            count_if(is_match.isNull()).alias("unknown_count"),
            avg((~is_match).cast("int")).alias("mismatch_rate"),
            avg(when(proportion.between(0, 1), proportion)).alias("mean_proportion"),
        )
    )


def sweep_thresholds(
    measurements: DataFrame, threshold_percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Count the verdicts each alternative threshold would give, per ``factor`` used by probes.

    Pages are pre-aggregated by the number of thresholds they exceed, so the sweep explodes a few
    aggregate rows rather than every page.
    """
    threshold_percents = sorted(set(threshold_percents))
    is_match = col("body_length_match")
    proportion = col("body_proportion")
    num_exceeded = sum(
        (proportion > percent / 100).cast("int") for percent in threshold_percents
    )
    would_match = col("position") < col("passed")
    conditions = {
        "judged": lit(True),
        "mismatches": ~would_match,
        "newly_flagged": is_match & ~would_match,
        "newly_cleared": ~is_match & would_match,
    }
    page_count = col("count")
    return (
        filter_by_tests(measurements, HTTP_REQUESTS)
        .select("id", "test_keys.*")
        .select("id", is_match, proportion, "factor")
        .filter(
            is_match.isNotNull()
            & proportion.between(0, 1)
            & col("factor").between(0, 1)
        )
        .distinct()
        .groupBy("factor", is_match, num_exceeded.alias("passed"))
        .count()
        .select(
            "*",
            posexplode(lit(threshold_percents)).alias("position", "threshold_percent"),
        )
        .groupBy("factor", "threshold_percent")
        .agg(
            *(
                F.sum(page_count * cond.cast("int")).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def http_body_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which fetched pages differ from their control, per country and year.

    A body length mismatch is the first sign of a block page.
    """
    return mismatch_rates(read_table(spark, data_dir, "measurements"))


def http_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of changed verdicts per original and alternative threshold.

    Shows how sensitive the mismatch rates are to the choice of threshold.
    """
    return sweep_thresholds(read_table(spark, data_dir, "measurements"))
