"""Test runtime statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probelake.operators.measurements import filter_by_tests
from probelake.operators.percentiles import exact_percentiles
from probelake.sources.dataset import read_table


def runtime_profile(
    measurements: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact ``percentiles`` (below 100) and max of valid runtimes per test and version."""
    group_keys = ["test_name", "test_version"]
    runtime = col("test_runtime")
    valid_runs = (
        filter_by_tests(measurements)
        .filter((runtime >= 0) & (runtime < float("inf")))
        .select("id", *group_keys, runtime)
        .distinct()
    )
    profile = exact_percentiles(
        valid_runs, group_keys, "test_runtime", [*percentiles, 100]
    )
    return profile.withColumnsRenamed(
        {"size": "measurement_count", "p100": "max_runtime"}
    )


def runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact runtime percentiles and the maximum runtime per test and version.

    Intermittent hangs in a release show up in the tail long before they affect the mean.
    """
    return runtime_profile(read_table(spark, data_dir, "measurements"))
