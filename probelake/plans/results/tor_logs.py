"""Analyses of ``vanilla_tor`` bootstrap logs.

Each log is fully parsed on the map side. Only the extracted matches are shuffled, along with a
digest used to deduplicate redelivered logs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    posexplode_outer,
    sort_array,
    zeroifnull,
)

from probelake.catalog import VANILLA_TOR
from probelake.functions.tor_logs import (
    log_digest,
    extract_stage_times,
    extract_warning_templates,
)
from probelake.operators.measurements import filter_by_tests
from probelake.sources.dataset import read_table

_LOG_COLUMN = "test_keys.tor_log"


def _explode_log_matches(
    measurements: DataFrame, result_field: str, matches: Column
) -> DataFrame:
    """Explode ``matches`` per distinct log into current (``this``) and ``previous`` elements."""
    return (
        filter_by_tests(measurements, VANILLA_TOR)
        .filter(isnotnull(_LOG_COLUMN))
        .select(
            "id",
            f"test_keys.{result_field}",
            log_digest(_LOG_COLUMN),
            matches.alias("found"),
        )
        .distinct()
        # With a non-outer explode, Spark infers a filter on ``found`` and parses each log 3 times.
        .select(
            result_field, "found", posexplode_outer("found").alias("position", "this")
        )
        .filter(isnotnull("this"))
        .select(
            result_field, "this", get("found", col("position") - 1).alias("previous")
        )
    )


def stage_durations(measurements: DataFrame) -> DataFrame:
    """Aggregate seconds since startup and since the previous stage per client version and stage."""
    elapsed = col("this.hundredths")
    stage_wait = elapsed - zeroifnull("previous.hundredths")
    return (
        _explode_log_matches(
            measurements, "tor_version", extract_stage_times(_LOG_COLUMN)
        )
        .groupBy("tor_version", "this.stage")
        .agg(
            count("*").alias("log_count"),
            (avg(elapsed) / 100).alias("mean_reached"),
            (avg(stage_wait) / 100).alias("mean_wait"),
            (F.max(stage_wait) / 100).alias("max_wait"),
        )
    )


def count_warnings(measurements: DataFrame) -> DataFrame:
    """Count the lines, logs and failed-attempt logs that contain each warning template."""
    is_first_in_log = ~col("this").eqNullSafe(col("previous"))
    return (
        _explode_log_matches(
            measurements, "success", sort_array(extract_warning_templates(_LOG_COLUMN))
        )
        .groupBy(col("this").alias("template"))
        .agg(
            count("*").alias("line_count"),
            count_if(is_first_in_log).alias("log_count"),
            count_if(is_first_in_log & ~col("success")).alias("failed_logs"),
        )
    )


def tor_log_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds taken to reach each bootstrap stage per client version.

    Reveals throttling and slow releases even when every attempt eventually succeeds.
    """
    return stage_durations(read_table(spark, data_dir, "measurements"))


def tor_log_warning_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log and failure counts per warning template (the message, ignoring numbers).

    Separates warnings associated with failures from those that successful attempts also log.
    """
    return count_warnings(read_table(spark, data_dir, "measurements"))
