"""Common filters and projections of typed records, used as input by most analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull

from probelake.catalog import TESTS
from probelake.functions.verdicts import reported_verdict

NETWORK_KEYS = ("probe_cc", "probe_asn")
SERIES_KEYS = ("test_name", *NETWORK_KEYS)


def filter_by_tests(df: DataFrame, *tests: str) -> DataFrame:
    """Keep rows whose ``test_name`` exactly matches one of ``tests`` (default: all loaded tests)."""
    return df.filter(col("test_name").isin(*(tests or TESTS)))


def select_verdicts(
    measurements_df: DataFrame, verdict: Column | None = None
) -> DataFrame:
    """Select measurements with a non-null test, network, start time and verdict (as ``ok``).

    Duplicates are retained. ``verdict`` defaults to the one reported by the probe.
    """
    verdict = reported_verdict() if verdict is None else verdict
    valid_df = measurements_df.filter(isnotnull(verdict))
    for name in (*SERIES_KEYS, "measurement_start_time"):
        valid_df = valid_df.filter(isnotnull(name))
    return valid_df.select(
        "id", *SERIES_KEYS, "measurement_start_time", verdict.alias("ok")
    )


def outcomes(measurements_df: DataFrame, verdict: Column | None = None) -> DataFrame:
    """Deduplicate the output of ``select_verdicts`` so redelivered reports count only once."""
    return select_verdicts(measurements_df, verdict).distinct()


def count_failures(outcomes_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``outcome_count`` and ``failure_count`` per group."""
    return outcomes_df.groupBy(*keys).agg(
        count("*").alias("outcome_count"), count_if(~col("ok")).alias("failure_count")
    )
