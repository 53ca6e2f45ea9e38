"""Determine whether a measurement succeeded from its ``test_keys``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from probelake.catalog import HTTP_REQUESTS, MEEK, PSIPHON, TOR, VANILLA_TOR


def reported_verdict() -> Column:
    """Return the success flag reported by the probe for any test type, or null if absent."""
    return coalesce("test_keys.success", "test_keys.body_length_match")


def derived_verdict() -> Column:
    """Derive success from test-specific rules, including for tests that report no success flag.

    Psiphon succeeds if it reports no failure, and tor if it reaches a directory authority. Returns
    null for unsupported tests and for records without results.
    """
    test = col("test_name")
    results = col("test_keys")
    return (
        when(test == HTTP_REQUESTS, results["body_length_match"])
        .when(test.isin(MEEK, VANILLA_TOR), results["success"])
        .when((test == PSIPHON) & results.isNotNull(), results["failure"].isNull())
        .when(test == TOR, results["or_port_dirauth_accessible"] > 0)
    )
