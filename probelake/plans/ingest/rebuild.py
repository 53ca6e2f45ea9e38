"""Rebuild the monthly manifests from the object store listing."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, size, when

from probelake.catalog import MONTHS, TESTS
from probelake.functions.keys import extract_test_names
from probelake.operators.groups import sum_by_key
from probelake.scratch import cached, new_scratch_path
from probelake.sources import manifests
from probelake.sources.dataset import read_tables

# An uploaded object's key starts with this prefix, followed by its month.
_MONTH_IN_KEY = r"\Ajsonl/(\d{4}-\d\d)[^\r\n]*\z"

_KEY = ("bucket_month", "object_key")


def select_manifest_keys(
    listing: DataFrame, tests: Collection[str], months: Collection[str]
) -> DataFrame:
    """Return distinct keys for ``tests`` and ``months``. Keys with line breaks cannot be listed."""
    month = regexp_extract("object_key", _MONTH_IN_KEY, 1).alias("bucket_month")
    matched_keys = listing.filter(
        size(extract_test_names("object_key", tests)) > 0
    ).select(month, "object_key")
    return matched_keys.filter(col("bucket_month").isin(list(months))).distinct()


def compare_manifests(old_keys: DataFrame, new_keys: DataFrame) -> DataFrame:
    """Label keys per month as ``kept``, ``added`` or ``dropped``, with the old ``times_listed``."""
    key_counts = [
        old_keys.selectExpr(*_KEY, "1 AS times_listed"),
        new_keys.selectExpr(*_KEY, "1 AS now"),
    ]
    action = when(col("times_listed") == 0, "added").when(col("now") == 0, "dropped")
    action = action.otherwise("kept")
    return sum_by_key(key_counts, _KEY).select(
        *_KEY, action.alias("action"), "times_listed"
    )


def rebuild_manifests(
    listing: DataFrame,
    manifest_dir: str,
    tests: Collection[str] = TESTS,
    months: Collection[str] = MONTHS,
) -> DataFrame:
    """Sync the manifests in ``manifest_dir`` with ``select_manifest_keys`` and read them back.

    A month without keys gets an empty manifest. Up-to-date manifests are not rewritten.
    """
    spark = listing.sparkSession
    prefix = manifests.manifest_prefix_in(manifest_dir)
    with cached(select_manifest_keys(listing, tests, months)) as keys:
        valid_months = set(manifests.stored_months(spark, prefix, months))
        if valid_months:
            changes = compare_manifests(
                manifests.read_manifests(spark, prefix, valid_months), keys
            )
            stale_months = changes.filter(
                "action <> 'kept' OR times_listed > 1"
            ).select("bucket_month")
            valid_months -= {month for (month,) in stale_months.distinct().collect()}
        manifests.write_manifests(
            keys, manifest_dir, [month for month in months if month not in valid_months]
        )
    return manifests.read_manifests(spark, prefix, months)


def manifest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the manifests from the store listing and return the action taken for each key.

    Later loads then pick up previously unlisted objects and stop requesting missing ones.
    """
    listing, manifest_lines = read_tables(
        spark, data_dir, "object_listing", "manifest_lines"
    )
    rebuilt_keys = rebuild_manifests(
        listing, f"{new_scratch_path(spark, 'manifests')}/keys"
    )
    return compare_manifests(
        manifests.listed_keys(manifest_lines, MONTHS), rebuilt_keys
    )
