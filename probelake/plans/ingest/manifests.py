"""Build work lists from manifests and audit them against the object store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    octet_length,
    replace,
    when,
    zeroifnull,
)

from probelake.catalog import MONTHS, TESTS, LoadUnit, build_load_units
from probelake.functions.keys import extract_test_names
from probelake.operators.groups import union_by_name
from probelake.schemas import UNIT_COLUMNS, UNIT_FIELDS
from probelake.scratch import new_scratch_path
from probelake.sources.dataset import read_table, read_tables
from probelake.sources.literals import literal_frame
from probelake.sources.manifests import listed_keys, read_manifests, write_manifests
from probelake.sources.raw import PackedSource, RawSource


def build_work_list(
    manifest_keys: DataFrame, tests: Collection[str] = TESTS
) -> DataFrame:
    """Return the object keys that contain each test's name, per test and month.

    Only keys with the name between hyphens are flagged as ``selected`` and will be loaded.
    """
    matched_test = explode(extract_test_names("object_key", tests, delimiter=""))
    is_selected = array_contains(
        extract_test_names("object_key", tests), col("test_name")
    )
    return (
        manifest_keys.withColumn("test_name", matched_test)
        .groupBy(*UNIT_COLUMNS, "object_key")
        .agg(count("*").alias("times_listed"))
        .select(
            *UNIT_COLUMNS, "object_key", is_selected.alias("selected"), "times_listed"
        )
    )


def estimate_load_size(source: RawSource, units: Collection[LoadUnit]) -> DataFrame:
    """Return the object count and bytes to fetch for each unit, without opening any object."""
    size = col("size_bytes")
    unit_stats = (
        source.describe(source.keys(units))
        .groupBy(*UNIT_COLUMNS)
        .agg(
            count("*").alias("object_count"),
            count_if(size.isNull()).alias("absent_count"),
            F.sum(size).alias("total_bytes"),
            F.max(size).alias("largest_bytes"),
            F.max("modified_at").alias("last_modified_at"),
        )
    )
    return (
        literal_frame(source.spark, units, UNIT_FIELDS)
        .join(unit_stats, list(UNIT_COLUMNS), "left")
        .fillna(0, ["object_count", "absent_count", "total_bytes"])
    )


def audit_objects(
    manifest_keys: DataFrame, listing: DataFrame, object_lines: DataFrame
) -> DataFrame:
    """Audit the objects of the loaded tests and return one row per object and ``finding``.

    An object in a manifest can be ``missing`` from the store, ``empty``, fetched with a
    ``size_mismatch`` or listed in ``several_months``. An object in no manifest is ``forgotten``.
    """
    line_bytes = (octet_length("raw_line") + 1).alias("line_bytes")
    audit_inputs = [
        manifest_keys,
        listing.select("object_key", "size_bytes"),
        object_lines.select("object_key", line_bytes),
    ]
    month = replace("bucket_month", lit("-")).cast("int")
    object_stats = (
        union_by_name(audit_inputs)
        .groupBy("object_key")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.max("size_bytes").alias("size_bytes"),
            zeroifnull(F.sum("line_bytes")).alias("fetched_bytes"),
        )
    )
    in_manifest = isnotnull("first_month")
    size = col("size_bytes")
    checks = {
        "missing": in_manifest & size.isNull(),
        "empty": in_manifest & (size == 0),
        "size_mismatch": in_manifest & (size != col("fetched_bytes")),
        "several_months": col("first_month") < col("last_month"),
        "forgotten": ~in_manifest & size.isNotNull(),
    }
    findings = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    matches_test = F.size(extract_test_names("object_key")) > 0
    finding = explode(when(matches_test, findings)).alias("finding")
    return object_stats.select("object_key", finding, "size_bytes", "fetched_bytes")


def manifest_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manifest text files and return one row per test, month and key containing the test name.

    Previews which objects a load will fetch and which only have a similar name.
    """
    manifest_keys = listed_keys(read_table(spark, data_dir, "manifest_lines"), MONTHS)
    prefix = write_manifests(
        manifest_keys, new_scratch_path(spark, "manifests"), MONTHS
    )
    return build_work_list(read_manifests(spark, prefix, MONTHS, line_end="\n"))


def object_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manifests, store listing and fetched lines, with one row per object and finding.

    Each finding indicates data that a load would miss, truncate or duplicate.
    """
    manifest_lines, listing, object_lines = read_tables(
        spark, data_dir, "manifest_lines", "object_listing", "object_lines"
    )
    return audit_objects(listed_keys(manifest_lines, MONTHS), listing, object_lines)


def unit_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count, bytes to fetch and last modification time for each load unit.

    Useful for sizing a cluster and for cheaply detecting which units changed since a load.
    """
    return estimate_load_size(PackedSource(spark, data_dir), build_load_units())
