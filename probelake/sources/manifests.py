"""Manifests: one text file per delivery month listing the object keys to load, one per line."""

from collections.abc import Collection
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, format_string, lit, regexp_extract

from probelake.parallel import run_concurrently
from probelake.sources import filesystem

# Manifest names have the form <prefix><month><extension>.
MANIFEST_PREFIX = "keys/object_keys_"
_EXTENSION = ".dat"


def _manifest_name(prefix: str, month: str) -> str:
    return f"{prefix}{month}{_EXTENSION}"


def _extract_month(path_column: str) -> Column:
    pattern = rf".*(\d{{4}}-\d\d)\{_EXTENSION}(/[^/]+)?$"
    return regexp_extract(path_column, pattern, 1).alias("bucket_month")


def listed_keys(
    manifest_lines_df: DataFrame, months: Collection[str], prefix: str = MANIFEST_PREFIX
) -> DataFrame:
    """Return ``bucket_month`` and ``object_key`` from a table of manifest lines.

    Only the manifests for ``months`` are included; backups and other sibling files are ignored.
    """
    is_requested = col("manifest_name").isin(
        [_manifest_name(prefix, month) for month in months]
    )
    return manifest_lines_df.filter(is_requested).select(
        _extract_month("manifest_name"), "object_key"
    )


def listed_months(
    manifest_lines_df: DataFrame, prefix: str = MANIFEST_PREFIX
) -> list[str]:
    """Return the sorted months that have a manifest in a table of manifest lines."""
    month_col = _extract_month("manifest_name")
    is_manifest = col("manifest_name") == concat(
        lit(prefix), month_col, lit(_EXTENSION)
    )
    months_df = (
        manifest_lines_df.select("manifest_name")
        .distinct()
        .filter(is_manifest)
        .select(month_col)
    )
    return sorted(
        month for (month,) in months_df.collect() if "01" <= month[5:] <= "12"
    )


def to_manifest_lines(keys_df: DataFrame) -> DataFrame:
    """Convert monthly object keys to manifest lines (the inverse of ``listed_keys``)."""
    manifest_name = format_string(_manifest_name(MANIFEST_PREFIX, "%s"), "bucket_month")
    return keys_df.select(manifest_name.alias("manifest_name"), "object_key")


def read_manifests(
    spark: SparkSession,
    prefix: str,
    months: Collection[str],
    line_end: str | None = None,
) -> DataFrame:
    """Read ``bucket_month`` and ``object_key`` from the manifests for ``months`` under ``prefix``.

    A manifest is a single file or a directory of part files. A missing manifest is an error,
    because treating it as empty would wipe its month from the lake. All standard line endings are
    accepted by default.
    """
    lines_df = spark.read.text(
        [_manifest_name(prefix, month) for month in months], lineSep=line_end
    )
    return lines_df.select(
        _extract_month("_metadata.file_path"), col("value").alias("object_key")
    )


def stored_months(
    spark: SparkSession, prefix: str, months: Collection[str]
) -> list[str]:
    """Return the subset of ``months`` that have a manifest under ``prefix``."""
    folder, _, file_prefix = prefix.rpartition("/")
    names = set(filesystem.names_in(spark, folder))
    return [month for month in months if _manifest_name(file_prefix, month) in names]


def manifest_prefix_in(folder: str) -> str:
    """Return the path prefix of the manifests that ``write_manifests`` writes to ``folder``."""
    return f"{folder}/{MANIFEST_PREFIX.rpartition('/')[2]}"


def write_manifests(keys_df: DataFrame, folder: str, months: Collection[str]) -> str:
    """Write a manifest for each of ``months`` to ``folder`` and return their path prefix.

    New manifests are written in one job, each as a single file unless it is large. Existing
    manifests are overwritten individually, as directories of part files.
    """
    spark = keys_df.sparkSession
    prefix = manifest_prefix_in(folder)
    existing = stored_months(spark, prefix, months)
    new_months = [month for month in months if month not in existing]
    staging_dir = f"{folder}/_{uuid4().hex}"
    if new_months:
        lines_df = keys_df.filter(col("bucket_month").isin(new_months)).select(
            "bucket_month", "object_key"
        )
        lines_df.hint("rebalance", "bucket_month").write.partitionBy(
            "bucket_month"
        ).text(staging_dir)

    def commit_staged(month: str) -> None:
        partition_dir = f"{staging_dir}/bucket_month={month}"
        manifest_path = _manifest_name(prefix, month)
        parts = [
            name
            for name in filesystem.names_in(spark, partition_dir)
            if name.startswith("part-")
        ]
        if parts:
            filesystem.rename(
                spark,
                partition_dir if parts[1:] else f"{partition_dir}/{parts[0]}",
                manifest_path,
            )
        else:
            filesystem.write_text_file(spark, manifest_path, "")

    def overwrite(month: str) -> None:
        month_keys_df = keys_df.filter(col("bucket_month") == month).select(
            "object_key"
        )
        month_keys_df.hint("rebalance").write.mode("overwrite").text(
            _manifest_name(prefix, month)
        )

    tasks = [
        partial(commit_staged if month in new_months else overwrite, month)
        for month in months
    ]
    run_concurrently(spark, tasks)
    return prefix
