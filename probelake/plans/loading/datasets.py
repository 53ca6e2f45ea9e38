"""Build the dataset tables that the queries read from uploaded files."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct, when

from probelake.catalog import LoadUnit
from probelake.schemas import ALL_RESULT_FIELDS, BASE_FIELDS, UNIT_COLUMNS
from probelake.sources import filesystem
from probelake.sources.dataset import TABLE_FIELDS, read_table, table_path
from probelake.sources.manifests import to_manifest_lines
from probelake.sources.object_store import fetch_numbered_lines
from probelake.sources.raw import PACKED_MONTHS, FileSource, RawSource
from probelake.sources.tables import PartitionedTable


def pack(source: FileSource, months: Collection[str], data_dir: str) -> None:
    """Write ``manifest_lines``, then ``object_listing`` and ``object_lines`` for the listed keys.

    Millions of small objects are fetched once and reused across loads and audits. The three tables
    must not exist yet. ``months`` is recorded so that loads do not treat unpacked months as empty.
    """

    def materialize_table(name: str, df: DataFrame) -> DataFrame:
        df.select(*TABLE_FIELDS[name]).write.parquet(table_path(data_dir, name))
        return read_table(source.spark, data_dir, name)

    manifest_lines = materialize_table(
        "manifest_lines", to_manifest_lines(source.listed(months))
    )
    filesystem.write_text_file(
        source.spark, f"{data_dir}/{PACKED_MONTHS}", json.dumps(sorted(months))
    )
    object_metadata = source.describe(manifest_lines.select("object_key").distinct())
    listing = materialize_table(
        "object_listing", object_metadata.filter(isnotnull("size_bytes"))
    )
    materialize_table("object_lines", fetch_numbered_lines(listing, source.object_root))


def read_typed_measurements(
    source: RawSource, units: Collection[LoadUnit]
) -> DataFrame:
    """Read ``units`` as ``measurements`` rows, including the results the star schema omits."""
    fields = [
        name for name in (*BASE_FIELDS, *ALL_RESULT_FIELDS) if name not in UNIT_COLUMNS
    ]
    results = when(col("has_results"), struct(*ALL_RESULT_FIELDS))
    records = source.records(source.keys(units), [*fields, "has_results"])
    return records.withColumn("test_keys", results).select(
        *TABLE_FIELDS["measurements"]
    )


def extract(source: RawSource, units: Collection[LoadUnit], data_dir: str) -> None:
    """Overwrite the ``measurements`` partitions of ``units`` from ``read_typed_measurements``."""
    path = table_path(data_dir, "measurements")
    fields = TABLE_FIELDS["measurements"]
    source.require_months({unit.bucket_month for unit in units})
    table = PartitionedTable(source.spark, path, fields, UNIT_COLUMNS)
    table.replace(read_typed_measurements(source, units), units)
