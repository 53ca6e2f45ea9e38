"""Readers for a dataset directory, which stores each table as ``NAME.parquet``.

A lake root can also be used, in which case ``STAR_EXPORTS`` reads fall back to its star tables.
"""

from pyspark.sql import DataFrame, SparkSession

from probelake.schemas import (
    ALL_RESULT_FIELDS,
    BASE_FIELDS,
    BINARY,
    FACT_FIELDS,
    FACT_TABLE,
    INT,
    LONG,
    REPORT_FIELDS,
    REPORT_TABLE,
    STRING,
    TIME,
    TIME_FIELDS,
    TIME_TABLE,
    UNIT_FIELDS,
    struct_of,
)
from probelake.sources import filesystem
from probelake.sources.load_log import ENTRY_FIELDS

TABLE_FIELDS = {
    "measurements": {
        **BASE_FIELDS,
        "test_keys": struct_of(ALL_RESULT_FIELDS),
        "bucket_month": STRING,
    },
    "object_lines": {"object_key": STRING, "line_no": LONG, "raw_line": BINARY},
    "manifest_lines": {"manifest_name": STRING, "object_key": STRING},
    "object_listing": {"object_key": STRING, "size_bytes": LONG, "modified_at": TIME},
    "lake_facts": {**FACT_FIELDS, **UNIT_FIELDS},
    "lake_times": {**TIME_FIELDS, **UNIT_FIELDS},
    "lake_reports": {**REPORT_FIELDS, **UNIT_FIELDS},
    "load_log": ENTRY_FIELDS,
    "country_codes": dict.fromkeys(
        ("alpha_2", "alpha_3", "country_name", "region", "sub_region"), STRING
    ),
    "population": {
        "iso_code_3": STRING,
        "country_name": STRING,
        "year": INT,
        "value": LONG,
    },
}

# Maps each star table to the dataset table it is exported to.
STAR_EXPORTS = {
    FACT_TABLE: "lake_facts",
    TIME_TABLE: "lake_times",
    REPORT_TABLE: "lake_reports",
}
_STAR_TABLE_BY_EXPORT = {export: table for table, export in STAR_EXPORTS.items()}

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 16 * 2**30


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = table_path(data_dir, table_name)
    if table_name in _STAR_TABLE_BY_EXPORT and not filesystem.exists(spark, path):
        path = f"{data_dir}/{_STAR_TABLE_BY_EXPORT[table_name]}"
    return spark.read.schema(struct_of(TABLE_FIELDS[table_name])).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables, in the order of ``table_names``."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_lines_to_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``object_lines``, repartitioning if there are too few partitions for the cores.

    JSON compresses so well that a file too small to be split can still be slow to parse.
    """
    lines_df = read_table(spark, data_dir, "object_lines")
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * lines_df.rdd.getNumPartitions() > parallelism:
        return lines_df
    return lines_df.repartition(parallelism, "object_key", "line_no")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up files as they arrive."""
    path = table_path(data_dir, table_name)
    if filesystem.is_file(spark, path):
        # The streaming file source only accepts a directory or a glob pattern.
        path = table_path(data_dir, "{" + table_name + "}")
    reader = spark.readStream.schema(struct_of(TABLE_FIELDS[table_name]))
    # By default, Spark skips new files that are more than a week older than the latest file.
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(path)
