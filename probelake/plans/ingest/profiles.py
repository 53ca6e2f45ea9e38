"""Profile the data that is silently lost to the fixed schemas and the fixed encoding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    is_valid_utf8,
    lit,
    map_entries,
    map_filter,
    octet_length,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from probelake.functions.json_lines import json_type, decode_latin1, variant_to_map
from probelake.operators.measurements import filter_by_tests
from probelake.operators.records import tag_tests
from probelake.schemas import BASE_FIELDS, RESULT_FIELDS
from probelake.sources.dataset import read_lines_to_parse, read_table

_KNOWN_RESULTS = [
    f"{test}.{name}" for test, results in RESULT_FIELDS.items() for name in results
]


def _to_field_types(fields: Column, prefix: str = "") -> Column:
    """Convert a map of variants to an array of (``field_name``, ``json_type``), empty if null."""

    def describe_field(field: Column) -> Column:
        name = concat(lit(prefix), field["key"])
        return struct(
            name.alias("field_name"), json_type(field["value"]).alias("json_type")
        )

    return coalesce(transform(map_entries(fields), describe_field), array())


def count_unknown_fields(object_lines: DataFrame) -> DataFrame:
    """Count lines and objects with fields outside the schema, by test, field and JSON type.

    Only top-level fields and the direct members of ``test_keys`` are checked.
    """
    test = col("test_name")
    extra_fields = map_filter(
        "fields", lambda name, _: ~name.isin(*BASE_FIELDS, "test_keys")
    )
    extra_results = map_filter(
        "results", lambda name, _: ~concat_ws(".", test, name).isin(_KNOWN_RESULTS)
    )
    unknown_fields = array_union(
        _to_field_types(extra_fields), _to_field_types(extra_results, "test_keys.")
    )
    parsed = struct(
        try_variant_get("document", "$.test_name", "string").alias("test_name"),
        variant_to_map("document", "$").alias("fields"),
        variant_to_map("document", "$.test_keys").alias("results"),
    )
    documents = object_lines.withColumn(
        "document", try_parse_json(decode_latin1("raw_line"))
    )
    return (
        filter_by_tests(documents.select("object_key", inline(array(parsed))))
        .select("object_key", "test_name", inline(unknown_fields))
        .groupBy("test_name", "field_name", "json_type")
        .agg(
            count("*").alias("line_count"),
            count_distinct("object_key").alias("object_count"),
        )
    )


def count_lines_by_encoding(object_lines: DataFrame) -> DataFrame:
    """Count each test's lines by detected encoding: ``ascii``, ``utf8`` or ``other``."""
    byte_length = octet_length("raw_line")
    # Spark stores strings as UTF-8, where each Latin-1 byte above 127 takes one extra byte.
    profiled_lines = object_lines.withColumn(
        "high", octet_length(decode_latin1("raw_line")) - byte_length
    )
    encoding = (
        when(col("high") == 0, "ascii")
        .when(is_valid_utf8(col("raw_line").cast("string")), "utf8")
        .otherwise("other")
    )
    object_stats = profiled_lines.groupBy(
        "object_key", encoding.alias("byte_kind")
    ).agg(
        count("*").alias("lines"),
        F.sum(byte_length).alias("bytes"),
        F.sum("high").alias("high"),
    )
    return (
        tag_tests(object_stats)
        .groupBy("test_name", "byte_kind")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
            F.sum("high").alias("high_bytes"),
        )
    )


def schema_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of fields missing from the schema, by test, field and JSON type.

    Probes add fields faster than the schemas are updated. This shows which are worth adding.
    """
    return count_unknown_fields(read_lines_to_parse(spark, data_dir))


def encoding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test and line encoding: plain ASCII, valid UTF-8 or neither.

    Shows how much text is decoded incorrectly by the load's fixed ISO-8859-1 encoding.
    """
    return count_lines_by_encoding(read_table(spark, data_dir, "object_lines"))
