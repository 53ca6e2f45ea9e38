"""Parsing, quarantine and recovery of raw lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    char_length,
    col,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    try_parse_json,
    try_validate_utf8,
    when,
)

from probelake.functions.json_lines import (
    has_type_mismatch,
    is_json_object,
    decode_latin1,
    variant_to_map,
    parse_time,
    parse_json_object,
)
from probelake.operators.records import parse_accepted_records, parse_lines, tag_tests
from probelake.schemas import (
    ALL_RESULT_FIELDS,
    BASE_FIELDS,
    BINARY,
    FACT_FIELDS,
    LONG,
    RESULT_FIELDS,
    STRING,
    TIME,
    struct_of,
)
from probelake.scratch import new_scratch_path
from probelake.sources.dataset import read_lines_to_parse
from probelake.sources.tables import PartitionedTable

_LINE_COLUMNS = ("object_key", "line_no", "test_name")
_QUARANTINE_FIELDS = {
    "object_key": STRING,
    "line_no": LONG,
    "test_name": STRING,
    "reason": STRING,
    "line_bytes": LONG,
    "raw_line": BINARY,
}


def parse_accepted_lines(object_lines: DataFrame) -> DataFrame:
    """Parse accepted lines into one column per base field and test result."""
    records = parse_accepted_records(tag_tests(object_lines))
    return records.select("object_key", "line_no", *BASE_FIELDS, *ALL_RESULT_FIELDS)


def rejected_lines(object_lines: DataFrame) -> DataFrame:
    """Return the lines a load rejects, with their raw bytes and the first matching ``reason``."""
    text = decode_latin1("raw_line")
    has_test_mismatch = ~col("claimed_test").eqNullSafe(col("test_name"))
    reason = (
        when(col("well_formed"), "other_test")
        .when(btrim(text, lit(" \t")) == "", "blank")
        .when(is_json_object(text), "bad_field")
        .otherwise("not_object")
    )
    return (
        parse_lines(tag_tests(object_lines))
        .filter(~col("well_formed") | has_test_mismatch)
        .withColumns(
            {"reason": reason, "line_bytes": octet_length("raw_line").cast(LONG)}
        )
        .select(*_QUARANTINE_FIELDS)
    )


def quarantine(object_lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with the ``rejected_lines``, and return it."""
    table = PartitionedTable(
        object_lines.sparkSession, path, _QUARANTINE_FIELDS, ("reason",)
    )
    table.overwrite_directly(rejected_lines(object_lines))
    return table.read()


def _invalid_field_names(fields: Column, results: Column) -> Column:
    """Return a sorted, comma-separated list of fields with type mismatches for the row's test."""
    invalid_names = [
        when(has_type_mismatch(fields[name], data_type), name)
        for name, data_type in {**BASE_FIELDS, "test_keys": struct_of()}.items()
        if data_type != STRING
    ]
    for name, data_type in ALL_RESULT_FIELDS.items():
        if data_type != STRING:
            tests_with_field = [
                test
                for test, test_fields in RESULT_FIELDS.items()
                if name in test_fields
            ]
            is_invalid = col("test_name").isin(tests_with_field) & has_type_mismatch(
                results[name], data_type
            )
            invalid_names.append(when(is_invalid, f"test_keys.{name}"))
    return array_join(sort_array(array(*invalid_names)), ",")


def recover_rejected_facts(object_lines: DataFrame) -> DataFrame:
    """Recover facts from records rejected only for type mismatches, with their ``bad_fields``.

    Only the rejected lines are reparsed, this time without a schema.
    """
    fields = col("fields")
    fact_columns = []
    for name, data_type in FACT_FIELDS.items():
        text = fields[name].try_cast(STRING)
        fact_columns.append(
            (parse_time(text) if data_type == TIME else text).alias(name)
        )
    field_maps = struct(
        variant_to_map("document", "$").alias("fields"),
        variant_to_map("document", "$.test_keys").alias("results"),
    )
    return (
        parse_lines(tag_tests(object_lines))
        .filter(~col("well_formed"))
        .withColumn("document", try_parse_json(decode_latin1("raw_line")))
        .select(*_LINE_COLUMNS, inline(array(field_maps)))
        .filter(fields["test_name"].try_cast(STRING) == col("test_name"))
        .select(
            *_LINE_COLUMNS,
            *fact_columns,
            _invalid_field_names(fields, col("results")).alias("bad_fields"),
        )
    )


def repair_text_encoding(object_lines: DataFrame) -> DataFrame:
    """Return the loaded and repaired values of misdecoded UTF-8 text fields in accepted lines.

    Whole lines are reparsed, because a field can mix raw bytes with correctly decoded escapes.
    """
    base_fields, result_fields = (
        {name: data_type for name, data_type in fields.items() if data_type == STRING}
        for fields in (BASE_FIELDS, ALL_RESULT_FIELDS)
    )
    comparison_exprs = [
        f"('{path}' AS field_name, {name} AS loaded_text, meant.{path} AS repaired_text)"
        for name, path in [
            *zip(base_fields, base_fields),
            *((name, f"test_keys.{name}") for name in result_fields),
        ]
    ]
    utf8_text = try_validate_utf8(col("raw_line").cast(STRING))
    multibyte_lines = object_lines.filter(
        char_length(utf8_text) < octet_length("raw_line")
    )
    return (
        parse_accepted_records(tag_tests(multibyte_lines))
        .withColumn(
            "meant",
            parse_json_object(
                utf8_text, {**base_fields, "test_keys": struct_of(result_fields)}
            ),
        )
        .selectExpr(*_LINE_COLUMNS, f"inline(array({', '.join(comparison_exprs)}))")
        .filter("loaded_text != repaired_text")
    )


def parse_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per accepted raw line, with every field and test result as a typed column.

    The star schema only records where and when tests ran. This also includes their results.
    """
    return parse_accepted_lines(read_lines_to_parse(spark, data_dir))


def line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected raw lines to a quarantine table and return each line's rejection reason.

    No probe data is silently dropped, and the raw bytes remain available for inspection.
    """
    object_lines = read_lines_to_parse(spark, data_dir)
    return quarantine(object_lines, new_scratch_path(spark, "quarantine")).drop(
        "raw_line"
    )


def salvage_partial_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line rejected only for type mismatches, with its fact and invalid fields.

    Most such lines are valid apart from one result, and the field names help locate the probe bug.
    """
    return recover_rejected_facts(read_lines_to_parse(spark, data_dir))


def garbled_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per misdecoded UTF-8 text field, with its loaded and repaired values.

    Join the result to the typed records to restore non-English failure messages and logs.
    """
    return repair_text_encoding(read_lines_to_parse(spark, data_dir))
