"""Parse raw JSON lines into typed records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from probelake.catalog import TESTS
from probelake.functions.json_lines import (
    TEXT_PARSERS,
    CORRUPT_RECORD_COLUMN,
    decode_latin1,
    parse_json_object,
)
from probelake.functions.keys import extract_test_names
from probelake.schemas import (
    ALL_RESULT_FIELDS,
    BASE_FIELDS,
    RESULT_FIELDS,
    fields_of,
    record_schema,
)


def tag_tests(df: DataFrame, tests: Collection[str] = TESTS) -> DataFrame:
    """Add ``test_name``, emitting one row for each of ``tests`` named in ``object_key``."""
    return df.withColumn("test_name", explode(extract_test_names("object_key", tests)))


def _parse_raw_fields(lines_df: DataFrame, tests: Collection[str]) -> DataFrame:
    """Parse each line once with its test's schema and project it onto a unified set of columns."""
    text = decode_latin1("raw_line")
    test_name = col("test_name")
    parsed_structs = {}
    for test in tests:
        fields = fields_of(record_schema(test))
        parsed_structs[f"_{test}"] = when(
            test_name == test, parse_json_object(text, fields)
        )

    def coalesce_field(
        path: str, source_tests: Collection[str] = tests, sql_type: str = "void"
    ) -> str:
        candidates = [
            *(f"_{test}.{path}" for test in source_tests),
            f"cast(null AS {sql_type})",
        ]
        return f"coalesce({', '.join(candidates)})"

    base_exprs = [
        f"{coalesce_field(name)} AS {name}"
        for name in BASE_FIELDS
        if name != "test_name"
    ]
    result_exprs = []
    for name, data_type in ALL_RESULT_FIELDS.items():
        source_tests = [test for test in tests if name in RESULT_FIELDS[test]]
        result_exprs.append(
            f"{coalesce_field(f'test_keys.{name}', source_tests, data_type.simpleString())} AS {name}"
        )
    not_blank = " OR ".join(
        f"{struct_col} IS NOT NULL" for struct_col in parsed_structs
    )
    has_results = " OR ".join(
        f"{struct_col}.test_keys IS NOT NULL" for struct_col in parsed_structs
    )
    return lines_df.withColumns(parsed_structs).selectExpr(
        *lines_df.columns,
        *base_exprs,
        *result_exprs,
        f"{has_results} AS has_results",
        f"{coalesce_field('test_name')} AS claimed_test",
        f"({not_blank}) AND {coalesce_field(CORRUPT_RECORD_COLUMN)} IS NULL AS well_formed",
    )


def parse_lines(lines_df: DataFrame, tests: Collection[str] = TESTS) -> DataFrame:
    """Parse each ``raw_line`` with the full schema of its ``test_name``, which must be in ``tests``.

    Adds the base fields, the flattened ``test_keys`` fields, ``has_results`` (whether ``test_keys``
    is present), ``claimed_test`` (the test name in the payload) and ``well_formed``. A line is
    well-formed if it is a JSON object in which every schema field is absent, null or correctly
    typed. Unlike with Spark's JSON file source, column pruning does not affect this validation.
    """
    raw_fields_df = _parse_raw_fields(lines_df, tests)
    typed_columns = {}
    well_formed = col("well_formed")
    for name, data_type in BASE_FIELDS.items():
        if data_type in TEXT_PARSERS:
            typed_columns[name] = TEXT_PARSERS[data_type](col(name))
            well_formed &= col(name).isNull() | typed_columns[name].isNotNull()
    parsed_df = raw_fields_df.withColumns({**typed_columns, "well_formed": well_formed})
    # The generator blocks predicate pushdown; otherwise each filter would reparse the line.
    added_columns = ", ".join(parsed_df.columns[len(lines_df.columns) :])
    return parsed_df.selectExpr(
        *lines_df.columns, f"inline(array(struct({added_columns})))"
    )


def is_accepted() -> Column:
    """Check that a parsed line is well-formed and its ``claimed_test`` matches ``test_name``."""
    return col("well_formed") & (col("claimed_test") == col("test_name"))


def parse_accepted_records(
    lines_df: DataFrame, tests: Collection[str] = TESTS
) -> DataFrame:
    """Parse ``lines_df`` and keep the records that pass load validation."""
    return (
        parse_lines(lines_df, tests)
        .filter(is_accepted())
        .drop("well_formed", "claimed_test")
    )
