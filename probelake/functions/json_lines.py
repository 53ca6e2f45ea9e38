"""Strict parsing of the JSON Lines records uploaded by probes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    decode,
    from_json,
    is_variant_null,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    substring,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, StructType

from probelake.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TIME,
    Fields,
    struct_of,
)

CORRUPT_RECORD_COLUMN = "_unreadable"

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Accepted date and timestamp formats. Timestamps without an offset are treated as UTC.
_DATE_PATTERN = r"\A(\d{4}-\d\d-\d\d)\z"
_UTC_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = (
    rf"\A(\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|{_UTC_OFFSET_PATTERN})?\z"
)


def decode_latin1(raw: Column | str) -> Column:
    """Decode bytes as ISO-8859-1. Every byte maps to one character, so decoding never fails."""
    return decode(raw, "ISO-8859-1")


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null if it is invalid."""
    return regexp_extract(text, _DATE_PATTERN, 1).try_cast(DATE)


def parse_time(text: Column) -> Column:
    """Parse ``text`` as a timestamp normalized to UTC, returning null if it is invalid."""
    local_ts = regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(TIME)
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    return when(substring(text, -6, 1).isin("+", "-"), local_ts - offset).otherwise(
        local_ts
    )


# Parsers for types serialized as JSON strings. Spark's reader accepts any number or bare year as a
# timestamp and applies the session time zone, so these are read as strings and parsed afterwards.
TEXT_PARSERS = {DATE: parse_date, TIME: parse_time}


def parse_json_object(text: Column, fields: Fields) -> Column:
    """Parse ``text`` into a struct of ``fields``, leaving dates and timestamps as strings.

    The extra ``CORRUPT_RECORD_COLUMN`` field is set if ``text`` is not a JSON object or a field has
    the wrong type. Blank input returns null.
    """
    raw_fields = {
        name: STRING if dtype in TEXT_PARSERS else dtype
        for name, dtype in fields.items()
    }
    return from_json(
        text,
        struct_of(raw_fields, {CORRUPT_RECORD_COLUMN: STRING}),
        _STRICT_JSON_OPTIONS,
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is one complete JSON object, regardless of its fields."""
    valid_struct = struct(lit(None).cast(STRING).alias(CORRUPT_RECORD_COLUMN))
    return parse_json_object(text, {}).eqNullSafe(valid_struct)


# JSON type names, keyed by the first three letters of the Spark type name.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    type_names = create_map(
        *(lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return type_names[substring(schema_of_variant(value), 1, 3)]


def variant_to_map(variant: Column | str, path: str) -> Column:
    """Extract the value at ``path`` as a map of variants, or null if it is not an object."""
    return try_variant_get(variant, path, "map<string, variant>")


def has_type_mismatch(value: Column, dtype: DataType) -> Column:
    """Check whether a variant holds a non-null value that is invalid for ``dtype``.

    Follows the same rules as ``parse_json_object`` and ``TEXT_PARSERS``.
    """
    actual_type = schema_of_variant(value)
    if dtype in TEXT_PARSERS:
        is_compatible = TEXT_PARSERS[dtype](value.try_cast(STRING)).isNotNull()
    elif dtype in (INT, LONG):
        is_compatible = (actual_type == "BIGINT") & value.try_cast(dtype).isNotNull()
    elif dtype == DOUBLE:
        is_compatible = actual_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
    elif dtype == BOOLEAN:
        is_compatible = actual_type == "BOOLEAN"
    elif isinstance(dtype, StructType):
        is_compatible = actual_type.startswith("OBJECT")
    else:
        return lit(False)
    return value.isNotNull() & ~is_variant_null(value) & ~is_compatible
