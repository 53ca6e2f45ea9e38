"""Schemas for measurement records and the star schema tables.

All timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from probelake.catalog import HTTP_REQUESTS, MEEK, PSIPHON, TOR, VANILLA_TOR

Fields = Mapping[str, DataType]

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()

# Fields common to all records, regardless of test.
BASE_FIELDS: Fields = {
    "id": STRING,
    "bucket_date": DATE,
    "test_name": STRING,
    "measurement_start_time": TIME,
    "test_start_time": TIME,
    "test_runtime": DOUBLE,
    "test_version": STRING,
    "probe_cc": STRING,
    "probe_asn": STRING,
    "report_filename": STRING,
    "report_id": STRING,
}

# Fields of the ``test_keys`` object, which holds the test-specific results.
RESULT_FIELDS: Mapping[str, Fields] = {
    HTTP_REQUESTS: {
        "body_length_match": BOOLEAN,
        "body_proportion": DOUBLE,
        "factor": DOUBLE,
    },
    MEEK: {"success": BOOLEAN},
    PSIPHON: {"failure": STRING},
    TOR: {
        "dir_port_total": INT,
        "dir_port_accessible": INT,
        "obfs4_total": INT,
        "obfs4_accessible": INT,
        "or_port_dirauth_total": INT,
        "or_port_dirauth_accessible": INT,
        "or_port_total": INT,
        "or_port_accessible": INT,
    },
    VANILLA_TOR: {
        "error": STRING,
        "success": BOOLEAN,
        "timeout": LONG,
        "tor_log": STRING,
        "tor_progress": LONG,
        "tor_progress_summary": STRING,
        "tor_progress_tag": STRING,
        "tor_version": STRING,
        "transport_name": STRING,
    },
}
ALL_RESULT_FIELDS: Fields = {
    name: data_type
    for fields in RESULT_FIELDS.values()
    for name, data_type in fields.items()
}

UNIT_COLUMNS = ("test_name", "bucket_month")
TIME_ROLES = ("measurement_start_time", "test_start_time")
CALENDAR_COLUMNS = ("hour", "day", "weekday", "week", "month", "year")
FACT_COLUMNS = ("id", *TIME_ROLES, "probe_cc", "probe_asn", "report_id")
TIME_COLUMNS = ("start_time", *CALENDAR_COLUMNS)
REPORT_COLUMNS = ("report_id", "report_filename")

UNIT_FIELDS: Fields = dict.fromkeys(UNIT_COLUMNS, STRING)
FACT_FIELDS: Fields = {name: BASE_FIELDS[name] for name in FACT_COLUMNS}
TIME_FIELDS: Fields = {"start_time": TIME, **dict.fromkeys(CALENDAR_COLUMNS, INT)}
REPORT_FIELDS: Fields = {name: BASE_FIELDS[name] for name in REPORT_COLUMNS}

# Star schema table names, as used for the lake's directories and in its log.
FACT_TABLE = "test_table"
TIME_TABLE = "start_time_table"
REPORT_TABLE = "report_table"
STAR_FIELDS = {
    FACT_TABLE: FACT_FIELDS,
    TIME_TABLE: TIME_FIELDS,
    REPORT_TABLE: REPORT_FIELDS,
}
STAR_TABLES = tuple(STAR_FIELDS)


def struct_of(*field_groups: Fields) -> StructType:
    """Build a struct of nullable fields from ``field_groups``, preserving their order."""
    return StructType(
        [
            StructField(name, data_type)
            for fields in field_groups
            for name, data_type in fields.items()
        ]
    )


def fields_of(schema: StructType) -> Fields:
    """Map a struct's field names to their data types. Inverse of ``struct_of``."""
    return {field.name: field.dataType for field in schema}


def record_schema(test: str) -> StructType:
    """Return a test's full record schema: the base fields plus its ``test_keys``."""
    return struct_of(BASE_FIELDS, {"test_keys": struct_of(RESULT_FIELDS[test])})
