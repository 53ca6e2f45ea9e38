"""Assign objects and their records to the load units whose manifests list them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    octet_length,
    sort_array,
    zeroifnull,
)

from probelake.catalog import TESTS, LoadUnit
from probelake.operators.groups import prefilter_by_key_hash
from probelake.operators.records import parse_accepted_records, tag_tests
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.schemas import FACT_COLUMNS, UNIT_COLUMNS

# Record fields required to build the star schema.
STAR_INPUT_COLUMNS = (*FACT_COLUMNS, "report_filename")

# Broadcast threshold for object keys, measured as key bytes plus a fixed per-row overhead.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_ROW = 128


def get_unit_keys(manifest_df: DataFrame, units: Collection[LoadUnit]) -> DataFrame:
    """Return one row per load unit and object key in its month's manifest, with ``times_listed``."""
    tagged_df = tag_tests(
        manifest_df, sorted({unit.test_name for unit in units}) or TESTS
    )
    is_requested = concat_ws("/", *UNIT_COLUMNS).isin(
        ["/".join(unit) for unit in units]
    )
    return (
        tagged_df.filter(is_requested)
        .groupBy(*UNIT_COLUMNS, "object_key")
        .agg(count("*").alias("times_listed"))
    )


def get_unit_records(
    object_lines: DataFrame,
    keys_df: DataFrame,
    fields: Sequence[str] = STAR_INPUT_COLUMNS,
) -> DataFrame:
    """Return the accepted records in ``object_lines``, once per load unit that lists their key.

    Raw lines are never shuffled. If the keys or their hashes are small enough to broadcast,
    unmatched lines are dropped before parsing. If the keys cannot be broadcast, parsed lines are
    projected to the required ``fields`` before the shuffle join.
    """
    keys_df = keys_df.select(*UNIT_COLUMNS, "object_key", "times_listed")
    key_count, size_bytes, min_key, max_key, tests = keys_df.agg(
        count("*"),
        zeroifnull(F.sum(octet_length("object_key") + _BYTES_PER_ROW)),
        F.min("object_key"),
        F.max("object_key"),
        sort_array(collect_set("test_name")),
    ).first()
    tests = tests or TESTS
    # Keys are date-prefixed, so this range filter skips most files when loading only a few months.
    lines_df = tag_tests(
        object_lines.filter(col("object_key").between(min_key, max_key)), tests
    )
    join_keys = ["object_key", "test_name"]
    if size_bytes <= BROADCAST_BYTES:
        records_df = parse_accepted_records(
            lines_df.join(broadcast(keys_df), join_keys), tests
        )
    else:
        candidates_df = prefilter_by_key_hash(lines_df, keys_df, join_keys, key_count)
        projected_df = parse_accepted_records(candidates_df, tests).select(
            *dict.fromkeys([*join_keys, "line_no", *fields])
        )
        records_df = salted_join(
            projected_df, keys_df, join_keys, *find_hot_keys(lines_df, join_keys)
        )
    return records_df.select(*UNIT_COLUMNS, *fields, "times_listed")
