"""Row-count reconciliation of raw lines from the source to the population report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, stack, when

from probelake.catalog import TESTS, build_load_units
from probelake.operators.countries import reported_countries
from probelake.operators.groups import sum_by_key
from probelake.operators.records import is_accepted, parse_lines, tag_tests
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.schemas import FACT_COLUMNS, STRING
from probelake.sources.dataset import read_lines_to_parse, read_tables
from probelake.sources.literals import literal_frame
from probelake.sources.raw import PackedSource

# Possible dispositions of a line, in order of precedence. The first match applies.
LINE_DISPOSITIONS = (
    "unlisted",
    "malformed",
    "other_test",
    "repeated",
    "no_time",
    "other_country",
    "counted",
)

_DISPOSITION_GRID_FIELDS = {"test_name": STRING, "fate": STRING}


def count_lines_by_disposition(
    object_lines: DataFrame, manifest_keys: DataFrame, reported_codes: DataFrame
) -> DataFrame:
    """Count lines per test and disposition, given the manifest keys and reported country codes."""
    lines = tag_tests(object_lines)
    join_keys = ["object_key", "test_name"]
    reject_reason = when(col("well_formed"), "other_test").otherwise("malformed")
    reject_reason = when(is_accepted(), None).otherwise(reject_reason)
    parsed = parse_lines(lines).select(
        *join_keys, "line_no", reject_reason.alias("fault"), *FACT_COLUMNS
    )
    listed_keys = manifest_keys.select(
        *join_keys, lit(True).alias("is_listed")
    ).distinct()
    drop_reason = when(isnull("is_listed"), "unlisted").otherwise(col("fault"))
    fact_columns = [
        when(drop_reason.isNull(), col(name)).alias(name) for name in FACT_COLUMNS
    ]
    line_groups = salted_join(
        parsed, listed_keys, join_keys, *find_hot_keys(lines, join_keys), "left"
    )
    line_groups = line_groups.groupBy(
        "test_name", drop_reason.alias("lost"), *fact_columns
    ).count()

    # The number of reported countries is capped, so they are safe to broadcast.
    country_lookup = broadcast(
        reported_codes.select("probe_cc", lit(True).alias("is_reported")).distinct()
    )
    disposition = when(isnull("measurement_start_time"), "no_time")
    disposition = disposition.when(col("is_reported"), "counted").otherwise(
        "other_country"
    )
    first_disposition = coalesce("lost", disposition)
    duplicate_disposition = coalesce("lost", lit("repeated"))
    stacked_counts = stack(
        lit(2),
        first_disposition,
        lit(1).cast("long"),
        duplicate_disposition,
        col("count") - 1,
    )
    joined = line_groups.join(country_lookup, "probe_cc", "left")
    counts = joined.select("test_name", stacked_counts.alias("fate", "line_count"))
    grid = [(test, label) for test in TESTS for label in LINE_DISPOSITIONS]
    return sum_by_key(
        [
            counts,
            literal_frame(manifest_keys.sparkSession, grid, _DISPOSITION_GRID_FIELDS),
        ],
        list(_DISPOSITION_GRID_FIELDS),
    )


def source_to_report_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of raw lines counted or dropped, per test and disposition.

    Accounts for every line of the difference between what probes sent and what the report shows.
    """
    manifest_keys = PackedSource(spark, data_dir).keys(build_load_units())
    reported_codes = reported_countries(
        *read_tables(spark, data_dir, "population", "country_codes")
    )
    return count_lines_by_disposition(
        read_lines_to_parse(spark, data_dir), manifest_keys, reported_codes
    )
