"""Star schema audits: referential integrity, time zones, duplicate ids and stale partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    hour,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    pmod,
    size,
    struct,
    when,
)

from probelake.catalog import LoadUnit, build_load_units
from probelake.functions.times import calendar_fields
from probelake.operators.groups import sum_by_key
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.schemas import CALENDAR_COLUMNS, FACT_COLUMNS, UNIT_COLUMNS, UNIT_FIELDS
from probelake.sources.dataset import read_table, read_tables
from probelake.sources.literals import literal_frame
from probelake.sources.raw import PackedSource

# UTC offsets, in hours, of the westernmost and easternmost time zones.
ZONE_RANGE = (-12, 14)

_VIOLATION_COLUMNS = (
    "no_measurement_time",
    "no_test_time",
    "no_report",
    "unused_times",
    "unused_reports",
)


def _count_key_violations(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    unused_column: str,
    **foreign_keys: str
) -> DataFrame:
    """Count orphaned fact rows and unreferenced dimension rows per partition and key.

    ``foreign_keys`` maps each violation column to the fact column it checks. References and
    dimension rows are counted in one aggregation, because a join would send all facts with a hot
    key to one task.
    """
    reference_structs = [
        struct(
            col(column).alias(key),
            *(lit(int(name == violation)).alias(name) for name in foreign_keys),
        )
        for violation, column in foreign_keys.items()
    ]
    references = facts.select(*UNIT_COLUMNS, inline(array(*reference_structs)))
    dimension_keys = dimension.select(*UNIT_COLUMNS, key, lit(1).alias(unused_column))
    is_orphaned = isnotnull(key) & (col(unused_column) == 0)
    is_unreferenced = isnotnull(key) & (sum(map(col, foreign_keys)) == 0)
    return sum_by_key([references, dimension_keys], [*UNIT_COLUMNS, key]).select(
        *UNIT_COLUMNS,
        *(
            when(is_orphaned, col(violation)).alias(violation)
            for violation in foreign_keys
        ),
        when(is_unreferenced, col(unused_column)).alias(unused_column),
    )


def audit_integrity(
    facts: DataFrame, times: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count orphaned facts and unreferenced dimension rows per partition."""
    row_count = col("count")
    fact_counts = (
        facts.groupBy(*UNIT_COLUMNS, *FACT_COLUMNS)
        .count()
        .select(
            *UNIT_COLUMNS,
            row_count.alias("fact_rows"),
            when(isnull("id"), row_count).alias("null_ids"),
            (row_count - 1).alias("repeated_facts"),
        )
    )
    time_keys = {
        "no_measurement_time": "measurement_start_time",
        "no_test_time": "test_start_time",
    }
    time_violations = _count_key_violations(
        facts, times, "start_time", "unused_times", **time_keys
    )
    report_violations = _count_key_violations(
        facts, reports, "report_id", "unused_reports", no_report="report_id"
    )
    is_valid = (greatest(*_VIOLATION_COLUMNS) == 0).alias("sound")
    partition_totals = sum_by_key(
        [fact_counts, time_violations, report_violations], UNIT_COLUMNS
    )
    return partition_totals.select(*fact_counts.columns, *_VIOLATION_COLUMNS, is_valid)


def _infer_utc_offset() -> Column:
    """Return the UTC offset that matches a time row's calendar fields, or null if none does.

    The stored hour leaves only two candidate offsets, 24 hours apart.
    """
    hours_ahead = pmod(col("hour").cast("long") - hour("start_time"), lit(24)).cast(
        "int"
    )
    candidates = []
    for offset in (hours_ahead, hours_ahead - 24):
        fields = calendar_fields(col("start_time") + make_dt_interval(hours=offset))
        matches = array(*CALENDAR_COLUMNS) == array(
            *(fields[name] for name in CALENDAR_COLUMNS)
        )
        candidates.append(when(offset.between(*ZONE_RANGE) & matches, offset))
    return coalesce(*candidates)


def audit_time_zones(times: DataFrame) -> DataFrame:
    """Count non-UTC time rows per partition, and report the offset if all rows share one."""
    offset, row_count = col("shift"), count("*")
    is_uniform = (count(offset) == row_count) & (F.min(offset) == F.max(offset))
    return (
        times.filter(isnotnull("start_time"))
        .withColumn("shift", _infer_utc_offset())
        .groupBy(*UNIT_COLUMNS)
        .agg(
            row_count.alias("checked_rows"),
            (row_count - count_if(offset == 0)).alias("wrong_rows"),
            when(is_uniform, F.min(offset)).alias("shift_hours"),
        )
    )


def audit_duplicate_ids(facts: DataFrame) -> DataFrame:
    """Return measurements stored in multiple months or variants, with the columns that differ.

    A cheap count finds the duplicates first, so only those rows are compared column by column.
    """
    key = ["id", "test_name"]
    value_columns = [name for name in FACT_COLUMNS if name != "id"]
    facts_with_id = facts.filter(isnotnull("id"))
    variants = facts_with_id.groupBy(*UNIT_COLUMNS, *FACT_COLUMNS).agg(
        count("*").alias("copies")
    )
    has_multiple = (F.sum("copies") > F.max("copies")).alias("several")
    duplicate_keys = variants.groupBy(*key).agg(has_multiple).filter("several")
    differing_columns = [
        when(F.min(struct(name)) != F.max(struct(name)), name) for name in value_columns
    ]
    return (
        salted_join(variants, duplicate_keys, key, *find_hot_keys(facts_with_id, key))
        .groupBy("test_name", "id")
        .agg(
            F.sum("copies").alias("row_count"),
            count_distinct(struct(*value_columns)).alias("variant_count"),
            size(collect_set("bucket_month")).cast("long").alias("month_count"),
            F.min("bucket_month").alias("first_month"),
            F.max("bucket_month").alias("last_month"),
            concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


def reconcile(
    source_records: DataFrame, facts: DataFrame, units: Sequence[LoadUnit]
) -> DataFrame:
    """Compare the distinct facts in ``source_records`` and in the lake for each load unit.

    ``changed_ids`` counts the measurements that have differing facts on the two sides.
    """
    columns = [*UNIT_COLUMNS, *FACT_COLUMNS]
    sides = [
        source_records.selectExpr(*columns, "1 AS source"),
        facts.selectExpr(*columns, "1 AS lake"),
    ]
    in_source = col("source") > 0
    in_lake = col("lake") > 0
    match_conditions = {
        "in_both": in_source & in_lake,
        "only_source": ~in_lake,
        "only_lake": ~in_source,
    }
    is_changed = isnotnull("id") & (least("only_source", "only_lake") > 0)
    differences = (
        sum_by_key(sides, columns)
        .groupBy(
            *UNIT_COLUMNS, when(~match_conditions["in_both"], col("id")).alias("id")
        )
        .agg(
            *(
                count_if(condition).alias(status)
                for status, condition in match_conditions.items()
            )
        )
        .select(
            *UNIT_COLUMNS,
            *match_conditions,
            is_changed.cast("int").alias("changed_ids"),
        )
    )
    return (
        literal_frame(facts.sparkSession, units, UNIT_FIELDS)
        .join(sum_by_key([differences], UNIT_COLUMNS), list(UNIT_COLUMNS), "left")
        .fillna(0)
        .withColumn("needs_reload", greatest("only_source", "only_lake") > 0)
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per partition, with counts of orphaned facts and unreferenced dimension rows.

    The three tables are written separately, so a failed load can leave them inconsistent.
    """
    star_tables = read_tables(
        spark, data_dir, "lake_facts", "lake_times", "lake_reports"
    )
    return audit_integrity(*star_tables)


def time_zone_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-UTC row count and inferred offset for each time dimension partition.

    An instant stored under two time zones has two rows, so its facts are double-counted.
    """
    return audit_time_zones(read_table(spark, data_dir, "lake_times"))


def repeated_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per id stored in multiple months or variants, with the columns that differ.

    A load only removes exact duplicates within a partition, so these remain to be investigated.
    """
    return audit_duplicate_ids(read_table(spark, data_dir, "lake_facts"))


def source_lake_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts only in the source, only in the lake and in both, per load unit.

    Source objects can be rewritten or added after a load. This identifies the stale units.
    """
    source = PackedSource(spark, data_dir)
    units = build_load_units()
    facts = read_table(spark, data_dir, "lake_facts")
    return reconcile(source.records(source.keys(units)), facts, units)
