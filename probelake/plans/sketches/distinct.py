"""Approximate distinct counts and set overlaps using mergeable sketches."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from probelake.catalog import TESTS
from probelake.operators.groups import union_by_name, task_group
from probelake.operators.measurements import filter_by_tests
from probelake.schemas import BINARY, UNIT_COLUMNS, UNIT_FIELDS
from probelake.scratch import new_scratch_path
from probelake.sources.dataset import read_table
from probelake.sources.tables import KeyedTable

# Log2 of the number of buckets per sketch. Gives a standard error of 0.8%.
PRECISION = 14

_DISTINCT_COUNT_COLUMNS = {
    "id_count": "id",
    "report_count": "report_id",
    "network_count": "probe_asn",
}
_SKETCH_FIELDS = {
    f"{column}_sketch": BINARY for column in _DISTINCT_COUNT_COLUMNS.values()
}


class CoverageSketches:
    """Persisted HyperLogLog sketches of the measurements, reports and networks per load unit."""

    def __init__(self, spark: SparkSession, path: str):
        fields = {**UNIT_FIELDS, **_SKETCH_FIELDS}
        self.table = KeyedTable(spark, path, fields, ("test_name",), UNIT_COLUMNS)

    def add(self, measurements: DataFrame) -> None:
        """Merge a batch into the sketches. Previously seen values have no effect."""

        def build_sketch(column: str) -> Column:
            # Sketches ignore empty strings, which are valid values here, so hash them first.
            hashed = when(isnotnull(column), xxhash64(column))
            return hll_sketch_agg(hashed, PRECISION).alias(f"{column}_sketch")

        self.table.recover()
        grouped = filter_by_tests(measurements).groupBy(*UNIT_COLUMNS, task_group())
        partial_sketches = union_by_name(
            [
                grouped.agg(*map(build_sketch, _DISTINCT_COUNT_COLUMNS.values())),
                self.table.read(),
            ]
        )
        merged_sketches = [hll_union_agg(name).alias(name) for name in _SKETCH_FIELDS]
        self.table.upsert(partial_sketches.groupBy(*UNIT_COLUMNS).agg(*merged_sketches))

    def estimates(self) -> DataFrame:
        """Estimate distinct counts per load unit, plus per-test totals (null ``bucket_month``)."""
        counts = [
            hll_sketch_estimate(hll_union_agg(f"{column}_sketch")).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ]
        grouping_sets = [list(UNIT_COLUMNS), ["test_name"]]
        return self.table.read().groupingSets(grouping_sets, *UNIT_COLUMNS).agg(*counts)


def network_day_overlap(measurements: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the network-days for each pair of tests."""
    network_day = xxhash64("probe_asn", to_date("measurement_start_time"))
    sketches = [
        theta_sketch_agg(when(col("test_name") == test, network_day), PRECISION).alias(
            test
        )
        for test in TESTS
    ]
    pairs = [
        struct(
            lit(a).alias("test_a"),
            lit(b).alias("test_b"),
            theta_sketch_estimate(theta_union(a, b, PRECISION)).alias("either_days"),
            theta_sketch_estimate(theta_intersection(a, b)).alias("both_days"),
        )
        for a, b in combinations(sorted(TESTS), 2)
    ]
    return (
        filter_by_tests(measurements)
        .filter(isnotnull("probe_asn") & isnotnull("measurement_start_time"))
        .groupBy(task_group())
        .agg(*sketches)
        .agg(*(theta_union_agg(test, PRECISION).alias(test) for test in TESTS))
        .select(inline(array(*pairs)))
        .withColumn("both_days", least("both_days", "either_days"))
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct IDs, reports and networks per test, by month and overall.

    The sketches are persisted, so any rollup can be computed without rescanning the records.
    """
    sketches = CoverageSketches(spark, new_scratch_path(spark, "coverage"))
    sketches.add(read_table(spark, data_dir, "measurements"))
    return sketches.estimates()


def approx_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per pair of tests, the network-days on which either ran and on which both ran.

    Tests that rarely ran together saw different conditions and should not be compared.
    """
    return network_day_overlap(read_table(spark, data_dir, "measurements"))
