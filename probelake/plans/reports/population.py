"""Population report: yearly measurement counts for the world's most populous countries."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from probelake.catalog import HTTP_REQUESTS, MONTHS, TESTS, LoadUnit, build_load_units
from probelake.operators.countries import (
    RANKING_YEAR,
    TOP_COUNTRIES,
    filter_by_countries,
    reported_countries,
)
from probelake.operators.groups import union_by_name
from probelake.operators.measurements import filter_by_tests
from probelake.parallel import run_concurrently
from probelake.plans.loading.load import load
from probelake.plans.loading.restore import restore_lake
from probelake.plans.loading.star_tables import read_times
from probelake.schemas import FACT_COLUMNS, FACT_TABLE, STRING, TIME_COLUMNS, TIME_TABLE
from probelake.scratch import new_scratch_path
from probelake.sources import csv_files
from probelake.sources.dataset import STAR_EXPORTS, read_table, table_path
from probelake.sources.lake import Lake
from probelake.sources.literals import literal_frame
from probelake.sources.monthly_folders import MonthlyFolders
from probelake.sources.raw import PackedSource, RawSource

REPORT_SCHEMA = "probe_cc string, year int, count bigint"
REPORT_ORDER = ("probe_cc", "year")


def count_by_country_and_year(
    facts: DataFrame, times: DataFrame, countries: DataFrame
) -> DataFrame:
    """Count distinct facts for each of ``countries`` by year, taking the year from ``times``.

    Facts are pre-aggregated by timestamp so that a stuck probe clock cannot skew the join.
    """
    timestamp_counts = (
        filter_by_countries(facts, countries)
        .select(*FACT_COLUMNS)
        .distinct()
        .groupBy("probe_cc", col("measurement_start_time").alias("start_time"))
        .count()
    )
    return (
        timestamp_counts.join(times.select("start_time", "year"), "start_time")
        .groupBy(*REPORT_ORDER)
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class PopulationReport:
    """Input paths, CSV output directory and scope of a population report."""

    indicator_path: str
    countries_path: str
    output_path: str
    test: str = HTTP_REQUESTS
    months: Collection[str] = MONTHS
    top: int = TOP_COUNTRIES
    ranking_year: int = RANKING_YEAR

    def counts(
        self, lake: Lake | MonthlyFolders, countries: DataFrame | None = None
    ) -> DataFrame:
        """Compute the report from all of the test's facts and the time dimension for ``months``.

        If ``countries`` is not provided, it is derived from the population ranking.
        """
        countries = self._reported(lake.spark) if countries is None else countries
        return count_by_country_and_year(*self._facts_and_times(lake), countries)

    def _reported(self, spark: SparkSession) -> DataFrame:
        population = spark.read.parquet(self.indicator_path)
        countries = csv_files.read_country_codes(spark, self.countries_path)
        return reported_countries(population, countries, self.top, self.ranking_year)

    def _facts_and_times(
        self, lake: Lake | MonthlyFolders
    ) -> tuple[DataFrame, DataFrame]:
        if isinstance(lake, Lake):
            return lake.facts.read([(self.test,)]), read_times(
                lake, self.test, self.months
            )
        fact_units = [
            LoadUnit(self.test, month) for month in lake.months(self.test, FACT_TABLE)
        ]
        times = lake.read(TIME_TABLE, build_load_units([self.test], self.months))
        return lake.read(FACT_TABLE, fact_units), times.select(*TIME_COLUMNS).distinct()

    def write(
        self, lake: Lake | MonthlyFolders, countries: DataFrame | None = None
    ) -> DataFrame:
        """Write the report, overwriting any existing output, and read it back from the CSV."""
        csv_files.write_report(
            self.counts(lake, countries), self.output_path, REPORT_ORDER
        )
        return csv_files.read_report(lake.spark, self.output_path, REPORT_SCHEMA)

    def write_each(
        self, lake: Lake | MonthlyFolders, tests: Collection[str] = TESTS
    ) -> DataFrame:
        """Write each test's report to a subdirectory named after the test and return the union."""
        # Rank once for all tests. Only ``top`` codes plus the unknown-country code are collected.
        codes = self._reported(lake.spark).collect()
        countries = literal_frame(lake.spark, codes, {"probe_cc": STRING})

        def write_test_report(test: str) -> DataFrame:
            report = replace(self, test=test, output_path=f"{self.output_path}/{test}")
            return report.write(lake, countries).select(
                lit(test).alias("test_name"), "*"
            )

        return union_by_name(
            run_concurrently(
                lake.spark, [partial(write_test_report, test) for test in tests]
            )
        )

    def load_and_write(self, source: RawSource, lake: Lake) -> DataFrame:
        """Load the report's test and months from ``source``, then ``write`` the report."""
        load(source, lake, [self.test], self.months)
        return self.write(lake)


def _create_scratch_report(spark: SparkSession, data_dir: str) -> PopulationReport:
    """Set up a report in a new scratch directory and export the country list there as CSV."""
    report_dir = new_scratch_path(spark, "population-report")
    report = PopulationReport(
        table_path(data_dir, "population"),
        f"{report_dir}/country_codes.csv",
        f"{report_dir}/report.csv",
    )
    countries = read_table(spark, data_dir, "country_codes")
    csv_files.write_country_codes(countries, report.countries_path)
    return report


def population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return yearly web measurement counts for the top ten countries and ``ZZ``.

    Shows whether measurement coverage is sustained in the most populous countries.
    """
    report = _create_scratch_report(spark, data_dir)
    return report.write(
        restore_lake(spark, data_dir, [FACT_TABLE, TIME_TABLE], report.test)
    )


def raw_to_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the web measurements into a new lake, then write and return the population report.

    Runs the pipeline end to end, from raw lines to the published CSV file.
    """
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    return _create_scratch_report(spark, data_dir).load_and_write(
        PackedSource(spark, data_dir), lake
    )


def monthly_folders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake as one directory per test and month, then write each test's report from it.

    Lakes written in this layout by a legacy loader can be reported on without importing them.
    """
    lake = MonthlyFolders(spark, new_scratch_path(spark, "monthly-folders"))
    tables = (FACT_TABLE, TIME_TABLE)
    lake.write(
        {
            name: filter_by_tests(read_table(spark, data_dir, STAR_EXPORTS[name]))
            for name in tables
        }
    )
    return _create_scratch_report(spark, data_dir).write_each(lake)
