"""Streaming population report, refreshed as measurements arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull
from pyspark.sql.streaming import StreamingQuery

from probelake.catalog import HTTP_REQUESTS
from probelake.functions.times import year_month
from probelake.operators.countries import filter_by_countries, reported_countries
from probelake.operators.measurements import filter_by_tests
from probelake.plans.reports.population import REPORT_ORDER, REPORT_SCHEMA
from probelake.schemas import FACT_COLUMNS, FACT_FIELDS, INT, LONG, STRING
from probelake.scratch import cached, new_scratch_path
from probelake.sources.csv_files import read_report, write_report
from probelake.sources.dataset import read_tables
from probelake.sources.tables import KeyedTable, PartitionedTable
from probelake.streaming.runner import read_input_stream, start

_COUNT_FIELDS = {"probe_cc": STRING, "year_month": INT, "count": LONG, "year": INT}


class StreamingReport:
    """Maintains the CSV report at ``path``, its source ``facts`` and their ``monthly`` counts.

    The facts table tracks what has been counted, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, root: str):
        fields = {**FACT_FIELDS, "year_month": INT}
        key_columns = ("probe_cc", "year_month")
        self.facts = PartitionedTable(spark, f"{root}/facts", fields, ("year_month",))
        self.monthly = KeyedTable(
            spark, f"{root}/monthly", _COUNT_FIELDS, ("year",), key_columns
        )
        self.path = f"{root}/report.csv"

    def start(
        self,
        measurements: DataFrame,
        countries: DataFrame,
        checkpoint_dir: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates the report with yearly fact counts for ``countries``."""
        timestamped_df = filter_by_tests(measurements, HTTP_REQUESTS).filter(
            isnotnull("measurement_start_time")
        )
        facts = filter_by_countries(timestamped_df, countries).select(*FACT_COLUMNS)
        return start(facts, self.add_facts, checkpoint_dir, every)

    def add_facts(self, batch_df: DataFrame) -> None:
        """Append a batch's new facts and recompute the affected months. Idempotent."""
        month = year_month("measurement_start_time")
        with cached(batch_df.distinct().withColumn("year_month", month)) as facts:
            affected_months = self.facts.append_new(facts)
        year = expr("year_month DIV 100").cast("int").alias("year")
        self.monthly.upsert(
            self.facts.read(affected_months)
            .groupBy("probe_cc", "year_month", year)
            .count()
        )
        yearly_counts = (
            self.monthly.read()
            .groupBy(*REPORT_ORDER)
            .agg(F.sum("count").alias("count"))
        )
        write_report(yearly_counts, self.path, REPORT_ORDER)


def stream_population_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream measurements into the population report and return the final report.

    The CSV file is refreshed with every batch, without counting any fact twice.
    """
    folder = folder or new_scratch_path(spark, "streamed-report")
    countries = reported_countries(
        *read_tables(spark, data_dir, "population", "country_codes")
    )
    measurements = read_input_stream(spark, data_dir, "measurements")
    report = StreamingReport(spark, folder)
    report.start(
        measurements, countries, f"{folder}/checkpoint", every
    ).awaitTermination()
    return read_report(spark, report.path, REPORT_SCHEMA)
