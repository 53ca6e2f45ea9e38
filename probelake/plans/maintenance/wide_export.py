"""Denormalise the star schema into one wide table that analysts can query without joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probelake.operators.skew import find_hot_keys, salted_join
from probelake.operators.star import fact_rows
from probelake.schemas import FACT_COLUMNS, UNIT_COLUMNS, fields_of
from probelake.scratch import new_scratch_path
from probelake.sources.dataset import read_tables
from probelake.sources.tables import PartitionedTable


def _build_lookup(
    dimension: DataFrame, keys: Sequence[str], dim_key: str, **values: str
) -> DataFrame:
    """Rename ``dim_key`` to the first join key and take the minimum of each value per key."""
    min_exprs = [F.min(column).alias(name) for name, column in values.items()]
    return dimension.withColumnRenamed(dim_key, keys[0]).groupBy(*keys).agg(*min_exprs)


def denormalise_facts(
    facts: DataFrame, times: DataFrame, reports: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich each partition's distinct facts with both time roles, report file and country name.

    Dimensions are first reduced to one row per join key, so the joins preserve the fact count.
    """
    measurement_time_keys = ["measurement_start_time", *UNIT_COLUMNS]
    test_time_keys = ["test_start_time", *UNIT_COLUMNS]
    report_keys = ["report_id", *UNIT_COLUMNS]
    country_keys = ["probe_cc"]
    key_sets = [measurement_time_keys, test_time_keys, report_keys, country_keys]
    date_fields = {f"measured_{field}": field for field in ("year", "month", "day")}
    lookups = [
        _build_lookup(times, measurement_time_keys, "start_time", **date_fields),
        _build_lookup(
            times,
            test_time_keys,
            "start_time",
            started_weekday="weekday",
            started_hour="hour",
        ),
        _build_lookup(
            reports, report_keys, "report_id", report_filename="report_filename"
        ),
        _build_lookup(countries, country_keys, "alpha_2", country_name="country_name"),
    ]
    wide_df, lookup_columns = fact_rows(facts), []
    for keys, lookup, hot_keys in zip(
        key_sets, lookups, find_hot_keys(facts, *key_sets)
    ):
        wide_df = salted_join(wide_df, lookup, keys, hot_keys, "left")
        lookup_columns += lookup.columns[len(keys) :]
    return wide_df.select(*UNIT_COLUMNS, *FACT_COLUMNS, *lookup_columns)


def export_wide(wide_df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the wide table, partitioned by test, and read it back."""
    table = PartitionedTable(
        wide_df.sparkSession, path, fields_of(wide_df.schema), ("test_name",)
    )
    table.overwrite_directly(wide_df)
    return table.read()


def star_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the facts enriched with time attributes, report file and country name.

    Downstream tools can read the result directly, without joins.
    """
    table_names = ("lake_facts", "lake_times", "lake_reports", "country_codes")
    return export_wide(
        denormalise_facts(*read_tables(spark, data_dir, *table_names)),
        new_scratch_path(spark, "wide"),
    )
