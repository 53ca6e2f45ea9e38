"""Track the country that each network reports from over time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    ifnull,
    isnotnull,
    last,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from probelake.catalog import UNKNOWN_COUNTRY, UNKNOWN_NETWORK
from probelake.functions.times import month_start
from probelake.operators.groups import sum_by_key
from probelake.operators.measurements import NETWORK_KEYS
from probelake.operators.runs import assign_run_ids
from probelake.operators.star import deduplicate_facts
from probelake.scratch import checkpoint_dataframe
from probelake.sources.dataset import read_table


def _monthly_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(
        *NETWORK_KEYS, month_start("measurement_start_time").alias("month")
    ).count()


def _has_known_network_and_country() -> Column:
    return (col("probe_asn") != UNKNOWN_NETWORK) & (col("probe_cc") != UNKNOWN_COUNTRY)


def _most_frequent_country() -> Column:
    """Pick the most frequent known country in ``_monthly_counts``; break ties by lowest code."""
    return min_by(
        "probe_cc",
        when(_has_known_network_and_country(), struct(-col("count"), "probe_cc")),
    )


def country_history(measurements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each network's primary country.

    Each month is assigned its most frequent country, with ties broken by lowest code. A period is
    valid until the next one starts, including inactive months. The latest has a null ``valid_to``.
    """
    valid_df = measurements.filter(
        _has_known_network_and_country() & isnotnull("measurement_start_time")
    )
    monthly_countries = (
        _monthly_counts(
            valid_df.select("id", *NETWORK_KEYS, "measurement_start_time").distinct()
        )
        .groupBy("probe_asn", "month")
        .agg(_most_frequent_country().alias("probe_cc"))
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("probe_asn").orderBy("valid_from")
    )
    return (
        assign_run_ids(monthly_countries, ["probe_asn"], "month", "probe_cc")
        .groupBy("probe_asn", "run", "probe_cc")
        .agg(F.min("month").alias("valid_from"), count("*").alias("active_months"))
        .select(
            "probe_asn",
            "valid_from",
            valid_to.alias("valid_to"),
            "probe_cc",
            "active_months",
        )
    )


def impute_unknown_countries(facts: DataFrame) -> DataFrame:
    """Count facts per country and year, split by whether the country was reported or imputed.

    A missing country is imputed as the network's primary country for that month, forward-filled
    from earlier months if needed. Facts that cannot be imputed stay under the unknown country.
    """
    valid_facts = deduplicate_facts(facts.filter(isnotnull("measurement_start_time")))
    counts = checkpoint_dataframe(
        _monthly_counts(valid_facts.fillna(UNKNOWN_COUNTRY, ["probe_cc"]))
    )
    is_unknown = col("probe_cc") == UNKNOWN_COUNTRY
    year = F.year("month").alias("year")
    last_known_country = last("home", ignorenulls=True).over(
        Window.partitionBy("probe_asn").orderBy("month")
    )
    unknown_count = F.sum(when(is_unknown, col("count"))).alias("attributed_count")
    attributed = (
        counts.groupBy("probe_asn", "month")
        .agg(_most_frequent_country().alias("home"), unknown_count)
        .select(
            ifnull(last_known_country, lit(UNKNOWN_COUNTRY)).alias("probe_cc"),
            year,
            "attributed_count",
        )
        .filter(isnotnull("attributed_count"))
    )
    reported = counts.filter(~is_unknown).select(
        "probe_cc", year, col("count").alias("reported_count")
    )
    return sum_by_key([reported, attributed], ["probe_cc", "year"])


def network_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per network and validity period, with the network's primary country.

    Network ownership changes over time, so the country to join to depends on the date.
    """
    return country_history(read_table(spark, data_dir, "measurements"))


def unknown_country_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and year, with its reported and imputed fact counts.

    This shows how much each country is undercounted because of facts with an unknown country.
    """
    return impute_unknown_countries(read_table(spark, data_dir, "lake_facts"))
