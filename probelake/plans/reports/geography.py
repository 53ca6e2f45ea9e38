"""Distribution of measurements across countries and regions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    grouping,
    isnotnull,
    row_number,
    when,
    year,
)

from probelake.catalog import MONTHS
from probelake.operators.countries import get_country_populations
from probelake.operators.star import deduplicate_facts
from probelake.sources.dataset import read_table, read_tables

COVERED_YEARS = (int(MONTHS[0][:4]), int(MONTHS[-1][:4]))


def _yearly_counts(facts: DataFrame, *keys: str) -> DataFrame:
    """Count deduplicated facts by ``keys`` and measurement ``year``, as ``fact_count``."""
    return (
        deduplicate_facts(facts.filter(isnotnull("measurement_start_time")))
        .groupBy(*keys, year("measurement_start_time").alias("year"))
        .agg(count("*").alias("fact_count"))
    )


def per_capita(
    facts: DataFrame,
    population: DataFrame,
    countries: DataFrame,
    years: tuple[int, int] = COVERED_YEARS,
) -> DataFrame:
    """Compute facts per million people for each country and year with a population (0 if none)."""
    valid_population = population.filter(
        col("year").between(*years) & (col("value") > 0)
    )
    rank_window = Window.partitionBy("year").orderBy(desc("people"), "probe_cc")
    return (
        get_country_populations(valid_population, countries)
        .join(_yearly_counts(facts, "probe_cc"), ["probe_cc", "year"], "left")
        .fillna(0, ["fact_count"])
        .withColumn("per_million", col("fact_count") * 1e6 / col("people"))
        .withColumn("population_rank", row_number().over(rank_window))
    )


def roll_up_regions(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Count yearly facts and distinct networks at ``country``, ``region`` and ``world`` level."""
    regions = countries.groupBy(col("alpha_2").alias("probe_cc"))
    regions = regions.agg(F.min("region").alias("region"))
    rollup_keys = ["year", "region", "probe_cc"]
    level = (
        when(grouping("region") == 1, "world")
        .when(grouping("probe_cc") == 1, "region")
        .otherwise("country")
    )
    return (
        _yearly_counts(facts, "probe_cc", "probe_asn")
        .join(regions, "probe_cc", "left")
        .fillna("unknown", ["region"])
        .groupingSets([rollup_keys, rollup_keys[:2], rollup_keys[:1]], *rollup_keys)
        .agg(
            level.alias("level"),
            F.sum("fact_count").alias("fact_count"),
            count_distinct("probe_asn").alias("network_count"),
        )
        .select("level", *rollup_keys, "fact_count", "network_count")
    )


def top_networks(facts: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each country's ``top_n`` networks per year, with their share of its facts."""
    group_keys = ["probe_cc", "year"]
    valid_facts = facts.filter(isnotnull("probe_cc") & isnotnull("probe_asn"))
    counts = _yearly_counts(valid_facts, "probe_cc", "probe_asn")
    totals = counts.groupBy(*group_keys).agg(
        F.sum("fact_count").alias("total"), count("*").alias("network_count")
    )
    # Filtering on the rank lets each task keep only its local top N before the window shuffle.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("fact_count"), "probe_asn"
    )
    share = (col("fact_count") / col("total")).alias("share")
    return (
        counts.withColumn("network_rank", row_number().over(rank_window))
        .filter(col("network_rank") <= top_n)
        .join(totals, group_keys)
        .select(
            *group_keys,
            "network_rank",
            "probe_asn",
            "fact_count",
            share,
            "network_count"
        )
    )


def measurements_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population, fact count and facts per million people for each country and year.

    Countries with no facts are included, since they are where probes are needed most.
    """
    return per_capita(
        *read_tables(spark, data_dir, "lake_facts", "population", "country_codes")
    )


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly fact and network counts for each country, each region and the world.

    Networks span borders, so distinct network counts are not additive across countries.
    """
    return roll_up_regions(*read_tables(spark, data_dir, "lake_facts", "country_codes"))


def top_networks_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three networks by fact count per country and year, with their shares.

    If one network contributes most of the facts, the country's metrics mainly reflect that network.
    """
    return top_networks(read_table(spark, data_dir, "lake_facts"))
