"""Country population lookups and filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, isnotnull

from probelake.catalog import UNKNOWN_COUNTRY

# Number of countries in the population report, and the year used to rank them by population.
TOP_COUNTRIES = 10
RANKING_YEAR = 2019


def get_country_populations(
    population_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Return the maximum population indicator value per ``probe_cc`` and ``year`` as ``people``.

    Regional and world totals match no country code, so the join drops them.
    """
    codes_df = countries_df.filter(isnotnull("alpha_2")).select(
        col("alpha_2").alias("probe_cc"), col("alpha_3").alias("iso_code_3")
    )
    return (
        population_df.filter(isnotnull("value"))
        .join(codes_df, "iso_code_3")
        .groupBy("probe_cc", "year")
        .agg(F.max("value").alias("people"))
    )


def get_most_populous_countries(
    population_df: DataFrame,
    countries_df: DataFrame,
    top: int = TOP_COUNTRIES,
    year: int = RANKING_YEAR,
) -> DataFrame:
    """Return the ``top`` countries by population in ``year``, breaking ties by ascending code."""
    country_populations_df = get_country_populations(
        population_df.filter(col("year") == year), countries_df
    )
    return country_populations_df.orderBy(desc("people"), "probe_cc").limit(top)


def reported_countries(
    population_df: DataFrame,
    countries_df: DataFrame,
    top: int = TOP_COUNTRIES,
    year: int = RANKING_YEAR,
) -> DataFrame:
    """Return the ``probe_cc`` codes of the most populous countries, plus ``UNKNOWN_COUNTRY``."""
    unknown_df = population_df.sparkSession.sql(
        "SELECT :code AS probe_cc", {"code": UNKNOWN_COUNTRY}
    )
    return (
        get_most_populous_countries(population_df, countries_df, top, year)
        .select("probe_cc")
        .unionByName(unknown_df)
    )


def filter_by_countries(df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the output of ``reported_countries``, whose limit makes it broadcastable."""
    return df.join(broadcast(countries_df), "probe_cc", "left_semi")
