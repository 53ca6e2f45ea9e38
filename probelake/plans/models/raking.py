"""Compute raking weights so that countries are weighted by population and tests equally."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    create_map,
    inline,
    lit,
    struct,
)

from probelake.operators.countries import RANKING_YEAR, get_country_populations
from probelake.operators.star import deduplicate_facts
from probelake.scratch import checkpoint_dataframe
from probelake.sources.dataset import read_tables

ITERATIONS = 20


def rake(cells: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Add a ``weight`` to each ``(probe_cc, test_name)`` cell by iterative proportional fitting.

    Each iteration scales every country's weighted ``fact_count`` to its share of ``people``,
    then scales every test's to an equal share. The weighted total is preserved.

    A weight is a country factor times a test factor. With one row per country, the country factor
    is derived from the test factors within the row, so each iteration needs only one sum by test.
    """
    cell_list = collect_list(struct("test_name", "fact_count")).alias("cells")
    countries = checkpoint_dataframe(cells.groupBy("probe_cc", "people").agg(cell_list))
    test_totals = dict(
        countries.select(inline("cells")).groupBy("test_name").sum().collect()
    )
    total_facts = sum(test_totals.values())
    total_population = countries.agg(F.sum("people")).first()[0]

    def get_test_factor(test: Column, factors: dict[str, float]) -> Column:
        factor_map = create_map(
            *(lit(item) for pair in factors.items() for item in pair)
        )
        return factor_map.cast("map<string, double>")[test]

    def fit_country_margins(factors: dict[str, float]) -> DataFrame:
        def add_weighted_count(acc: Column, cell: Column) -> Column:
            return acc + cell["fact_count"] * get_test_factor(
                cell["test_name"], factors
            )

        country_factor = (
            col("people")
            / total_population
            * total_facts
            / aggregate("cells", lit(0.0), add_weighted_count)
        )
        exploded = countries.select(
            "probe_cc", "people", inline("cells"), country_factor.alias("weight")
        )
        return exploded.withColumn(
            "weight", col("weight") * get_test_factor(col("test_name"), factors)
        )

    factors = adjustments = dict.fromkeys(test_totals, 1.0)
    weighted = fit_country_margins(factors).withColumn("weight", lit(1.0))
    for _ in range(iterations):
        factors = {test: factor * adjustments[test] for test, factor in factors.items()}
        weighted = fit_country_margins(factors)
        test_margins = weighted.groupBy("test_name").agg(
            F.sum(col("weight") * col("fact_count"))
        )
        adjustments = {
            test: total_facts / len(test_totals) / margin
            for test, margin in test_margins.collect()
        }
    return weighted.withColumn(
        "weight", col("weight") * get_test_factor(col("test_name"), adjustments)
    )


def fact_weights(
    facts: DataFrame,
    population: DataFrame,
    countries: DataFrame,
    year: int = RANKING_YEAR,
) -> DataFrame:
    """Compute the fact weight per country and test, dropping countries without a population."""
    valid_population = population.filter((col("year") == year) & (col("value") > 0))
    cells = (
        deduplicate_facts(facts)
        .groupBy("probe_cc", "test_name")
        .agg(count("*").alias("fact_count"))
        .join(
            get_country_populations(valid_population, countries).drop("year"),
            "probe_cc",
        )
    )
    return rake(cells).drop("people")


def population_raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and test, with a fact weight that corrects for uneven sampling.

    With these weights, global rates represent the population rather than the most active probes.
    """
    return fact_weights(
        *read_tables(spark, data_dir, "lake_facts", "population", "country_codes")
    )
