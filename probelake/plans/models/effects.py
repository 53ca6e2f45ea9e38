"""Separate network effects from test version effects on failure rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from probelake.functions.verdicts import reported_verdict
from probelake.operators.groups import with_group_aggregates
from probelake.operators.measurements import count_failures
from probelake.scratch import checkpoint_dataframe, stage_as_parquet
from probelake.sources.dataset import read_table

ITERATIONS = 15
_ITERATIONS_PER_CHECKPOINT = 5

# Pseudo-count of zero-effect outcomes used to shrink each effect towards zero.
PRIOR_OUTCOMES = 10

_NETWORK_KEYS = ["test_name", "probe_asn"]
_VERSION_KEYS = ["test_name", "test_version"]


def _fit_networks(cells: DataFrame, version_effects: DataFrame) -> DataFrame:
    """Add the estimated network effect to each cell, holding ``version_effects`` fixed."""
    network_window = Window.partitionBy(*_NETWORK_KEYS)
    residual = expr("failure_count - outcome_count * (mean + version_effect)")
    smoothed_count = F.sum("outcome_count").over(network_window) + PRIOR_OUTCOMES
    effect = F.sum(residual).over(network_window) / smoothed_count
    return cells.join(version_effects, _VERSION_KEYS).withColumn(
        "network_effect", effect
    )


def _fit_versions(fitted_cells: DataFrame) -> DataFrame:
    """Estimate each version's effect, holding the network effects in ``fitted_cells`` fixed."""
    residual = expr("failure_count - outcome_count * (mean + network_effect)")
    outcome_count = F.sum("outcome_count")
    return fitted_cells.groupBy(*_VERSION_KEYS, "mean").agg(
        (F.sum(residual) / (outcome_count + PRIOR_OUTCOMES)).alias("version_effect"),
        outcome_count.alias("version_outcomes"),
    )


def adjusted_rates(measurements: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return per-test failure rates for networks and versions, each adjusted for the other.

    A test's rate is modelled as its mean plus a network effect plus a version effect, estimated
    by backfitting. Iterations run on counts per network and version, not on raw measurements.
    """
    cell_keys = [*_NETWORK_KEYS, "test_version"]
    verdicts = measurements.select("id", *cell_keys, reported_verdict().alias("ok"))
    counts = count_failures(
        verdicts.dropna(subset=[*cell_keys, "ok"]).distinct(), *cell_keys
    )
    cells = checkpoint_dataframe(counts.repartition(*_NETWORK_KEYS))
    version_counts = cells.groupBy(*_VERSION_KEYS).agg(
        F.sum("failure_count").alias("failures"),
        F.sum("outcome_count").alias("outcomes"),
    )
    means = with_group_aggregates(
        version_counts, ["test_name"], mean=F.sum("failures") / F.sum("outcomes")
    )
    version_effects = means.select(
        *_VERSION_KEYS, "mean", lit(0.0).alias("version_effect")
    )
    for remaining in reversed(range(iterations - 1)):
        version_effects = _fit_versions(_fit_networks(cells, version_effects))
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            version_effects = stage_as_parquet(version_effects, "version-effects")
    fitted_cells = _fit_networks(cells, version_effects)
    network_rates = fitted_cells.groupBy("test_name", lit("network"), "probe_asn").agg(
        F.sum("outcome_count"), F.max(col("mean") + col("network_effect"))
    )
    version_rates = _fit_versions(fitted_cells).selectExpr(
        "test_name",
        "'version'",
        "test_version",
        "version_outcomes",
        "mean + version_effect",
    )
    rates = network_rates.union(version_rates)
    return rates.toDF("test_name", "kind", "name", "outcome_count", "adjusted_rate")


def network_version_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test and network or version, with its adjusted failure rate.

    The adjustment keeps failures from a faulty probe release from being mistaken for censorship.
    """
    return adjusted_rates(read_table(spark, data_dir, "measurements"))
