"""Cluster networks by their per-test failure rates."""

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, count, count_if, lit

from probelake.catalog import HTTP_REQUESTS, MEEK, VANILLA_TOR
from probelake.operators.clustering import fit_kmeans
from probelake.operators.measurements import filter_by_tests, outcomes
from probelake.scratch import cached, checkpoint_dataframe
from probelake.sources.dataset import read_table

NUM_CLUSTERS = 4
_KMEANS_RUNS = 4
_TEST_BY_RATE_COLUMN = {
    "http_rate": HTTP_REQUESTS,
    "meek_rate": MEEK,
    "vanilla_rate": VANILLA_TOR,
}


def failure_profiles(measurements: DataFrame, min_outcomes: int = 10) -> DataFrame:
    """Return each network's Laplace-smoothed failure rates; a test with no outcomes gets 0.5."""
    rates = []
    for name, test in _TEST_BY_RATE_COLUMN.items():
        is_test = col("test_name") == test
        rates.append(
            ((count_if(is_test & ~col("ok")) + 1) / (count_if(is_test) + 2)).alias(name)
        )
    return (
        outcomes(filter_by_tests(measurements, *_TEST_BY_RATE_COLUMN.values()))
        .groupBy("probe_asn")
        .agg(count("*").alias("outcome_count"), *rates)
        .filter(col("outcome_count") >= min_outcomes)
        .drop("outcome_count")
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Assign each profile a k-means ``cluster``, numbered by ascending failure rate."""
    # Seeded initialisation picks rows by position, so sort to make the result reproducible.
    profiles = checkpoint_dataframe(profiles.sortWithinPartitions("probe_asn"))
    if profiles.select(*_TEST_BY_RATE_COLUMN).distinct().count() < 2:
        return profiles.withColumn("cluster", lit(0))
    assembler = VectorAssembler(
        inputCols=list(_TEST_BY_RATE_COLUMN), outputCol="features"
    )
    with cached(assembler.transform(profiles)) as features_df:
        model = fit_kmeans(features_df, num_clusters, _KMEANS_RUNS)
    severity = [centre.sum() for centre in model.clusterCenters()]
    sorted_cluster_ids = sorted(range(len(severity)), key=severity.__getitem__)
    cluster_rank = (
        array_position(lit(sorted_cluster_ids), col("cluster")).cast("int") - 1
    )
    return model.transform(features_df).select(
        *profiles.columns, cluster_rank.alias("cluster")
    )


def network_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three failure rates and one of four clusters for each network with enough outcomes.

    A few clusters are easier to interpret than thousands of individual rates.
    """
    return cluster_profiles(
        failure_profiles(read_table(spark, data_dir, "measurements"))
    )
