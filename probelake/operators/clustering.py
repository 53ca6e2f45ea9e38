"""K-means with multiple restarts to reduce sensitivity to initialization."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from probelake.parallel import run_concurrently

MAX_ITERATIONS = 100


def fit_kmeans(points_df: DataFrame, num_clusters: int, num_seeds: int) -> KMeansModel:
    """Fit k-means once per seed and return the model with the lowest training cost.

    ``points_df`` should be cached and have a ``features`` column. The prediction column is
    ``cluster``.
    """
    estimators = [
        KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, predictionCol="cluster"
        )
        for seed in range(num_seeds)
    ]
    models = run_concurrently(
        points_df.sparkSession,
        [partial(estimator.fit, points_df) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
