"""Estimate vanilla_tor failure rates for networks on which the test was never run."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, try_divide, when

from probelake.catalog import HTTP_REQUESTS, MEEK, VANILLA_TOR
from probelake.operators.measurements import outcomes
from probelake.operators.rate_model import PRIOR_RATE, aggregate_outcome_weights
from probelake.scratch import checkpoint_dataframe
from probelake.sources.dataset import read_table

# The vanilla_tor results of these networks are held out from training for model evaluation.
HELD_OUT_NETWORKS = r"[12]\z"

# The sample weight at which a network's observed rate and its expected rate contribute equally.
PRIOR_WEIGHT = 4.0

# L2 penalty on the slopes. It is constant, so its influence decreases smoothly as networks are
# added, with no threshold on their count. With few networks, the fit stays near their mean rate.
RIDGE = 0.05

_PREDICTORS = (HTTP_REQUESTS, MEEK)


def _smoothed_rate(test: str, expected: Column | float) -> Column:
    """Return a network's ``test`` failure rate, shrunk towards ``expected`` if data is sparse."""
    failed = col(f"{test}_failed")
    weight = col(f"{test}_weight")
    return (failed + PRIOR_WEIGHT * expected) / (weight + PRIOR_WEIGHT)


def _expected_rate(networks: DataFrame) -> Column:
    """Predict the vanilla_tor rate by weighted ridge regression on the other tests' rates."""
    pooled_exprs = [
        expr(f"try_divide(sum({test}_failed), sum({test}_weight))")
        for test in _PREDICTORS
    ]
    pooled_rates = networks.agg(*pooled_exprs).fillna(PRIOR_RATE).first()
    terms = [lit(1.0), *map(_smoothed_rate, _PREDICTORS, pooled_rates)]
    weight = col(f"{VANILLA_TOR}_weight")
    rate = col(f"{VANILLA_TOR}_failed") / weight
    regression_weight = weight / (weight + PRIOR_WEIGHT)
    products = [
        F.sum(regression_weight * left * right)
        for left in terms
        for right in (*terms, rate)
    ]
    sums = networks.filter(weight > 0).agg(*products).first()
    if sums[0] is None:
        return lit(PRIOR_RATE)
    moments = np.reshape(sums, (len(terms), -1))
    penalty = np.diag([0.0] + [RIDGE] * len(_PREDICTORS))
    coefficients = np.linalg.solve(moments[:, :-1] + penalty, moments[:, -1])
    return sum(
        float(coefficient) * term for coefficient, term in zip(coefficients, terms)
    )


def estimate_rates(
    measurements: DataFrame, holdout_pattern: str = HELD_OUT_NETWORKS
) -> DataFrame:
    """Return observed and estimated vanilla_tor failure rates for each network with any outcome.

    The estimate blends a prediction from the network's other tests with its own vanilla_tor
    results, by sample weight. Networks matching ``holdout_pattern`` use the prediction alone.
    """
    is_held_out = col("probe_asn").rlike(holdout_pattern)
    is_training = ~(is_held_out & (col("test_name") == VANILLA_TOR))
    networks = checkpoint_dataframe(
        aggregate_outcome_weights(outcomes(measurements))
        .groupBy("probe_asn")
        .pivot("test_name", [*_PREDICTORS, VANILLA_TOR])
        .agg(
            F.sum("outcome_count").alias("outcomes"),
            F.sum("failure_count").alias("failures"),
            F.sum(when(is_training, col("weight"))).alias("weight"),
            F.sum(when(is_training, col("failed"))).alias("failed"),
        )
        .fillna(0)
    )
    expected = greatest(lit(0.0), least(_expected_rate(networks), lit(1.0)))
    return networks.select(
        "probe_asn",
        is_held_out.alias("held_out"),
        col(f"{VANILLA_TOR}_outcomes").alias("vanilla_count"),
        try_divide(f"{VANILLA_TOR}_failures", f"{VANILLA_TOR}_outcomes").alias(
            "observed_rate"
        ),
        _smoothed_rate(VANILLA_TOR, expected).alias("estimated_rate"),
    )


def unmeasured_rate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's estimated vanilla_tor failure rate, whether or not it ran the test.

    Most networks have never run vanilla_tor, but their other test results are good predictors.
    """
    return estimate_rates(read_table(spark, data_dir, "measurements"))
