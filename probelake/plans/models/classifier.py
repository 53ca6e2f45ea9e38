"""Predict the probability that a test fails on a network from historical outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from probelake.functions.times import timestamp_literal
from probelake.operators.measurements import SERIES_KEYS, outcomes, select_verdicts
from probelake.operators.rate_model import (
    ShrinkageLevel,
    RateModel,
    aggregate_outcome_weights,
)
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.sources.dataset import read_table

TRAINING_END = datetime(2019, 7, 1)

# Tuned by backtesting on each of the two years before TRAINING_END, training on earlier data.
LEVELS = (
    ShrinkageLevel(("test_name",), 50),
    ShrinkageLevel(("test_name", "probe_cc"), 200),
    ShrinkageLevel(("probe_asn",), 10),
    ShrinkageLevel(("test_name", "probe_asn"), 5),
)


def train(measurements: DataFrame) -> RateModel:
    """Fit failure rates by test, country and network."""
    return RateModel.fit(aggregate_outcome_weights(outcomes(measurements)), LEVELS)


def score(model: RateModel, measurements: DataFrame) -> DataFrame:
    """Return each outcome with its ``failed`` label and predicted failure ``probability``."""
    verdicts = select_verdicts(measurements)
    rates = model.rates(verdicts.select(*SERIES_KEYS).distinct())
    return salted_join(
        verdicts.distinct(), rates, SERIES_KEYS, *find_hot_keys(verdicts, SERIES_KEYS)
    ).select(
        "id",
        *SERIES_KEYS,
        "measurement_start_time",
        (~col("ok")).alias("failed"),
        col("rate").alias("probability"),
    )


def train_and_score(
    measurements: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on measurements before ``training_end`` and score those at or after it."""
    is_training = col("measurement_start_time") < timestamp_literal(training_end)
    return score(
        train(measurements.filter(is_training)), measurements.filter(~is_training)
    )


def failure_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each outcome since July 2019 from earlier outcomes.

    Failures with a low predicted probability are the anomalies worth investigating.
    """
    return train_and_score(read_table(spark, data_dir, "measurements"))
