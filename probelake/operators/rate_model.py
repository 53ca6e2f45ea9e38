"""Hierarchical failure rate model: a global mean plus corrections for successively finer groups.

Each correction is the group's mean residual, shrunk towards zero. Groups with less data are shrunk
more, so rare and unseen groups fall back to the coarser levels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, to_date, zeroifnull

from probelake.operators.measurements import SERIES_KEYS, count_failures
from probelake.scratch import stage_as_parquet

# Correlation between a network's outcomes on the same day. Downweights bursts from a single probe.
SAME_DAY_CORRELATION = 0.3

# Fallback rate when there is no training data.
PRIOR_RATE = 0.5


class ShrinkageLevel(NamedTuple):
    """Grouping keys and the sample weight at which a group's residual is shrunk by half."""

    keys: tuple[str, ...]
    prior_weight: float


def aggregate_outcome_weights(outcomes_df: DataFrame) -> DataFrame:
    """Compute effective outcome (``weight``) and failure (``failed``) counts per test and network."""
    daily_count = col("outcome_count")
    outcome_weight = 1 / (1 + SAME_DAY_CORRELATION * (daily_count - 1))
    return (
        count_failures(outcomes_df, *SERIES_KEYS, to_date("measurement_start_time"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(daily_count).alias("outcome_count"),
            F.sum("failure_count").alias("failure_count"),
            F.sum(daily_count * outcome_weight).alias("weight"),
            F.sum(col("failure_count") * outcome_weight).alias("failed"),
        )
    )


@dataclass(frozen=True)
class RateModel:
    """A global mean and one lookup table per level that maps group keys to a ``correction``."""

    mean: float
    corrections: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(
        cls, weights_df: DataFrame, levels: Sequence[ShrinkageLevel]
    ) -> "RateModel":
        """Fit ``levels``, coarsest first, to the output of ``aggregate_outcome_weights``."""
        weights_df = stage_as_parquet(weights_df, "evidence")
        mean = weights_df.agg(F.sum("failed") / F.sum("weight")).first()[0]
        model = cls(PRIOR_RATE if mean is None else mean)
        for keys, prior_weight in levels:
            residual = F.sum(col("failed") - col("weight") * col("rate"))
            correction = (residual / (F.sum("weight") + prior_weight)).alias(
                "correction"
            )
            corrections_df = model.rates(weights_df).groupBy(*keys).agg(correction)
            model = cls(
                model.mean,
                (*model.corrections, stage_as_parquet(corrections_df, "corrections")),
            )
        return model

    def rates(self, groups_df: DataFrame) -> DataFrame:
        """Add the predicted ``rate``, clipped to [0, 1]. Requires the key columns of all levels."""
        predictions_df = groups_df.withColumn("rate", lit(self.mean))
        for corrections_df in self.corrections:
            corrected_rate = col("rate") + zeroifnull("correction")
            predictions_df = predictions_df.join(
                corrections_df, corrections_df.columns[:-1], "left"
            )
            predictions_df = predictions_df.withColumn("rate", corrected_rate).drop(
                "correction"
            )
        return predictions_df.withColumn(
            "rate", greatest(lit(0.0), least("rate", lit(1.0)))
        )
