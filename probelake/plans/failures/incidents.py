"""Detection of country-wide blocking incidents from failures of all five tests on all networks.

1. Each test gets one vote per network and day, its failure rate, so no probe dominates by volume.
2. Each vote is scored against the baseline for that test and network, and against the test's
   results in other countries that week. This prevents a network that always fails, or a faulty
   release, from being mistaken for blocking.
3. The evidence (log-likelihood ratio) is summed per country, day and test, and each country's days
   are segmented into the most likely periods in which some set of tests is blocked.
4. A period is an incident if more than one known network supports it. Votes from an unknown
   network count towards their country, but not as corroboration.

Long-running blocking would inflate the baseline. Baseline rates are therefore estimated in two
passes: first from the periods in which a test performs markedly better than average, if any, and
then from all days outside the blocked periods found by the first pass.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    exp,
    flatten,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    size,
    sort_array,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from probelake.catalog import UNKNOWN_COUNTRY, UNKNOWN_NETWORK
from probelake.functions.verdicts import derived_verdict
from probelake.operators.measurements import (
    SERIES_KEYS,
    count_failures,
    filter_by_tests,
    outcomes,
)
from probelake.parallel import register_pickle_by_value
from probelake.scratch import checkpoint_dataframe
from probelake.sources.dataset import read_table

register_pickle_by_value(__name__)

# Assumed fraction of otherwise successful attempts that fail under blocking.
BLOCKED_FAILURE_RATE = 0.6

# Transition penalty, in nats, for starting an incident, changing its tests or ending it.
# Lower values produce false positives on measurements with shuffled days.
SWITCH_COST = 5.0

# Prior failure rate of a network, and the weight of that prior as a pseudo-count of votes.
PRIOR_RATE = 0.2
PRIOR_VOTES = 3

# Pseudo-count of votes for the prior that other countries have no excess failures in a week.
PRIOR_GLOBAL_VOTES = 20

_CELL_KEYS = ["probe_cc", "day", "test_name"]


def daily_votes(measurements: DataFrame) -> DataFrame:
    """Compute the failure rate per test, network and ``day`` as ``vote``."""
    geolocated = filter_by_tests(measurements).where(col("probe_cc") != UNKNOWN_COUNTRY)
    day = to_date("measurement_start_time").alias("day")
    counts = count_failures(outcomes(geolocated, derived_verdict()), *SERIES_KEYS, day)
    return counts.withColumn("vote", col("failure_count") / col("outcome_count"))


def with_baseline_rate(votes: DataFrame, is_baseline_day: Column) -> DataFrame:
    """Add ``usual``, the smoothed failure rate per test and network over its baseline days."""
    series_window = Window.partitionBy(*SERIES_KEYS)
    baseline_vote = when(is_baseline_day, col("vote"))
    smoothed_failures = (
        zeroifnull(F.sum(baseline_vote).over(series_window)) + PRIOR_RATE * PRIOR_VOTES
    )
    return votes.withColumn(
        "usual",
        smoothed_failures / (count(baseline_vote).over(series_window) + PRIOR_VOTES),
    )


def _unblocked_day_log_ratio() -> Column:
    """Return the log-likelihood ratio that a day is unblocked, assuming a blocked baseline."""
    vote, baseline = col("vote"), col("usual")
    unblocked_rate = greatest(
        (baseline - BLOCKED_FAILURE_RATE) / (1 - BLOCKED_FAILURE_RATE), baseline / 4
    )
    evidence = vote * log(unblocked_rate / baseline) + (1 - vote) * log(
        (1 - unblocked_rate) / (1 - baseline)
    )
    return when(baseline > BLOCKED_FAILURE_RATE / 2, evidence).otherwise(0.0)


def with_log_likelihood_ratio(votes: DataFrame) -> DataFrame:
    """Add ``evidence``, each vote's log-likelihood ratio of blocking versus no blocking."""
    vote, baseline = col("vote"), col("usual")
    votes = votes.withColumn("week", trunc("day", "week"))
    week_window = Window.partitionBy("test_name", "week")
    excess_failures, expected_successes = (
        F.sum(name).over(week_window) - col(name) for name in ("excess", "room")
    )
    excess_rate_abroad = greatest(
        excess_failures / (expected_successes + PRIOR_GLOBAL_VOTES), lit(0.0)
    )
    weekly_rates = (
        votes.groupBy("test_name", "week", "probe_cc")
        .agg(F.sum(vote - baseline).alias("excess"), F.sum(1 - baseline).alias("room"))
        .select(
            "test_name", "week", "probe_cc", excess_rate_abroad.alias("broken_abroad")
        )
    )
    expected_rate = baseline + (1 - baseline) * col("broken_abroad")
    blocked_rate = expected_rate + (1 - expected_rate) * BLOCKED_FAILURE_RATE
    evidence = vote * log(blocked_rate / expected_rate) + (1 - vote) * log(
        lit(1 - BLOCKED_FAILURE_RATE)
    )
    return votes.join(weekly_rates, ["test_name", "week", "probe_cc"]).withColumn(
        "evidence", evidence
    )


def infer_blocked_states(evidence: np.ndarray, switch_cost: float) -> np.ndarray:
    """Return a boolean mask of the blocked cells in a day-by-test ``evidence`` matrix.

    Uses the Viterbi algorithm to maximise total evidence minus the cost of state transitions. Each
    state is a set of blocked tests, and the path starts and ends in the empty set.
    """
    num_days, num_tests = evidence.shape
    states = np.arange(2**num_tests)
    state_masks = (states[:, None] >> np.arange(num_tests) & 1).astype(bool)
    scores = np.where(states == 0, 0, -np.inf)
    backpointers = np.empty((num_days + 1, len(states)), int)
    for day, emission_scores in enumerate([*(evidence @ state_masks.T), 0]):
        switch_score = scores.max() - switch_cost
        backpointers[day] = np.where(scores >= switch_score, states, scores.argmax())
        scores = np.maximum(scores, switch_score) + emission_scores
    path = np.zeros(num_days + 1, int)
    for day in reversed(range(num_days)):
        path[day] = backpointers[day + 1, path[day + 1]]
    return state_masks[path[:-1]]


def _find_blocked_periods(cells: pd.DataFrame, switch_cost: float) -> pd.DataFrame:
    """Return one country's blocked days and tests, each with the ``first_day`` of its period."""
    days, day_idx = np.unique(cells["day"], return_inverse=True)
    tests, test_idx = np.unique(cells["test_name"], return_inverse=True)
    evidence = np.zeros((len(days), len(tests)))
    evidence[day_idx, test_idx] = cells["evidence"]
    blocked = infer_blocked_states(evidence, switch_cost)
    is_boundary = np.diff(blocked.any(axis=1), prepend=False)
    start_idx = np.maximum.accumulate(np.where(is_boundary, np.arange(len(days)), 0))
    return cells.drop(columns="evidence").assign(first_day=days[start_idx[day_idx]])[
        blocked[day_idx, test_idx]
    ]


def _summarise_incidents(blocked_votes: DataFrame) -> DataFrame:
    """Return one row per period that still indicates blocking without its strongest network.

    Not all networks in a country take part in blocking. Each gets a 50% prior of doing so, which
    bounds the negative evidence from unblocked networks.
    """
    sum_columns = ("outcome_count", "failure_count", "vote", "usual", "evidence")
    evidence = col("evidence")
    is_known = col("probe_asn") != UNKNOWN_NETWORK
    mixture_log_ratio = greatest(evidence, lit(0)) + log(
        (1 + exp(-F.abs(evidence))) / 2
    )
    support = when(is_known, mixture_log_ratio)
    affected_networks = collect_list(when(is_known & (evidence > 0), col("probe_asn")))
    tests = array_distinct(flatten(collect_set("tests")))
    return (
        blocked_votes.groupBy("probe_cc", "first_day", "probe_asn")
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("votes"),
            collect_set(when(evidence > 0, col("test_name"))).alias("tests"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .groupBy("probe_cc", "first_day")
        .agg(
            F.max("last_day").alias("last_day"),
            array_join(sort_array(tests), ",").alias("tests"),
            size(affected_networks).alias("network_count"),
            array_join(sort_array(affected_networks), ",").alias("networks"),
            F.sum("outcome_count").alias("outcome_count"),
            F.sum("failure_count").alias("failure_count"),
            (F.sum("vote") / F.sum("votes")).alias("incident_rate"),
            (F.sum("usual") / F.sum("votes")).alias("usual_rate"),
            F.sum("evidence").alias("evidence"),
            (F.sum(support) - F.max(support)).alias("corroboration"),
        )
        .where("network_count > 1 AND corroboration > 0")
        .drop("corroboration")
    )


def find_incidents(
    measurements: DataFrame, switch_cost: float = SWITCH_COST
) -> DataFrame:
    """Return one row per country and incident, with its dates, blocked tests, networks and size.

    The pandas UDF receives one value per day and test for a country, regardless of input volume.
    """

    def segment_country(cells: pd.DataFrame) -> pd.DataFrame:
        return _find_blocked_periods(cells, switch_cost)

    def detect_periods(scored_votes: DataFrame) -> DataFrame:
        cells = scored_votes.groupBy(*_CELL_KEYS).agg(
            F.sum("evidence").alias("evidence")
        )
        schema = "probe_cc string, day date, test_name string, first_day date"
        return checkpoint_dataframe(
            cells.groupBy("probe_cc").applyInPandas(segment_country, schema)
        )

    def score_votes(labelled_votes: DataFrame, is_baseline_day: Column) -> DataFrame:
        with_baseline = with_baseline_rate(labelled_votes, is_baseline_day).select(
            *votes.columns, "usual"
        )
        return with_log_likelihood_ratio(checkpoint_dataframe(with_baseline))

    votes = checkpoint_dataframe(daily_votes(measurements))
    in_period = isnotnull("first_day")
    unblocked_periods = detect_periods(
        with_baseline_rate(votes, lit(True)).withColumn(
            "evidence", _unblocked_day_log_ratio()
        )
    )
    unblocked_flags = unblocked_periods.select(
        "probe_cc", "test_name", lit(True).alias("has_calm")
    ).distinct()
    labelled_votes = votes.join(unblocked_periods, _CELL_KEYS, "left").join(
        unblocked_flags, ["probe_cc", "test_name"], "left"
    )
    candidate_periods = detect_periods(
        score_votes(labelled_votes, in_period | isnull("has_calm"))
    )
    scored_votes = score_votes(
        votes.join(candidate_periods, _CELL_KEYS, "left"), ~in_period
    )
    return _summarise_incidents(
        scored_votes.join(detect_periods(scored_votes), _CELL_KEYS)
    )


def blocking_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country and blocking period, with the affected tests and networks.

    Condenses individual failures into a short list of incidents for manual investigation.
    """
    return find_incidents(read_table(spark, data_dir, "measurements"))
