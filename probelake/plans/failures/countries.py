"""Country-level failure rates over time: spikes, change points and correlations."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    isnotnull,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    when,
)

from probelake.functions.times import month_number, month_start, quarter_start
from probelake.operators.measurements import count_failures, outcomes
from probelake.sources.dataset import read_table

MIN_SPIKE_INCREASE = Fraction(1, 4)

# Change point scores within this relative tolerance of the maximum count as tied.
SCORE_TOLERANCE = 1e-9

_SERIES_KEYS = ("test_name", "probe_cc")


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplying two neither overflows nor loses precision."""
    return count.cast("decimal(15, 0)")


def detect_rate_spikes(
    measurements: DataFrame,
    min_increase: Fraction = MIN_SPIKE_INCREASE,
    min_outcomes: int = 5,
) -> DataFrame:
    """Compare each month's failure rate with the preceding twelve months, per test and country."""
    month = month_start("measurement_start_time").alias("month_start")
    baseline_window = Window.partitionBy(*_SERIES_KEYS).orderBy(
        month_number("month_start")
    )
    baseline_window = baseline_window.rangeBetween(-12, -1)
    outcome_count = col("outcome_count")
    failures = col("failure_count")
    baseline_count = col("baseline_count")
    baseline_failures = col("baseline_failures")
    difference = _to_decimal(failures) * _to_decimal(baseline_count) - _to_decimal(
        baseline_failures
    ) * _to_decimal(outcome_count)
    is_spike = (
        difference * min_increase.denominator
        >= _to_decimal(outcome_count)
        * _to_decimal(baseline_count)
        * min_increase.numerator
    )
    return (
        count_failures(outcomes(measurements), *_SERIES_KEYS, month)
        .withColumn("baseline_count", F.sum(outcome_count).over(baseline_window))
        .withColumn("baseline_failures", F.sum(failures).over(baseline_window))
        .filter((outcome_count >= min_outcomes) & (baseline_count >= min_outcomes))
        .select(
            *_SERIES_KEYS,
            "month_start",
            outcome_count,
            (failures / outcome_count).alias("failure_rate"),
            baseline_count,
            (baseline_failures / baseline_count).alias("baseline_rate"),
            is_spike.alias("is_spike"),
        )
    )


def find_change_points(measurements: DataFrame, min_outcomes: int = 10) -> DataFrame:
    """Find the day that best splits the outcomes into two failure rates, per test and country.

    The score is the reduction in squared error from the split. Ties go to the earliest day.
    """
    day = to_date("measurement_start_time").alias("change_day")
    series_window = Window.partitionBy(*_SERIES_KEYS)
    preceding_window = series_window.orderBy("change_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segment_totals = {}
    for name, column in (("count", "outcome_count"), ("failures", "failure_count")):
        segment_totals[f"before_{name}"] = F.sum(column).over(preceding_window)
        segment_totals[f"after_{name}"] = F.sum(column).over(series_window) - F.sum(
            column
        ).over(preceding_window)
    before_count = col("before_count")
    after_count = col("after_count")
    before_failures = col("before_failures")
    after_failures = col("after_failures")
    rates = {
        "before_rate": before_failures / before_count,
        "after_rate": after_failures / after_count,
    }
    score = (
        before_count
        / (before_count + after_count)
        * after_count
        * (rates["after_rate"] - rates["before_rate"]) ** 2
    )
    split = struct("change_day", before_count, after_count, *rates, "score")
    return (
        count_failures(outcomes(measurements), *_SERIES_KEYS, day)
        .withColumns(segment_totals)
        .filter((before_count >= min_outcomes) & (after_count >= min_outcomes))
        .filter(
            _to_decimal(before_failures) * _to_decimal(after_count)
            != _to_decimal(after_failures) * _to_decimal(before_count)
        )
        .withColumns({**rates, "score": score})
        .withColumn("best", F.max("score").over(series_window))
        .filter(col("score") >= col("best") * (1 - SCORE_TOLERANCE))
        .groupBy(*_SERIES_KEYS)
        .agg(F.min(split).alias("split"))
        .select(*_SERIES_KEYS, "split.*")
    )


def rate_correlations(measurements: DataFrame, min_quarters: int = 4) -> DataFrame:
    """Compute the Pearson correlation of non-constant quarterly failure rates per country pair.

    Rates are aggregated per country and quarter before the self-join, so it scales with the output
    rather than the measurements. Countries that cannot qualify are filtered out before the join.
    """
    quarter = quarter_start("measurement_start_time").alias("quarter")
    country_window = Window.partitionBy("probe_cc")
    rate = col("rate")
    rate_varies = F.min(rate).over(country_window) < F.max(rate).over(country_window)
    rates = (
        outcomes(measurements)
        .groupBy("probe_cc", quarter)
        .agg(avg((~col("ok")).cast("int")).alias("rate"))
        .withColumn(
            "qualifies",
            rate_varies & (F.count("*").over(country_window) >= min_quarters),
        )
        .filter("qualifies")
        .drop("qualifies")
    )
    stddev_product = stddev_pop("a") * stddev_pop("b")
    correlation = F.round(try_divide(covar_pop("a", "b"), stddev_product), 9)
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return (
        rates.toDF("cc_a", "quarter", "a")
        .join(rates.toDF("cc_b", "quarter", "b"), "quarter")
        .filter(col("cc_a") < col("cc_b"))
        .groupBy("cc_a", "cc_b")
        .agg(
            F.count("*").alias("shared_quarters"),
            when(both_vary, correlation).alias("correlation"),
        )
        .filter((col("shared_quarters") >= min_quarters) & isnotnull("correlation"))
    )


def monthly_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure rates per test, country and month, flagging spikes over the trailing year.

    Each country is its own baseline, so poor connectivity alone is not flagged.
    """
    return detect_rate_spikes(read_table(spark, data_dir, "measurements"))


def failure_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per test and country, with the strongest change point in its failure rate.

    The date can be compared with legislation, elections and other events.
    """
    return find_change_points(read_table(spark, data_dir, "measurements"))


def country_failure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country pair, with the correlation of their quarterly failure rates.

    Rates that move together across many countries suggest a technical fault, not censorship.
    """
    return rate_correlations(read_table(spark, data_dir, "measurements"))
