"""Forecast report volume per country to help detect sudden drops."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    explode,
    floor,
    lit,
    try_divide,
    zeroifnull,
)

from probelake.functions.times import month_number, month_start
from probelake.operators.groups import with_group_aggregates
from probelake.scratch import checkpoint_dataframe
from probelake.sources.dataset import read_table

FIRST_MONTH = date(2020, 1, 1)
HORIZON_MONTHS = 6

# Exponential decay half-lives, in months. Tuned by backtesting on earlier half-years.
TOTAL_HALF_LIFE = 4
SHARE_HALF_LIFE = 24


def monthly_reports(measurements: DataFrame) -> DataFrame:
    """Count distinct reports per country and month, as ``actual``."""
    month = month_start("measurement_start_time").alias("month_start")
    reports = measurements.select("probe_cc", month, "report_id").dropna().distinct()
    return reports.groupBy("probe_cc", "month_start").agg(count("*").alias("actual"))


def expected_volumes(history: DataFrame, first_month: date) -> DataFrame:
    """Compute each country's monthly ``forecast`` from ``monthly_reports`` before ``first_month``.

    Per-country counts are sparse and noisy, but a country's share of all reports changes slowly.
    The forecast therefore applies its long-term average share to the short-term average global
    total. Both averages are exponentially weighted.
    """

    def decay_weight(half_life: int) -> Column:
        age = month_number(lit(first_month)) - month_number("month_start")
        return F.pow(lit(0.5), age / half_life)

    with_totals = with_group_aggregates(history, ["month_start"], total=F.sum("actual"))
    avg_total, share_weight_sum = (
        with_totals.select("month_start", "total")
        .distinct()
        .agg(
            try_divide(
                F.sum(col("total") * decay_weight(TOTAL_HALF_LIFE)),
                F.sum(decay_weight(TOTAL_HALF_LIFE)),
            ),
            F.sum(decay_weight(SHARE_HALF_LIFE)),
        )
        .first()
    )
    weighted_share_sum = F.sum(
        col("actual") / col("total") * decay_weight(SHARE_HALF_LIFE)
    )
    mean = zeroifnull(try_divide(weighted_share_sum, lit(share_weight_sum)) * avg_total)
    # Approximate the Poisson median, which has a lower expected absolute error than the mean.
    median = floor(mean + 1 / 3).cast("double")
    return with_totals.groupBy("probe_cc").agg(median.alias("forecast"))


def forecast_volumes(
    measurements: DataFrame,
    first_month: date = FIRST_MONTH,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return monthly forecast and actual volumes for each country seen before ``first_month``."""
    volumes = checkpoint_dataframe(monthly_reports(measurements))
    history = volumes.filter(col("month_start") < first_month)
    months = array(*(add_months(lit(first_month), offset) for offset in range(horizon)))
    return (
        expected_volumes(history, first_month)
        .withColumn("month_start", explode(months))
        .join(volumes, ["probe_cc", "month_start"], "left")
        .select(
            "probe_cc", "month_start", zeroifnull("actual").alias("actual"), "forecast"
        )
    )


def country_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual report counts per country and month for the first half of 2020.

    A count far below the forecast can mean that the probes themselves are being blocked.
    """
    return forecast_volumes(read_table(spark, data_dir, "measurements"))
