"""Streaming monitors of test results: sliding-window failure rates and network status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, pmod, when
from pyspark.sql.streaming import StreamingQuery

from probelake.functions.times import year_month
from probelake.operators.measurements import (
    SERIES_KEYS,
    count_failures,
    select_verdicts,
)
from probelake.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TIME
from probelake.scratch import cached, new_scratch_path
from probelake.sources.tables import KeyedTable, PartitionedTable
from probelake.streaming.runner import read_input_stream, start

WINDOW_LENGTH = "24 hours"
WINDOW_SLIDE = "6 hours"

# The status table is hash-partitioned by network into this many shards, each rewritten separately.
STATUS_SHARDS = 16

_EVENT_TIME_COLUMN = "measurement_start_time"


class FailureWindows:
    """Maintains failure rates per test, country and sliding window, and their source ``outcomes``.

    The outcomes table tracks what has been counted, so the stream itself is stateless.
    """

    def __init__(self, spark: SparkSession, root: str):
        partition_fields = {"year_month": INT}
        outcome_fields = dict.fromkeys(("id", *SERIES_KEYS), STRING) | {
            _EVENT_TIME_COLUMN: TIME,
            "ok": BOOLEAN,
        }
        key_fields = {"test_name": STRING, "probe_cc": STRING, "window_start": TIME}
        rate_fields = key_fields | {
            "outcome_count": LONG,
            "failure_count": LONG,
            "failure_rate": DOUBLE,
        }
        self.outcomes = PartitionedTable(
            spark,
            f"{root}/outcomes",
            outcome_fields | partition_fields,
            tuple(partition_fields),
        )
        self.windows = KeyedTable(
            spark,
            f"{root}/windows",
            rate_fields | partition_fields,
            tuple(partition_fields),
            tuple(key_fields),
        )

    def start(
        self, measurements: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the windows, including past ones that receive late data."""
        return start(
            select_verdicts(measurements), self.add_outcomes, checkpoint_dir, every
        )

    def add_outcomes(self, batch_df: DataFrame) -> None:
        """Append a batch's new outcomes and recompute the affected months. Idempotent."""
        window = F.window(_EVENT_TIME_COLUMN, WINDOW_LENGTH, WINDOW_SLIDE)
        with cached(
            batch_df.distinct().withColumn("year_month", year_month(_EVENT_TIME_COLUMN))
        ) as outcomes:
            self.outcomes.append_new(outcomes)
            start_months_df = (
                outcomes.select(window).select(year_month("window.start")).distinct()
            )
            start_months = {month for (month,) in start_months_df.collect()}
        # Windows that start at the end of a month extend into the next month.
        months_to_read = start_months | {
            month + (89 if month % 100 == 12 else 1) for month in start_months
        }
        stored_outcomes = self.outcomes.read([(month,) for month in months_to_read])
        rates = count_failures(
            stored_outcomes, "test_name", "probe_cc", window
        ).withColumns(
            {
                "window_start": col("window.start"),
                "failure_rate": col("failure_count") / col("outcome_count"),
                "year_month": year_month("window.start"),
            }
        )
        self.windows.upsert(rates.filter(col("year_month").isin(start_months)))


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that holds the latest known result per test and network."""
    timestamp_fields = dict.fromkeys(
        ("first_seen_at", "last_ok_at", "last_failed_at"), TIME
    )
    fields = {
        **dict.fromkeys(SERIES_KEYS, STRING),
        **timestamp_fields,
        "status": STRING,
        "shard": INT,
    }
    return KeyedTable(spark, path, fields, ("shard",), SERIES_KEYS)


def start_network_status(
    measurements: DataFrame,
    table: KeyedTable,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates a ``status_table``: ``up``, ``down``, or ``mixed`` on a time tie.

    The state is three min/max timestamps per network, so duplicate or late rows cannot regress it.
    """
    event_time = col("measurement_start_time")
    ok = col("ok")
    last_ok_at = col("last_ok_at")
    last_failed_at = col("last_failed_at")
    status = (
        when(last_ok_at == last_failed_at, "mixed")
        .when(last_ok_at == greatest(last_ok_at, last_failed_at), "up")
        .otherwise("down")
    )
    status_df = (
        select_verdicts(measurements)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min(event_time).alias("first_seen_at"),
            F.max(when(ok, event_time)).alias("last_ok_at"),
            F.max(when(~ok, event_time)).alias("last_failed_at"),
        )
        .withColumns(
            {"status": status, "shard": pmod(F.hash("probe_asn"), STATUS_SHARDS)}
        )
    )
    return start(status_df, table.upsert, checkpoint_dir, every, "update")


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream measurements into failure rates per test, country and 24-hour sliding window.

    Windows are based on event time and are updated no matter how late a record arrives.
    """
    folder = folder or new_scratch_path(spark, "failure-windows")
    measurements = read_input_stream(spark, data_dir, "measurements")
    monitor = FailureWindows(spark, folder)
    monitor.start(measurements, f"{folder}/checkpoint", every).awaitTermination()
    return monitor.windows.read().drop("year_month")


def stream_network_status(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream measurements into one up/down status row per test and network.

    The result shows which tests currently succeed on which networks, based on the data so far.
    """
    folder = folder or new_scratch_path(spark, "network-status")
    measurements = read_input_stream(spark, data_dir, "measurements")
    table = status_table(spark, f"{folder}/status")
    start_network_status(
        measurements, table, f"{folder}/checkpoint", every
    ).awaitTermination()
    return table.read().drop(*table.partition_by)
