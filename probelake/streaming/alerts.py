"""Alerts for networks on which vanilla_tor and HTTP requests fail at about the same time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode
from pyspark.sql.streaming import StreamingQuery

from probelake.catalog import HTTP_REQUESTS, VANILLA_TOR
from probelake.functions.times import time_bucket, year_month
from probelake.functions.verdicts import derived_verdict
from probelake.operators.groups import prefilter_by_key_hash, union_by_name
from probelake.operators.measurements import (
    NETWORK_KEYS,
    SERIES_KEYS,
    filter_by_tests,
    select_verdicts,
)
from probelake.operators.time_joins import range_semi_join, get_time_bucket_bounds
from probelake.schemas import INT, STRING, TIME
from probelake.scratch import cached, new_scratch_path
from probelake.sources.tables import PartitionedTable
from probelake.streaming.runner import read_input_stream, start

MATCH_WINDOW_MINUTES = 30

_ALERT_FIELDS = {
    **dict.fromkeys(("id", *NETWORK_KEYS), STRING),
    "failed_at": TIME,
    "year_month": INT,
}


class JointFailureAlerts:
    """Maintains the ``alerts`` table and the ``failures`` table that later batches join against.

    A stream-stream join would store the same failures, but compare all pairs on a busy network.
    """

    def __init__(self, spark: SparkSession, root: str):
        failure_fields = {"test_name": STRING, **_ALERT_FIELDS}
        self.failures = PartitionedTable(
            spark, f"{root}/failures", failure_fields, ("year_month",)
        )
        self.alerts = PartitionedTable(
            spark, f"{root}/alerts", _ALERT_FIELDS, ("year_month",)
        )

    def start(
        self, measurements: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start a query that updates the alerts from a stream of measurements."""
        verdicts = select_verdicts(
            filter_by_tests(measurements, VANILLA_TOR, HTTP_REQUESTS), derived_verdict()
        )
        failures = verdicts.filter(~col("ok")).drop("ok")
        failures = failures.withColumnRenamed("measurement_start_time", "failed_at")
        return start(failures, self.add_failures, checkpoint_dir, every)

    def add_failures(self, batch_df: DataFrame) -> None:
        """Store a batch of failures and append the resulting alerts, skipping duplicates."""
        # Any time in range of an HTTP failure is also in range of its bucket's earliest or latest.
        http_bounds = get_time_bucket_bounds(
            filter_by_tests(batch_df, HTTP_REQUESTS),
            SERIES_KEYS,
            "failed_at",
            MATCH_WINDOW_MINUTES,
        )
        boundary_times = explode(array_distinct(array("earliest", "latest"))).alias(
            "failed_at"
        )
        failures = union_by_name(
            [
                filter_by_tests(batch_df, VANILLA_TOR).distinct(),
                http_bounds.select(*SERIES_KEYS, boundary_times),
            ]
        )
        with cached(
            failures.withColumn("year_month", year_month("failed_at"))
        ) as new_failures:
            is_first_batch = not self.failures.exists()
            self.failures.append(new_failures)
            candidates = (
                new_failures
                if is_first_batch
                else self._stored_around(new_failures, new_failures.count())
            )
            tor_failures = filter_by_tests(candidates, VANILLA_TOR)
            http_failures = filter_by_tests(candidates, HTTP_REQUESTS)
            with cached(
                range_semi_join(
                    tor_failures,
                    http_failures,
                    NETWORK_KEYS,
                    "failed_at",
                    MATCH_WINDOW_MINUTES,
                )
            ) as alerts:
                self.alerts.append_new(alerts)

    def _stored_around(self, new_failures: DataFrame, row_count: int) -> DataFrame:
        """Read stored failures in or adjacent to the time buckets of ``row_count`` new failures."""
        failed_at = col("failed_at")
        tolerance = timedelta(minutes=MATCH_WINDOW_MINUTES)
        expanded_df = new_failures.withColumn(
            "failed_at",
            explode(array(failed_at - tolerance, failed_at, failed_at + tolerance)),
        )
        months = [
            tuple(row)
            for row in expanded_df.select(year_month(failed_at)).distinct().collect()
        ]
        bucket_keys = [*NETWORK_KEYS, time_bucket(failed_at, MATCH_WINDOW_MINUTES)]
        return prefilter_by_key_hash(
            self.failures.read(months), expanded_df, bucket_keys, 3 * row_count
        )


def stream_joint_failures(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream measurements into alerts for vanilla_tor failures close in time to an HTTP failure.

    Two unrelated tests failing together suggest that the network is at fault, not the tool.
    """
    folder = folder or new_scratch_path(spark, "joint-failures")
    job = JointFailureAlerts(spark, folder)
    measurements = read_input_stream(spark, data_dir, "measurements")
    job.start(measurements, f"{folder}/checkpoint", every).awaitTermination()
    return job.alerts.read().drop("year_month")
