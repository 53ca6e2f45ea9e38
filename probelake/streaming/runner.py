"""Helpers for reading dataset tables as streams and starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from probelake.sources.dataset import stream_table

_STATE_STORE = "spark.sql.streaming.stateStore"

# State is never evicted, so it would outgrow the heap and must not be fully uploaded every batch.
STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def read_input_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a dataset table as a stream, in a copy of the session with ``STATE_SETTINGS`` added."""
    session = spark.newSession()
    for key, value in (STATE_SETTINGS | spark.conf.getAll).items():
        if key in STATE_SETTINGS or spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return stream_table(session, data_dir, table_name)


def start(
    stream_df: DataFrame,
    sink: Callable[[DataFrame], object],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``sink``, resuming from ``checkpoint_dir``.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until it is stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _batch_id: sink(batch_df))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
