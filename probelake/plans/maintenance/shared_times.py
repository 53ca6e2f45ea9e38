"""Build a single lake-wide time dimension to replace the per-partition ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnotnull, when

from probelake.functions.times import calendar_fields
from probelake.operators.groups import union_by_name
from probelake.operators.measurements import filter_by_tests
from probelake.schemas import CALENDAR_COLUMNS, TIME_COLUMNS, TIME_FIELDS, TIME_ROLES
from probelake.scratch import checkpoint_dataframe, new_scratch_path
from probelake.sources.dataset import read_tables
from probelake.sources.tables import PartitionedTable


def resolve_instants(stored_times: DataFrame, records: DataFrame) -> DataFrame:
    """Return each distinct timestamp in either input with its UTC calendar fields and ``action``.

    The action is ``inserted`` if the timestamp was not stored, ``corrected`` if any partition
    stored an incorrect calendar field for it, and ``kept`` otherwise.
    """
    fields = calendar_fields("start_time")
    mismatch = array(*CALENDAR_COLUMNS) != array(
        *(fields[name] for name in CALENDAR_COLUMNS)
    )
    timestamp_dfs = [
        stored_times.select("start_time", mismatch.alias("wrong")),
        records.select(explode(array(*TIME_ROLES)).alias("start_time")),
    ]
    any_mismatch = F.max("wrong")
    action = (
        when(any_mismatch, "corrected")
        .when(~any_mismatch, "kept")
        .otherwise("inserted")
    )
    return (
        union_by_name(timestamp_dfs)
        .filter(isnotnull("start_time"))
        .groupBy("start_time")
        .agg(action.alias("action"))
        .withColumns(fields)
        .select(*TIME_COLUMNS, "action")
    )


def merge_times(stored_times: DataFrame, records: DataFrame, path: str) -> DataFrame:
    """Append new timestamps to the dimension at ``path``; return the ``resolve_instants`` result.

    Each row is fully determined by its timestamp, so the merge is append-only and idempotent:
    merging the same batch again writes nothing.
    """
    merged = checkpoint_dataframe(resolve_instants(stored_times, records))
    PartitionedTable(
        merged.sparkSession, path, TIME_FIELDS, ("year", "month")
    ).append_new(merged)
    return merged


def time_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lake-wide time dimension and return the merge action for each timestamp.

    Timestamps are unique in the dimension, so joining on time cannot duplicate facts.
    """
    stored_times, measurements = read_tables(
        spark, data_dir, "lake_times", "measurements"
    )
    return merge_times(
        stored_times,
        filter_by_tests(measurements),
        new_scratch_path(spark, "time-dimension"),
    )
