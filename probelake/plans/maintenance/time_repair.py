"""Repair the time dimension from the stored facts, without re-reading the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from probelake.catalog import LoadUnit
from probelake.operators.groups import sum_by_key
from probelake.operators.star import time_rows
from probelake.plans.loading.restore import restore_lake
from probelake.schemas import FACT_TABLE, TIME_COLUMNS, TIME_TABLE, UNIT_COLUMNS
from probelake.scratch import checkpoint_dataframe
from probelake.sources.lake import Lake


def find_invalid_time_partitions(facts: DataFrame, times: DataFrame) -> DataFrame:
    """Return partitions whose stored time rows differ from the ``time_rows`` of their facts.

    A row in the wrong time zone counts towards ``surplus_rows``, and the expected row towards
    ``missing_rows``. Partitions without facts are skipped, as their facts may have been lost.
    """
    keys = [*UNIT_COLUMNS, *TIME_COLUMNS]
    tagged_dfs = [
        time_rows(facts).selectExpr(*keys, "1 AS due"),
        times.selectExpr(*keys, "1 AS held"),
    ]
    count_diff = col("held") - col("due")
    return (
        sum_by_key(tagged_dfs, keys)
        .groupBy(*UNIT_COLUMNS)
        .agg(
            count_if(count_diff < 0).alias("missing_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("surplus_rows"),
            F.sum("due").alias("time_rows"),
        )
        .filter("time_rows > 0 AND missing_rows + surplus_rows > 0")
    )


def repair_times(lake: Lake) -> DataFrame:
    """Rebuild only the partitions found by ``find_invalid_time_partitions``, and return them."""
    lake.recover()
    invalid_partitions = checkpoint_dataframe(
        find_invalid_time_partitions(lake.facts.read(), lake.times.read())
    )
    if units := [
        LoadUnit(*row) for row in invalid_partitions.select(*UNIT_COLUMNS).collect()
    ]:
        lake.times.replace(time_rows(lake.facts.read(units)), units)
    return invalid_partitions


def time_slice_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild invalid time partitions in a copy of the lake and return their mismatch counts.

    Missing time rows drop facts from reports, and rows in the wrong time zone duplicate them.
    """
    return repair_times(restore_lake(spark, data_dir, [FACT_TABLE, TIME_TABLE]))
