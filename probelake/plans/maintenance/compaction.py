"""Deduplicate facts and partition them by measurement time instead of delivery month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, month, xxhash64, year

from probelake.schemas import FACT_COLUMNS, FACT_FIELDS, INT, LONG, UNIT_FIELDS
from probelake.scratch import checkpoint_dataframe, new_scratch_path
from probelake.sources.dataset import read_table
from probelake.sources.tables import PartitionedTable

_FIELDS = {**FACT_FIELDS, **UNIT_FIELDS, "copies": LONG, "year": INT, "month": INT}
_DEDUP_KEYS = (*FACT_COLUMNS, "test_name")
_PARTITION_COLUMNS = ("test_name", "year", "month")


class CompactionError(RuntimeError):
    """The compacted table does not match the original facts."""


def compact_facts(facts: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with deduplicated facts, each with its first month and ``copies`` count.

    The output is then validated against ``facts``. Returns, per partition, the row counts before
    and after compaction and the number of facts that appeared in multiple delivery months.
    """
    compacted = checkpoint_dataframe(
        facts.groupBy(*_DEDUP_KEYS)
        .agg(
            F.min("bucket_month").alias("bucket_month"),
            F.max("bucket_month").alias("last_month"),
            count("*").alias("copies"),
        )
        .withColumn("year", year("measurement_start_time"))
        .withColumn("month", month("measurement_start_time"))
    )
    table = PartitionedTable(facts.sparkSession, path, _FIELDS, _PARTITION_COLUMNS)
    table.overwrite(compacted)
    validate_compaction(facts, table.read())
    return compacted.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("copies").alias("rows_before"),
        count("*").alias("rows_after"),
        count_if(col("bucket_month") < col("last_month")).alias("cross_month_facts"),
    )


def validate_compaction(facts: DataFrame, compacted: DataFrame) -> None:
    """Raise ``CompactionError`` unless ``compacted``, weighted by ``copies``, matches ``facts``.

    Compares row counts and sums of 64-bit hashes, which needs one scan of each input and no join.
    """
    row_hash = xxhash64(*_DEDUP_KEYS, *map(isnull, _DEDUP_KEYS)).cast("decimal(20, 0)")
    signed_counts = facts.selectExpr(*_DEDUP_KEYS, "1 AS rows").union(
        compacted.selectExpr(*_DEDUP_KEYS, "-copies")
    )
    count_diff, checksum_diff = signed_counts.agg(
        F.sum("rows"), F.sum(row_hash * col("rows"))
    ).first()
    if count_diff or checksum_diff:
        raise CompactionError(
            f"the compacted table differs from the original, {count_diff} rows short"
        )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored facts by measurement month and return before/after counts per partition.

    Readers of the compacted table can skip deduplication and prune the months they do not need.
    """
    return compact_facts(
        read_table(spark, data_dir, "lake_facts"), new_scratch_path(spark, "compacted")
    )
