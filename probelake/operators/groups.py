"""Union, join and aggregation helpers that treat null as a regular key value."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

# Number of tasks that share the work of merging one group's sketches.
TASK_GROUPS = 64

# Maximum number of 64-bit hashes to broadcast.
BROADCAST_HASHES = 1_000_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key across ``dfs``, defaulting to 0.

    Replaces a chain of full outer joins with a single shuffle. Map-side aggregation reduces hot
    keys to one row per task beforehand.
    """
    combined_df = union_by_name(dfs)
    sums = [
        zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sums)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), conditions, how
    ).drop(*right_aliases.values())


def prefilter_by_key_hash(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[Column | str],
    lookup_count: int,
) -> DataFrame:
    """Return a superset of the ``rows`` whose ``keys`` appear in ``lookup_df``.

    If the lookup's row count, ``lookup_count``, is within the broadcast limit, a semi join on key
    hashes drops nearly all unmatched rows before any shuffle. Otherwise all rows are returned.
    Either way, the caller must still perform an exact join.
    """
    if lookup_count > BROADCAST_HASHES:
        return rows
    key_hash = xxhash64(*keys)
    hashes_df = broadcast(lookup_df.select(key_hash.alias("_digest")))
    return rows.join(hashes_df, key_hash == col("_digest"), "left_semi")


def can_prefilter(lookup_count: int) -> bool:
    """Return whether the lookup is small enough for ``prefilter_by_key_hash`` to filter rows."""
    return lookup_count <= BROADCAST_HASHES


def get_prefilter_rejects(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    """Return exactly the ``rows`` that ``prefilter_by_key_hash`` drops if ``can_prefilter`` holds."""
    key_hash = xxhash64(*keys)
    hashes_df = broadcast(lookup_df.select(key_hash.alias("_digest")))
    return rows.join(hashes_df, key_hash == col("_digest"), "left_anti")


def with_group_aggregates(
    input_df: DataFrame, keys: Sequence[str], **agg_exprs: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window's single task per group."""
    aggregates_df = input_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return join_null_safe(input_df, aggregates_df, keys)


def task_group() -> Column:
    """Return a grouping key that buckets partitions for the first stage of a sketch merge.

    Each task builds its own sketch, and a large table yields too many to merge in a single task.
    """
    return pmod(spark_partition_id(), lit(TASK_GROUPS)).alias("task_group")
