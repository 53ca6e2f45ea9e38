"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits a skewed join only if both sides read directly from a shuffle.
A lookup side that was just aggregated by the join key does not, so such joins are salted here.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from probelake.operators.groups import TASK_GROUPS, task_group
from probelake.parallel import shuffle_tasks

# Keys with at most this many rows are not worth salting.
SMALL_KEY_ROWS = 50_000

# Number of most frequent keys to track. Covers every key with at least 0.1% of the rows.
MAX_TRACKED_KEYS = 1_000


class HotKeys(NamedTuple):
    """Hot key hashes and the number of salt buckets to spread their rows across."""

    hashes: tuple[int, ...] = ()
    parts: int = 1


def find_hot_keys(df: DataFrame, *key_sets: Sequence[str]) -> list[HotKeys]:
    """For each of ``key_sets``, find the values whose row count exceeds half an average task's.

    Uses a single scan with fixed-size sketches. The result affects only partitioning, never join
    output, so it can be computed from any cheaper table with the same keys as the join input.
    """
    num_tasks = shuffle_tasks(df.sparkSession)
    row_count = F.count("*")
    candidate_threshold = greatest(
        row_count / (8 * num_tasks), lit(SMALL_KEY_ROWS / (4 * TASK_GROUPS))
    )

    def get_frequent_keys(keys: Sequence[str]) -> Column:
        top_k = call_function("approx_top_k", xxhash64(*keys), lit(MAX_TRACKED_KEYS))
        return F.filter(top_k, lambda entry: entry["count"] > candidate_threshold)

    total_rows = 0
    counters = [Counter() for _ in key_sets]
    group_stats_df = df.groupBy(task_group()).agg(
        row_count, *map(get_frequent_keys, key_sets)
    )
    for _, group_size, *top_k_lists in group_stats_df.collect():
        total_rows += group_size
        for counter, top_k in zip(counters, top_k_lists):
            counter.update(dict(top_k))
    skew_threshold = max(total_rows / (2 * num_tasks), SMALL_KEY_ROWS)
    return [_select_hot_keys(counter, skew_threshold) for counter in counters]


def _select_hot_keys(counts: Counter[int], skew_threshold: float) -> HotKeys:
    hot = {
        key: count
        for key, count in counts.most_common(MAX_TRACKED_KEYS)
        if count > skew_threshold
    }
    return (
        HotKeys(tuple(hot), math.ceil(2 * max(hot.values()) / skew_threshold))
        if hot
        else HotKeys()
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join distinct ``rows`` to a ``lookup_df`` that has few rows per key.

    Rows with a hot key are salted by row hash, which is deterministic across task retries. The
    lookup rows for that key are replicated to every salt bucket.
    """
    if not hot.hashes:
        return rows.join(lookup_df, list(keys), how)
    num_salts = (
        when(xxhash64(*keys).isin(*hot.hashes), hot.parts).otherwise(1).cast("long")
    )
    # A nullable salt would make Spark hash every row again for an inferred not-null filter.
    salted_df = rows.withColumn(
        "_part", zeroifnull(pmod(xxhash64(*rows.columns), num_salts))
    )
    replicated_df = lookup_df.withColumn(
        "_part", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")
