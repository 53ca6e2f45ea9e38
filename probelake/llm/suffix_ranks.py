"""Prefix doubling over a table of suffixes, following Manber and Myers (1993).

A suffix's rank identifies its first 1, 2, 4, ... symbols. Each iteration pairs it with the rank
that many symbols ahead, sorts the pairs, and assigns new ranks. A suffix is excluded from further
iterations once its rank is unique or covers the required prefix length.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from probelake.llm.workspace import Workspace
from probelake.operators.groups import union_by_name
from probelake.schemas import LONG
from probelake.sources.literals import literal_frame

POSITION_COLUMNS = ["doc_id", "index"]


def _keys_differ(
    left: pa.RecordBatch, right: pa.RecordBatch, keys: list[str]
) -> np.ndarray:
    return np.any(
        [np.asarray(pc.not_equal(left[key], right[key])) for key in keys], axis=0
    )


def _rank_runs(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank each row of a sorted partition with the ``number`` of the first row sharing its keys.

    Rows with unique keys (``alone``) are dropped, except for the partition's first and last rows.
    Their runs may continue in an adjacent partition, so their keys are emitted as ``seam``.
    """
    prev_row, rank = None, 0
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        key_changes = _keys_differ(batch[:-1], batch[1:], keys)
        is_run_start = np.append(
            prev_row is None or _keys_differ(prev_row, batch[:1], keys), key_changes
        )
        is_run_end = np.append(
            key_changes,
            next_batch is None or _keys_differ(batch[-1:], next_batch[:1], keys),
        )
        ranks = np.maximum.accumulate(
            np.where(is_run_start, batch["number"].to_numpy(), rank)
        )
        is_boundary = np.zeros(len(batch), bool)
        is_boundary[0] = prev_row is None
        is_boundary[-1] |= next_batch is None
        is_unique = is_run_start & is_run_end
        boundary_indices = pa.array(np.arange(len(batch)), mask=~is_boundary)
        boundary_keys = batch.select(keys).to_struct_array().take(boundary_indices)
        passthrough = batch.drop_columns([*keys, "number"])
        columns = dict(zip(passthrough.column_names, passthrough.columns))
        ranked = pa.record_batch(
            columns | {"rank": ranks, "alone": is_unique, "seam": boundary_keys}
        )
        yield ranked.filter(is_boundary | ~is_unique)
        prev_row, rank = batch[-1:], ranks[-1]


def rerank(suffixes: DataFrame, keys: list[str], workspace: Workspace) -> DataFrame:
    """Return the ``suffixes`` with duplicate ``keys``, replacing the key columns with a ``rank``.

    Ranks preserve key order. The sort includes the position to spread skewed keys across
    partitions, and runs split by a partition boundary are merged afterwards.
    """
    sorted_suffixes = suffixes.orderBy(*keys, *POSITION_COLUMNS)
    numbered = sorted_suffixes.withColumn("number", monotonically_increasing_id())
    passthrough = [name for name in suffixes.columns if name not in keys]
    boundary_key = when(lit(False), struct(*keys)).alias("seam")
    template = numbered.select(
        *passthrough, col("number").alias("rank"), expr("true AS alone"), boundary_key
    )
    runs = workspace.stage(
        numbered.mapInArrow(partial(_rank_runs, keys), template.schema.toNullable())
    )

    # Safe to collect: each sorted partition has at most two boundary rows.
    ranks_by_key = defaultdict(set)
    for rank, key in (
        runs.filter(isnotnull("seam")).select("rank", to_json("seam")).collect()
    ):
        ranks_by_key[key].add(rank)
    rank_pairs = [
        (rank, min(ranks))
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    ]
    rank_mapping = literal_frame(
        suffixes.sparkSession, rank_pairs, {"rank": LONG, "joint_rank": LONG}
    )
    return (
        runs.join(broadcast(rank_mapping), "rank", "left")
        .filter("NOT alone OR joint_rank IS NOT NULL")
        .select(*passthrough, coalesce("joint_rank", "rank").alias("rank"))
    )


def find_repeated_prefixes(symbols: DataFrame, workspace: Workspace) -> DataFrame:
    """Find suffixes that share their first ``needed`` symbols with another of the same ``needed``.

    ``symbols`` has one row per ``doc_id`` and ``index``, with the ``symbol`` and required prefix
    length (``needed``) at that position. Prefixes never span a missing index. ``index + needed``
    must be non-decreasing in ``index``. Other columns are passed through.
    """
    ranked = rerank(symbols, ["symbol"], workspace)
    prefix_length = 1
    results = []
    while True:
        results.append(ranked.filter(col("needed") <= prefix_length).drop("rank"))
        pending = ranked.filter(col("needed") > prefix_length)
        if pending.isEmpty():
            return union_by_name(results)
        # Shorten the last step so that the two halves overlap and end at the required length.
        step = least(col("needed") - prefix_length, lit(prefix_length))
        pending = pending.withColumns({"step": step, "ahead": col("index") + step})
        lookahead = ranked.selectExpr("doc_id", "index AS ahead", "rank AS rank_ahead")
        pairs = pending.join(lookahead, ["doc_id", "ahead"]).drop("ahead")
        ranked = rerank(pairs, ["rank", "rank_ahead", "step"], workspace)
        prefix_length = 2 * prefix_length
