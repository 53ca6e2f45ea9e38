"""Connected components of a graph stored as an edge list.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): small-star and
large-star steps alternate until every component is a star rooted at its smallest node. The number
of iterations is logarithmic in the path length. Two optimizations eliminate most iterations: leaves
are pruned in each one and reattached at the end, and each task merges its edges locally.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, when

from probelake.operators.groups import union_by_name
from probelake.operators.skew import find_hot_keys, salted_join
from probelake.parallel import register_pickle_by_value
from probelake.scratch import stage_as_parquet

register_pickle_by_value(__name__)

# Approximate number of edges per local merge. Bounds memory usage per task.
EDGES_AT_ONCE = 1_000_000


def find_component_roots(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest node index in the component of each node in ``range(size)``."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _merge_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    nodes = (
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks).unique().sort()
    )
    src, dst = (
        pc.index_in(edges[column], nodes).to_numpy() for column in ("node", "root")
    )
    roots = find_component_roots(src, dst, len(nodes))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(roots[non_roots])}
    )


def _merge_partition_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _merge_edges(buffer)
            buffer = []
    if buffer:
        yield _merge_edges(buffer)


def _merged(edges_df: DataFrame) -> DataFrame:
    """Reduce to distinct edges from a ``node`` to a smaller ``root``, preserving connectivity."""
    merged_df = edges_df.mapInArrow(
        partial(_merge_partition_edges, EDGES_AT_ONCE), edges_df.schema
    )
    return stage_as_parquet(merged_df.distinct(), "components")


def _summarize_source_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each source node with its smallest root (``lowest``) and an ``is_leaf`` flag."""
    endpoints_df = union_by_name([edges_df, edges_df.select(col("root").alias("node"))])
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("root").alias("lowest"), (count("*") == 1).alias("is_leaf")
    )
    return stage_as_parquet(nodes_df.filter(isnotnull("lowest")), "components")


def _shortcut_edges(edges_df: DataFrame, parents_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's parent in ``parents_df``, if it has one."""
    (hot_keys,) = find_hot_keys(edges_df, ["root"])
    joined_df = salted_join(
        edges_df, parents_df.toDF("root", "next"), ["root"], hot_keys, "left"
    )
    return joined_df.select("node", coalesce("next", "root").alias("root"))


def _small_star(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Link each node in ``nodes_df``, and its other roots, to the node's smallest root."""
    joined_df = salted_join(
        edges_df, nodes_df, ["node"], *find_hot_keys(edges_df, ["node"])
    )
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return stage_as_parquet(
        joined_df.select(node, "lowest").toDF("node", "root").distinct(), "components"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's smallest parent, if it has one."""
    return _shortcut_edges(edges_df, edges_df.groupBy("node").agg(F.min("root")))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` linked to another node to its component's smallest node, ``root``.

    ``edges_df`` must have two non-null columns of the same type. Edges are treated as undirected.
    """
    edges_df = _merged(edges_df.toDF("node", "root"))
    pruned_leaves = []
    while True:
        nodes_df = _summarize_source_nodes(edges_df)
        pruned_leaves.append(
            nodes_df.filter("is_leaf").select("node", col("lowest").alias("root"))
        )
        internal_nodes_df = nodes_df.filter("NOT is_leaf")
        if internal_nodes_df.isEmpty():
            break
        edges_df = _merged(_large_star(_small_star(edges_df, internal_nodes_df)))
    members_df = pruned_leaves.pop()
    for leaves_df in reversed(pruned_leaves):
        members_df = stage_as_parquet(
            members_df.unionByName(_shortcut_edges(leaves_df, members_df)), "components"
        )
    return members_df.unionByName(
        members_df.selectExpr("root AS node", "root").distinct()
    )
