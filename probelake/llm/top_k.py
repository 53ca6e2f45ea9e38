"""Exact top-k inner product search using the three-phase TPUT algorithm (Cao and Wang, 2004).

The dimensions are split into a few slices. For a given query, each slice produces a list of partial
scores for all rows, and a row's total score is the sum of its partial scores.

1. Each list reports its top ``k`` rows. The k-th highest total among them is a safe cutoff.
2. The cutoff is sent to all lists. A row that reaches it must score at least ``cutoff / lists`` in
   some list, so each list reports only the entries that meet this uniform threshold.
3. Rows whose upper bound reaches the cutoff are scored exactly, and the top ``k`` are returned.

Rows and queries are processed in blocks, so neither side has to fit on one machine.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from probelake.llm import arrays
from probelake.llm.corpus import deduplicate_by_id, read_corpus
from probelake.scratch import stage_as_parquet

QUANTIZATION_SCALE = 1024
QUERY_SAMPLE_INTERVAL = 100

# Below this squared norm, neither scores nor their bounds can overflow 64 bits.
MAX_SQUARED_NORM = 4e18

_NO_CUTOFF = -(2**62)
_QUERY_BATCH_SIZE = 32

# Selects candidate row indices from a query's partial scores and cutoff.
Phase = Callable[[np.ndarray, int], np.ndarray]


def quantize(vector: Column | str, scale: int = QUANTIZATION_SCALE) -> Column:
    """Quantize each vector component to ``floor(scale * x)``.

    Returns null if any component is null or non-finite, or if the scaled norm is too large.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(squared_norm < MAX_SQUARED_NORM, transform(scaled, lambda x: floor(x)))


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert the tables' vectors to zero-padded matrices of equal width, as floats if lossless."""
    vectors = [table["vector"].combine_chunks() for table in tables]
    lengths = [np.diff(arrays.get_list_offsets(array)) for array in vectors]
    width = max(array.max() for array in lengths)
    matrices = []
    for array, sizes in zip(vectors, lengths):
        matrices.append(np.zeros((len(array), width), np.int64))
        matrices[-1][np.arange(width) < sizes[:, None]] = array.flatten().to_numpy()
    score_bound = width * np.prod(
        [float(np.abs(matrix).max(initial=0)) for matrix in matrices]
    )
    return (
        [matrix.astype(np.float64) for matrix in matrices]
        if score_bound < 2**52
        else matrices
    )


@dataclass(frozen=True)
class TopKSearch:
    """A TPUT search, configured by result count, number of partial score lists and block sizes."""

    k: int = 10
    lists: int = 2
    block_rows: int = 8192
    block_queries: int = 4096

    def heads(self, partial_scores: np.ndarray, _cutoff: int) -> np.ndarray:
        """Select the top ``k + 1`` rows of each list; the extra row allows for a self-match."""
        depth = min(self.k + 1, partial_scores.shape[1])
        return np.unique(np.argpartition(-partial_scores, depth - 1, axis=1)[:, :depth])

    def sufficient(self, partial_scores: np.ndarray, cutoff: int) -> np.ndarray:
        """Select the rows that can reach ``cutoff``, using an upper bound for unreported entries."""
        threshold = -(-cutoff // self.lists)
        return np.flatnonzero(
            np.maximum(partial_scores, threshold - 1).sum(axis=0) >= cutoff
        )

    def best(
        self, phase: Phase, queries: pa.Table, rows: pa.Table
    ) -> Iterator[np.ndarray]:
        """Yield the query ID, row ID and exact score of each query's top candidates from ``phase``."""
        query_matrix, row_matrix = _to_matrices(queries, rows)
        row_ids = rows["vec_id"].to_numpy()
        query_ids = queries["query_id"].to_numpy()
        cutoffs = queries["cutoff"].to_pylist()
        bounds = np.linspace(0, row_matrix.shape[1], self.lists + 1).astype(int)
        slices = [slice(*endpoints) for endpoints in zip(bounds, bounds[1:])]
        for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
            batch = query_matrix[start : start + _QUERY_BATCH_SIZE]
            batch_scores = np.stack(
                [batch[:, dims] @ row_matrix[:, dims].T for dims in slices], axis=1
            )
            for query_index, partial_scores in enumerate(
                batch_scores.astype(np.int64), start
            ):
                candidates = phase(partial_scores, cutoffs[query_index])
                candidates = candidates[row_ids[candidates] != query_ids[query_index]]
                scores = partial_scores[:, candidates].sum(axis=0)
                top_indices = np.lexsort((row_ids[candidates], -scores))[: self.k]
                top_indices = top_indices[scores[top_indices] >= cutoffs[query_index]]
                query_id_column = np.full(len(top_indices), query_ids[query_index])
                yield np.stack(
                    [
                        query_id_column,
                        row_ids[candidates[top_indices]],
                        scores[top_indices],
                    ]
                )


def _run_phase(
    search: TopKSearch, phase: Phase, queries: DataFrame, rows: DataFrame
) -> DataFrame:
    """Run ``phase`` on each (query block, row block) tile and rank the overall top ``k`` per query."""

    def search_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        matches = (
            list(search.best(phase, query_block, row_block))
            if len(query_block) and len(row_block)
            else []
        )
        columns = np.hstack([np.zeros((3, 0), np.int64), *matches])
        return pa.table(list(columns), ["query_id", "vec_id", "score"])

    tile_keys = ["query_block", "row_block"]
    tiles = queries.groupBy(*tile_keys).cogroup(rows.groupBy(*tile_keys))
    candidates = tiles.applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= search.k
    )


def _get_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    typed = vectors.select(
        col(id_column).cast("long"), col("vector").cast("array<long>")
    )
    return deduplicate_by_id(typed.filter(isnotnull("vector")), id_column)


def top_k(
    queries: DataFrame, rows: DataFrame, search: TopKSearch = TopKSearch()
) -> DataFrame:
    """Find the top-k ``rows`` (``vec_id``, ``vector``) for each query (``query_id``, ``vector``).

    Vectors must hold integers, as produced by ``quantize``. Shorter vectors are zero-padded and null
    vectors are skipped. A query never matches the row with the same ID. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``, with ties broken by the smaller ID. Null and duplicate
    IDs are handled by ``deduplicate_by_id``, and other columns are ignored. The result is empty if
    either input is empty.
    """
    queries, rows = _get_valid_vectors(queries, "query_id"), _get_valid_vectors(
        rows, "vec_id"
    )
    num_blocks = {
        "query_block": lit(max(1, -(-queries.count() // search.block_queries))),
        "row_block": lit(max(1, -(-rows.count() // search.block_rows))),
    }

    def assign_tiles(
        vectors: DataFrame, id_column: str, block_key: str, replica_key: str
    ) -> DataFrame:
        bucketed = vectors.withColumn(
            block_key, pmod(F.hash(id_column), num_blocks[block_key])
        )
        return bucketed.withColumn(
            replica_key, explode(sequence(lit(0), num_blocks[replica_key] - 1))
        )

    def run_tiled(phase: Phase, phase_queries: DataFrame) -> DataFrame:
        tiled_queries = assign_tiles(
            phase_queries, "query_id", "query_block", "row_block"
        )
        return _run_phase(
            search,
            phase,
            tiled_queries,
            assign_tiles(rows, "vec_id", "row_block", "query_block"),
        )

    candidates = run_tiled(search.heads, queries.withColumn("cutoff", lit(_NO_CUTOFF)))
    cutoffs = candidates.filter(col("rank") == search.k).selectExpr(
        "query_id", "score AS cutoff"
    )
    queries_with_cutoffs = queries.join(
        stage_as_parquet(cutoffs, "cutoffs"), "query_id", "left"
    )
    return run_tiled(
        search.sufficient, queries_with_cutoffs.fillna({"cutoff": _NO_CUTOFF})
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 matches in the corpus for each embedding whose ID is a multiple of 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    rows = stage_as_parquet(
        embeddings.select("vec_id", quantize("embedding").alias("vector")), "vectors"
    )
    return top_k(
        rows.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).toDF(
            "query_id", "vector"
        ),
        rows,
    )
