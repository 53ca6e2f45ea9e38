"""Near-duplicate detection using a Jaccard similarity join on sets of word n-grams.

Follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Documents that match on a band of their
MinHash signatures are candidates. Their signatures are compared incrementally, and a pair is pruned
once it is too unlikely to reach the threshold. The remaining pairs are verified exactly.

Pairs are never materialized as rows. Identical texts are deduplicated, documents that share LSH
buckets are grouped into the same blocks, and each task compares two blocks (a *tile*) as matrices.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
    zeroifnull,
)

from probelake.llm import arrays
from probelake.llm.corpus import deduplicate_by_id, read_documents, sanitize_text
from probelake.llm.words import dictionary_encode_words, split_on_whitespace
from probelake.llm.workspace import Workspace, workspace
from probelake.operators.components import connected_components, find_component_roots
from probelake.scratch import stage_as_parquet

_HASHES_PER_STEP = 32
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Match criteria and LSH search settings for a Jaccard similarity join.

    With the defaults, banding has a false negative rate of three in a million at a similarity of
    exactly 0.8, and pruning about the same. A lower ``threshold`` needs a smaller ``band_size``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    block_documents: int = 256
    block_bytes: int = 2 * 2**20

    @cached_property
    def _multipliers(self) -> np.ndarray:
        count = max(self.bands * self.band_size, self.shingle_words)
        return arrays.hash_values(pa.array([str(i) for i in range(count)])) | np.uint64(
            1
        )

    @cached_property
    def fewest_matches(self) -> dict[int, int]:
        """Minimum matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        Under a uniform prior, the probability that the similarity reaches the threshold after ``m``
        matches in ``n`` is that of at most ``m`` successes in ``n + 1`` trials at the threshold.
        """
        num_hashes = self.bands * self.band_size
        t = self.threshold
        min_matches = {}
        for n in [*range(_HASHES_PER_STEP, num_hashes, _HASHES_PER_STEP), num_hashes]:
            pmf = [comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            min_matches[n] = int(np.searchsorted(np.cumsum(pmf), self.tolerance))
        return min_matches

    def _shingles(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingles as rows of word ids, with offsets. Pad short texts to one shingle."""
        lengths = np.diff(offsets)
        padded_offsets = arrays.sizes_to_offsets(
            np.maximum(lengths, self.shingle_words)
        )
        padded = np.zeros(padded_offsets[-1], words.dtype)
        padded[arrays.ranges(padded_offsets[:-1], lengths)] = words
        counts = np.diff(padded_offsets) - self.shingle_words + 1
        starts = arrays.ranges(padded_offsets[:-1], counts)
        return sliding_window_view(padded, self.shingle_words)[
            starts
        ], arrays.sizes_to_offsets(counts)

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Compute each text's MinHash signature, keeping 16 bits per hash."""
        words, offsets = split_on_whitespace(pc.utf8_lower(texts))
        shingles, offsets = self._shingles(arrays.hash_values(words), offsets)
        hashes = arrays.mix_bits(shingles @ self._multipliers[: self.shingle_words])
        hashes = (hashes >> np.uint64(32)).astype(np.uint32) | 1
        multipliers = self._multipliers[: self.bands * self.band_size].astype(np.uint32)
        min_hashes = np.full(
            (len(texts), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for row, start, end in zip(min_hashes, offsets[:-1], offsets[1:]):
            for batch_start in range(start, end, _SHINGLE_BATCH_SIZE):
                batch = hashes[
                    batch_start : min(batch_start + _SHINGLE_BATCH_SIZE, end)
                ]
                np.minimum(
                    row, np.multiply.outer(multipliers, batch).min(axis=1), out=row
                )
        values = (min_hashes >> 1).astype(np.uint16).ravel()
        return arrays.to_binary_array(
            values, np.arange(len(texts) + 1) * len(multipliers)
        )

    def _candidates(
        self, signatures: np.ndarray, is_left: np.ndarray, is_right: np.ndarray
    ) -> np.ndarray:
        """Return the distinct pairs of left and right rows that match on at least one band."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_size)
        buckets = bands @ self._multipliers[: self.band_size]
        left = np.flatnonzero(is_left)
        right = np.flatnonzero(is_right)
        rows, columns = np.nonzero((buckets[left, None] == buckets[right]).any(axis=2))
        pairs = np.stack([left[rows], right[columns]])
        return pairs[:, pairs[0] < pairs[1]] if (is_left & is_right).any() else pairs

    def likely(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Prune ``pairs`` once their probability of reaching the threshold is below tolerance."""
        matches = np.zeros(pairs.shape[1], np.int64)
        start = 0
        for end, min_matches in self.fewest_matches.items():
            values = signatures[:, start:end]
            matches += np.count_nonzero(values[pairs[0]] == values[pairs[1]], axis=1)
            mask = matches >= min_matches
            pairs = pairs[:, mask]
            matches = matches[mask]
            start = end
        return pairs

    def _verified(self, texts: pa.Array, pairs: np.ndarray) -> np.ndarray:
        """Return the ``pairs`` whose exact Jaccard similarity reaches the threshold."""
        text_indices, (left, right) = np.unique(pairs, return_inverse=True)
        words = dictionary_encode_words(
            *split_on_whitespace(pc.utf8_lower(texts.take(text_indices)))
        )
        shingles, offsets = self._shingles(words.indices + 1, words.offsets)
        shingle_bytes = arrays.to_binary_array(
            shingles.ravel(), np.arange(len(shingles) + 1) * len(shingles.T)
        )
        shingle_ids = dictionary_encode_words(shingle_bytes, offsets).indices.astype(
            np.int64
        )
        keys = np.sort(shingle_ids << 32 | arrays.offsets_to_row_indices(offsets))
        shingle_ids, row_ids = np.divmod(keys[arrays.find_run_starts(keys)], 2**32)
        sizes = np.bincount(row_ids)

        is_shared = np.bincount(shingle_ids) > 1
        shingle_ids, row_ids = (
            shingle_ids[is_shared[shingle_ids]],
            row_ids[is_shared[shingle_ids]],
        )
        columns = (np.cumsum(is_shared) - 1)[shingle_ids]
        overlap = np.zeros(len(left), np.int64)
        for start in range(0, is_shared.sum(), _SHINGLE_BATCH_SIZE):
            batch = slice(
                *np.searchsorted(columns, [start, start + _SHINGLE_BATCH_SIZE])
            )
            incidence = np.zeros(
                (len(text_indices), columns[batch][-1] - start + 1), np.float32
            )
            incidence[row_ids[batch], columns[batch] - start] = 1
            overlap += (incidence @ incidence.T)[left, right].astype(np.int64)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return pairs[
            :,
            overlap * denominator >= numerator * (sizes[left] + sizes[right] - overlap),
        ]

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Compare two blocks and return each matched document's link count and component root."""
        rows = tile.combine_chunks().to_batches()[0]
        signatures = (
            arrays.get_binary_buffers(rows["signature"])[0]
            .view(np.uint16)
            .reshape(len(rows), -1)
        )
        side_masks = np.asarray(rows["is_left"]), np.asarray(rows["is_right"])
        pairs = self.likely(signatures, self._candidates(signatures, *side_masks))
        if pairs.size:
            pairs = self._verified(rows["text"], pairs)
        ids = rows["doc_id"].to_numpy()
        copies = rows["copies"].to_numpy()
        links = np.bincount(
            pairs.ravel(), copies[pairs[::-1].ravel()], len(rows)
        ).astype(np.int64)
        roots = ids[find_component_roots(*pairs, len(rows))]
        return pa.table({"doc_id": ids, "links": links, "root": roots}).filter(
            links > 0
        )


def _find_candidate_blocks(
    unique_docs: DataFrame, jaccard: JaccardJoin, work: Workspace
) -> DataFrame:
    """For each document with candidates, return its ``block`` and its candidates' ``homes``.

    ``home`` is a blocking key: the minimum id hash among all documents sharing a bucket with it.
    Near-duplicates thus share a key, and each group, however large, is split into bounded ``blocks``.
    """
    band_bytes = 2 * jaccard.band_size
    bands = (
        substring("signature", 1 + i * band_bytes, band_bytes)
        for i in range(jaccard.bands)
    )
    buckets = array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))
    doc_buckets = unique_docs.select("doc_id", "size", explode(buckets).alias("bucket"))
    shared_buckets = doc_buckets.groupBy("bucket").agg(
        F.min(xxhash64("doc_id")), F.count("*")
    )
    shared_buckets = work.stage(
        shared_buckets.toDF("bucket", "first", "count").filter("count > 1")
    )
    keyed_docs = work.stage(
        doc_buckets.join(shared_buckets, "bucket")
        .groupBy("doc_id", "size")
        .agg(F.min("first").alias("home"), collect_list("bucket").alias("buckets"))
    )
    num_blocks = greatest(
        F.sum("size") / jaccard.block_bytes, F.count("*") / jaccard.block_documents
    )
    block_counts = work.stage(
        keyed_docs.groupBy("home").agg(ceil(num_blocks).alias("blocks"))
    )
    block = struct("home", pmod(F.hash("doc_id"), "blocks").alias("number")).alias(
        "block"
    )
    assignments = keyed_docs.join(block_counts, "home").withColumn(
        "bucket", explode("buckets")
    )
    bucket_groups = assignments.select(
        "bucket", struct("home", "blocks").alias("met")
    ).distinct()
    bucket_groups = work.stage(bucket_groups)
    candidates = assignments.select("doc_id", block, "bucket").join(
        bucket_groups, "bucket"
    )
    return work.stage(
        candidates.groupBy("doc_id", "block").agg(collect_set("met").alias("homes"))
    )


def _compare_candidates(candidates: DataFrame, jaccard: JaccardJoin) -> DataFrame:
    """Replicate each candidate to every block pair it belongs to, then compare each pair."""
    other_block = struct("home", "number")
    left_block = least("block", other_block)
    right_block = greatest("block", other_block)
    exploded = candidates.select("*", inline("homes"))
    block_numbers = explode(sequence(lit(0), col("blocks") - 1))
    tiles = exploded.withColumn("number", block_numbers).select(
        struct(left_block.alias("left"), right_block.alias("right")).alias("tile"),
        (col("block") == left_block).alias("is_left"),
        (col("block") == right_block).alias("is_right"),
        *("doc_id", "copies", "signature", "text"),
    )
    schema = "doc_id long, links long, root long"
    return tiles.groupBy("tile").applyInArrow(
        lambda tile: jaccard.link_tile(tile), schema
    )


def similarity_classes(
    docs: DataFrame, jaccard: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each ``doc_id`` with its ``class_id`` and link count, ``n_links``.

    Two documents are linked if the Jaccard similarity of their lowercased word shingles reaches the
    threshold. A class is a connected component, identified by its smallest ``doc_id``. Short texts
    are padded to one shingle, so null, empty and blank texts are duplicates of each other. Null and
    duplicate ids are handled by ``deduplicate_by_id``, and other columns are ignored.

    Exact duplicates need no comparisons. Counting the links among ``n`` distinct near-duplicates
    takes ``(n / block_documents)^2 / 2`` small tiles, which are distributed across the cluster.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    with workspace(docs.sparkSession, "jaccard") as work:
        signature = arrays.map_texts(jaccard.signatures, col("text"), "binary", 2**18)
        digest = unhex(sha2("text", 256))
        size = octet_length("text")
        hashed_docs = texts.select("doc_id", digest, size, signature)
        hashed_docs = work.stage(
            hashed_docs.toDF("doc_id", "digest", "size", "signature")
        )
        digest_groups = hashed_docs.groupBy("digest").agg(F.min("doc_id"), F.count("*"))
        digest_groups = digest_groups.toDF("digest", "doc_id", "copies")
        unique_docs = work.stage(
            digest_groups.join(hashed_docs.drop("digest"), "doc_id")
        )

        candidates = _find_candidate_blocks(unique_docs, jaccard, work)
        links = work.stage(
            _compare_candidates(
                candidates.join(unique_docs, "doc_id").join(texts, "doc_id"), jaccard
            )
        )
        roots = connected_components(links.select("doc_id", "root")).toDF(
            "doc_id", "root"
        )
        link_counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
        classes = work.stage(
            unique_docs.join(roots, "doc_id", "left")
            .join(link_counts, "doc_id", "left")
            .select(
                "digest",
                coalesce("root", "doc_id").alias("class_id"),
                (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            )
        )
        doc_classes = hashed_docs.join(classes, "digest").select(
            "doc_id", "class_id", "n_links"
        )
        return stage_as_parquet(doc_classes, "similarity-classes")


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using 5-word shingles and a 0.8 threshold."""
    return similarity_classes(read_documents(spark, data_dir))
