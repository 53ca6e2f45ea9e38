"""Pack documents into fixed-length training sequences with little padding.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The packing
plan is computed from the histogram of chunk lengths alone, whose size is independent of the corpus.
Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from probelake.llm import arrays
from probelake.llm.byte_pairs import BytePairEncoder
from probelake.llm.corpus import (
    deduplicate_by_id,
    read_documents,
    resolve_tokenizer_path,
    sanitize_text,
)
from probelake.schemas import LONG
from probelake.scratch import stage_as_parquet
from probelake.sources.literals import literal_frame

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 1
TOKENIZER = "byte_bpe_50k.json"

# Salt buckets per length when ranking. Avoids skew, since most chunks may have the same length.
RANK_PARTITIONS = 256

_SLOT_FIELDS = dict.fromkeys(
    ("length", "first_rank", "end_rank", "repeats", "first_sequence", "first_offset"),
    LONG,
)


class Pattern(NamedTuple):
    """``count`` consecutive sequences that share the same (length, repeats) ``contents``."""

    filled: int
    first_sequence: int
    count: int
    contents: tuple[tuple[int, int], ...]

    def extended(self, length: int, repeats: int, count: int) -> "Pattern":
        """Return the first ``count`` sequences, each with ``repeats`` more chunks of ``length``."""
        contents = dict(self.contents)
        contents[length] = contents.get(length, 0) + repeats
        filled = self.filled + length * repeats
        return Pattern(filled, self.first_sequence, count, tuple(contents.items()))


def shortest_pack_first(histogram: Mapping[int, int], max_length: int) -> list[Pattern]:
    """Pack ``histogram[length]`` chunks of each length, longest first.

    Each chunk is added to the shortest sequence, or starts a new one if it does not fit. Identical
    sequences are processed as a group, so the running time is independent of the counts.
    """
    if not all(0 < length <= max_length for length in histogram):
        raise ValueError(f"every length must be from 1 to {max_length}")
    patterns: list[Pattern] = []
    num_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= max_length:
            shortest = heapq.heappop(patterns)
            num_packed = min(remaining, shortest.count)
            heapq.heappush(patterns, shortest.extended(length, 1, num_packed))
            if num_packed < shortest.count:
                first = shortest.first_sequence + num_packed
                count = shortest.count - num_packed
                heapq.heappush(
                    patterns, shortest._replace(first_sequence=first, count=count)
                )
            remaining -= num_packed
        while remaining:
            repeats = min(remaining, max_length // length)
            count, remaining = divmod(remaining, repeats)
            heapq.heappush(
                patterns,
                Pattern(0, num_sequences, 0, ()).extended(length, repeats, count),
            )
            num_sequences += count
    return sorted(patterns, key=lambda pattern: pattern.first_sequence)


def _slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the range of chunk ranks and their placement for each length in each pattern."""
    next_rank: dict[int, int] = {}
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + repeats * pattern.count
            yield length, first_rank, next_rank[
                length
            ], repeats, pattern.first_sequence, offset
            offset += length * repeats


def _tokenize_and_chunk_batches(
    encoder: BytePairEncoder,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_text_batches(batches, arrays.SLICE_BYTES // 2):
        encoded = encoder.encode(batch["text"])
        offsets = arrays.get_list_offsets(encoded)
        token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id).astype(
            "<u4"
        )
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // max_length)
        doc_indices = np.repeat(np.arange(len(batch)), chunk_counts)
        starts = arrays.ranges(0, chunk_counts) * max_length
        lengths = np.minimum(token_counts[doc_indices] - starts, max_length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": arrays.to_binary_array(
                    token_ids, arrays.sizes_to_offsets(lengths)
                ),
            }
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into chunks of up to ``max_length``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's token ``ids`` as
    little-endian uint32 values. Null or empty text produces one chunk containing only ``end_id``.
    Null and duplicate document IDs are handled by ``deduplicate_by_id``. Other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    )
    encoder = BytePairEncoder(Path(tokenizer_path).read_text("utf-8"))
    chunk_batches = partial(_tokenize_and_chunk_batches, encoder, max_length, end_id)
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(chunk_batches, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id``
    and ``offset`` columns are overwritten; all others are preserved. Chunks of equal length are
    assigned in a deterministic order, so the result does not depend on partitioning. Empty input
    produces an empty result.
    """
    salt = pmod(xxhash64("doc_id", "start"), lit(RANK_PARTITIONS)).alias("part")
    chunks = chunks.drop("sequence_id", "offset")
    chunks = stage_as_parquet(
        chunks.select(struct("*").alias("piece"), "length", salt), "pieces"
    )
    bucket_counts = stage_as_parquet(
        chunks.groupBy("length", "part").count(), "piece-counts"
    )
    histogram = dict(bucket_counts.groupBy("length").sum("count").collect())
    patterns = shortest_pack_first(histogram, max_length)
    # Small enough to broadcast: each length adds at most three patterns, and a pattern has fewer
    # than sqrt(2 * max_length) distinct lengths.
    slots = broadcast(
        literal_frame(chunks.sparkSession, _slots(patterns), _SLOT_FIELDS)
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    bucket_window = Window.partitionBy("length", "part").orderBy(
        "piece.doc_id", "piece.start"
    )
    ranked = chunks.join(
        bucket_counts.withColumn("earlier", rank_offset), ["length", "part"]
    ).withColumn("rank", col("earlier") + row_number().over(bucket_window) - 1)
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
            "first_offset + (rank - first_rank) % repeats * length AS offset",
        )
    )


def assemble_sequences(
    assigned_chunks: DataFrame, max_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with its padded token ``ids`` and chunk start ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(token_ids, 4 * max_length, lit(pad_id.to_bytes(4, "little")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(chunks)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", padded_ids.alias("ids"), offsets)


def build_packing_layout(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each chunk's sequence and offset, with a checksum in place of its token IDs."""
    chunks = tokenize_and_chunk(docs, tokenizer_path)
    checksum = crc32("ids").alias("ids_crc32")
    return assign_chunks_to_sequences(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layout that packs all documents into 2048-token sequences."""
    return build_packing_layout(
        read_documents(spark, data_dir), resolve_tokenizer_path(TOKENIZER)
    )
