"""Exact substring deduplication: find and remove long substrings that repeat in the corpus.

The result matches that of a full suffix array (Lee et al., "Deduplicating Training Data Makes
Language Models Better", 2022), but the array is sparse, with roughly one suffix per 50 bytes:

1. Each window selects a *seed* (minimizer), its half-length substring with the smallest hash.
   Identical windows select identical seeds, so a window with a unique seed cannot be a duplicate.
2. The text around repeated seeds is split into *phrases*, one at each seed. Prefix doubling ranks
   the suffixes that start there, until each is unique or repeats for a full window.
3. Duplicates rarely end on a phrase boundary. Windows that extend beyond the confirmed spans are
   compared byte for byte with all other windows that have the same seed.

Hashes are only used to rule out duplicates. Everything removed is verified by a full comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
)

from probelake.llm import arrays
from probelake.llm.corpus import broadcast_if_small, deduplicate_by_id, read_documents
from probelake.llm.suffix_ranks import find_repeated_prefixes
from probelake.llm.workspace import Workspace, workspace
from probelake.scratch import stage_as_parquet

WINDOW_BYTES = 200

# Approximate per-task memory budget for the windows being compared.
COMPARED_BYTES = 32 * 2**20

# A seed's position, the bounds of its region (the union of windows that select it), and its hash.
_SEED_COLUMNS = ("at", "start", "end", "seed")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_SEED_BATCH_SIZE = 2**16
_UNREACHABLE_SENTINEL = np.iinfo(np.int32).max


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length``-byte substring at each position."""
    hashes, width = data.astype(np.uint64), 1
    while width < length:
        step = min(width, length - width)
        combined = hashes[:-step]
        combined = (
            combined << np.uint64(8 * width) if width < 8 else arrays.mix_bits(combined)
        )
        combined += hashes[step:]
        hashes, width = combined, width + step
    return arrays.mix_bits(hashes)


def _find_minimizers(hashes: np.ndarray, count: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``count`` hashes, using their upper 32 bits."""
    shift = np.uint64(32)
    minima = hashes >> shift << shift | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < count:
        step = min(width, count - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.uint32)


def _extract_batch_seeds(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Extract seeds from a batch. Every document must be at least ``window`` bytes long."""
    data, offsets = arrays.get_binary_buffers(batch["text"])
    seed_length = (window + 1) // 2
    hashes = _hash_substrings(data, seed_length)
    starts = arrays.ranges(offsets[:-1], np.diff(offsets) - window + 1)
    minimizers = _find_minimizers(hashes, window - seed_length + 1)[starts]
    first = arrays.find_run_starts(minimizers)
    last = np.append(first[1:], len(starts)) - 1
    doc_indices = np.searchsorted(offsets, starts[first], "right") - 1
    positions = [minimizers[first], starts[first], starts[last] + window] - offsets[
        doc_indices
    ]
    seeds = hashes[minimizers[first]].view(np.int64)
    columns = [batch["doc_id"].take(doc_indices), *positions.astype(np.int32), seeds]
    return pa.record_batch(columns, ["doc_id", *_SEED_COLUMNS])


def _find_seeds(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's seeds with a 0-based occurrence index (``copy``) and count (``copies``).

    The seeds use about half as much memory as the partition's text. They are numbered across the
    whole partition so that a retried task shuffles them identically, regardless of input order.
    """
    slices = arrays.split_text_batches(batches, arrays.SMALL_SLICE_BYTES // 2)
    if all_seeds := [_extract_batch_seeds(batch, window) for batch in slices]:
        all_seeds = pa.concat_batches(all_seeds)
        order = np.lexsort([all_seeds["doc_id"], all_seeds["seed"]])
        bounds = np.append(
            arrays.find_run_starts(all_seeds["seed"].to_numpy()[order]), len(order)
        )
        for batch_start in range(0, len(order), _SEED_BATCH_SIZE):
            positions = np.arange(
                batch_start, min(batch_start + _SEED_BATCH_SIZE, len(order))
            )
            run = np.searchsorted(bounds, positions, "right")
            seeds = all_seeds.take(order[positions])
            seeds = seeds.append_column("copy", pa.array(positions - bounds[run - 1]))
            yield seeds.append_column("copies", pa.array(bounds[run] - bounds[run - 1]))


def _find_repeated_seeds(texts: DataFrame, window: int) -> DataFrame:
    """Return all occurrences of seeds that appear more than once in the corpus."""
    schema = (
        "doc_id long, at int, start int, end int, seed long, copy long, copies long"
    )
    seeds = texts.mapInArrow(partial(_find_seeds, window), schema)
    # Only each task's first occurrence must be co-located, so salt by `copy` to spread hot seeds.
    task_count = F.count("*").over(Window.partitionBy("seed", "copy"))
    return (
        seeds.withColumn("met", task_count)
        .filter("met > 1 OR copies > 1")
        .select("doc_id", *_SEED_COLUMNS)
    )


def _flatten_ranges(
    batch: pa.RecordBatch, column: str, shifts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Flatten a column of ranges into row indices, starts and ends, adding each row's shift."""
    row_indices = arrays.offsets_to_row_indices(arrays.get_list_offsets(batch[column]))
    ranges = batch[column].flatten()
    return row_indices, *(
        ranges.field(name).to_numpy() + shifts[row_indices] for name in ("start", "end")
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_range], max_ends[np.roll(is_new_range, -1)]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    sizes = ends - starts
    return arrays.to_binary_array(
        data[arrays.ranges(starts, sizes)], arrays.sizes_to_offsets(sizes)
    )


def _extract_phrases(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases around repeated seeds, with the phrase count needed to cover a window."""
    for batch in arrays.split_text_batches(batches, arrays.SLICE_BYTES // 8):
        data, offsets = arrays.get_binary_buffers(batch["text"])
        # Leave a one-position gap after each document so regions never merge across documents.
        shifts = offsets[:-1] + np.arange(len(batch))
        doc_indices, *seed_regions = _flatten_ranges(batch, "seeds", shifts)
        seed_positions = (
            batch["seeds"].flatten().field("at").to_numpy() + shifts[doc_indices]
        )
        region_starts, region_ends = _merged(*seed_regions)
        bounds = np.sort(np.concatenate([region_starts, seed_positions, region_ends]))
        bounds = bounds[arrays.find_run_starts(bounds)]
        limits = region_ends[np.searchsorted(region_ends, bounds)]
        indices = np.flatnonzero(bounds < limits)
        starts = bounds[indices]
        window_fits = (bounds + window <= limits)[indices]
        end_indices = np.where(
            window_fits, np.searchsorted(bounds, starts + window), indices
        )
        doc_indices = np.searchsorted(shifts, starts, "right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "index": indices - np.searchsorted(bounds, shifts)[doc_indices],
                "symbol": _extract_substrings(
                    data, starts - doc_indices, bounds[indices + 1] - doc_indices
                ),
                "needed": np.where(
                    window_fits, end_indices - indices, _UNREACHABLE_SENTINEL
                ),
                "start": starts - shifts[doc_indices],
                "end": bounds[end_indices] - shifts[doc_indices],
            }
        )


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shifts = np.arange(len(batch) + 1) << 32
        starts, ends = _merged(*_flatten_ranges(batch, "spans", shifts)[1:])
        spans = pa.StructArray.from_arrays(
            [starts % 2**32, ends % 2**32], ["start", "end"]
        )
        spans = arrays.to_list_array(spans, np.searchsorted(starts, shifts))
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})


def _collect_per_document(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Collect ``fields`` into a sorted array per document. Document length bounds its size."""
    return rows.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*fields))).alias(name)
    )


def _build_maximal_spans(ranges: DataFrame) -> DataFrame:
    spans_by_doc = _collect_per_document(ranges, "spans", "start", "end")
    return spans_by_doc.mapInArrow(_merge_spans, f"doc_id long, spans {_SPANS_TYPE}")


def _flag_uncovered_seeds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per seed, setting ``is_open`` if no confirmed span fully covers its region."""
    for batch in batches:
        shifts = np.arange(len(batch)) << 32
        doc_indices, starts, ends = _flatten_ranges(batch, "seeds", shifts)
        _, span_starts, span_ends = _flatten_ranges(batch, "spans", shifts)
        covered_ends = np.append(0, span_ends)[
            np.searchsorted(span_starts, starts, "right")
        ]
        columns = [
            batch["doc_id"].take(doc_indices),
            *batch["seeds"].flatten().flatten(),
            ends > covered_ends,
        ]
        yield pa.record_batch(columns, ["doc_id", *_SEED_COLUMNS, "is_open"])


def _extract_seed_regions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each seed's region.

    Covered regions are only needed as match targets, so their ``doc_id`` and ``start`` are null.
    """
    for batch in arrays.split_text_batches(batches, arrays.SLICE_BYTES // 8):
        data, offsets = arrays.get_binary_buffers(batch["text"])
        doc_indices, starts, ends = _flatten_ranges(batch, "seeds", offsets)
        seeds = batch["seeds"].flatten()
        is_covered = ~np.asarray(seeds.field("is_open"))
        for chunk in arrays.slice_by_size(ends - starts, arrays.SLICE_BYTES // 8):
            yield pa.record_batch(
                {
                    "seed": seeds.field("seed")[chunk],
                    "text": _extract_substrings(data, starts[chunk], ends[chunk]),
                    "doc_id": batch["doc_id"].take(
                        pa.array(doc_indices[chunk], mask=is_covered[chunk])
                    ),
                    "start": pa.array(
                        starts[chunk] - offsets[doc_indices[chunk]],
                        mask=is_covered[chunk],
                    ),
                }
            )


def _compare_block(block: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges within a block of regions sorted by seed.

    The first and last seeds may have more regions in other blocks. Their distinct windows are
    emitted as ``pending``, with a ``doc_id`` only if they are uncovered and unmatched here.
    """
    data, offsets = arrays.get_binary_buffers(block["text"])
    counts = np.diff(offsets) - window + 1
    row_indices = np.repeat(np.arange(len(block)), counts)
    positions = arrays.ranges(offsets[:-1], counts)
    window_data = sliding_window_view(data, window)[positions].ravel()
    windows = arrays.to_binary_array(
        window_data, np.arange(len(positions) + 1) * window
    ).dictionary_encode()
    codes = windows.indices.to_numpy()
    is_duplicate = np.bincount(codes)[codes] > 1
    is_uncovered = np.asarray(block["doc_id"].is_valid())[row_indices]
    starts = (
        block["start"].fill_null(0).to_numpy()[row_indices]
        + positions
        - offsets[row_indices]
    )
    column_names = ["doc_id", "start", "end", "pending"]

    matches = (row_indices << 32 | starts)[is_duplicate & is_uncovered]
    span_starts, span_ends = _merged(matches, matches + window)
    doc_ids = block["doc_id"].take(span_starts >> 32)
    nulls = pa.nulls(len(span_starts), pa.binary())
    yield pa.record_batch(
        [doc_ids, span_starts % 2**32, span_ends % 2**32, nulls], column_names
    )

    seeds = block["seed"].to_numpy()
    boundary_indices = np.flatnonzero(np.isin(seeds, seeds[[0, -1]])[row_indices])
    boundary_indices = boundary_indices[
        np.unique(codes[boundary_indices], return_index=True)[1]
    ]
    doc_ids = block["doc_id"].take(
        pa.array(row_indices[boundary_indices], mask=is_duplicate[boundary_indices])
    )
    pending = windows.dictionary.take(codes[boundary_indices])
    yield pa.record_batch(
        [doc_ids, starts[boundary_indices], starts[boundary_indices] + window, pending],
        column_names,
    )


def _compare_windows(
    window: int, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.diff(arrays.get_binary_buffers(batch["text"])[1]) - window + 1
        for block in arrays.slice_by_size(counts * window, limit):
            yield from _compare_block(batch[block], window)
    arrays.release_memory()


def _edges(
    candidates: DataFrame, confirmed_spans: DataFrame, window: int, staging: Workspace
) -> DataFrame:
    """Find duplicate ranges in ``candidates`` that extend beyond their ``confirmed_spans``."""
    schema = "doc_id long, at int, start int, end int, seed long, is_open boolean"
    seeds_with_spans = candidates.select("doc_id", "seeds").join(
        confirmed_spans, "doc_id", "left"
    )
    seeds = staging.stage(
        seeds_with_spans.mapInArrow(_flag_uncovered_seeds, schema).drop("at")
    )
    uncovered_seeds = staging.stage(seeds.filter("is_open").select("seed").distinct())
    occurrences = seeds.join(uncovered_seeds, "seed", "left_semi")
    seeds_by_doc = _collect_per_document(
        occurrences, "seeds", "start", "end", "seed", "is_open"
    )
    regions = (
        candidates.drop("seeds")
        .join(seeds_by_doc, "doc_id")
        .mapInArrow(
            _extract_seed_regions, "seed long, text binary, doc_id long, start long"
        )
    )
    sorted_regions = regions.distinct().orderBy("seed", "text", "doc_id", "start")
    compare = partial(_compare_windows, window, COMPARED_BYTES)
    results = sorted_regions.mapInArrow(
        compare, "doc_id long, start long, end long, pending binary"
    )
    results = staging.stage(results)
    # Each block emits a pending window only once, so the number of blocks bounds the group size.
    block_count = F.count("*").over(Window.partitionBy("pending"))
    matched = results.filter(isnotnull("pending")).withColumn("blocks", block_count)
    matched = matched.filter("blocks > 1 AND doc_id IS NOT NULL").drop("blocks")
    return results.filter(isnull("pending")).unionByName(matched).drop("pending")


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Find the maximal spans covered by ``window``-byte substrings that occur more than once.

    Returns ``doc_id`` and sorted ``spans`` (``start``, exclusive ``end``) as UTF-8 byte offsets,
    for documents with at least one span. All occurrences count, including overlapping ones within
    a document, and substrings never cross document boundaries. Null, empty and short texts have no
    spans. Null and duplicate IDs are handled by ``deduplicate_by_id``. Other columns are ignored.
    """
    texts = deduplicate_by_id(
        docs.select(col("doc_id").cast("long"), _text_as_binary().alias("text"))
    )
    texts = texts.filter(F.length("text") >= window)
    with workspace(docs.sparkSession, "suffixes") as staging:
        seeds = staging.stage(
            _collect_per_document(
                _find_repeated_seeds(texts, window), "seeds", *_SEED_COLUMNS
            )
        )
        candidates = staging.stage(texts.join(seeds, "doc_id"))
        schema = (
            "doc_id long, index long, symbol binary, needed long, start long, end long"
        )
        phrases = candidates.mapInArrow(partial(_extract_phrases, window), schema)
        confirmed_spans = staging.stage(
            _build_maximal_spans(find_repeated_prefixes(phrases, staging))
        )
        edge_ranges = _edges(candidates, confirmed_spans, window, staging)
        ranges = confirmed_spans.select("doc_id", inline("spans")).unionByName(
            edge_ranges
        )
        return stage_as_parquet(_build_maximal_spans(ranges), "repeated-spans")


def _kept(text: bytes, spans: list[dict] | None, whole_characters: bool) -> bytes:
    if not spans:
        return text
    bounds = [
        0,
        *(offset for span in spans for offset in (span["start"], span["end"])),
        len(text),
    ]
    parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return b"".join(parts)


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Return ``docs`` with their repeated ``spans`` and the remaining bytes as ``kept``.

    With ``whole_characters``, characters split by a span boundary are removed entirely, so that
    ``kept`` is valid UTF-8. Null text is treated as empty. Null and duplicate IDs are handled by
    ``deduplicate_by_id``. Existing ``spans`` and ``kept`` columns are overwritten; all others are
    preserved.
    """

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans.to_pylist())
        stripped = (
            _kept(text.as_py(), doc_spans, whole_characters) for text, doc_spans in rows
        )
        return pa.array(stripped, pa.binary(), size=len(texts))

    docs = deduplicate_by_id(docs.drop("spans", "kept"))
    with_spans = docs.join(
        broadcast_if_small(repeated_spans(docs, window)), "doc_id", "left"
    )
    with_spans = with_spans.withColumn(
        "spans", coalesce("spans", array().cast(_SPANS_TYPE))
    )
    deduplicated_text = arrow_udf(strip_spans, "binary")(_text_as_binary(), "spans")
    return with_spans.withColumn("kept", deduplicated_text)


def summarize_span_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    arrays.limit_arrow_batch_size(spark)
    return remove_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        F.length(_text_as_binary()).cast("long").alias("n_bytes"),
        (F.length(_text_as_binary()) - F.length("kept"))
        .cast("long")
        .alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
