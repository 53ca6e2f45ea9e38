"""Exact corpus word counts and per-document unigram scores with add-one smoothing.

The vocabulary is too large to broadcast, and shuffling a row per word occurrence is too expensive.
Each *slice* of documents is therefore dictionary-encoded. Only its distinct words are shuffled, in
one row per slice and hash bucket, and their corpus counts are joined back. This avoids skew: even
the most frequent word contributes at most one entry per slice.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, count, inline, lit, log10, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from probelake.llm import arrays
from probelake.llm.words import (
    IndexedWords,
    dictionary_encode_words,
    split_on_whitespace,
)
from probelake.llm.workspace import Workspace
from probelake.parallel import shuffle_tasks
from probelake.scratch import stage_as_parquet

# Approximate bytes of corpus text per hash bucket. Bounds memory usage per task.
BUCKET_BYTES = 16 * 2**20

# The row with a null bucket holds a slice's encoded documents. Every other row holds the slice's
# words for one bucket, with their dictionary positions in ``places``.
_SLICE_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "indices": pa.binary(),
        "bucket": pa.int64(),
        "words": pa.list_(pa.string()),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)

# The row with a null slice holds a bucket's vocabulary. Every other row holds the corpus counts
# for one slice.
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {
        "slice": pa.int64(),
        "words": pa.list_(pa.string()),
        "places": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)


class Unigrams(NamedTuple):
    """Per-document ``scores`` and the training ``vocabulary`` (``word``, ``count``)."""

    scores: DataFrame
    vocabulary: DataFrame


def extract_lowercase_words(texts: pa.Array) -> IndexedWords:
    """Lowercase ASCII letters, split on whitespace and dictionary-encode the words."""
    return dictionary_encode_words(*split_on_whitespace(pc.ascii_lower(texts)))


def _rows(schema: pa.Schema, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling missing ``schema`` fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    all_columns = [
        columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema
    ]
    return pa.record_batch(all_columns, schema=schema)


def _to_single_row_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(values, np.array([0, len(values)]))


def _flatten_column(table: pa.Table, column: str) -> pa.Array:
    return table[column].combine_chunks().flatten()


def _index_slices(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in arrays.split_text_batches(batches):
        words = extract_lowercase_words(docs["text"])
        lengths = np.diff(words.offsets)
        slice_id = docs["doc_id"][0]
        indices = arrays.to_binary_array(words.indices, words.offsets[[0, -1]])
        doc_columns = {
            "doc_ids": _to_single_row_list(docs["doc_id"]),
            "lengths": _to_single_row_list(lengths),
        }
        yield _rows(
            _SLICE_SCHEMA, slice=pa.repeat(slice_id, 1), indices=indices, **doc_columns
        )

        training_indices = words.indices[
            np.repeat(np.asarray(docs["is_training"]), lengths)
        ]
        counts = np.bincount(training_indices, minlength=len(words.distinct)).astype(
            np.int32
        )
        bucket_ids = (arrays.hash_values(words.distinct) % np.uint64(buckets)).astype(
            np.int64
        )
        bucket_ids, positions = np.divmod(
            np.sort(bucket_ids << 32 | np.arange(len(bucket_ids))), 2**32
        )
        offsets = np.append(arrays.find_run_starts(bucket_ids), len(bucket_ids))
        yield _rows(
            _SLICE_SCHEMA,
            slice=pa.repeat(slice_id, len(offsets) - 1),
            bucket=bucket_ids[offsets[:-1]],
            words=arrays.to_list_array(words.distinct.take(positions), offsets),
            places=arrays.to_list_array(positions.astype(np.int32), offsets),
            counts=arrays.to_list_array(counts[positions], offsets),
        )


def _count_bucket(asked: pa.Table) -> pa.Table:
    positions = asked["places"].combine_chunks()
    words = dictionary_encode_words(
        _flatten_column(asked, "words"), arrays.get_list_offsets(positions)
    )
    totals = np.bincount(
        words.indices, _flatten_column(asked, "counts").to_numpy()
    ).astype(np.int64)
    counts = arrays.to_list_array(totals[words.indices], words.offsets)
    lookup_results = _rows(
        _LOOKUP_RESULT_SCHEMA,
        slice=asked["slice"].to_numpy(),
        places=positions,
        counts=counts,
    )
    vocab_words = _to_single_row_list(words.distinct.filter(totals > 0))
    vocabulary = _rows(
        _LOOKUP_RESULT_SCHEMA,
        words=vocab_words,
        counts=_to_single_row_list(totals[totals > 0]),
    )
    return pa.Table.from_batches([lookup_results, vocabulary])


def _sum_slice_scores(own: pa.Table, answers: pa.Table) -> pa.Table:
    positions = _flatten_column(answers, "places").to_numpy()
    counts = np.zeros(len(positions), np.int64)
    counts[positions] = _flatten_column(answers, "counts").to_numpy()
    lengths = _flatten_column(own, "lengths").to_numpy()
    indices = np.frombuffer(own["indices"][0].as_buffer(), np.int32)
    offsets = arrays.sizes_to_offsets(lengths)
    return pa.table(
        {
            "doc_id": _flatten_column(own, "doc_ids"),
            "words": lengths,
            "known": arrays.row_sums(np.sign(counts)[indices], offsets),
            "logs": arrays.row_sums(np.log10(counts + 1)[indices], offsets),
        }
    )


def score_unigrams(
    docs_df: DataFrame, corpus_bytes: int, num_train_docs: int, workspace: Workspace
) -> Unigrams:
    """Score ``docs_df`` (``doc_id``, ``text``, ``is_training``) using training-set word counts.

    IDs must be unique and no column may be null. A document's tokens are its words plus one
    end-of-document token. The score columns are ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` (total training tokens) and ``base_score`` (log10 probability).
    The returned vocabulary is backed by files in ``workspace``.
    """
    num_buckets = max(
        shuffle_tasks(docs_df.sparkSession), -(-corpus_bytes // BUCKET_BYTES)
    )
    slices_df = docs_df.mapInArrow(
        partial(_index_slices, num_buckets), from_arrow_schema(_SLICE_SCHEMA)
    )
    slices_df = workspace.stage(slices_df)
    lookup_requests_df = slices_df.where("bucket IS NOT NULL").drop(
        "doc_ids", "lengths", "indices"
    )
    counts_df = lookup_requests_df.groupBy("bucket").applyInArrow(
        _count_bucket, from_arrow_schema(_LOOKUP_RESULT_SCHEMA)
    )
    counts_df = workspace.stage(counts_df)

    vocabulary_df = counts_df.where("slice IS NULL").select(
        inline(arrays_zip("words", "counts"))
    )
    vocabulary_df = vocabulary_df.toDF("word", "count")
    vocab_size, train_tokens = vocabulary_df.agg(
        count("*"), zeroifnull(F.sum("count"))
    ).first()
    vocab_size = vocab_size + (num_train_docs > 0)
    train_tokens = train_tokens + num_train_docs

    encoded_docs_df = slices_df.where("bucket IS NULL").select(
        "slice", "doc_ids", "lengths", "indices"
    )
    lookup_results_df = counts_df.where("slice IS NOT NULL").drop("words")
    cogrouped = encoded_docs_df.groupBy("slice").cogroup(
        lookup_results_df.groupBy("slice")
    )
    sums_df = cogrouped.applyInArrow(
        _sum_slice_scores, "doc_id long, words long, known long, logs double"
    )
    num_tokens = col("words") + 1
    score = (
        col("logs")
        + log10(lit(num_train_docs + 1))
        - num_tokens * log10(lit(train_tokens + vocab_size + 1))
    )
    scores_df = sums_df.select(
        "doc_id",
        num_tokens.alias("n_tokens"),
        (col("known") + int(num_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        score.alias("base_score"),
    )
    return Unigrams(stage_as_parquet(scores_df, "unigram-scores"), vocabulary_df)
