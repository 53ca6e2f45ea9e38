"""Scoring documents with a self-attention language model that is trained on the corpus itself.

Each text is tokenized into the subword pieces of its lowercased words, followed by an EOS token.
The model's vocabulary, classes and initial weights come from the exact piece counts of all training
documents. Training then uses local SGD: replicas train on their own shards, and their weights are
averaged after each phase. Every training document belongs to one shard of one phase, so training
covers every token, and the number of replicas grows with the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, floor, octet_length, when, zeroifnull

from probelake.llm import arrays
from probelake.llm.attention import Architecture, AttentionModel
from probelake.llm.corpus import (
    in_fold,
    lot,
    deduplicate_by_id,
    read_documents,
    resolve_tokenizer_path,
    sanitize_text,
)
from probelake.llm.sentence_pieces import SENTENCEPIECE_MODEL, PieceVocabulary
from probelake.llm.word_counts import extract_lowercase_words, score_unigrams
from probelake.llm.workspace import workspace

# Replica weights are shuffled in blocks of this size to amortize the per-row overhead.
WEIGHTS_PER_BLOCK = 1024

_WEIGHT_BLOCK_SCHEMA = "place long, weights binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Local SGD settings. Data is split into ``phases``, then shards of about ``shard_bytes``.

    A replica spreads all the windows of its shard over ``steps`` steps. It makes multiple passes
    over a shard that is too small to supply ``batch`` windows per step.
    """

    shard_bytes: int = arrays.SLICE_BYTES
    phases: int = 3
    steps: int = 400
    batch: int = 96
    rate: float = 0.02
    architecture: Architecture = Architecture()


def _tokenize_words(pieces: PieceVocabulary, words: pa.Array) -> pa.ListArray:
    return pieces.encode_words(
        pc.binary_join_element_wise(" ", words.cast(pa.string()), "")
    )


@dataclass(frozen=True)
class TextModel:
    """An attention ``network`` with its mapping from piece ids to token ids.

    Pieces unseen in training all map to the last token and split its probability evenly.
    """

    pieces: PieceVocabulary
    tokens: np.ndarray
    network: AttentionModel

    def tokenized(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Texts must be non-null."""
        words = extract_lowercase_words(texts)
        piece_ids = words.spelled(_tokenize_words(self.pieces, words.distinct))
        return self.tokens.take(
            piece_ids.flatten().to_numpy()
        ), arrays.get_list_offsets(piece_ids)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the log10 probability of each text."""
        tokens, offsets = self.tokenized(texts)
        unk_token = self.tokens.max()
        unk_counts = np.diff(
            np.searchsorted(np.flatnonzero(tokens == unk_token), offsets)
        )
        penalty = np.log10(np.count_nonzero(self.tokens == unk_token))
        return pa.array(
            self.network.log10_probabilities(tokens, offsets) - unk_counts * penalty
        )


def _count_pieces(
    pieces: PieceVocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(pieces.size)
    for batch in batches:
        piece_ids = _tokenize_words(pieces, batch["word"])
        counts = np.repeat(
            batch["count"].to_numpy(), np.diff(arrays.get_list_offsets(piece_ids))
        )
        totals += np.bincount(piece_ids.flatten().to_numpy(), counts, pieces.size)
    yield pa.record_batch(
        {"piece": np.flatnonzero(totals), "count": totals[totals > 0]}
    )


def _init_model(
    vocabulary: DataFrame,
    eos_count: int,
    pieces: PieceVocabulary,
    architecture: Architecture,
) -> TextModel:
    """Initialize a model that predicts the unigram distribution of the corpus's pieces."""
    piece_counts = vocabulary.mapInArrow(
        partial(_count_pieces, pieces), "piece long, count double"
    )
    piece_ids, totals = piece_counts.groupBy("piece").sum("count").toArrow().columns
    counts = np.bincount(piece_ids.to_numpy(), totals.to_numpy(), pieces.size)
    counts[pieces.library.eos_id()] = eos_count + 1
    seen_ids = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    tokens = np.full(pieces.size, len(seen_ids), np.int32)
    tokens[seen_ids] = np.arange(len(seen_ids))
    # As in Good-Turing smoothing, estimate the mass of unseen pieces from those seen once.
    counts = np.append(counts[seen_ids], 1 + np.count_nonzero(counts == 1))
    network = AttentionModel.start(
        counts, tokens[pieces.library.eos_id()], architecture
    )
    return TextModel(pieces, tokens, network)


def weight_blocks(weights: np.ndarray, place: int = 0) -> pa.Table:
    """Split ``weights`` into binary blocks keyed by start offset, beginning at ``place``."""
    offsets = np.append(np.arange(0, len(weights), WEIGHTS_PER_BLOCK), len(weights))
    blocks = arrays.to_binary_array(weights.astype(np.float32), offsets)
    return pa.table({"place": place + offsets[:-1], "weights": blocks})


def _decode_weights(blocks: pa.Array) -> np.ndarray:
    return arrays.get_binary_buffers(blocks)[0].view(np.float32)


def _average_weight_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total, num_replicas = 0.0, 0
    for blocks in batches:
        offset = blocks["place"][0].as_py()
        weights = _decode_weights(blocks["weights"])
        total += weights.reshape(len(blocks), -1).sum(axis=0, dtype=np.float64)
        num_replicas += len(blocks)
    yield from weight_blocks(total / num_replicas, offset).to_batches()


def average_weights(replicas: DataFrame) -> np.ndarray:
    """Average the replicas' ``weight_blocks`` rows into one vector, empty if there are no rows."""
    means = (
        replicas.groupBy("place")
        .applyInArrow(_average_weight_block, _WEIGHT_BLOCK_SCHEMA)
        .toArrow()
    )
    return _decode_weights(means.sort_by("place")["weights"].combine_chunks()).copy()


def _train_phase(
    model: TextModel,
    shards: DataFrame,
    lr_schedule: np.ndarray,
    batch_size: int,
    seed: int,
) -> TextModel:
    """Train a replica per shard, one step per rate in ``lr_schedule``, and average the weights."""

    def train_replica(shard: pa.Table) -> pa.Table:
        tokens, offsets = model.tokenized(shard["text"].combine_chunks().sort())
        arrays.release_memory()
        return weight_blocks(
            model.network.trained(tokens, offsets, lr_schedule, batch_size, seed).flat()
        )

    weights = average_weights(
        shards.groupBy("replica").applyInArrow(train_replica, _WEIGHT_BLOCK_SCHEMA)
    )
    if not len(weights):
        return model
    return replace(model, network=model.network.with_flat(weights))


def iter_phase_shards(
    docs: DataFrame, corpus_bytes: int, config: TrainingConfig
) -> Iterator[DataFrame]:
    """Yield each phase's documents as ``replica`` and ``text``, partitioned by replica."""
    num_replicas = 1 + corpus_bytes // (config.phases * config.shard_bytes)
    shard_id = floor(lot("doc_id") * config.phases * num_replicas)
    for phase in range(config.phases):
        shards = docs.filter(shard_id % config.phases == phase)
        shards = shards.select(
            (shard_id / config.phases).cast("int").alias("replica"), "text"
        )
        yield shards.repartitionById(num_replicas, "replica")


def _train_model(
    model: TextModel, docs: DataFrame, corpus_bytes: int, config: TrainingConfig
) -> TextModel:
    lr_schedule = np.linspace(
        config.rate, 0, config.phases * config.steps, endpoint=False
    )
    lr_schedule = lr_schedule.reshape(config.phases, -1)
    for phase, shards in enumerate(iter_phase_shards(docs, corpus_bytes, config)):
        model = _train_phase(model, shards, lr_schedule[phase], config.batch, phase)
    return model


def log10_probability(text: Column | str, model: TextModel) -> Column:
    """Return the log10 probability of the full text. Null is scored as empty text (EOS only)."""
    return arrays.map_texts(model.scores, sanitize_text(text), "double")


def fit_corpus_models(
    docs: DataFrame,
    is_training: Column,
    pieces: PieceVocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> tuple[TextModel, DataFrame]:
    """Return a model trained on rows matching ``is_training``, and unigram scores for all rows."""
    training_flag = is_training.eqNullSafe(True).alias("is_training")
    docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), training_flag
    )
    size = octet_length("text")
    size_aggs = [
        zeroifnull(F.sum(col)) for col in (size, when(F.col("is_training"), size))
    ]
    corpus_bytes, training_bytes, eos_count = docs.agg(
        *size_aggs, count_if("is_training")
    ).first()
    with workspace(docs.sparkSession, "word-counts") as work:
        unigrams = score_unigrams(docs, corpus_bytes, eos_count, work)
        model = _init_model(unigrams.vocabulary, eos_count, pieces, config.architecture)
    return (
        _train_model(model, docs.filter("is_training"), training_bytes, config),
        unigrams.scores,
    )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    pieces: PieceVocabulary,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the ``docs`` that are not ``held_out``, then score the full text of all of them.

    Returns ``doc_id``, ``held_out``, the unigram columns of ``score_unigrams`` and the model's
    log10 probability as ``score``. A null or empty text is one EOS token. Null and duplicate ids
    are handled by ``deduplicate_by_id``, and other columns are ignored. With no training data, all
    counts are 0 and the model keeps its initial weights.
    """
    held_out = held_out.eqNullSafe(True).alias("held_out")
    docs = deduplicate_by_id(
        docs.select("doc_id", sanitize_text().alias("text"), held_out)
    )
    model, unigrams = fit_corpus_models(docs, ~F.col("held_out"), pieces, config)
    scored = docs.select(
        "doc_id", "held_out", log10_probability("text", model).alias("score")
    )
    columns = ["doc_id", "held_out", *unigrams.columns[1:], "score"]
    return scored.join(unigrams, "doc_id").select(*columns)


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six sevenths of the documents and score every document."""
    pieces = PieceVocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
    return score_documents(read_documents(spark, data_dir), in_fold(7, 2), pieces)
