"""Test the attention model's mathematical properties, and unigram scores against token counts."""

import math
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from probelake.llm.attention import Architecture, AttentionModel, make_minibatches
from probelake.llm.corpus import resolve_tokenizer_path
from probelake.llm.language_scores import (
    WEIGHTS_PER_BLOCK,
    TrainingConfig,
    document_log_probabilities,
    average_weights,
    iter_phase_shards,
    score_documents,
    weight_blocks,
)
from probelake.llm.sentence_pieces import SENTENCEPIECE_MODEL, PieceVocabulary
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text

TOKENS = 11
SHORT_TRAINING = TrainingConfig(shard_bytes=60_000, phases=2, steps=10)


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture
def network():
    initial_model = AttentionModel.start(
        np.arange(TOKENS, 0, -1.0) ** 3, 2, Architecture(4, 6, 5, 3)
    )
    return initial_model.with_flat(
        np.random.default_rng(1).normal(0, 0.6, len(initial_model.flat()))
    )


def unigram_rows(texts, is_held_out):
    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if not is_held_out(doc_id)
        for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, doc_tokens in tokens.items():
        score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
        )
        num_in_vocab = sum(token in counts for token in doc_tokens)
        yield doc_id, is_held_out(doc_id), len(
            doc_tokens
        ), num_in_vocab, smoothed_total - len(counts) - 1, score


def test_next_token_distribution_is_normalized_and_causal(network):
    windows = np.tile([3, 1, 4, 1, 5, 9], (TOKENS, 1))
    windows[:, -2] = np.arange(TOKENS)
    log_probs = network.window_log_probabilities(windows)
    assert np.exp(log_probs[:, -2]).sum() == pytest.approx(1)
    assert np.ptp(log_probs[:, 0]) < 1e-12 < np.ptp(log_probs[:, -1])


def test_overlapping_windows_predict_each_token_and_eos_once(network):
    texts = [[], [7], [3, 4, 5], [3, 4, 5, 6, 7, 8, 9]]
    offsets = np.cumsum([0, *map(len, texts)])
    windows, target_counts, bounds = network.windows(np.array(sum(texts, [])), offsets)
    targets = [
        window[-3:][:count].tolist() for window, count in zip(windows, target_counts)
    ]
    doc_targets = [
        sum(targets[start:end], []) for start, end in zip(bounds, bounds[1:])
    ]
    assert doc_targets == [[*text, 2] for text in texts]
    assert windows[-2].tolist() == [3, 4, 5, 6, 7, 8]


def test_gradients_match_finite_differences(network):
    tokens = np.random.default_rng(2).integers(TOKENS, size=20)
    offsets = np.array([0, 7, 20])
    windows, target_counts, _ = network.windows(tokens, offsets)

    def loss(delta):
        scores = network.with_flat(network.flat() + delta).log10_probabilities(
            tokens, offsets
        )
        return -scores.sum() * math.log(10) / target_counts.sum()

    numerical_grads = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(network.flat())) * 1e-6
    ]
    analytic_grads = np.concatenate(
        [grad.ravel() for grad in network.gradients(windows, target_counts).values()]
    )
    np.testing.assert_allclose(analytic_grads, numerical_grads, atol=1e-6)


def test_full_batch_gradient_equals_mean_of_minibatch_gradients(network):
    tokens = np.random.default_rng(4).integers(TOKENS, size=899)
    windows, target_counts, _ = network.windows(tokens, np.array([0, len(tokens)]))
    minibatch_grads = list(
        map(network.gradients, np.split(windows, 3), np.split(target_counts, 3))
    )
    for name, full_grad in network.gradients(windows, target_counts).items():
        np.testing.assert_allclose(
            full_grad, sum(grads[name] for grads in minibatch_grads) / 3, atol=1e-6
        )


@pytest.mark.parametrize("width", [3, 4])
def test_gradients_match_finite_differences_when_some_classes_have_no_targets(width):
    model = AttentionModel.start(np.ones(32), 2, Architecture(width, 6, 5, 3))
    params = np.random.default_rng(5).normal(0, 0.6, len(model.flat()))
    tokens = np.array([17, 0, 23, 17, 7, 16, 17])
    offsets = np.array([0, 7])
    windows, target_counts, _ = model.windows(tokens, offsets)

    def loss(weights):
        return (
            -model.with_flat(weights).log10_probabilities(tokens, offsets)[0]
            * math.log(10)
            / 8
        )

    numerical_grads = [
        (loss(params + step) - loss(params - step)) / 2e-6
        for step in np.eye(len(params)) * 1e-6
    ]
    analytic_grads = model.with_flat(params).gradients(windows, target_counts).values()
    assert model.bounds.tolist() == [0, 8, 16, 24, 32]
    np.testing.assert_allclose(
        np.concatenate([grad.ravel() for grad in analytic_grads]),
        numerical_grads,
        atol=1e-6,
    )


def test_training_matches_reference_adam_with_bounded_peak_memory():
    initial_model = AttentionModel.start(np.ones(30_000), 2, Architecture())
    tokens = np.random.default_rng(6).integers(30_000, size=191)
    offsets = np.array([0, 191])
    windows, target_counts, _ = initial_model.windows(tokens, offsets)
    params = initial_model.flat()
    exp_avg = 0
    exp_avg_sq = 0
    for step, indices in enumerate(
        make_minibatches(len(windows), steps=3, batch=4, seed=0), 1
    ):
        grads = (
            initial_model.with_flat(params)
            .gradients(windows[indices], target_counts[indices])
            .values()
        )
        grad = np.concatenate([param_grad.ravel() for param_grad in grads]) + 1e-15
        exp_avg = exp_avg + 0.1 * (grad - exp_avg)
        exp_avg_sq = exp_avg_sq + 0.01 * (grad * grad - exp_avg_sq)
        params = params - 0.02 * (1 - 0.99**step) ** 0.5 * exp_avg / (
            np.sqrt(exp_avg_sq) + 1e-4
        )

    tracemalloc.start()
    try:
        trained_model = initial_model.trained(
            tokens, offsets, np.full(3, 0.02), 4, seed=0
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(trained_model.flat(), params)
    assert peak_bytes < 6 * params.nbytes


@pytest.mark.parametrize("training", [False, True])
def test_query_projection_is_computed_once_per_distinct_token_in_batch(
    network, training
):
    tokens = np.random.default_rng(8).choice([0, 2, 7, 10], 899)
    offsets = np.array([0, 899])
    windows, target_counts, _ = network.windows(tokens, offsets)
    projected_row_counts = []

    class MatmulSpy(np.ndarray):
        def __rmatmul__(self, embeddings):
            projected_row_counts.append(len(embeddings))
            return embeddings @ np.asarray(self)

    network.weights["query"] = network.weights["query"].view(MatmulSpy)
    if training:
        network.gradients(windows, target_counts)
    else:
        network.log10_probabilities(tokens, offsets)
    assert projected_row_counts == [4]


@pytest.mark.parametrize("replicas", [1, 5])
def test_averages_replica_weights_by_block(spark, replicas):
    weights = np.random.default_rng(7).random(
        (replicas, 2 * WEIGHTS_PER_BLOCK + 3), np.float32
    )
    blocks_df = spark.createDataFrame(pa.concat_tables(map(weight_blocks, weights)))
    assert blocks_df.count() == 3 * replicas
    np.testing.assert_array_equal(
        average_weights(blocks_df), np.float32(weights.mean(0, np.float64))
    )
    assert not len(average_weights(blocks_df.filter("place < 0")))


@pytest.mark.parametrize("windows", [1, 7, 40, 1003])
def test_minibatches_sample_windows_evenly(windows):
    batches = make_minibatches(windows, steps=10, batch=4, seed=0)
    sample_counts = np.bincount(np.concatenate(batches), minlength=windows)
    assert len(batches) == 10 and min(map(len, batches)) >= 4
    assert sample_counts.min() == max(1, 40 // windows) and sample_counts.sum() == max(
        windows, 40
    )


@pytest.mark.parametrize("corpus_bytes, replicas", [(0, 1), (300_000, 3)])
def test_assigns_each_training_document_to_exactly_one_shard(
    spark, corpus_bytes, replicas
):
    texts = [f"text {i}" for i in range(200)]
    phases = [
        df.collect()
        for df in iter_phase_shards(
            documents(spark, texts), corpus_bytes, SHORT_TRAINING
        )
    ]
    assert sorted(row.text for rows in phases for row in rows) == sorted(texts)
    assert [{row.replica for row in rows} for rows in phases] == [
        set(range(replicas))
    ] * 2


def test_attention_learns_dependencies_beyond_the_previous_token():
    # Each text is a random token, two fixed ones, and the random one again.
    first_tokens = np.random.default_rng(3).integers(3, TOKENS, 400)
    tokens = np.column_stack(
        [first_tokens, first_tokens * 0, first_tokens * 0 + 1, first_tokens]
    ).ravel()
    offsets = np.arange(401) * 4
    initial_model = AttentionModel.start(np.ones(TOKENS), 2, Architecture(16, 32, 8, 6))
    trained_model = initial_model.trained(
        tokens, offsets, np.linspace(0.02, 0, 400), 32, seed=0
    )
    scores = trained_model.log10_probabilities(tokens, offsets)
    assert scores.mean() == pytest.approx(-math.log10(8), abs=0.05)


def test_scores_edge_case_and_long_texts_with_null_and_duplicate_ids(spark, pieces):
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS * 2, "Ärger ÄRGER ärger A a", random_text(1, 30_000)]
        )
    )
    docs_df = documents(spark, [*texts.values(), "a", "nameless"], [*texts, 4, None])
    scored_df = score_documents(
        docs_df, col("doc_id") % 3 == 0, pieces, SHORT_TRAINING
    ).cache()
    assert_rows(
        scored_df.drop("score"), unigram_rows(texts, lambda doc_id: doc_id % 3 == 0)
    )
    scores = [
        score for _, score in sorted(scored_df.select("doc_id", "score").collect())
    ]
    assert all(-math.inf < score < 0 for score in scores)
    assert scores[:4] == pytest.approx([scores[0]] * 4)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) : -2], rel=1e-5
    )


@pytest.mark.parametrize("texts", [[], ["all held out", None]])
def test_scores_documents_with_empty_training_set(spark, pieces, texts):
    scored_df = score_documents(
        documents(spark, texts), lit(True), pieces, SHORT_TRAINING
    ).filter("score < 0")
    assert_rows(
        scored_df.drop("score"), unigram_rows(dict(enumerate(texts)), lambda _: True)
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    scored_df = document_log_probabilities(spark, sample_data).cache()
    texts = column_by_id(sample_data, "documents", "text")
    expected = unigram_rows(
        texts, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert_rows(scored_df.drop("score"), expected)
    baseline_score, model_score = (
        scored_df.filter("held_out").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert baseline_score < model_score < 0
