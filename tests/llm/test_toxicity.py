"""Test the subsequence kernel against brute force, and toxicity scores on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from probelake.llm import toxicity
from probelake.llm.string_kernel import SubsequenceKernel, train_svm
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text

INSULTS = ["numbskull", "dimwit", "buffoon", "windbag"]


def make_sentence(seed, *extra_words):
    words = [
        random_text(Random(seed * 50 + position).randrange(400), 1)
        for position in range(12)
    ]
    return " ".join([*words[:5], *extra_words, *words[5:]]) + "."


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def scores(spark, model, texts):
    rows = (
        documents(spark, texts)
        .select("doc_id", toxicity.toxicity_score("text", model))
        .collect()
    )
    return [score for _, score in sorted(rows)]


@pytest.fixture(scope="module")
def model(spark):
    texts = [make_sentence(seed, *INSULTS[seed % 16 :][:1]) for seed in range(480)]
    labels = [(seed, int(seed % 16 < 4)) for seed in range(480)]
    edge_case_labels = [(0, 0), (1, 1), (5, None), (None, 1), (480, 0), (9999, 1)]
    docs_df = documents(
        spark, [*texts, None, texts[0], "nameless"], [*range(481), 0, None]
    )
    return toxicity.train_toxicity_model(
        docs_df, create_labels_df(spark, labels + edge_case_labels)
    )


def test_kernel_sums_over_shared_subsequences():
    kernel = SubsequenceKernel()
    words = ["dimwit", "dimxwit", "dmwit", "wit", "a", "böse"]

    def iter_weighted_subsequences(word):
        padded = f"^{word}$"
        for length, max_skips in kernel.skips:
            for positions in combinations(range(len(padded)), length):
                if (skipped := positions[-1] - positions[0] + 1 - length) <= max_skips:
                    yield "".join(
                        padded[position] for position in positions
                    ), kernel.decay**skipped

    def compute_features(word):
        norm = sum(weight**2 for _, weight in iter_weighted_subsequences(word)) ** 0.5
        features = Counter()
        for subsequence, weight in iter_weighted_subsequences(word):
            features[subsequence] += weight / norm
        return features

    vectors = list(map(compute_features, words))
    expected = [[sum(a[key] * b[key] for key in a) for b in vectors] for a in vectors]
    np.testing.assert_allclose(
        kernel.matrix(pa.array(words), pa.array(words)), expected, atol=1e-6
    )


def test_svm_reaches_unit_margin_when_all_words_are_landmarks():
    words = pa.array([*INSULTS, "dim", "wind", "skull", "buffer"])
    labels = np.repeat([1, -1], 4)
    svm = train_svm(SubsequenceKernel(), words, labels, np.full(8, 1000.0), words)
    assert (svm.margins(words) * labels).min() == pytest.approx(1, abs=0.01)


def test_normalizes_obfuscated_words():
    words = toxicity.extract_normalized_words(
        pa.array(["D.I.M.W.I.T!", "", "a d i m w i t", "x y diiim\nｗit"])
    )
    assert (
        words.distinct.take(words.indices).to_pylist()
        == "dimwit adimwit x y dim wit".split()
    )
    assert words.offsets.tolist() == [0, 1, 1, 2, 6]


def test_text_without_spaces_is_tokenized_losslessly():
    words = toxicity.extract_normalized_words(pa.array(["abc" * 5000]))
    tokens = words.distinct.take(words.indices).to_pylist()
    assert tokens == list("abc" * 5000)


@pytest.mark.parametrize("joint", ["", "-", " "])
def test_detects_insult_at_every_offset_of_long_string(model, joint):
    filler = "etaoinshrdlu" * 8
    toxic_texts = [
        filler[:offset] + word + filler[offset:]
        for word in INSULTS
        for offset in range(len(filler) + 1)
    ]
    clean_score, *toxic_scores = model.scores(
        pa.array(map(joint.join, [filler, *toxic_texts]))
    ).to_pylist()
    assert clean_score < 0.5 <= min(toxic_scores)


def test_detects_obfuscated_insults_in_unseen_sentences(spark, model):
    variants = [
        "dimwit",
        "BUFFOON!!",
        "w i n d b a g",
        "numb-skull",
        "dimxwit",
        "nuqmbskuzll",
        "windbg",
    ]
    assert (
        min(scores(spark, model, [make_sentence(900, word) for word in variants]))
        >= 0.5
    )
    assert (
        max(scores(spark, model, [make_sentence(seed) for seed in range(900, 950)]))
        < 0.5
    )


def test_detects_insult_split_by_whitespace_but_not_across_sentences(spark, model):
    split_insults = [
        f"{word[:offset]} {word[offset:]}"
        for word in INSULTS
        for offset in range(1, len(word))
    ]
    split_insults += [
        "di mw it",
        "nu mb sk ull",
        "d. i. m. w. i. t.",
        "d\ni\nm\nw\ni\nt",
    ]
    assert (
        min(
            scores(
                spark, model, [make_sentence(900, insult) for insult in split_insults]
            )
        )
        >= 0.5
    )
    assert max(scores(spark, model, [make_sentence(900, "di. mw. it")])) < 0.5


def test_learns_toxic_phrases_composed_of_benign_words():
    toxic_phrases = ["wet blanket", "waste of space"]
    benign_phrases = [
        "wet grass",
        "warm blanket",
        "waste of paper",
        "lots of space",
        "wet",
        "blanket",
    ]
    texts = [
        make_sentence(seed, (toxic_phrases + benign_phrases)[seed % 8])
        for seed in range(480)
    ]
    model = toxicity.fit_toxicity(pa.array(texts), np.arange(480) % 8 < 2, 1 / 4)
    for phrase in [*toxic_phrases, *benign_phrases, "blanket wet", "space of waste"]:
        phrase_scores = model.scores(
            pa.array([make_sentence(seed, phrase) for seed in range(900, 920)])
        )
        assert (
            (phrase_scores.to_numpy() >= 0.5) == (phrase in toxic_phrases)
        ).all(), phrase


@pytest.mark.parametrize("at_once", [7, 2**18])
def test_phrase_margins_match_margins_of_concatenated_words(
    model, monkeypatch, at_once
):
    monkeypatch.setattr(toxicity, "_PHRASES_AT_ONCE", at_once)
    text = make_sentence(1, "a dim wit of ba g", "windbag" * 3, "is", "dimwit" * 4)
    (scored,) = toxicity._score_phrases(model.machine, pa.array([text]))
    words = scored.words.to_pylist()
    for start, (margin, size) in enumerate(zip(scored.margins, scored.sizes)):
        phrases = [words[start : end + 1] for end in range(start, len(words))]
        phrases = [
            phrase
            for phrase in phrases
            if len("".join(phrase)) <= 32 or len("".join(phrase[1:-1])) <= 4
        ]
        margins = model.machine.margins(pa.array(map("".join, phrases)))
        assert [margins.max(), margins[size - 1]] == pytest.approx(
            [margin] * 2, abs=1e-5
        )


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, model):
    long_text = " ".join(make_sentence(seed % 400) for seed in range(3000))
    *edge_case_scores, clean_score, toxic_score = scores(
        spark, model, [*EDGE_CASE_TEXTS * 2, long_text, f"{long_text} dimwit, windbag"]
    )
    assert (
        edge_case_scores[: len(EDGE_CASE_TEXTS)]
        == edge_case_scores[len(EDGE_CASE_TEXTS) :]
    )
    assert (
        0
        <= min(edge_case_scores)
        <= max(*edge_case_scores, clean_score)
        < 0.5
        <= toxic_score
    )


@pytest.mark.parametrize(
    "labels, prior", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1), ([(0, 0), (1, 1)], 0.5)]
)
def test_scores_fall_back_to_prior_for_degenerate_training_data(spark, labels, prior):
    model = toxicity.train_toxicity_model(
        documents(spark, ["text", ""]), create_labels_df(spark, labels)
    )
    assert (
        scores(spark, model, ["text", None]) == [prior] * 2
        and scores(spark, model, []) == []
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_data):
    true_labels = column_by_id(large_data, "labels", "toxic")
    rows = toxicity.score_document_toxicity(spark, large_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    confusion = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[1, 1] >= 0.85 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 1] <= 0.01 * confusion[0, 0]
    )
