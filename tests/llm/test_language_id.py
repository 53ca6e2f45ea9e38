"""Test language identification on held-out documents and rejection of unknown languages."""

import zlib
from statistics import fmean

import numpy as np
import pytest

from probelake.llm.language_id import (
    document_languages,
    identify_language,
    train_language_model,
)
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text

# Two synthetic languages. The first is written in either of two scripts.
SCRIPTS = [("one", "aeikmn"), ("one", "абвгде"), ("two", "oustrl")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, random_text(seed, 5 + seed * 3, letters))
        for seed in range(60)
        for lang, letters in SCRIPTS
    ]
    rows += [
        (None, random_text(1, 99, "xyz")),
        ("digits", "123"),
        ("nothing", None),
        *rows[:9],
    ]
    languages, texts = zip(*rows)
    return train_language_model(
        documents(spark, texts, [None] * len(rows), lang=languages)
    )


def judged(spark, model, texts):
    rows = (
        documents(spark, texts)
        .select("doc_id", identify_language("text", model))
        .collect()
    )
    return [pred for _, pred in sorted(rows)]


def test_learns_separate_centroids_for_each_script(spark, model):
    assert set(model.languages) == {"one", "two"}
    np.testing.assert_allclose(np.linalg.norm(model.centroids, axis=0), 1, rtol=1e-4)
    predictions = judged(
        spark,
        model,
        [random_text(99, 50_000, letters).upper() for _, letters in SCRIPTS],
    )
    assert [(pred.lang, pred.rejected) for pred in predictions] == [
        (lang, False) for lang, _ in SCRIPTS
    ]
    assert min(pred.score for pred in predictions) > 0.9


def test_rejects_unknown_languages_but_accepts_short_known_text(spark, model):
    texts = [
        random_text(1, 80, "αβγδεζ"),
        random_text(2, 80, "abcdefghijklmnopqrstuvwxyz"),
        random_text(3, 2, "oustrl"),
    ]
    predictions = judged(spark, model, texts)
    assert [pred.rejected for pred in predictions] == [True, True, False]
    assert all(pred.lang in ("one", "two") for pred in predictions)


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = judged(spark, model, EDGE_CASE_TEXTS * 2)
    assert predictions[: len(EDGE_CASE_TEXTS)] == predictions[len(EDGE_CASE_TEXTS) :]
    for text, pred in zip(EDGE_CASE_TEXTS, predictions):
        if any(map(str.isalpha, text or "")):
            assert pred.lang != "und" and 0 <= pred.score <= 1
        else:
            assert tuple(pred) == ("und", 0, True)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], lang=[])
    model = train_language_model(empty_df)
    assert [pred.lang for pred in judged(spark, model, ["text", None])] == [
        "und",
        "und",
    ]
    assert_rows(empty_df.select(identify_language("text", model)), [])


def test_held_out_accuracy_on_sample_data(spark, large_data):
    labels = column_by_id(large_data, "documents", "lang")
    rows = document_languages(spark, large_data).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        >= 0.99
    )
    assert fmean(row.rejected for row in rows) <= 0.002
