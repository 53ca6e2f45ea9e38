"""Test encoding and decoding against the sentencepiece library."""

import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from probelake.llm import sentence_pieces as pieces
from probelake.llm.corpus import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.PieceVocabulary(resolve_tokenizer_path(pieces.SENTENCEPIECE_MODEL))


@settings(database=None, deadline=None)
@given(
    texts=st.lists(
        st.text(" \n▁ath") | st.text("ath=", min_size=40) | st.text(), min_size=1
    )
)
def test_encode_matches_sentencepiece(vocabulary, texts):
    token_ids = vocabulary.encode(pa.array(texts), check_every=2)
    assert token_ids.to_pylist() == vocabulary.library.encode(texts)


@settings(database=None, deadline=None)
@given(
    rows=st.lists(
        st.lists(st.integers(0, 270) | st.integers(0, 31_999)), min_size=1, max_size=4
    )
)
def test_decode_matches_sentencepiece(vocabulary, rows):
    decoded = vocabulary.decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [vocabulary.library.decode(row) for row in rows]


@pytest.mark.parametrize("id_", [-1, 32_000, None])
def test_decode_rejects_invalid_token_ids(vocabulary, id_):
    with pytest.raises(ValueError, match="ids must be"):
        vocabulary.decode(pa.array([[id_]], pa.list_(pa.int32())))


def test_validation_detects_mismatch_with_sentencepiece(vocabulary, monkeypatch):
    monkeypatch.setattr(
        vocabulary, "_turns", vocabulary._turns * 0 + vocabulary._turns[-1]
    )
    with pytest.raises(ValueError, match="differ"):
        vocabulary.encode(pa.array(["nothing merges now"]), check_every=1)


def test_validation_checks_words_from_unsampled_texts(vocabulary, monkeypatch):
    monkeypatch.setattr(
        vocabulary, "_turns", vocabulary._turns * 0 + vocabulary._turns[-1]
    )
    with pytest.raises(ValueError, match="word's pieces differ"):
        vocabulary.encode(pa.array(["", "nothing merges now"]), check_every=2)


def test_edge_case_long_and_duplicate_texts_round_trip(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        random_text(1, 50_000),
        random_text(2, 3000).replace(" ", ""),
    ]
    token_ids = pieces.encode_pieces("text", vocabulary, check_every=1)
    encoded_df = documents(spark, texts, [None] * len(texts)).withColumn(
        "ids", token_ids
    )
    decoded_df = encoded_df.select("text", pieces.decode_pieces("ids", vocabulary))
    assert_rows(
        decoded_df,
        [
            (text, (text or "").replace(pieces.WORD_BOUNDARY_MARKER, " "))
            for text in texts
        ],
    )


def test_null_ids_decode_to_empty_string_and_empty_input_returns_no_rows(
    spark, vocabulary
):
    null_ids_df = spark.sql("SELECT cast(null AS array<int>) AS ids")
    assert_rows(null_ids_df.select(pieces.decode_pieces("ids", vocabulary)), [("",)])
    assert_rows(
        documents(spark, []).select(pieces.encode_pieces("text", vocabulary)), []
    )


def test_matches_sentencepiece_on_sample_data(spark, sample_data, vocabulary):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = column_by_id(sample_data, "documents", "text")
    expected = [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(vocabulary.library.decode(token_ids)),
        )
        for doc_id, token_ids in zip(
            texts, vocabulary.library.encode(list(texts.values()))
        )
    ]
    assert_rows(pieces.summarize_round_trips(spark, sample_data), expected)
