"""Test sequence packing against per-chunk greedy placement, and tokenizer round trips."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from probelake.llm import packing
from probelake.llm.byte_pairs import BytePairEncoder
from probelake.llm.corpus import resolve_tokenizer_path
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(packing.TOKENIZER)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(path):
    return BytePairEncoder(Path(path).read_text("utf-8"))


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_histogram_packing_matches_worst_fit_decreasing(lengths):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        if not sequence_lengths or min(sequence_lengths) + length > 16:
            sequence_lengths.append(0)
        sequence_lengths[sequence_lengths.index(min(sequence_lengths))] += length
    patterns = packing.shortest_pack_first(Counter(lengths), 16)
    packed_counts = Counter()
    assert sorted(
        pattern.filled for pattern in patterns for _ in range(pattern.count)
    ) == sorted(sequence_lengths)
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.count for length, repeats in pattern.contents}
        )
    assert packed_counts == Counter(lengths)


def test_number_of_patterns_is_bounded_for_large_chunk_counts():
    histogram = {length: 10**12 + length**2 for length in range(1, 257)}
    assert len(packing.shortest_pack_first(histogram, 256)) <= 3 * 256


def test_rejects_chunk_longer_than_sequence_length():
    with pytest.raises(ValueError):
        packing.shortest_pack_first({17: 1}, 16)


@settings(database=None, deadline=None)
@given(texts=st.lists(st.text(" \n\t'saé1. 　") | st.text(), min_size=1, max_size=6))
def test_token_ids_match_reference_tokenizer(encoder, ids_of, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(ids_of, texts))


def test_falls_back_to_library_for_unsupported_tokenizer_type():
    spec = Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text("utf-8")
    expected = (
        Tokenizer.from_str(spec).encode("Two  Words", add_special_tokens=False).ids
    )
    assert BytePairEncoder(spec).encode(pa.array(["Two  Words"])).to_pylist() == [
        expected
    ]


def test_edge_case_and_long_texts_round_trip_through_packed_sequences(
    spark, path, ids_of
):
    texts = [*EDGE_CASE_TEXTS, random_text(1, 30_000), *["a tie in length"] * 200]
    assigned_df = packing.assign_chunks_to_sequences(
        packing.tokenize_and_chunk(documents(spark, texts), path, 64), 64
    )
    sequences = packing.assemble_sequences(assigned_df, 64, pad_id=70_000).collect()
    token_ids = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    assert sorted(token_ids) == list(range(len(token_ids))) and {
        len(row) for row in token_ids.values()
    } == {64}
    restored = defaultdict(list)
    for chunk in sorted(assigned_df.collect()):
        restored[chunk.doc_id] += token_ids[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
    assert restored == {doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)}
    padding = sum(row.count(70_000) for row in token_ids.values())
    assert padding + sum(map(len, restored.values())) == 64 * len(
        token_ids
    ) and padding < len(token_ids)


def test_drops_null_ids_and_deduplicates_by_id(spark, path):
    docs_df = documents(spark, ["b b", "a", "a", "nameless"], [7, 7, 7, None])
    layout_df = packing.build_packing_layout(docs_df, path).drop("ids_crc32")
    assert_rows(layout_df, [(7, 0, 2, 2, 0, 0)])


def test_empty_input_returns_no_chunks(spark, path):
    assert packing.build_packing_layout(documents(spark, []), path).isEmpty()


def test_packs_sample_data_contiguously_with_little_padding(spark, sample_data, ids_of):
    texts = column_by_id(sample_data, "documents", "text")
    token_ids = {
        doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for row in packing.pack_documents(spark, sample_data).orderBy("offset").collect():
        assert row.offset == sequence_lengths[
            row.sequence_id
        ] and row.doc_tokens == len(token_ids[row.doc_id])
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        sequence_lengths[row.sequence_id] += row.length
        doc_lengths[row.doc_id] += row.length
    assert doc_lengths == {doc_id: len(row) for doc_id, row in token_ids.items()}
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() >= 0.99 * 2048 * len(sequence_lengths)
