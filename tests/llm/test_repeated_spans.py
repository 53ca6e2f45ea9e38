"""Test repeated span removal against brute-force sliding window counts."""

import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from probelake.llm import repeated_spans as repeats
from probelake.llm.suffix_ranks import rerank
from probelake.llm.workspace import workspace
from probelake.scratch import get_scratch_dir
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text


def brute_force_repeated_spans(texts, window):
    """Yield each text's repeated spans and the bytes that remain after removing them."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window]
        for text in encoded_texts
        for start in range(len(text) - window + 1)
    )
    for text in encoded_texts:
        is_repeated = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                is_repeated[start : start + window] = True
        bounds = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        yield list(zip(bounds[::2], bounds[1::2])), np.frombuffer(text, np.uint8)[
            ~is_repeated
        ].tobytes()


def assert_matches_brute_force(session, texts, window):
    rows = repeats.remove_repeated_spans(documents(session, texts), window).collect()
    actual = [
        (list(map(tuple, row.spans)), row.kept)
        for row in sorted(rows, key=lambda r: r.doc_id)
    ]
    assert actual == list(brute_force_repeated_spans(texts, window))


@pytest.fixture
def fragmenting(spark, monkeypatch):
    """Return a session with batches, blocks and partitions small enough to split key groups."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 23)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("probelake.llm.corpus.BROADCAST_BYTES", 0)
    monkeypatch.setattr(repeats, "COMPARED_BYTES", 300)
    return session


def test_handles_spans_near_length_threshold_and_edge_case_and_long_texts(spark):
    def wrap_in_random_text(seed, passage):
        return f"{random_text(seed, 50)}{chr(65 + seed)}{passage}{chr(65 + seed)}{random_text(seed + 50, 50)}"

    passages = [random_text(size, 99)[:size] for size in (199, 200, 201, 260, 450)]
    texts = [
        wrap_in_random_text(seed, passage) for seed, passage in enumerate(passages * 2)
    ]
    long_text = random_text(77, 40_000)
    text_to_split = random_text(78, 99)[:300]
    texts += [
        long_text + long_text[5000:5200],
        text_to_split,
        text_to_split[:150],
        text_to_split[150:],
        *[random_text(79, 60)] * 40,
    ]
    assert_matches_brute_force(spark, [*texts, *EDGE_CASE_TEXTS], 200)


@pytest.mark.parametrize("letters, window", [("ab", 13), ("abcé", 8)])
def test_matches_brute_force_on_highly_repetitive_texts(fragmenting, letters, window):
    rng = Random(window)
    texts = ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(40)]
    assert_matches_brute_force(fragmenting, [*texts, texts[0], letters * 9], window)


def test_rerank_preserves_key_order_when_a_skewed_key_spans_partitions(fragmenting):
    key = expr(
        "CASE WHEN id < 300 THEN 500 WHEN id < 400 THEN id DIV 2 * 3 ELSE id * 7 END"
    )
    skewed_df = fragmenting.range(450).select(
        col("id").alias("doc_id"), lit(0).alias("index"), key, key
    )
    with workspace(fragmenting, "ranks") as rank_workspace:
        ranked_rows = rerank(
            skewed_df.toDF("doc_id", "index", "key", "value"), ["key"], rank_workspace
        ).collect()
    assert sorted(row.doc_id for row in ranked_rows) == list(range(400))
    values, ranks = zip(*sorted({(row.value, row.rank) for row in ranked_rows}))
    assert len(set(values)) == len(values) and list(ranks) == sorted(set(ranks))
    assert not list(
        Path(get_scratch_dir(fragmenting).removeprefix("file:")).glob("ranks-*")
    )


def test_whole_characters_option_removes_partially_covered_multibyte_characters(spark):
    docs_df = documents(spark, ["1 shared é!", "2 shared è?"])
    deduplicated_df = repeats.remove_repeated_spans(
        docs_df, 8, whole_characters=True
    ).select("kept")
    assert_rows(deduplicated_df, [(b"1!",), (b"2?",)])


def test_deduplicates_rows_before_detecting_repeated_spans(spark):
    docs_df = documents(spark, ["twelve bytes"] * 3, [7, 7, None])
    assert_rows(
        repeats.remove_repeated_spans(docs_df, 8).select("doc_id", "kept"),
        [(7, b"twelve bytes")],
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.remove_repeated_spans(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, samples):
    texts = column_by_id(f"{samples}/sf0.001", "documents", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            texts.items(), brute_force_repeated_spans(texts.values(), 200)
        )
        for size in [len(text.encode())]
    ]
    assert_rows(
        repeats.summarize_span_deduplication(spark, f"{samples}/sf0.001"), expected
    )
