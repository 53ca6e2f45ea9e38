"""Tests for winnowing: parity with a rolling-hash reference, and the detection guarantee."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, regexp_extract_all, transform, xxhash64

from probelake.llm import fingerprints
from probelake.llm.fingerprints import (
    NGRAM_SIZE,
    WINNOW_WINDOW_SIZE,
    fingerprint,
    jaccard_similarity,
)
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, random_text


def winnow(word_hashes):
    """Return the (hash, position) pairs that winnowing selects, computed with a rolling hash."""
    word_hashes, rolling_hash, ngram_hashes = (
        word_hashes + [0] * (NGRAM_SIZE - len(word_hashes)) * bool(word_hashes),
        0,
        [],
    )
    for pos, word_hash in enumerate(word_hashes):
        outgoing_hash = (
            word_hashes[pos - NGRAM_SIZE] << NGRAM_SIZE - 1 if pos >= NGRAM_SIZE else 0
        )
        rolling_hash = (rolling_hash ^ outgoing_hash) << 1 ^ word_hash
        ngram_hashes += [(rolling_hash + 2**63) % 2**64 - 2**63] * (
            pos >= NGRAM_SIZE - 1
        )
    starts = range(
        max(len(ngram_hashes) - WINNOW_WINDOW_SIZE + 1, 1) if ngram_hashes else 0
    )
    windows = (
        reversed(range(start, min(start + WINNOW_WINDOW_SIZE, len(ngram_hashes))))
        for start in starts
    )
    return [
        (ngram_hashes[pos], pos)
        for pos in sorted(
            {min(window, key=ngram_hashes.__getitem__) for window in windows}
        )
    ]


def test_fingerprint_matches_reference_on_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(size, size) for size in (3, 4, 7, 8, 9, 60_000)),
    ]
    words = regexp_extract_all(lower("text"), lit(fingerprints.WORD_PATTERN), 0)
    hashes = transform(words, lambda word: xxhash64(word))
    for word_hashes, pairs in (
        documents(spark, texts).select(hashes, fingerprint("text")).collect()
    ):
        assert list(map(tuple, pairs)) == winnow(word_hashes or [])


def test_locates_shared_passage_of_guaranteed_length(spark):
    length = NGRAM_SIZE + WINNOW_WINDOW_SIZE - 1
    passages = [random_text(seed, length) for seed in range(100)]
    texts = [
        f"{random_text(1000, offset)} {passage} {random_text(1001, 30)}"
        for offset, passage in enumerate(passages)
    ]
    other_texts = [
        f"{random_text(1002, 17)}, {passage.upper()}!\n{random_text(1003, 9)}"
        for passage in passages
    ]
    shared_positions = fingerprints.shared_positions(
        fingerprint("text"), fingerprint("other")
    )
    for offset, positions in (
        documents(spark, texts, other=other_texts)
        .select("doc_id", shared_positions)
        .collect()
    ):
        assert positions and all(
            offset <= pos <= offset + length - NGRAM_SIZE for pos in positions
        )


def test_jaccard_similarity_ranges_from_disjoint_to_identical(spark):
    text = random_text(1, 2000)
    half_shared_text = f"{random_text(1, 1000)} {random_text(2, 1000)}"
    docs = documents(
        spark,
        [text, text, text, None, ""],
        other=[text, half_shared_text, random_text(3, 2000), "", "a"],
    )
    scores = docs.select(
        "doc_id",
        F.round(jaccard_similarity(fingerprint("text"), fingerprint("other")), 1),
    )
    assert_rows(scores, enumerate([1.0, 0.3, 0.0, 1.0, 0.0]))


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_data, capsys):
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    docs.select(
        fingerprints.format_fingerprint(fingerprint("text")).alias("pairs")
    ).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("regexp_extract_all") == 1
        and "Python" not in plan
        and "Exchange" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert documents(spark, []).select(fingerprint("text")).isEmpty()
