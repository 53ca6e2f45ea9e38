"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from probelake.llm.near_duplicates import (
    JaccardJoin,
    cluster_near_duplicates,
    similarity_classes,
)
from tests.compare import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, column_by_id, documents, random_text


def brute_force_near_duplicates(texts):
    """Return the document ID, cluster ID and near-duplicate count for each text."""
    words = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {tuple(row[start : start + 5]) for start in range(max(len(row) - 4, 1))}
        for row in words
    ]
    cluster_ids, degrees = list(range(len(shingle_sets))), Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 9 * len(left & right) >= 4 * (len(left) + len(right)):
            degrees.update((i, j))
            merged_ids = cluster_ids[i], cluster_ids[j]
            cluster_ids = [
                min(merged_ids) if cluster_id in merged_ids else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, degrees[doc_id])
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def signatures(join, texts):
    return np.array(
        [
            np.frombuffer(row, np.uint16)
            for row in join.signatures(pa.array(texts)).to_pylist()
        ]
    )


def test_clusters_threshold_pairs_transitive_chains_and_edge_case_and_long_texts(spark):
    words = random_text(1, 104).split()
    chain = random_text(2, 200).split()
    long_text = random_text(3, 30_000)
    texts = [" ".join(words), " ".join(words[:84]).upper(), " ".join(words[21:])]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 9)]
    texts += [
        long_text,
        long_text[9000:],
        "two words",
        "Two\nwords",
        "two words more",
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = brute_force_near_duplicates(texts)
    assert expected[:3] == [(0, 0, 1), (1, 0, 1), (2, 2, 0)]
    assert_rows(similarity_classes(documents(spark, texts)), expected)


def test_finds_all_pairs_when_a_large_cluster_spans_blocks(spark):
    rng, texts = Random(1), []
    for doc_id in range(150):
        words = random_text(doc_id % 7 == 0, 120).split()
        for position in rng.sample(range(120), rng.randrange(4)):
            words[position] = f"edit{doc_id}"
        texts.append(" ".join(words))
    clusters_df = similarity_classes(
        documents(spark, texts), JaccardJoin(block_documents=16)
    )
    assert_rows(clusters_df, brute_force_near_duplicates(texts))


def test_pruning_cutoff_is_smallest_match_count_whose_posterior_meets_tolerance():
    join = JaccardJoin()
    similarity = np.linspace(0, 1, 200_001)

    def posterior_probability(matches, num_compared):
        density = similarity**matches * (1 - similarity) ** (num_compared - matches)
        return density[similarity >= join.threshold].sum() / density.sum()

    for num_compared, min_matches in join.fewest_matches.items():
        assert (
            posterior_probability(min_matches - 1, num_compared)
            < join.tolerance
            <= posterior_probability(min_matches, num_compared)
        )


@pytest.mark.parametrize("kept, share", [(164, 0.8), (64, 0.3)])
def test_signatures_estimate_similarity_and_prune_dissimilar_pairs(kept, share):
    join = JaccardJoin()
    texts = [random_text(seed, 204) for seed in range(300)]
    signature_matrix = signatures(
        join, texts + [" ".join(text.split()[:kept]) for text in texts]
    )
    match_rates = (signature_matrix[:300] == signature_matrix[300:]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(share, abs=0.01)
    assert match_rates.std() == pytest.approx(
        (share * (1 - share) / 160) ** 0.5, rel=0.15
    )
    num_candidates = join.likely(
        signature_matrix, np.arange(600).reshape(2, 300)
    ).shape[1]
    assert num_candidates == (300 if share >= join.threshold else 0)


def test_drops_null_ids_and_deduplicates_by_id(spark):
    docs_df = documents(spark, ["same"] * 4, [9, 9, -4, None])
    assert_rows(similarity_classes(docs_df), [(9, -4, 1), (-4, -4, 1)])


def test_empty_input_returns_no_rows(spark):
    assert similarity_classes(documents(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_data(spark, samples):
    texts = column_by_id(f"{samples}/sf0.001", "documents", "text")
    expected = brute_force_near_duplicates(
        [texts[doc_id] for doc_id in range(len(texts))]
    )
    assert_rows(cluster_near_duplicates(spark, f"{samples}/sf0.001"), expected)
