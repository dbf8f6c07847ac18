"""Tests for the Jaccard similarity join against brute force, and for the LSH forest's recall guarantees."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from airmart.llm import jaccard_join, queries, tables
from airmart.llm.forest import LSHForest
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import settings, collect_tuples


def get_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def cluster_by_brute_force(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    degrees = Counter()
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap):
            degrees.update((a, b))
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        ((doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in texts), key=str
    )


def test_clusters_match_brute_force_on_edge_cases_with_small_blocks(spark):
    rng = Random(11)
    base_words = prose(rng, 90).split()
    chain_words = prose(rng, 200).split()
    shared_prefix = prose(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        "long " * 9,
        *[" ".join(base_words)] * 20,
        "\n".join(base_words).upper(),
    ]
    texts += [
        " ".join([*base_words[:i], f"edit{i}", *base_words[i + 1 :]])
        for i in range(0, 90, 2)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [f"{shared_prefix} {prose(rng, rng.randint(3, 30))}" for _ in range(30)]
    for words in (prose(rng, 104).split() for _ in range(25)):
        texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        clusters_df = jaccard_join.cluster_near_duplicates(
            with_conflicting_columns(make_documents(spark, texts)), sets_per_block=12
        )
        assert collect_tuples(clusters_df, "*") == cluster_by_brute_force(
            dict(enumerate(texts))
        )


def test_clusters_match_brute_force_on_stored_documents(spark, small_tables):
    expected = cluster_by_brute_force(
        collect_by_id(tables.read_documents(spark, small_tables), "text")
    )
    assert any(degree for _, _, degree in expected)
    assert (
        collect_tuples(queries.near_duplicate_classes(spark, small_tables), "*")
        == expected
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    first, second, third, fourth = (prose(Random(seed), 80) for seed in range(4))
    rows = [
        (5, first),
        (5, first),
        (7, f"{first} more"),
        (None, first),
        (5, second),
        (None, third),
        (9, fourth),
    ]
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )
    )
    deduplicated_df = jaccard_join.keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sorted(
        [(5, first), (5, second), (None, third), (9, fourth)], key=str
    )


def test_handles_empty_input(spark):
    assert (
        jaccard_join.cluster_near_duplicates(make_documents(spark, [])).collect() == []
    )


def test_more_candidates_require_more_steps_to_reach_target_recall():
    forest = LSHForest()
    candidate_counts = np.array([1, 10, 100])
    steps = forest.steps_needed(candidate_counts)
    assert (np.diff(steps) > 0).all()
    assert (
        forest.miss_chances()[steps - 1] * candidate_counts <= 1 - forest.recall
    ).all()
    assert (
        forest.miss_chances()[steps - 2] * candidate_counts > 1 - forest.recall
    ).all()
    with pytest.raises(ValueError, match="too few"):
        LSHForest(trees=2)


def test_miss_rate_at_similarity_threshold_matches_prediction():
    forest = LSHForest()
    shingle_hashes = (
        np.random.default_rng(12).integers(2**63, size=(4000, 50)).astype(np.uint64)
    )
    leaf_collisions = (
        forest.sign(shingle_hashes) == forest.sign(shingle_hashes[:, :40])
    ).all(axis=2)
    for steps in (1, 4, 8):
        miss_rate = 1 - leaf_collisions[:, :steps].any(axis=1).mean()
        assert miss_rate == pytest.approx(forest.miss_chances()[steps - 1], abs=0.025)
