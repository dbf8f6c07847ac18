"""Tests for approximate nearest-neighbour search against brute force."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from airmart.llm import neighbours, queries, tables
from airmart.llm.dimension_scan import to_column_blocks, prune_candidates, l2_normalize
from airmart.llm.vector_index import (
    build_index,
    sample_vectors,
    read_shard,
    filter_valid_vectors,
)
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import INF, NAN, collect_records, collect_tuples


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), "vec_id long, embedding array<double>"
        ).coalesce(2)
    )


def compute_recall(results: list[dict], vectors: dict[int, list[float]]) -> float:
    """Return recall@5 against brute force, asserting that every score is the exact cosine similarity."""
    unit_vectors = dict(
        zip(vectors, l2_normalize(np.array(list(vectors.values()))), strict=True)
    )
    true_pairs = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        ranked = sorted(
            (-round(unit_vectors[query_id] @ unit_vectors[other_id], 12), other_id)
            for other_id in vectors
            if other_id != query_id
        )
        true_pairs |= {(query_id, other_id) for _, other_id in ranked[:5]}
    assert len(results) == len(true_pairs)
    for row in results:
        assert row["score"] == pytest.approx(
            unit_vectors[row["query_id"]] @ unit_vectors[row["vec_id"]], abs=1e-12
        )
    return len(
        true_pairs & {(row["query_id"], row["vec_id"]) for row in results}
    ) / len(true_pairs)


def test_recall_on_stored_embeddings(spark, medium_tables):
    results = collect_records(queries.nearest_embeddings(spark, medium_tables))
    recall = compute_recall(
        results,
        collect_by_id(
            tables.read_embeddings(spark, medium_tables), "embedding", key="vec_id"
        ),
    )
    assert recall == pytest.approx(results[0]["measured_recall"])
    assert recall >= 0.95


def test_clustered_data_needs_few_probes_and_duplicates_are_split_across_shards(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(30, 40))[rng.integers(30, size=1500)] + 0.3 * rng.normal(
        size=(1500, 40)
    )
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, max_sample=600, values_per_shard=40 * 100)
    shard_sizes = [
        len(read_shard(shard).ids) for shard in collect_records(index.shards)
    ]
    assert sum(shard_sizes) == 1500 and max(shard_sizes) < 150

    result = neighbours.search(
        index, embeddings_df.filter(col("vec_id") % 50 == 0), queries_per_block=4
    )
    assert result.probed < len(index.centroids) / 3
    assert (
        compute_recall(collect_records(result.neighbours), dict(enumerate(vectors)))
        >= 0.95
    )
    tied_df = result.neighbours.filter(col("query_id") == 0)
    assert collect_tuples(tied_df, "rank", "vec_id") == [
        (1, 3),
        (2, 6),
        (3, 9),
        (4, 12),
        (5, 15),
    ]


def test_recall_is_measured_on_queries_held_out_from_probe_tuning(spark):
    embeddings_df = make_embeddings(
        spark, enumerate(np.random.default_rng(15).normal(size=(600, 16)).tolist())
    )
    index = build_index(embeddings_df)
    result = neighbours.search(
        index, embeddings_df, target_recall=0.2, audited_queries=20
    )
    retrieved_pairs = set(collect_tuples(result.neighbours, "query_id", "vec_id"))
    sampled_queries = sample_vectors(filter_valid_vectors(embeddings_df), 600, 40)
    tuning_recall, held_out_recall = (
        len(
            retrieved_pairs.intersection(
                collect_tuples(
                    neighbours.find_exact_neighbours(index, sample, 5),
                    "query_id",
                    "vec_id",
                )
            )
        )
        / 100
        for sample in (sampled_queries[:20], sampled_queries[20:])
    )
    assert result.recall == held_out_recall != tuning_recall


def test_distant_candidates_are_pruned_before_all_dimensions_are_scanned():
    rng = np.random.default_rng(14)
    rotation = np.linalg.qr(rng.normal(size=(128, 128))).Q
    query = rng.normal(size=(1, 128))
    near = query + 0.3 * rng.normal(size=(200, 128))
    far = rng.normal(size=(800, 128))
    query_blocks = to_column_blocks(query, rotation)
    candidate_blocks = to_column_blocks(np.vstack([near, far]), rotation)
    # Make the later blocks equal to the query's so that only the first block can cause a candidate to be pruned.
    matching_blocks = [np.repeat(block, 1000, axis=0) for block in query_blocks[1:]]
    _, retained_indices = prune_candidates(
        query_blocks, [candidate_blocks[0], *matching_blocks], np.array([0.15])
    )
    assert retained_indices.tolist() == list(range(200))


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e200, 1e200]),
        (2, [-1e-200, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [-INF, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings_df = make_embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)]
    )
    neighbours_df = neighbours.search(
        build_index(embeddings_df), embeddings_df
    ).neighbours
    expected = [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 1), (2, 2, 0)]
    assert collect_tuples(neighbours_df, "query_id", "rank", "vec_id") == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_for_empty_or_single_vector_input(spark, rows):
    neighbours_df = neighbours.search(
        build_index(make_embeddings(spark, rows)), make_embeddings(spark, rows)
    ).neighbours
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
