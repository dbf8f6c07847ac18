"""Top-k nearest neighbour search of one shard for a batch of queries, using ADSampling (Gao and Long, SIGMOD 2023).

After a random rotation, the first d of D dimensions account for roughly d / D of any squared distance. After each block
of columns, a hypothesis test can therefore prune candidates whose partial distance is too large to be in the top k.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from airmart.llm.batches import group_offsets, offsets_to_segment_ids

BLOCK_DIMENSIONS = 16
# A true neighbour is pruned only if its distance is overestimated by a relative TEST_MARGIN / sqrt(d), i.e. three sigma.
TEST_MARGIN = 2.1
_ROUNDING_TOLERANCE = 1e-4
_PAIRS_PER_BATCH = 2**16
_VALUES_PER_BATCH = 2**20


class Matches(NamedTuple):
    """Row indices of (query, candidate) pairs and their cosine similarities."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists of doubles to a matrix.

    Each row is scaled by a power of two, which is exact, so that squaring cannot overflow.
    """
    matrix = (
        pa.chunked_array(vectors)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale rows to unit length, so that the squared distance between two rows is 2 - 2 * cosine."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def to_column_blocks(matrix: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    """Normalize and rotate the vectors, then split them into float32 blocks of `BLOCK_DIMENSIONS` columns."""
    split_indices = range(BLOCK_DIMENSIONS, len(rotation), BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(block, np.float32)
        for block in np.hsplit(l2_normalize(matrix) @ rotation, split_indices)
    ]


@dataclass(frozen=True)
class Vectors:
    """A batch of vectors: their `ids`, full-precision `rows`, and the `blocks` from `to_column_blocks`."""

    ids: np.ndarray
    rows: np.ndarray
    blocks: list[np.ndarray]


def adaptive_scan(
    queries: Vectors, min_scores: np.ndarray, shard: Vectors, k: int
) -> Matches:
    """Return each query's approximate `k` nearest neighbours in a shard that meet its minimum score.

    `min_scores` holds the cosine similarity of each query's k-th nearest neighbour so far. The shard is scanned in
    batches of increasing size, and each batch tightens the minimum scores for the next.
    """
    min_scores = min_scores.copy()
    top_k = Matches(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    start = 0
    max_batch_size = max(1, _PAIRS_PER_BATCH // len(min_scores))
    while start < len(shard.ids):
        batch = slice(start, start + min(start + 4 * k, max_batch_size))
        query_idx, candidate_idx = prune_candidates(
            queries.blocks, [block[batch] for block in shard.blocks], 2 - 2 * min_scores
        )
        matches = _score_exact(
            queries, shard, query_idx, candidate_idx + start, min_scores
        )
        top_k = _keep_top_k(
            Matches(*map(np.concatenate, zip(top_k, matches, strict=True))),
            shard.ids,
            k,
            min_scores,
        )
        start = batch.stop
    return top_k


def full_scan(
    queries: Vectors, min_scores: np.ndarray, shard: Vectors, k: int
) -> Matches:
    """Run the brute-force search that `adaptive_scan` approximates. Updates `min_scores` in place for the next shard."""
    cosines = np.where(
        queries.ids[:, None] == shard.ids,
        -np.inf,
        l2_normalize(queries.rows) @ l2_normalize(shard.rows).T,
    )
    kth = max(len(shard.ids) - k, 0)
    cutoffs = np.maximum(np.partition(cosines, kth, axis=1)[:, kth], min_scores) - 1e-9
    return _keep_top_k(
        _score_exact(
            queries, shard, *np.nonzero(cosines >= cutoffs[:, None]), min_scores
        ),
        shard.ids,
        k,
        min_scores,
    )


def prune_candidates(
    queries: list[np.ndarray], candidates: list[np.ndarray], squared_radii: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row indices of the pairs that pass every partial distance test against their query's squared radius."""
    dims_read = np.cumsum([block.shape[1] for block in queries])
    limits = (
        np.outer(
            np.minimum(
                dims_read / dims_read[-1] * (1 + TEST_MARGIN / np.sqrt(dims_read)) ** 2,
                1,
            ),
            squared_radii,
        )
        + _ROUNDING_TOLERANCE
    )

    squared_norms = (queries[0] ** 2).sum(axis=1)[:, None] + (candidates[0] ** 2).sum(
        axis=1
    )
    distances = squared_norms - 2 * queries[0] @ candidates[0].T
    query_idx, candidate_idx = np.nonzero(distances <= limits[0][:, None])
    partial_distances = distances[query_idx, candidate_idx]
    for query_block, candidate_block, limit in zip(
        queries[1:], candidates[1:], limits[1:], strict=True
    ):
        diffs = query_block.take(query_idx, 0) - candidate_block.take(candidate_idx, 0)
        partial_distances += np.einsum("ij,ij->i", diffs, diffs)
        mask = partial_distances <= limit[query_idx]
        query_idx = query_idx[mask]
        candidate_idx = candidate_idx[mask]
        partial_distances = partial_distances[mask]
    return query_idx, candidate_idx


def _score_exact(
    queries: Vectors,
    shard: Vectors,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    min_scores: np.ndarray,
) -> Matches:
    """Score pairs in double precision, row by row so that equal vectors tie exactly."""
    scores = np.empty(len(query_idx))
    batch_size = max(1, _VALUES_PER_BATCH // shard.rows.shape[1])
    for start in range(0, len(query_idx), batch_size):
        batch = slice(start, start + batch_size)
        a = queries.rows[query_idx[batch]]
        b = shard.rows[candidate_idx[batch]]
        scores[batch] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    is_match = (queries.ids[query_idx] != shard.ids[candidate_idx]) & (
        scores >= min_scores[query_idx]
    )
    return Matches(query_idx[is_match], candidate_idx[is_match], scores[is_match])


def _keep_top_k(
    matches: Matches, ids: np.ndarray, k: int, min_scores: np.ndarray
) -> Matches:
    """Keep the top `k` matches per query, and update `min_scores` in place for queries with at least `k` matches."""
    order = np.lexsort((ids[matches.candidate], -matches.score, matches.query))
    offsets = group_offsets(matches.query[order])
    rank = np.arange(len(order)) - offsets[offsets_to_segment_ids(offsets)]
    kth_idx = order[rank == k - 1]
    min_scores[matches.query[kth_idx]] = matches.score[kth_idx]
    return Matches(*(column[order[rank < k]] for column in matches))
