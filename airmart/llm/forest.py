"""The task-local part of a MinHash LSH forest (Bawa, Condie and Ganesan, WWW 2005).

In each tree, a set has a label of `depth` digits, one per MinHash value. The sorted labels form a prefix trie, where a
node is a run of labels with a common prefix. The *ascent* is a bottom-up search: it starts at the leaves and shortens
the matched prefix by one digit, one tree at a time. A set stops ascending once the probability of having missed a
similar set is low enough, so sets with more candidates ascend further.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from airmart.llm.batches import split_by_weight, group_offsets, concat_ranges
from airmart.llm.words import mix64

DIGIT_DTYPE = np.dtype("<u2")
_SHINGLES_PER_BATCH = 1024
_PAIRS_PER_BATCH = 2**15
# The ascent can go far enough to meet the recall target for a set with this many matches, all exactly at the threshold.
_BORDERLINE_LINKS = 100


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest that finds all of a set's matches (similarity >= `threshold`) with probability `recall`."""

    threshold: float = 0.8
    recall: float = 0.99999
    trees: int = 32
    depth: int = 6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        if self.miss_chances()[-1] * _BORDERLINE_LINKS > 1 - self.recall:
            raise ValueError(
                f"{self.trees} trees are too few for this threshold and recall"
            )

    @property
    def root_depth(self) -> int:
        """The shortest prefix length that an ascent reaches. Subtrees rooted at this depth are independent."""
        return (
            self.depth
            - (int(self.steps_needed(np.array(_BORDERLINE_LINKS))) - 1) // self.trees
        )

    def miss_chances(self) -> np.ndarray:
        """Return the probability, after each ascent step, that two sets exactly at the threshold have not collided."""
        miss_prob = 1 - self.threshold ** np.arange(self.depth, 0, -1)[:, None]
        prev_miss_prob = np.vstack([1, miss_prob[:-1]])
        trees_visited = np.arange(1, self.trees + 1)
        return (
            miss_prob**trees_visited * prev_miss_prob ** (self.trees - trees_visited)
        ).ravel()

    def steps_needed(self, candidate_counts: np.ndarray) -> np.ndarray:
        """Return the number of ascent steps each set needs to meet the recall target, given its candidate count."""
        return 1 + np.searchsorted(
            -self.miss_chances(), -(1 - self.recall) / candidate_counts
        )

    def sign(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the MinHash labels of non-empty sets of hashes, indexed by (set, tree, digit)."""
        multipliers = (
            mix64(np.arange(1, self.trees * self.depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), len(multipliers)), 2**32 - 1, np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return (
            mix64(signatures.astype(np.uint64))
            .astype(DIGIT_DTYPE)
            .reshape(-1, self.trees, self.depth)
        )

    def candidates(
        self,
        labels: np.ndarray,
        tree_ids: np.ndarray,
        trie_ids: np.ndarray,
        join_sides: np.ndarray,
        steps: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ascend several tries at once and yield batches of candidate pairs to verify, as row indices.

        Row i is a set in trie `trie_ids[i]`, which is part of tree `tree_ids[i]`, and ascends `steps[i]` steps. Rows are
        paired only if their `join_sides` differ. Each pair is yielded once across the forest, at its first collision.
        """
        rows = np.arange(len(labels))
        prefixes = self._prefixes(labels)
        digits = labels.reshape(len(rows), -1)
        min_equal_digits = self._agreement()
        order = np.lexsort((*labels[rows, tree_ids].T[::-1], trie_ids))
        prev_node_end = rows + 1
        for depth in range(self.depth, self.root_depth - 1, -1):
            node_offsets = group_offsets(
                trie_ids[order], prefixes[depth - 1, tree_ids[order], order]
            )
            node_end = np.repeat(node_offsets[1:], np.diff(node_offsets))
            is_active = (self.depth - depth) * self.trees + tree_ids < steps
            # Trees before a row's own tree have already been searched at this depth, the rest only at depth + 1.
            visited_prefixes = np.where(
                np.arange(self.trees)[:, None] < tree_ids,
                prefixes[depth - 1],
                prefixes[depth],
            )
            new_pair_counts = node_end - prev_node_end
            for batch in split_by_weight(new_pair_counts, _PAIRS_PER_BATCH):
                a = np.repeat(order[batch], new_pair_counts[batch])
                b = order[concat_ranges(prev_node_end[batch], new_pair_counts[batch])]
                a, b = _filter_pairs(
                    (join_sides[a] != join_sides[b]) & (is_active[a] | is_active[b]),
                    a,
                    b,
                )
                for tree_prefixes in visited_prefixes:
                    a, b = _filter_pairs(tree_prefixes[a] != tree_prefixes[b], a, b)
                yield _filter_pairs(
                    np.count_nonzero(digits[a] == digits[b], axis=1)
                    >= min_equal_digits,
                    a,
                    b,
                )
            prev_node_end = node_end

    def _prefixes(self, labels: np.ndarray) -> np.ndarray:
        """Hash every prefix, indexed by (length - 1, tree, row). An extra level below the leaves is unique per row."""
        levels = [np.zeros((self.trees, len(labels)), np.uint64)]
        for digit in labels.T:
            levels.append(mix64(levels[-1] + digit))
        return np.stack(
            [*levels[1:], levels[0] + np.arange(len(labels), dtype=np.uint64)]
        )

    def _agreement(self) -> float:
        """Return the minimum number of equal digits required of a candidate pair.

        By Hoeffding's bound, a true match fails this filter less often than the ascent is allowed to miss it.
        """
        n_digits = self.trees * self.depth
        return n_digits * self.threshold - math.sqrt(
            n_digits * math.log(_BORDERLINE_LINKS / (1 - self.recall)) / 2
        )


def _filter_pairs(
    mask: np.ndarray, a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return a[mask], b[mask]
