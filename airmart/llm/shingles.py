"""Convert texts to sets of hashed word n-grams (shingles) and compute exact intersection sizes."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airmart.llm.batches import (
    lengths_to_offsets,
    group_offsets,
    offsets_to_segment_ids,
)
from airmart.llm.words import Words, hash_strings, hash_shingles

SHINGLE_WORDS = 5
_CELLS_PER_BLOCK = 2**22


def build_shingle_sets(
    texts: pa.Array, shingle_size: int = SHINGLE_WORDS
) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    Words are split on whitespace and lowercased. A text with fewer words, even an empty one, yields a single shingle.
    """
    words = Words.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.spellings))[words.codes]
    shingle_hashes = hash_shingles(word_hashes, shingle_size)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_size:
            shingle_sets.append(hash_shingles(word_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_size + 1])
            shingle_sets.append(sorted_hashes[group_offsets(sorted_hashes)[:-1]])
    return shingle_sets


def count_shared_shingles(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, multiplying incidence matrices in column blocks."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    doc_freqs = np.diff(group_offsets(shingles[order]))
    rows = offsets_to_segment_ids(lengths_to_offsets(list(map(len, shingle_sets))))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    columns = offsets_to_segment_ids(column_offsets)

    shared_counts = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    block_size = max(1, _CELLS_PER_BLOCK // len(shingle_sets))
    for block_start in range(0, len(column_offsets) - 1, block_size):
        block_end = min(block_start + block_size, len(column_offsets) - 1)
        cells = slice(column_offsets[block_start], column_offsets[block_end])
        incidence = np.zeros((len(shingle_sets), block_end - block_start), np.float32)
        incidence[rows[cells], columns[cells] - block_start] = 1
        shared_counts += (incidence @ incidence.T).astype(np.int32)
    return shared_counts
