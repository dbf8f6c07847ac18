"""Tokenize batches of text into dictionary-encoded arrays, so that string operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airmart.llm.batches import lengths_to_offsets, concat_ranges

# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens. `codes[bounds[i]:bounds[i + 1]]` holds the indices into `spellings` for text `i`."""

    spellings: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on whitespace. A null text produces no tokens."""
        return cls._from_lists(pc.utf8_split_whitespace(texts.fill_null("")))

    def lowercase_terms(self) -> "Words":
        """Split the words into lowercase alphanumeric terms."""
        terms = self._from_lists(
            pc.split_pattern_regex(pc.utf8_lower(self.spellings), r"[^\pL\pM\pN]+")
        )
        terms_per_word = np.diff(terms.bounds)[self.codes]
        codes = terms.codes[concat_ranges(terms.bounds[self.codes], terms_per_word)]
        return Words(
            terms.spellings, codes, lengths_to_offsets(terms_per_word)[self.bounds]
        )

    @classmethod
    def _from_lists(cls, token_lists: pa.ListArray) -> "Words":
        tokens = token_lists.flatten()
        encoded = tokens.dictionary_encode()
        is_nonempty = pc.binary_length(tokens).to_numpy() > 0
        bounds = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], bounds)


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return mix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
        + np.uint64(seed)
    )


def hash_shingles(word_hashes: np.ndarray, shingle_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each shingle of `shingle_size` consecutive words."""
    num_shingles = max(len(word_hashes) - shingle_size + 1, 0)
    combined = np.zeros(num_shingles, np.uint64)
    for offset in range(shingle_size):
        combined = combined * _GOLDEN + word_hashes[offset : offset + num_shingles]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)
