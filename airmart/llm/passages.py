"""Split texts into passages and extract a fixed-size feature vector for each passage."""

import string

import numpy as np
import pyarrow as pa

from airmart.llm.batches import lengths_to_offsets, offsets_to_segment_ids, to_bytes
from airmart.llm.words import Words, hash_strings, mix64, hash_shingles

PASSAGE_WORDS = 64

_NUM_WORD_BUCKETS = 64
_NUM_LENGTH_BINS = 16
_PHRASE_WORDS = 3
# Each punctuation mark has its own class. Class 0 is for control characters, and the last is for non-ASCII bytes.
_ASCII_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_NUM_BYTE_CLASSES = len(_ASCII_CLASSES) + 2
_BYTE_TO_CLASS = np.array(
    [
        sum(
            class_id * (chr(byte) in chars)
            for class_id, chars in enumerate(_ASCII_CLASSES, 1)
        )
        for byte in range(128)
    ]
    + [_NUM_BYTE_CLASSES - 1] * 128,
    np.uint8,
)
_NUM_REPETITION_AND_SIZE_FEATURES = 5
NUM_FEATURES = (
    _NUM_BYTE_CLASSES
    + _NUM_LENGTH_BINS
    + _NUM_WORD_BUCKETS
    + _NUM_REPETITION_AND_SIZE_FEATURES
)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage offsets of each text and a matrix with one row of `NUM_FEATURES` values per passage.

    Each text is split into consecutive, evenly sized passages of at most `PASSAGE_WORDS` words; a text without words
    has one empty passage. The features are the relative frequencies of character classes, word lengths, hashed words
    and repetitions (square-rooted to emphasize rare values), plus the sizes of the passage and its text.
    """
    words = Words.of(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    word_counts = np.diff(words.bounds)
    passage_counts = np.maximum(-(-word_counts // PASSAGE_WORDS), 1)
    passage_offsets = lengths_to_offsets(passage_counts)
    word_positions = np.arange(len(text_ids)) - words.bounds[text_ids]
    passage_ids = (
        passage_offsets[text_ids]
        + word_positions * passage_counts[text_ids] // word_counts[text_ids]
    )

    def sqrt_frequencies(
        segment_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            segment_ids * num_bins + values, minlength=passage_offsets[-1] * num_bins
        ).reshape(-1, num_bins)
        return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))

    byte_offsets, word_bytes = to_bytes(words.spellings.take(words.codes))
    word_lengths = np.diff(byte_offsets)
    word_hashes = hash_strings(words.spellings)[words.codes]
    ngram_ends = np.flatnonzero(word_positions >= _PHRASE_WORDS - 1)
    ngram_hashes = hash_shingles(word_hashes, _PHRASE_WORDS)[
        ngram_ends - (_PHRASE_WORDS - 1)
    ]
    repeats_ngram = np.zeros(len(text_ids), bool)
    repeats_ngram[ngram_ends] = _flag_duplicates(ngram_hashes, text_ids[ngram_ends])
    repeats_previous_word = (words.codes == np.roll(words.codes, 1)) & (
        word_positions > 0
    )
    repetition_masks = (
        repeats_previous_word,
        _flag_duplicates(word_hashes, passage_ids),
        repeats_ngram,
    )

    features = [
        sqrt_frequencies(
            np.repeat(passage_ids, word_lengths),
            _BYTE_TO_CLASS[word_bytes],
            _NUM_BYTE_CLASSES,
        ),
        sqrt_frequencies(
            passage_ids,
            np.minimum(word_lengths, _NUM_LENGTH_BINS) - 1,
            _NUM_LENGTH_BINS,
        ),
        sqrt_frequencies(
            passage_ids,
            (word_hashes % _NUM_WORD_BUCKETS).astype(np.int64),
            _NUM_WORD_BUCKETS,
        ),
        *(sqrt_frequencies(passage_ids, mask, 2)[:, 1] for mask in repetition_masks),
        np.log1p(np.bincount(passage_ids, minlength=passage_offsets[-1])),
        np.log(passage_counts)[offsets_to_segment_ids(passage_offsets)],
    ]
    return passage_offsets, np.column_stack(features).astype(np.float16)


def _flag_duplicates(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[
        np.unique(hashes + mix64(group_ids.astype(np.uint64)), return_index=True)[1]
    ] = False
    return is_duplicate
