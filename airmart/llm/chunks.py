"""Encode texts with a byte-level tokenizer, caching results to avoid tokenizing repeated chunks.

These tokenizers always start a new word at certain positions, such as a space before a visible character. Splitting
there yields *chunks* that can be encoded independently, and most chunks in a corpus are duplicates.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airmart.llm.batches import (
    split_by_weight,
    lengths_to_offsets,
    from_bytes,
    to_bytes,
)

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKEN_ID_LIST_TYPE = pa.list_(pa.uint32())
Tokenize = Callable[[list[str]], pa.ListArray]

_MAX_CACHE_BYTES = 32 * 2**20
_ENCODE_BATCH_BYTES = 256 * 2**10
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class ChunkedEncoder:
    """An encoder with a size-bounded cache of token IDs per chunk. Use each instance with a single tokenizer."""

    def __init__(self):
        self._forget()

    def encode(
        self, texts: pa.Array, tokenize: Tokenize
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and flattened token IDs. `tokenize` maps uncached chunks to `TOKEN_ID_LIST_TYPE`."""
        text_offsets, data = to_bytes(texts)
        is_boundary = _find_safe_word_boundaries(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)

        chunks = from_bytes(chunk_offsets, data).dictionary_encode()
        ids = self._ids_of(chunks.dictionary, tokenize).take(chunks.indices)
        token_offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        return token_offsets[
            np.searchsorted(chunk_offsets, text_offsets)
        ], ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE, copy=False)

    def _ids_of(self, chunks: pa.Array, tokenize: Tokenize) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = (
            pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy().copy()
        )
        uncached = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(uncached))

        slices = split_by_weight(
            pc.binary_length(uncached).to_numpy(), _ENCODE_BATCH_BYTES
        )
        new_ids = [
            tokenize(
                [
                    chunk.decode(errors="replace")
                    for chunk in uncached[row_slice].tolist()
                ]
            )
            for row_slice in slices
        ]
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, uncached]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], TOKEN_ID_LIST_TYPE
        )


def _find_safe_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions that always start a new word.

    These are a space before a visible character, a comma or period after an ASCII letter, and a visible character
    after a period and newline.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_start[spaces] = _IS_VISIBLE_LEAD_BYTE[data[spaces + 1]]
    punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    is_start[punctuation] = _IS_LETTER[data[punctuation - 1]]
    line_starts = (
        np.flatnonzero((data[:-2] == ord(".")) & (data[1:-1] == ord("\n"))) + 2
    )
    is_start[line_starts[_IS_VISIBLE_LEAD_BYTE[data[line_starts]]]] = True
    return is_start
