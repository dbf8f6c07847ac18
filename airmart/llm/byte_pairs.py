"""Byte-level BPE implemented as SQL queries, run by an in-process DuckDB on each Spark partition.

Token IDs are stored as one binary value of little-endian uint32s per text, the format that training data loaders read.
No shuffle is needed, and each task holds only the vocabulary and one slice of texts at a time.
"""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airmart.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    map_slices,
    offsets_to_segment_ids,
    to_bytes,
)
from airmart.llm.chunks import TOKEN_ID_DTYPE, ChunkedEncoder
from airmart.llm.expressions import text_or_empty

# Pre-tokenization pattern that byte-level rank files assume. Tokens never cross word boundaries.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds a token and its successor. Each iteration merges a word's leftmost lowest-rank pair: the first row is
# dropped, the second becomes the merged token, and the preceding row's successor is updated. A word is marked
# `settled` once it has no mergeable pairs.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, position, token, next_position, next_token, settled) AS (
    SELECT word, position, token, position + 1, next_token, false FROM word_bytes
    UNION ALL (
        WITH best AS (
            SELECT word, min(rank) AS merged,
                   arg_min(position, (rank::BIGINT << 32) + position) AS first_position,
                   arg_min(next_position, (rank::BIGINT << 32) + position) AS second_position
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT settled
            GROUP BY word
        )
        SELECT word,
               CASE WHEN position = second_position THEN first_position ELSE position END,
               CASE WHEN position = second_position THEN merged ELSE token END,
               next_position,
               CASE WHEN next_position = first_position THEN merged ELSE next_token END,
               merged IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT settled AND position IS DISTINCT FROM first_position
    )
)
SELECT position, token FROM state WHERE settled
"""

# One merge per iteration is quadratic in word length. In a trained vocabulary a merge only creates higher-rank pairs,
# so the next iterations would merge the remaining occurrences of the same pair from left to right. This query, used
# for very long words, merges them all at once. Where occurrences overlap, every second row is dropped.
MERGE_ALL_OCCURRENCES_SQL = """
WITH RECURSIVE state(word, position, token, settled) AS (
    SELECT word, position, token, false FROM word_bytes
    UNION ALL (
        WITH pairs AS (
            SELECT word, position, token, lead(token) OVER in_order AS next_token, row_number() OVER in_order AS place
            FROM state
            WHERE NOT settled
            WINDOW in_order AS (PARTITION BY word ORDER BY position)
        ), ranked AS (
            SELECT *, min(rank) OVER (PARTITION BY word) AS merged FROM pairs LEFT JOIN merges USING (token, next_token)
        )
        SELECT word, position, CASE WHEN rank = merged THEN merged ELSE token END, merged IS NULL
        FROM ranked
        WINDOW earlier AS (PARTITION BY word ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY (place - coalesce(max(CASE WHEN (rank = merged) IS NOT TRUE THEN place END) OVER earlier, 0)) % 2 = 1
    )
)
SELECT position, token FROM state WHERE settled
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(spelling, '' ORDER BY position)) AS decoded
FROM text_tokens JOIN spellings USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: `tokens` in rank order, and `merges` listing every token pair that forms another token."""

    tokens: pa.Array
    merges: pa.Table

    @classmethod
    def read(cls, rank_file: Path | str) -> "Vocabulary":
        """Load a file with one base64-encoded token and its rank per line.

        Ranks must be contiguous from 0, and every single byte must be a token.
        """
        lines = map(
            bytes.split, filter(None, Path(rank_file).read_bytes().splitlines())
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(f"{rank_file} is no complete byte-level vocabulary")
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        columns = list(np.array(merges, np.int32).reshape(-1, 3).T)
        return cls(
            pa.array(sorted(ranks, key=ranks.get)),
            pa.table(columns, ["token", "next_token", "rank"]),
        )


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `ids` with the token IDs of `text`, without truncation or special tokens.

    Null and empty texts produce empty `ids`. All rows, including duplicates, and all other columns are preserved.
    """
    return docs_df.withColumn(
        "ids", _map_with_codec(vocabulary, _Codec.encode, text_or_empty(), "binary")
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded` with the bytes for `ids`. Nulls are treated as empty; an unknown ID fails the job."""
    return df.withColumn(
        "decoded", _map_with_codec(vocabulary, _Codec.decode, col("ids"), "binary")
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run `encode` and `decode` in a single pass, using one Python worker and database per task instead of two."""
    round_trip = _map_with_codec(
        vocabulary, _Codec.round_trip, text_or_empty(), "ids binary, decoded binary"
    )
    return docs_df.withColumn("ids", round_trip).withColumns(
        {"decoded": col("ids.decoded"), "ids": col("ids.ids")}
    )


def _map_with_codec(
    vocabulary: Vocabulary, method: Callable, values: Column, result_type: str
) -> Column:
    return map_slices(values, result_type, lambda: partial(method, _Codec(vocabulary)))


class _Codec:
    """Per-task BPE encoder and decoder, backed by a DuckDB database that holds the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._byte_tokens = pc.index_in(
            pa.array([bytes([byte]) for byte in range(256)]), self._tokens
        ).to_numpy()
        offsets, data = to_bytes(self._tokens)
        self._longest_token = np.diff(offsets).max()
        within_token = np.diff(offsets_to_segment_ids(offsets)) == 0
        self._can_join = np.zeros((256, 256), bool)
        self._can_join[data[:-1][within_token], data[1:][within_token]] = True

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary.merges).create("merges")
        token_table = pa.table(
            {
                "token": np.arange(len(self._tokens), dtype=TOKEN_ID_DTYPE),
                "bytes": self._tokens,
            }
        )
        self._database.from_arrow(token_table).project(
            "token, hex(bytes) AS spelling"
        ).create("spellings")
        self._chunks = ChunkedEncoder()

    def encode(self, texts: pa.Array) -> pa.Array:
        return from_bytes(*self._chunks.encode(texts, self._encode_chunks))

    def decode(self, ids: pa.Array) -> pa.Array:
        byte_offsets, data = to_bytes(ids)
        if (byte_offsets % TOKEN_ID_DTYPE.itemsize).any() or (
            data.view(TOKEN_ID_DTYPE) >= len(self._tokens)
        ).any():
            raise ValueError("The ids are not of this vocabulary")
        text_ids = offsets_to_segment_ids(
            byte_offsets // TOKEN_ID_DTYPE.itemsize
        ).astype(np.int32)
        rows = pa.table(
            {
                "text": text_ids,
                "position": np.arange(len(text_ids), dtype=np.int32),
                "token": data.view(TOKEN_ID_DTYPE),
            }
        )
        decoded = self._run(DECODE_SQL, "text_tokens", rows)
        indices = pc.index_in(np.arange(len(ids), dtype=np.int32), decoded["text"])
        return decoded["decoded"].combine_chunks().take(indices).fill_null(b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunks(self, chunks: list[str]) -> pa.ListArray:
        words_by_chunk = list(map(regex.compile(WORD_PATTERN).findall, chunks))
        words = pa.array(
            chain.from_iterable(words_by_chunk), pa.binary()
        ).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(list(map(len, words_by_chunk)))),
            ids.values,
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        offsets, data = to_bytes(words)
        whole_word_ids = pc.index_in(words, self._tokens).fill_null(-1).to_numpy()
        ids_by_position = np.full(len(data), -1)
        ids_by_position[offsets[:-1]] = whole_word_ids

        needs_merge = np.repeat(whole_word_ids < 0, np.diff(offsets))
        rows, is_long = self._byte_rows(offsets, data)
        for query, mask in (
            (MERGE_LEFTMOST_PAIR_SQL, ~is_long),
            (MERGE_ALL_OCCURRENCES_SQL, is_long),
        ):
            if (needs_merge & mask).any():
                merged = self._run(query, "word_bytes", rows.filter(needs_merge & mask))
                ids_by_position[merged["position"].to_numpy()] = merged[
                    "token"
                ].to_numpy()
        is_token_start = ids_by_position >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token_start)[offsets],
            ids_by_position[is_token_start].astype(TOKEN_ID_DTYPE),
        )

    def _byte_rows(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> tuple[pa.Table, np.ndarray]:
        """Return a table with one row per byte, and a mask of the bytes whose word is longer than any token.

        Words are split further between bytes that are never adjacent in a token, since no merge can span them.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._can_join[data[:-1], data[1:]]
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        word_ids = offsets_to_segment_ids(split_offsets)
        token_ids = self._byte_tokens[data]
        columns = {
            "word": word_ids.astype(np.int32),
            "position": np.arange(len(data), dtype=np.int32),
            "token": token_ids,
            "next_token": pa.array(np.roll(token_ids, -1), mask=is_boundary[1:]),
        }
        return pa.table(columns), np.diff(split_offsets)[word_ids] > self._longest_token

    def _run(self, query: str, view_name: str, rows: pa.Table) -> pa.Table:
        self._database.register(view_name, rows)
        return self._database.sql(query).to_arrow_table()
