"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from airmart.llm.batches import (
    lengths_to_offsets,
    from_bytes,
    offsets_to_segment_ids,
    split_batches,
    to_bytes,
)
from airmart.llm.bin_completion import complete_bins
from airmart.llm.chunks import TOKEN_ID_DTYPE, ChunkedEncoder, Tokenize
from airmart.llm.expressions import text_or_empty
from airmart.scratch import materialize

SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2
PIECES_PER_SHARD = 20_000
SEARCH_STEPS = 500_000

_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
_CHUNKS_PER_CALL = 200


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: Path | str,
    sequence_length: int = SEQUENCE_LENGTH,
    eos_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize `text` with a byte-level tokenizer, append `eos_token_id`, and split into pieces that fit a sequence.

    Returns `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids` (little-endian
    unsigned 32-bit integers). Only a document's first piece may be shorter than `sequence_length`. Special token
    strings are encoded as ordinary text. Null or empty text yields only `eos_token_id`. Duplicate rows and null ids
    are processed like any other row, and other columns are ignored.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _read_byte_level_tokenizer(tokenizer_path)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenize = _build_chunk_tokenizer(tokenizer_broadcast.value)
        encoder = ChunkedEncoder()
        for batch in split_batches(batches, "text"):
            offsets, token_ids = encoder.encode(batch["text"], tokenize)
            yield _pieces(
                batch["doc_id"],
                np.diff(offsets) + 1,
                np.insert(token_ids, offsets[1:], eos_token_id),
                sequence_length,
            )

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pieces_per_shard: int = PIECES_PER_SHARD,
    max_search_steps: int = SEARCH_STEPS,
) -> DataFrame:
    """Bin-pack pieces by `length`, adding or replacing `sequence_id` and `offset` (contiguous from 0 per sequence).

    A full-length piece forms its own sequence and is not shuffled. Shorter pieces are distributed evenly, regardless
    of their values, into shards of about `pieces_per_shard`, and each shard is packed by bin completion.
    `max_search_steps` limits the search for an improvement on best fit in each shard; every piece is packed regardless.
    Pieces of equal length are interchangeable. A length that is null, non-positive or greater than `sequence_length`
    gets a null `sequence_id`.
    """
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.struct("*").alias("piece"),
            col("length").cast("long").alias("length"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    is_short = F.coalesce(col("length").between(1, sequence_length - 1), F.lit(False))
    is_full = col("length") == sequence_length
    passthrough_pieces = indexed_pieces.filter(~is_short).select(
        "piece",
        F.when(is_full, col("number")).alias("sequence_id"),
        F.when(is_full, F.lit(0).cast("long")).alias("offset"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        lengths = shard["length"].to_numpy()
        piece_ids = shard["number"].to_numpy()
        bins = complete_bins(lengths.tolist(), sequence_length, max_search_steps)
        packed_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
        bin_offsets = lengths_to_offsets(list(map(len, bins)))
        row_indices = np.empty(len(packed_lengths), np.int64)
        row_indices[np.argsort(packed_lengths, kind="stable")] = np.lexsort(
            (piece_ids, lengths)
        )
        first_in_bin = bin_offsets[offsets_to_segment_ids(bin_offsets)]
        starts = lengths_to_offsets(packed_lengths)[:-1]
        return pa.table(
            [
                shard["piece"].take(row_indices),
                piece_ids[row_indices[first_in_bin]],
                starts - starts[first_in_bin],
            ],
            schema.names,
        )

    short_pieces = indexed_pieces.filter(is_short)
    schema = passthrough_pieces.schema
    num_shards = max(1, math.ceil(short_pieces.count() / pieces_per_shard))
    sharded_pieces = short_pieces.withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(num_shards))
    )
    packed_pieces = sharded_pieces.groupBy("shard").applyInArrow(pack_shard, schema)
    return passthrough_pieces.unionByName(packed_pieces).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its pieces' `doc_ids` and `offsets` for attention masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed_pieces.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _build_chunk_tokenizer(tokenizer_json: str) -> Tokenize:
    """Build a function that encodes many chunks per call and recovers chunk boundaries from token byte lengths."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # A byte-level vocabulary represents each byte as one character.
    token_byte_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def tokenize(chunks: list[str]) -> pa.ListArray:
        batches = (
            chunks[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(chunks), _CHUNKS_PER_CALL)
        )
        encode = partial(
            tokenizer.encode_batch_fast, is_pretokenized=True, add_special_tokens=False
        )
        token_ids = np.concatenate(
            [np.array(encode([batch])[0].ids, TOKEN_ID_DTYPE) for batch in batches]
        )
        chunk_offsets, _ = to_bytes(pa.array(chunks))
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(token_byte_lengths[token_ids]), chunk_offsets
            ),
            token_ids,
        )

    return tokenize


def _read_byte_level_tokenizer(path: Path | str) -> str:
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = {"use_regex": True} | (config["pre_tokenizer"] or {})
    is_plain = not any(config[name] for name in ("normalizer", "truncation", "padding"))
    if not (is_plain and _BYTE_LEVEL.items() <= pre_tokenizer.items()):
        raise ValueError(f"{path} is no plain byte-level tokenizer")
    return tokenizer_json


def _pieces(
    doc_ids: pa.Array,
    token_counts: np.ndarray,
    token_ids: np.ndarray,
    sequence_length: int,
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-token_counts // sequence_length))
    doc_indices = offsets_to_segment_ids(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    first_piece_lengths = ((token_counts - 1) % sequence_length + 1)[doc_indices]
    lengths = np.where(piece_indices == 0, first_piece_lengths, sequence_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_piece_lengths + piece_indices * sequence_length - lengths,
            "length": lengths,
            "ids": from_bytes(lengths_to_offsets(lengths), token_ids),
        }
    )
