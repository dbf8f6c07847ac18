"""Tests for sequence packing: pieces against the reference tokenizer, and bin completion against exhaustive search."""

import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from airmart.llm import packing, queries, tables
from airmart.llm.bin_completion import best_fit_decreasing, complete_bins
from airmart.llm.chunks import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_records, collect_tuples


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    )
    tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        packing.END_OF_DOCUMENT,
    ]


@cache
def fewest_bins(
    sizes: tuple[int, ...], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    options = [(*loads, sizes[0])]
    options += [
        (*loads[:i], load + sizes[0], *loads[i + 1 :]) for i, load in enumerate(loads)
    ]
    return min(
        fewest_bins(sizes[1:], capacity, tuple(sorted(option)))
        for option in options
        if max(option) <= capacity
    )


def count_gapless_sequences(pieces: list[dict], capacity: int) -> int:
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert sum(lengths) <= capacity
    return len(sequences)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, num_improved = Random(2), 0
    for _ in range(400):
        capacity = rng.choice([20, 31, 60])
        max_size = rng.choice([capacity // 2, capacity])
        sizes = sorted(
            (rng.randint(capacity // 6, max_size) for _ in range(rng.randint(1, 11))),
            reverse=True,
        )
        bins = complete_bins(sizes, capacity, max_steps=10**6)
        assert sorted(chain(*bins), reverse=True) == sizes
        assert max(map(sum, bins)) <= capacity
        assert len(bins) == fewest_bins(tuple(sizes), capacity)
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 5


def test_bin_completion_falls_back_to_best_fit_when_max_steps_is_zero():
    sizes = [5, 4, 4, 3, 2, 2]
    assert (
        complete_bins(sizes, 10, max_steps=0)
        == best_fit_decreasing(sizes, 10)
        == [[5, 4], [4, 3, 2], [2]]
    )
    assert len(complete_bins(sizes, 10, max_steps=100)) == 2


def test_documents_can_be_reconstructed_from_packed_sequences(spark, ids_of):
    rng = Random(3)
    texts = [*EDGE_CASE_TEXTS, "a  b \n c<|endoftext|>  d", " a" * 63, " a" * 64]
    texts += [prose(rng, rng.randint(1, 60)) for _ in range(200)]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    pieces_df = packing.tokenize_and_split(
        docs_df, resolve_tokenizer_path(queries.PACKING_TOKENIZER), 64
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df), 64, pieces_per_shard=70
    )
    rows = sorted(collect_records(packed_df), key=lambda row: row["piece"])
    assert (
        count_gapless_sequences(rows, 64)
        <= 1.03 * sum(row["length"] for row in rows) / 64
    )

    sequences = collect_by_id(
        packing.assemble_sequences(packed_df), "ids", key="sequence_id"
    )
    reconstructed = defaultdict(list)
    for row in rows:
        assert row["start"] == len(reconstructed[row["doc_id"]])
        assert row["piece"] == 0 or row["length"] == 64
        token_ids = np.frombuffer(sequences[row["sequence_id"]], TOKEN_ID_DTYPE)
        reconstructed[row["doc_id"]] += token_ids[row["offset"] :][
            : row["length"]
        ].tolist()
    assert reconstructed == dict(enumerate(map(ids_of, texts)))


def test_packs_stored_documents(spark, small_tables, ids_of):
    rows = collect_records(queries.packed_pieces(spark, small_tables))
    token_ids = {
        doc_id: ids_of(text)
        for doc_id, text in collect_by_id(
            tables.read_documents(spark, small_tables), "text"
        ).items()
    }
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            np.array(
                token_ids[row["doc_id"]][row["start"] :][: row["length"]],
                TOKEN_ID_DTYPE,
            )
        )
    assert sum(row["length"] for row in rows) == sum(map(len, token_ids.values()))
    assert count_gapless_sequences(rows, 1024) <= len(
        best_fit_decreasing([row["length"] for row in rows], 1024)
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    packed_df = queries.packing_plan(make_documents(spark, [{"doc_id": None}] * 3))
    assert collect_tuples(packed_df, "doc_id", "length", "offset") == [
        (None, 1, 0),
        (None, 1, 1),
        (None, 1, 2),
    ]
    assert queries.packing_plan(make_documents(spark, [])).collect() == []


def test_rejects_tokenizer_incompatible_with_chunked_encoding(spark):
    with pytest.raises(ValueError, match="no plain byte-level"):
        packing.tokenize_and_split(
            make_documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    packed_df = packing.pack_pieces(
        spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int"), 8
    )
    assert collect_by_id(packed_df, "offset", key="length") == {
        None: None,
        0: None,
        9: None,
        8: 0,
    }
