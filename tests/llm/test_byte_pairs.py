"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
from random import Random

import numpy as np
import pytest
import tiktoken

from airmart.llm import byte_pairs, queries, tables
from airmart.llm.chunks import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import column, get_physical_plan, collect_records, collect_tuples


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.read(resolve_tokenizer_path(queries.BYTE_PAIR_RANKS))


def build_tiktoken_encoding(vocabulary) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "own", pat_str=byte_pairs.WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    "rank_file", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, rank_file):
    rng = Random(1)
    vocabulary = byte_pairs.Vocabulary.read(resolve_tokenizer_path(rank_file))
    fragments = [
        *"ab1'.é文😀\n\t\x00\x1c\x85  　",
        " ",
        " ",
        "  ",
        "'s",
        "'ll",
        " the",
        "a,",
        ".\n",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    texts += ["a" * 20_001, " " * 999, "=" * 1001, "ab" * 700, "0" * 777]
    texts += [
        "".join(rng.choices(alphabet, k=5000))
        for alphabet in ("acgt", "abcdefghijklmnopqrstuvwxyz")
    ]

    encoded_df = byte_pairs.encode(
        with_conflicting_columns(make_documents(spark, texts)), vocabulary
    )
    rows = sorted(
        collect_records(byte_pairs.decode(encoded_df, vocabulary)),
        key=lambda row: row["doc_id"],
    )
    expected = build_tiktoken_encoding(vocabulary).encode_ordinary_batch(
        [text or "" for text in texts]
    )
    assert [
        np.frombuffer(row["ids"], TOKEN_ID_DTYPE).tolist() for row in rows
    ] == expected
    assert [row["decoded"].decode() for row in rows] == [text or "" for text in texts]
    assert {row["label"] for row in rows} == {"extra"}


def test_round_trip_digests_match_on_stored_documents(spark, small_tables, vocabulary):
    encoding = build_tiktoken_encoding(vocabulary)
    expected = []
    for doc_id, text in collect_by_id(
        tables.read_documents(spark, small_tables), "text"
    ).items():
        token_ids = np.array(encoding.encode_ordinary(text), TOKEN_ID_DTYPE)
        expected.append(
            (
                doc_id,
                len(token_ids),
                hashlib.sha256(token_ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    digests_df = queries.token_round_trip(spark, small_tables)
    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert collect_tuples(digests_df, "*") == sorted(expected, key=str)


def test_handles_empty_input_and_documents_without_text(spark, vocabulary):
    assert (
        byte_pairs.encode_and_decode(make_documents(spark, []), vocabulary).collect()
        == []
    )
    result_df = byte_pairs.encode_and_decode(
        make_documents(spark, [{"doc_id": None}]), vocabulary
    )
    assert collect_tuples(result_df, "doc_id", "ids", "decoded") == [(None, b"", b"")]


def test_decode_raises_on_unknown_token_id(spark, vocabulary):
    encoded_df = spark.createDataFrame(
        [(np.array([1, 2**31], TOKEN_ID_DTYPE).tobytes(),)], "ids binary"
    ).coalesce(1)
    with pytest.raises(Exception, match="not of this vocabulary"):
        column(byte_pairs.decode(encoded_df, vocabulary), "decoded")


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="no complete"):
        byte_pairs.Vocabulary.read(tmp_path / "ranks")
