"""Tests for the batching, word-splitting and column expression helpers against pure-Python equivalents."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from airmart.llm import batches
from airmart.llm.expressions import running_totals, substrings
from airmart.llm.words import Words
from tests.support import column


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab É,\n ", max_size=12), min_size=2))
def test_words_match_str_split(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    decoded_words = words.spellings.take(words.codes).to_pylist()
    actual = [
        decoded_words[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]
    assert actual == [(text or "").split() for text in texts[1:]]


def test_terms_are_lowercase_alphanumeric_runs():
    terms = Words.of(pa.array(["Éa-b2, ... c", "!", "D"])).lowercase_terms()
    assert terms.spellings.take(terms.codes).to_pylist() == ["éa", "b2", "c", "d"]
    assert terms.bounds.tolist() == [0, 3, 3, 4]


def test_split_by_weight_covers_input_and_keeps_oversized_elements_intact():
    assert list(batches.split_by_weight(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert list(batches.split_by_weight(np.array([], int), 10)) == []


def test_rebatch_by_key_does_not_split_groups_across_batches():
    input_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2, 2], [], [2, 3, 4], [4])
    ]
    output_batches = batches.rebatch_by_key(input_batches, ["key"])
    assert [batch["key"].to_pylist() for batch in output_batches] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]


def test_running_totals_across_blocks(spark):
    arrays = [[], [5], list(range(256)), list(range(1000))]
    df = spark.createDataFrame([(numbers,) for numbers in arrays], "numbers array<int>")
    totals = column(df.select(running_totals(col("numbers")).alias("totals")), "totals")
    assert totals == [list(accumulate(numbers)) for numbers in arrays]


def test_substrings_count_code_points_across_blocks(spark):
    text = "aé😀\n" * 512
    spans = [(0, 0), (0, 3), (510, 514), (512, 1024), (3, 2048), (2048, 2048)]
    df = spark.createDataFrame(
        [(text, spans)], "text string, spans array<struct<start long, end long>>"
    )
    (parts,) = column(
        df.select(substrings(col("text"), col("spans")).alias("parts")), "parts"
    )
    assert parts == [text[start:end] for start, end in spans]
