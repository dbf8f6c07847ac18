"""Tests for document quality metrics against a Python reference, and for host filtering on hosts of known quality."""

import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airmart.llm import quality_rules, queries, tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records, collect_tuples


def compute_text_counts(text: str) -> dict[str, int]:
    words = re.findall(quality_rules.WORD_PATTERN, text)
    lines = [
        line for line in text.split("\n") if re.search(quality_rules.WORD_PATTERN, line)
    ]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng, fragments = Random(6), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r\n",
        "\x0b",
        "é😀 ",
        "#<",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)),
    ]
    metrics_df = quality_rules.compute_quality_metrics(
        with_conflicting_columns(make_documents(spark, texts))
    )
    assert not re.search("Python|Exchange", get_physical_plan(metrics_df))
    rows = collect_records(metrics_df)
    assert len(rows) == len(texts)
    for row in rows:
        assert compute_text_counts(texts[row["doc_id"]] or "").items() <= row.items()


def test_passing_documents_are_dropped_for_low_quality_host_but_kept_for_small_host(
    spark,
):
    rng = Random(7)

    def make_host_rows(name, num_passing, num_failing):
        return [
            {"source": name, "text": prose(rng, num_words)}
            for num_words in [30] * num_passing + [3] * num_failing
        ]

    baseline_rows = [
        row for i in range(12) for row in make_host_rows(f"usual-{i}", 36, 4)
    ]
    rows = [
        *baseline_rows,
        *make_host_rows("farm", 10, 40),
        *make_host_rows("unlucky", 1, 2),
        *make_host_rows(None, 1, 9),
    ]
    result_df = quality_rules.apply_quality_rules(
        with_conflicting_columns(make_documents(spark, rows))
    )
    kept_counts = Counter(
        host for host, is_kept in collect_tuples(result_df, "host", "kept") if is_kept
    )
    assert kept_counts == {f"usual-{i}": 36 for i in range(12)} | {
        "unlucky": 1,
        None: 1,
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(8)
    doc_counts = rng.integers(1, 200, 4000)
    host_stats = pa.table(
        {
            "documents": doc_counts,
            "failures": rng.binomial(doc_counts, rng.beta(3, 12, len(doc_counts))),
        }
    )
    prior = quality_rules.fit_prior(spark.createDataFrame(host_stats))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 15), rel=0.1)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    result_df = quality_rules.apply_quality_rules(
        make_documents(spark, [{"doc_id": None}] * 2)
    )
    assert (
        collect_tuples(result_df, "doc_id", "broken_rules", "kept")
        == [(None, ["too_short"], False)] * 2
    )
    assert quality_rules.apply_quality_rules(make_documents(spark, [])).collect() == []


def test_rule_results_match_reference_and_labels_on_stored_documents(
    spark, small_tables
):
    texts = collect_by_id(tables.read_documents(spark, small_tables), "text")
    quality_labels = collect_by_id(tables.labels(spark, small_tables), "quality")
    for row in collect_records(queries.quality_rule_results(spark, small_tables)):
        assert compute_text_counts(texts.pop(row["doc_id"])).items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 10 or 5 * row["n_repeat_words"] > row["n_words"]
        )
        if row["doc_id"] in quality_labels:
            assert row["kept"] == (
                quality_labels[row["doc_id"]] == 1 and not row["base_failed"]
            )
    assert not texts
