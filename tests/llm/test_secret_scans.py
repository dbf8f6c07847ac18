"""Test secret scanning against Python's regex engine. All credentials here are synthetic."""

import hashlib
import math
import re
import string
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from airmart.llm import queries, secret_scans, tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_records

RANDOM_KEY = "q7Zk2LwP9xVb4NcR8tYm3HdJ"


def find_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    rules = [
        ("assign", secret_scans.ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def collect_findings(spark, texts, **options) -> list[list[tuple[str, int, int]]]:
    secrets = collect_by_id(
        secret_scans.scan_secrets(
            with_conflicting_columns(make_documents(spark, texts)), **options
        ),
        "secrets",
    )
    return [
        [(finding["kind"], finding["start"], finding["end"]) for finding in secrets[i]]
        for i in range(len(texts))
    ]


def test_pattern_matches_use_code_point_offsets(spark):
    rng = Random(4)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "=",
        " = ",
        ":",
        '"',
        " ",
        "😀é",
        "AKIA",
        "Z9" * 4,
        "0a" * 6,
        "x",
        "\n",
    ]
    texts = [*EDGE_CASE_TEXTS, "token=token: abcdefgh", "secret=hunter22 " * 700]
    texts += ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    actual = [
        [finding for finding in doc_findings if finding[0] != "entropy"]
        for doc_findings in collect_findings(spark, texts)
    ]
    assert actual == [find_pattern_matches(text or "") for text in texts]
    assert {kind for doc_findings in actual for kind, _, _ in doc_findings} == set(
        secret_scans.PATTERN_KINDS
    )


@pytest.mark.parametrize("of", secret_scans.CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, of):
    def entropy(window: str) -> float:
        return -sum(
            count / of.window * math.log2(count / of.window)
            for count in Counter(window).values()
        )

    rng = Random(5)
    tokens = [
        "".join(rng.choices(of.alphabet[-size:], k=rng.randint(20, 90)))
        for size in range(1, 65)
    ]
    df = make_documents(spark, [*tokens, of.alphabet[:3]]).withColumn(
        "peak", secret_scans.max_window_entropy(col("text"), of)
    )
    expected = [
        max(
            entropy(token[i : i + of.window]) for i in range(len(token) - of.window + 1)
        )
        for token in tokens
    ]
    assert collect_by_id(df, "peak") == pytest.approx(
        dict(enumerate([*expected, None]))
    )


def test_entropy_detects_unknown_key_formats_even_when_padded(spark):
    padded = "A" * 200 + RANDOM_KEY + "A" * 200
    texts = [f"é {RANDOM_KEY}.", padded, "9F3C7A1E5B0D8264FA3E"]
    assert collect_findings(spark, texts) == [
        [("entropy", 2, 26)],
        [("entropy", 0, 424)],
        [("entropy", 0, 20)],
    ]


def test_detects_small_alphabet_keys_but_not_long_words(spark):
    rng = Random(6)
    lower = string.ascii_lowercase
    upper = string.ascii_uppercase
    min_recall = {
        lower + string.digits: 0.98,
        upper + "234567": 0.98,
        lower: 0.93,
        upper: 0.93,
    }
    formats = [(alphabet, length) for alphabet in min_recall for length in (20, 24)]
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in formats * 1000
    ]
    words = [
        "uncharacteristically",
        "donaudampfschifffahrtsgesellschaft",
        "INACTIVESELECTBACKGROUND",
    ]
    findings = collect_findings(spark, keys + words)
    hits = Counter(
        fmt
        for fmt, doc_findings in zip(formats * 1000, findings, strict=False)
        if ("entropy", 0, fmt[1]) in doc_findings
    )
    assert not {
        fmt: hits[fmt] for fmt in formats if hits[fmt] < 1000 * min_recall[fmt[0]]
    }
    assert not any(findings[len(keys) :])


def test_allow_list_suppresses_false_positives(spark):
    false_positives = [
        "the-quick-brown-fox-jumps-over",
        "QuickBrownFoxJumpsOverLazy",
        "3f2b8c1e-9a4d-4e7f-b6a5-0c1d2e3f4a5b",
        f"{RANDOM_KEY}EXAMPLE",
        "90817263545362718090",
    ]
    assert not any(collect_findings(spark, false_positives))
    assert all(collect_findings(spark, false_positives, allow_list=()))
    assert collect_findings(spark, [RANDOM_KEY], allow_list=["^q7Zk"]) == [[]]


def test_redaction_merges_overlapping_findings(spark):
    texts = [
        f"😀 token = \"{'3f9a' * 8}\" and {RANDOM_KEY}",
        "password=hunter22",
        *EDGE_CASE_TEXTS,
    ]
    redacted = secret_scans.redact(
        secret_scans.scan_secrets(make_documents(spark, texts))
    )
    assert collect_by_id(redacted, "text") == dict(
        enumerate(['😀 [REDACTED]" and [REDACTED]', "[REDACTED]", *EDGE_CASE_TEXTS])
    )
    assert (
        secret_scans.redact(
            secret_scans.scan_secrets(make_documents(spark, []))
        ).collect()
        == []
    )


def test_secret_findings_match_reference_without_python_udfs_or_shuffle(
    spark, small_tables
):
    texts = collect_by_id(tables.read_documents(spark, small_tables), "text")
    report = queries.secret_findings(spark, small_tables)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report))
    for row in collect_records(report):
        expected = find_pattern_matches(texts.pop(row["doc_id"]))
        expected_spans = [":".join(map(str, finding)) for finding in expected]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(match_kind == kind for match_kind, _, _ in expected)
            for kind in secret_scans.PATTERN_KINDS
        )
        assert set(expected_spans) <= set(row["spans"].split(",")) and bool(
            expected_spans
        ) == bool(row["spans"])
    assert not texts
