"""Tests for the attention network's gradients and attention weights, and for the classifier's held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airmart.llm import attention, quality_classifier, queries, tables
from airmart.llm.labels import get_consistent_labels, get_training_labels
from airmart.llm.passages import extract_passage_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, collect_records, collect_tuples

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(rng: Random, words_before: int, words_after: int) -> str:
    """Generate a synthetic low-quality text: prose with one all-caps passage full of exclamation marks."""
    return f"{prose(rng, words_before)} {prose(rng, 50).upper().replace(' ', '!! ')} {prose(rng, words_after)}"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(15)
    texts = [prose(rng, rng.randint(5, 900)) for _ in range(100)]
    texts += [
        make_low_quality_text(rng, rng.randint(0, 400), rng.randint(0, 400))
        for _ in range(60)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 100)) for doc_id in range(160)], LABEL_SCHEMA
    )
    return quality_classifier.fit(
        with_conflicting_columns(make_documents(spark, texts)), labels_df
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    offsets = np.array([0, 1, 5, 8])
    features = rng.normal(size=(8, 6))
    labels = np.array([1, 0, 1])
    network = attention.GatedAttention.untrained(features, rng)

    def compute_loss() -> float:
        scores = network.forward(offsets, features).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, weight in network.weights.items():
        gradient = network.gradients(offsets, features, labels)[name]
        step = 1e-7 * rng.normal(size=weight.shape)
        loss_before = compute_loss()
        weight += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_attention_focuses_on_low_quality_passage_at_end_of_long_text(model):
    rng = Random(17)
    offsets, features = extract_passage_features(
        pa.array([prose(rng, 1500), make_low_quality_text(rng, 1450, 0)])
    )
    output = model.network.forward(offsets, features)
    assert output.scores[0] > 0.9 and output.scores[1] < 0.3
    *other_weights, last_weight = output.attention[offsets[1] :]
    assert last_weight > 10 * max(other_weights)


def test_edge_case_rows_are_scored_on_text_only(spark, model):
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, {"doc_id": None, "text": "one", "source": None}]
        )
    )
    scores = collect_by_id(quality_classifier.score(docs_df, model), "score")
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[0], scores[3], scores[3]) == pytest.approx(
        (scores[1], scores[4], scores[None])
    )
    filtered_df = quality_classifier.filter_by_quality(docs_df, model)
    assert collect_by_id(filtered_df, "score") == {
        doc_id: "extra" for doc_id, score in scores.items() if score >= 0.7
    }
    assert quality_classifier.score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "constant"), [([], 1), ([(0, 1)], 1), ([(0, 0), (99, 1)], 0)]
)
def test_score_is_constant_when_training_data_is_missing_a_class(
    spark, labels, constant
):
    docs_df = make_documents(spark, ["a", None])
    model = quality_classifier.fit(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert column(quality_classifier.score(docs_df, model), "score") == [constant] * 2


def test_training_sample_respects_example_and_passage_limits(spark, monkeypatch):
    sample_sizes = []
    monkeypatch.setattr(
        attention,
        "train",
        lambda offsets, *_: sample_sizes.append((len(offsets) - 1, offsets[-1])),
    )
    docs_df = make_documents(spark, ["word " * 128] * 60)
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )
    quality_classifier.fit(docs_df, labels_df, max_examples=20)
    quality_classifier.fit(docs_df, labels_df, max_passages=30)
    assert sample_sizes == [(20, 40), (15, 30)]


def test_training_uses_only_consistent_labels_outside_held_out_split(spark):
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)],
        LABEL_SCHEMA,
    )
    assert collect_tuples(get_consistent_labels(labels_df), "*") == [(1, 1), (5, 0)]
    positive_labels_df = spark.range(-20, 20).selectExpr("id AS doc_id", "1 AS quality")
    training_ids = column(get_training_labels(positive_labels_df, "quality"), "doc_id")
    assert training_ids == [
        doc_id for doc_id in range(-20, 20) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]


def test_held_out_accuracy_on_stored_documents(spark, medium_tables):
    true_labels = collect_by_id(tables.labels(spark, medium_tables), "quality")
    rows = [
        row
        for row in collect_records(queries.quality_scores(spark, medium_tables))
        if row["held_out"]
    ]
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in rows
        if row["doc_id"] in true_labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0
