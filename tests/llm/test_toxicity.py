"""Test Kneser-Ney against the textbook formula and the classifier on unseen text. All insults are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airmart.llm import queries, tables, toxicity
from airmart.llm.kneser_ney import DISCOUNT, ClassModels
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import column, collect_records

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grobnik", "Wumpish", "snarfl{ending}", "blue teapot"]


def make_text_with_expressions(
    rng: Random, word_count: int, expressions: list[str]
) -> str:
    """Generate prose with a randomly chosen expression after every 40 words."""
    return " ".join(
        f"{prose(rng, 40)} {rng.choice(expressions)}" for _ in range(word_count // 40)
    )


def get_word_probabilities(models: ClassModels, class_name: str) -> np.ndarray:
    """Return P(word | context) for one class as a context-by-word matrix, ordered by word ID."""
    word_params = {
        row["word"]: row[class_name] for row in models.words.orderBy("word").collect()
    }
    probabilities = np.outer(
        *(
            [params[factor] for params in word_params.values()]
            for factor in ("backoff", "continuation")
        )
    )
    word_index = {word: i for i, word in enumerate(word_params)}
    for row in models.bigrams.collect():
        probabilities[word_index[row["context"]], word_index[row["word"]]] += row[
            class_name
        ]["direct"]
    return probabilities


@pytest.fixture(scope="module")
def examples(spark):
    rng = Random(18)
    texts = [
        make_text_with_expressions(rng, 200, ["blue", "teapot"]) for _ in range(300)
    ]
    texts += [
        make_text_with_expressions(rng, 200, [INSULTS[i % 4].format(ending=i)])
        for i in range(100)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(300 <= doc_id < 400)) for doc_id in range(410)], LABEL_SCHEMA
    )
    return (
        with_conflicting_columns(make_documents(spark, [*texts, *EDGE_CASE_TEXTS])),
        labels,
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit(*examples)


def test_unpruned_models_match_textbook_kneser_ney_with_shared_base_distribution(spark):
    vocab_size = 6
    bigram_counts = (
        np.random.default_rng(19)
        .poisson(0.9, (vocab_size, vocab_size, 2))
        .astype(float)
    )
    predecessor_counts = (bigram_counts.sum(axis=2) > 0).sum(axis=0)
    rows = [
        (*bigram, True, *bigram_counts[bigram].tolist())
        for bigram in np.ndindex(vocab_size, vocab_size)
        if bigram_counts[bigram].any()
    ]
    counts = spark.createDataFrame(
        rows, "context long, word long, is_listed boolean, a double, b double"
    )
    models = ClassModels.estimate(
        counts, spark.range(vocab_size).toDF("word"), ["a", "b"]
    )

    def apply_discount(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        return (
            np.maximum(counts - DISCOUNT, 0)
            + DISCOUNT * (counts > 0).sum() * lower_order
        ) / counts.sum()

    base_distribution = (
        predecessor_counts / predecessor_counts.sum() + 1 / vocab_size
    ) / 2
    for class_index, class_name in enumerate("ab"):
        continuation = apply_discount(
            (bigram_counts[:, :, class_index] > 0).sum(axis=0), base_distribution
        )
        expected = np.concatenate(
            [
                apply_discount(row, continuation)
                for row in bigram_counts[:, :, class_index]
            ]
        )
        assert get_word_probabilities(models, class_name).ravel() == pytest.approx(
            expected
        )


@pytest.mark.parametrize("name", ["ordinary", "toxic"])
def test_fitted_probabilities_are_positive_and_sum_to_one_per_context(model, name):
    probabilities = get_word_probabilities(model.models, name)
    assert (probabilities > 0).all()
    assert probabilities.sum(axis=1) == pytest.approx(1)


def test_weights_sum_to_log_likelihood_ratio(spark, model):
    rng = Random(21)
    vocabulary = model.weights.lexicon.shipped
    texts = [
        "",
        "grobnik",
        *(make_text_with_expressions(rng, 120, [insult]) for insult in INSULTS),
    ]
    log_ratios = np.log(
        get_word_probabilities(model.models, "toxic")
        / get_word_probabilities(model.models, "ordinary")
    )
    actual = collect_by_id(
        model.weights.sum_over(make_documents(spark, texts)), "weight"
    )
    vocab_ids = sorted(column(model.models.words, "word"))
    for doc_id, text in enumerate(texts):
        bigrams = vocabulary.decode(vocabulary.bigrams(pa.array([text]))[0])
        contexts, words = (
            np.searchsorted(vocab_ids, word_ids) for word_ids in bigrams.values()
        )
        assert actual[doc_id] == pytest.approx(log_ratios[contexts, words].sum())


def test_model_too_large_to_broadcast_gives_same_scores(spark, examples, model):
    rng = Random(22)
    join_model = toxicity.fit(*examples, max_shipped_rows=3)
    texts = [
        *EDGE_CASE_TEXTS,
        {"doc_id": None, "text": "one"},
        *(make_text_with_expressions(rng, 200, [insult]) for insult in INSULTS),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts))
    expected = collect_by_id(toxicity.score(docs, model), "score")
    assert collect_by_id(toxicity.score(docs, join_model), "score") == pytest.approx(
        expected, rel=1e-9, abs=0
    )
    non_toxic_counts = Counter(
        toxicity.filter_non_toxic(docs.union(docs), join_model).collect()
    )
    assert non_toxic_counts == Counter(
        2 * toxicity.filter_non_toxic(docs, model).collect()
    )
    assert toxicity.score(make_documents(spark, []), join_model).collect() == []


def test_detects_toxic_words_unseen_inflections_and_phrases_of_benign_words(
    spark, model
):
    rng = Random(20)
    insults = [*(insult.format(ending="ing") for insult in INSULTS), "GROBNIK!"]
    toxic = [
        make_text_with_expressions(rng, word_count, [insult])
        for insult in insults
        for word_count in (200, 4000)
    ]
    non_toxic = [
        make_text_with_expressions(rng, word_count, ["blue", "teapot", "unheard"])
        for word_count in (40, 80, 200, 4000)
    ]
    scores = collect_by_id(
        toxicity.score(make_documents(spark, toxic + non_toxic), model), "score"
    )
    assert [scores[doc_id] >= toxicity.THRESHOLD for doc_id in range(14)] == [
        True
    ] * 10 + [False] * 4


def test_learns_word_four_times_as_frequent_in_toxic_text_given_enough_examples(spark):
    rng = Random(23)
    labels = [(doc_id, int(doc_id >= 900)) for doc_id in range(1200)]
    texts = [
        f"{prose(rng, 20)} {'grobnik' * (i % 5 < 1 + 3 * is_toxic)} {prose(rng, 20)}"
        for i, is_toxic in labels
    ]
    model = toxicity.fit(
        make_documents(spark, texts), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    unseen = [
        f"{prose(rng, 20)} {word} {prose(rng, 20)}" for word in ["grobnik", ""] * 10
    ]
    scores = collect_by_id(
        toxicity.score(make_documents(spark, unseen), model), "score"
    )
    assert [scores[doc_id] >= toxicity.THRESHOLD for doc_id in range(20)] == [
        True,
        False,
    ] * 10


def test_edge_case_documents_are_non_toxic(spark, model):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, {"doc_id": None, "text": "one"}])
    )
    scores = collect_by_id(toxicity.score(docs, model), "score")
    assert scores[0] == scores[1] >= 0 and scores[3] == scores[4] == scores[None]
    assert collect_by_id(
        toxicity.filter_non_toxic(docs, model), "score"
    ) == dict.fromkeys(scores, "extra")
    assert toxicity.score(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "constant"), [([], 0), ([(0, 1)], 1), ([(0, 1), (1, 0)], 0.5)]
)
def test_score_is_constant_without_discriminative_features(spark, labels, constant):
    docs = make_documents(spark, ["", None])
    model = toxicity.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert column(toxicity.score(docs, model), "score") == pytest.approx([constant] * 2)


def test_held_out_accuracy_on_stored_documents(spark, medium_tables):
    true_labels = collect_by_id(tables.labels(spark, medium_tables), "toxic")
    rows = [
        row
        for row in collect_records(queries.toxicity_scores(spark, medium_tables))
        if row["held_out"]
    ]
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in true_labels
    )
    # Recall is limited: about 30 toxic training examples cannot cover the vocabulary of all four languages.
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
