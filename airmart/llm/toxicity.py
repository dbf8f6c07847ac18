"""Toxicity classifier based on the likelihood ratio between a toxic and a non-toxic language model.

Spark counts words and bigrams over all labelled documents. Per-class counts are shrunk towards the pooled counts,
with less shrinkage where there is stronger evidence that the classes differ. This stops noise in sparse counts from
masking a few offensive words in a long text. *Markers* are n-grams whose frequency differs significantly between the
classes, regardless of effect size. A word that is neither common nor a marker falls back to its stem, then to an
out-of-vocabulary token. Neither criterion caps the vocabulary size, so the models grow with the training data and are
stored as tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.attention import sigmoid
from airmart.llm.batches import split_batches
from airmart.llm.bigrams import (
    MAX_BROADCAST_ROWS,
    BigramWeights,
    Lexicon,
    Vocabulary,
    hash_words_and_stems,
    count_codes_by_text,
)
from airmart.llm.expressions import text_or_empty
from airmart.llm.kneser_ney import ClassModels
from airmart.llm.labels import get_consistent_labels
from airmart.llm.words import Words
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize, drop_materialized

THRESHOLD = 0.3
# Added to each text's length during normalization, so that a single word cannot dominate a very short text's score.
NEUTRAL_WORDS = 50

_TERM_FREQ_COLUMNS = ("ordinary", "toxic")
_DOC_FREQ_COLUMNS = ("ordinary_documents", "toxic_documents")
_COUNT_COLUMNS = (*_TERM_FREQ_COLUMNS, *_DOC_FREQ_COLUMNS)
# An n-gram is common if its expected document frequency reaches this value even in the smaller class.
_COMMON_TERM_MIN_DOCS = 20
# Critical value of the likelihood-ratio statistic (p = 0.0005), applied per word of an n-gram.
_EVIDENCE_PER_WORD = 12.0
_TRUST_LEVELS = 256
_RATIO_DIGITS = 3
_NEWTON_STEPS = 200


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic calibration parameters, per-class `models`, and bigram `weights` that sum to the log-likelihood ratio."""

    slope: float
    intercept: float
    models: ClassModels | None = None
    weights: BigramWeights | None = None


def fit(
    docs: DataFrame, labels: DataFrame, max_shipped_rows: int = MAX_BROADCAST_ROWS
) -> ToxicityModel:
    """Train on all documents whose `doc_id` has a `label` (1 = toxic, 0 = non-toxic), deduplicated by label and text.

    Model tables with more than `max_shipped_rows` rows are joined to the texts instead of broadcast, which does not
    affect scores. With no toxic examples every score is 0; with only toxic examples every score is 1.
    """
    consistent_labels = materialize(get_consistent_labels(labels))
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = materialize(
        lookup_join(texts, consistent_labels, ["doc_id"])
        .select("label", "text")
        .distinct()
    )
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        model = ToxicityModel(0.0, np.inf if max_label else -np.inf)
    else:
        lexicon = Lexicon(_select_informative_terms(examples), max_shipped_rows)
        models = ClassModels.estimate(
            _compute_bigram_counts(examples, lexicon),
            lexicon.words(),
            _TERM_FREQ_COLUMNS,
        )
        weights = BigramWeights(
            lexicon, materialize(models.log_ratio_weights("toxic", against="ordinary"))
        )
        model = ToxicityModel(
            *_fit_calibration_curve(_with_log_likelihood_ratio(examples, weights)),
            models,
            weights,
        )
    drop_materialized(consistent_labels, examples)
    return model


def score(
    docs: DataFrame, model: ToxicityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the probability, from 0 to 1, that the whole `text` is toxic.

    The score depends only on the text, and null is treated as an empty string. All rows and columns are preserved.
    """
    return (
        _score_documents(docs, model)
        .select(col("row").withField(f"`{output_column}`", col("score")).alias("row"))
        .select("row.*")
    )


def filter_non_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose score is below `threshold`, unchanged."""
    return (
        _score_documents(docs, model).filter(col("score") < threshold).select("row.*")
    )


def _score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `score`, with the input columns nested in a `row` struct to avoid name collisions."""
    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    rows_with_ratio = (
        _with_log_likelihood_ratio(rows, model.weights)
        if model.weights
        else rows.withColumn("ratio", F.lit(0.0))
    )
    return rows_with_ratio.select(
        "row",
        (1 / (1 + F.exp(-model.slope * col("ratio") - model.intercept))).alias("score"),
    )


def _with_log_likelihood_ratio(df: DataFrame, weights: BigramWeights) -> DataFrame:
    """Add `ratio`: the toxic minus the non-toxic log-likelihood of each `text`, normalized by length."""
    return weights.sum_over(df).withColumn(
        "ratio", col("weight") / (col("bigrams") + NEUTRAL_WORDS)
    )


def _select_informative_terms(examples: DataFrame) -> DataFrame:
    """Materialize the vocabulary of words and stems. Word IDs encode `trust` in their low bits to avoid a join."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"]).lowercase_terms()
            for term_hashes in hash_words_and_stems(words.spellings):
                terms, codes = np.unique(term_hashes, return_inverse=True)
                yield pa.record_batch(
                    {
                        "term": terms,
                        **_count_by_class(
                            len(terms), codes[words.codes], words.bounds, batch
                        ),
                    }
                )

    partial_counts = examples.mapInArrow(count_terms, _build_count_schema("term"))
    counts = materialize(
        _sum_counts(partial_counts).filter(sum(map(col, _DOC_FREQ_COLUMNS)) > 1)
    )
    word_id = _TRUST_LEVELS * F.monotonically_increasing_id() + F.round(
        (_TRUST_LEVELS - 1) * col("trust")
    ).cast("long")
    terms = materialize(
        _with_trust_weights(counts, words=1)
        .filter("is_telling")
        .select("term", word_id.alias("word"))
    )
    drop_materialized(counts)
    return terms


def _compute_bigram_counts(examples: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Interpolate between expected and observed class counts, using the highest `trust` of a bigram and its words."""

    def count_bigrams(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
        codes, offsets = vocabulary.bigrams(batch["text"])
        unique_codes, inverse_indices = np.unique(codes, return_inverse=True)
        return pa.record_batch(
            {
                **vocabulary.decode(unique_codes),
                **_count_by_class(len(unique_codes), inverse_indices, offsets, batch),
            }
        )

    with lexicon.read(
        examples, count_bigrams, _build_count_schema("context", "word")
    ) as partial_counts:
        counts = materialize(_sum_counts(partial_counts))
    word_trust_weights = (
        F.greatest(name, F.lit(0)) % _TRUST_LEVELS / (_TRUST_LEVELS - 1)
        for name in ("context", "word")
    )
    trust = F.greatest("trust", *word_trust_weights)
    smoothed_counts = (
        (trust * col(name) + (1 - trust) * col(f"expected_{name}")).alias(name)
        for name in _TERM_FREQ_COLUMNS
    )
    return _with_trust_weights(counts, words=2).select(
        "context", "word", col("is_telling").alias("is_listed"), *smoothed_counts
    )


def _count_by_class(
    num_codes: int, codes: np.ndarray, offsets: np.ndarray, examples: pa.RecordBatch
) -> dict[str, np.ndarray]:
    """Compute per-class term and document frequencies for each code below `num_codes`. `offsets` delimits examples."""
    code_ids, doc_indices, term_freqs = count_codes_by_text(codes, offsets)
    bin_indices = examples["label"].to_numpy()[doc_indices] * num_codes + code_ids
    counts = [
        np.bincount(bin_indices, weights, 2 * num_codes).astype(np.int64)
        for weights in (term_freqs, None)
    ]
    return dict(
        zip(
            _COUNT_COLUMNS,
            np.split(np.concatenate(counts), len(_COUNT_COLUMNS)),
            strict=True,
        )
    )


def _build_count_schema(*keys: str) -> str:
    return ", ".join(f"{name} long" for name in (*keys, *_COUNT_COLUMNS))


def _sum_counts(partial_counts: DataFrame) -> DataFrame:
    keys = partial_counts.drop(*_COUNT_COLUMNS).columns
    return partial_counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _with_trust_weights(counts: DataFrame, words: int) -> DataFrame:
    """Add per-class `expected_*` counts and `trust`, the weight from 0 to 1 given to the observed counts instead.

    The test statistic uses document frequencies, so one repetitive text cannot inflate it. `is_telling` flags markers
    and common n-grams.
    """
    totals = counts.agg(
        *(F.greatest(F.sum(name), F.lit(1)).alias(name) for name in _COUNT_COLUMNS)
    ).first()
    expected = {
        name: sum(map(col, pair))
        * (totals[name] / sum(totals[other] for other in pair))
        for pair in (_TERM_FREQ_COLUMNS, _DOC_FREQ_COLUMNS)
        for name in pair
    }
    lifts = [col(name) / expected[name] for name in _DOC_FREQ_COLUMNS]
    g_statistic = 2 * sum(
        F.zeroifnull(col(name) * F.log(lift))
        for name, lift in zip(_DOC_FREQ_COLUMNS, lifts, strict=True)
    )
    is_marker = g_statistic >= words * _EVIDENCE_PER_WORD
    # Posterior probability that the classes differ, with prior odds chosen to give 0.5 at the marker threshold.
    trust = 1 / (1 + F.exp((words * _EVIDENCE_PER_WORD - g_statistic) / 2))
    is_informative = is_marker | (
        F.least(*(expected[name] for name in _DOC_FREQ_COLUMNS))
        >= _COMMON_TERM_MIN_DOCS
    )
    expected_columns = {
        f"expected_{name}": expected_count for name, expected_count in expected.items()
    }
    return counts.withColumns(
        {**expected_columns, "trust": trust, "is_telling": is_informative}
    )


def _fit_calibration_curve(examples: DataFrame) -> tuple[float, float]:
    """Fit a logistic curve to a histogram of `ratio` using damped Newton steps, and return its slope and intercept."""
    rounded = examples.select("label", F.round("ratio", _RATIO_DIGITS).alias("ratio"))
    label, ratio, count = (
        column.to_numpy()
        for column in rounded.groupBy("label", "ratio").count().toArrow().columns
    )
    features = np.column_stack([ratio, np.ones(len(ratio))])
    coefficients = np.zeros(2)
    # A weak prior keeps the slope finite when the ratios separate the classes perfectly.
    prior_precision = np.diag([1e-3, 1e-3])
    for _ in range(_NEWTON_STEPS):
        scores = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (count * (scores - label)) + prior_precision @ coefficients
        )
        coefficients -= (
            np.linalg.solve(
                features.T * (count * scores * (1 - scores)) @ features
                + prior_precision,
                gradient,
            )
            / 4
        )
    return float(coefficients[0]), float(coefficients[1])
