"""Document quality classifier that uses attention pooling over a bag of passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm import attention
from airmart.llm.batches import from_bytes, map_slices, to_bytes
from airmart.llm.expressions import text_or_empty
from airmart.llm.labels import get_consistent_labels
from airmart.llm.passages import NUM_FEATURES, extract_passage_features
from airmart.operators.skew import coalesce_to_parallelism
from airmart.scratch import materialize, drop_materialized

THRESHOLD = 0.7
MAX_EXAMPLES = 12_000
MAX_PASSAGES = 150_000
_PASSAGE_BYTES = NUM_FEATURES * np.dtype(np.float16).itemsize


@dataclass(frozen=True)
class QualityModel:
    """A trained `network`, or a `constant` score if the training data had fewer than two classes."""

    network: attention.GatedAttention | None = None
    constant: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        if self.network is None:
            return pa.repeat(self.constant, len(texts))
        return pa.array(self.network.forward(*extract_passage_features(texts)).scores)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_passages: int = MAX_PASSAGES,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `label`: 1 for high quality, 0 for low quality.

    The network is fitted on a hash-based sample of whole documents. Sampling stops at `max_examples` documents or once
    `max_passages` passages are reached. Only their features (242 bytes per passage) are collected to the driver.
    Duplicate rows count once. Every score is 1 if there are no negative examples, and 0 if there are only negatives.
    """
    matched_labels = get_consistent_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        coalesce_to_parallelism(matched_labels)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    features_col = map_slices(
        col("text"), "binary", lambda: _extract_packed_features
    ).alias("features")
    examples = materialize(
        texts.select(
            F.xxhash64("doc_id", "text").alias("draw"), "label", features_col
        ).distinct()
    )

    sizes = (
        examples.select("draw", F.length("features").alias("bytes"))
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    passage_counts = sizes["bytes"].to_numpy() // _PASSAGE_BYTES
    sample_hashes = sizes["draw"].to_numpy()[
        np.cumsum(passage_counts) - passage_counts < max_passages
    ]
    sample = (
        examples.filter(
            col("draw") <= int(sample_hashes[-1])
            if len(sample_hashes)
            else F.lit(False)
        )
        .toArrow()
        .sort_by("draw")
    )
    drop_materialized(examples)

    targets = sample["label"].to_numpy()
    if targets.all() or not targets.any():
        return QualityModel(constant=float(targets.all()))
    byte_offsets, feature_bytes = to_bytes(sample["features"].combine_chunks())
    features = feature_bytes.view(np.float16).reshape(-1, NUM_FEATURES)
    return QualityModel(
        attention.train(byte_offsets // _PASSAGE_BYTES, features, targets)
    )


def score(
    docs: DataFrame, model: QualityModel, output_column: str = "score"
) -> DataFrame:
    """Add or replace `output_column` with the probability (0 to 1) that the full `text` is high quality.

    The score depends only on the text, and null is treated as an empty string. All rows and columns are preserved.
    """
    return docs.withColumn(
        output_column, map_slices(text_or_empty(), "double", lambda: model.scores)
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose score is at least `threshold`, unchanged."""
    return docs.filter(
        map_slices(text_or_empty(), "double", lambda: model.scores) >= threshold
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    passage_offsets, features = extract_passage_features(texts)
    return from_bytes(passage_offsets * NUM_FEATURES, features.ravel())
