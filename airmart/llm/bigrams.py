"""Extract bigrams of known terms from texts and sum their weights, for term and weight tables of any size.

A *term* is the hash of a word or stem. Terms and weights are materialized tables. Tables of up to `max_shipped_rows`
are broadcast to avoid shuffling the texts. Larger tables are joined to the texts instead, with the same results.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.batches import map_slices, offsets_to_segment_ids, split_batches
from airmart.llm.words import Words, hash_strings
from airmart.operators.skew import salted_join
from airmart.scratch import materialize, drop_materialized

STEM_LENGTHS = (5, 4)
# Each broadcast row takes 16 bytes.
MAX_BROADCAST_ROWS = 1_000_000
# Reserved word IDs: start or end of text, out-of-vocabulary word, and wildcard context.
BOUNDARY, OTHER_WORD, ANY_CONTEXT = -1, -2, -3


def hash_words_and_stems(words: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hashes of the full words, then of progressively shorter stems."""
    yield hash_strings(words).view(np.int64)
    for stem_length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, stem_length).dictionary_encode()
        yield hash_strings(stems.dictionary, seed=stem_length).view(np.int64)[
            stems.indices.to_numpy()
        ]


def count_codes_by_text(
    codes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the occurrences of each code per text, delimited by `offsets`. Return codes, text indices and counts."""
    pairs, counts = np.unique(
        codes * len(offsets) + offsets_to_segment_ids(offsets), return_counts=True
    )
    return *np.divmod(pairs, len(offsets)), counts


class Vocabulary:
    """In-memory term lookup for a task. A bigram is encoded from the indices of its context and word in `words`."""

    def __init__(self, terms: pa.Table):
        self.terms, first_indices = np.unique(
            terms["term"].to_numpy(), return_index=True
        )
        # Append the reserved IDs so that each one is its own negative index.
        self.words = np.append(
            terms["word"].to_numpy()[first_indices], [ANY_CONTEXT, OTHER_WORD, BOUNDARY]
        )

    def bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram codes, including start and end boundary bigrams, and the per-text offsets."""
        words = Words.of(texts).lowercase_terms()
        vocab_size = len(self.words)
        indices = np.full(len(words.spellings), -1)
        for hashes in hash_words_and_stems(words.spellings):
            indices[indices < 0] = _lookup_indices(self.terms, hashes[indices < 0])
        indices = np.where(indices >= 0, indices, vocab_size + OTHER_WORD)[words.codes]
        first, second = (
            np.insert(indices, offsets, vocab_size + BOUNDARY)
            for offsets in (words.bounds[:-1], words.bounds[1:])
        )
        return first * vocab_size + second, words.bounds + np.arange(len(words.bounds))

    def encode(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode (context, word) ID pairs as bigram codes. All IDs must be in the vocabulary."""
        order = np.argsort(self.words)
        first, second = (
            order[np.searchsorted(self.words, ids, sorter=order)]
            for ids in (contexts, words)
        )
        return first * len(self.words) + second

    def decode(self, codes: np.ndarray) -> dict[str, np.ndarray]:
        """Decode bigram codes into `context` and `word` IDs."""
        first, second = np.divmod(codes, len(self.words))
        return {"context": self.words[first], "word": self.words[second]}


@dataclass(frozen=True)
class Lexicon:
    """A materialized `terms` table mapping each `term` to a non-negative `word` ID."""

    terms: DataFrame
    max_shipped_rows: int = MAX_BROADCAST_ROWS

    @cached_property
    def shipped(self) -> Vocabulary | None:
        """The full vocabulary, or None if it is too large to broadcast."""
        return (
            Vocabulary(self.terms.toArrow())
            if self.terms.count() <= self.max_shipped_rows
            else None
        )

    def words(self) -> DataFrame:
        """Return every `word` ID that can appear in a bigram."""
        return self.terms.select("word").union(
            self.terms.sparkSession.range(OTHER_WORD, 0, numPartitions=1)
        )

    @contextmanager
    def read(
        self,
        df: DataFrame,
        func: Callable[[pa.RecordBatch, Vocabulary], pa.RecordBatch],
        schema: str,
    ) -> Iterator[DataFrame]:
        """Apply `func` to each batch, with a vocabulary that covers its `text`.

        The resulting DataFrame is only valid inside the `with` block.
        """
        broadcast_vocab = self.shipped

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, "text"):
                yield func(
                    batch,
                    broadcast_vocab
                    or Vocabulary(pa.Table.from_struct_array(batch["terms"].flatten())),
                )

        if broadcast_vocab:
            yield df.mapInArrow(apply, schema)
        else:
            with_terms_df = self._with_own_terms(df)
            yield with_terms_df.mapInArrow(apply, schema)
            drop_materialized(with_terms_df)

    def _with_own_terms(self, df: DataFrame) -> DataFrame:
        """Materialize each row with the `terms` that match its words or stems (at most a few per word)."""
        indexed_df = materialize(
            df.withColumn("reader", F.monotonically_increasing_id())
        )
        candidates_df = materialize(
            indexed_df.select("reader", "text").mapInArrow(
                _extract_candidate_terms, "reader long, term long"
            )
        )
        matched_df = salted_join(candidates_df, self.terms, ["term"])
        row_terms_df = matched_df.groupBy("reader").agg(
            F.collect_list(F.struct("term", "word")).alias("terms")
        )
        with_terms_df = materialize(indexed_df.join(row_terms_df, "reader", "left"))
        drop_materialized(indexed_df, candidates_df)
        return with_terms_df


@dataclass(frozen=True)
class BigramWeights:
    """A materialized `weights` table keyed by `context` and `word`.

    A word's unigram weight, stored under `ANY_CONTEXT`, is added to its bigram weight.
    """

    lexicon: Lexicon
    weights: DataFrame

    def sum_over(self, df: DataFrame) -> DataFrame:
        """Replace `text` with its bigram count (`bigrams`) and total `weight`."""
        other_cols = df.drop("text").columns
        if broadcast_weights := self._shipped:
            sums = map_slices(
                col("text"),
                "bigrams long, weight double",
                lambda: broadcast_weights.sums,
            )
            return df.select(*other_cols, sums.alias("sums")).select(
                *other_cols, "sums.*"
            )

        indexed_df = materialize(
            df.withColumn("number", F.monotonically_increasing_id())
        )
        schema = "number long, context long, word long, uses long"
        with self.lexicon.read(
            indexed_df.select("number", "text"), _count_ngrams, schema
        ) as ngrams_df:
            counts_df = materialize(ngrams_df)
        bigram_count = F.sum(F.when(col("context") == ANY_CONTEXT, col("uses"))).alias(
            "bigrams"
        )
        total_weight = F.zeroifnull(F.sum(col("uses") * col("weight"))).alias("weight")
        weighted_df = salted_join(counts_df, self.weights, ["context", "word"], "left")
        sums = materialize(
            weighted_df.groupBy("number").agg(bigram_count, total_weight)
        )
        drop_materialized(counts_df)
        return indexed_df.join(sums, "number").select(*other_cols, "bigrams", "weight")

    @cached_property
    def _shipped(self) -> "_ShippedWeights | None":
        can_broadcast = (
            self.lexicon.shipped
            and self.weights.count() <= self.lexicon.max_shipped_rows
        )
        return (
            _ShippedWeights(self.lexicon.shipped, self.weights.toArrow())
            if can_broadcast
            else None
        )


class _ShippedWeights:
    def __init__(self, vocabulary: Vocabulary, weights: pa.Table):
        codes = vocabulary.encode(
            weights["context"].to_numpy(), weights["word"].to_numpy()
        )
        order = np.argsort(codes)
        vocab_size = len(vocabulary.words)
        self._vocabulary = vocabulary
        self._codes = codes[order]
        self._weights = np.append(weights["weight"].to_numpy()[order], 0)
        self._in_any_context = self._weights_of(
            (vocab_size + ANY_CONTEXT) * vocab_size + np.arange(vocab_size)
        )

    def sums(self, texts: pa.Array) -> pa.Array:
        codes, offsets = self._vocabulary.bigrams(texts)
        weights = (
            self._weights_of(codes)
            + self._in_any_context[codes % len(self._in_any_context)]
        )
        columns = [np.diff(offsets), np.add.reduceat(weights, offsets[:-1])]
        return pa.StructArray.from_arrays(columns, ["bigrams", "weight"])

    def _weights_of(self, codes: np.ndarray) -> np.ndarray:
        return self._weights[_lookup_indices(self._codes, codes)]


def _lookup_indices(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted `keys`, or -1 if it is missing."""
    if not len(keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return np.where(keys[indices] == values, indices, -1)


def _extract_candidate_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words = Words.of(batch["text"]).lowercase_terms()
        for hashes in hash_words_and_stems(words.spellings):
            terms, codes = np.unique(hashes, return_inverse=True)
            term_indices, text_indices, _ = count_codes_by_text(
                codes[words.codes], words.bounds
            )
            yield pa.record_batch(
                {
                    "reader": batch["reader"].take(text_indices),
                    "term": terms[term_indices],
                }
            )


def _count_ngrams(batch: pa.RecordBatch, vocabulary: Vocabulary) -> pa.RecordBatch:
    """Count bigrams and unigrams per text. Unigrams use `ANY_CONTEXT` as their context."""
    (bigrams, offsets), vocab_size = vocabulary.bigrams(batch["text"]), len(
        vocabulary.words
    )
    parts = []
    for codes in (
        bigrams,
        (vocab_size + ANY_CONTEXT) * vocab_size + bigrams % vocab_size,
    ):
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        code_indices, text_indices, counts = count_codes_by_text(inverse, offsets)
        parts.append(
            {
                "number": batch["number"].take(text_indices),
                **vocabulary.decode(unique_codes[code_indices]),
                "uses": counts,
            }
        )
    return pa.concat_batches(map(pa.record_batch, parts))
