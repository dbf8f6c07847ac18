"""Per-class interpolated Kneser-Ney bigram language models that back off to counts shared by all classes."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.bigrams import ANY_CONTEXT
from airmart.operators.frames import union_by_name
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize

DISCOUNT = 0.75


@dataclass(frozen=True)
class ClassModels:
    """P(word | context) = direct(bigram) + backoff(context) * continuation(word), with one struct column per class.

    `words` holds the `backoff` weight and `continuation` probability of every `word`. `bigrams` holds the two terms,
    `direct` and `backed_off`, of every unpruned (`context`, `word`) pair. For all other bigrams, `direct` is 0.
    """

    words: DataFrame
    bigrams: DataFrame

    @classmethod
    def estimate(
        cls, bigram_counts: DataFrame, vocabulary: DataFrame, classes: Sequence[str]
    ) -> "ClassModels":
        """Fit the models for every `word` in `vocabulary` from per-class counts of (`context`, `word`) pairs.

        Bigrams with `is_listed` false are pruned and pass their full counts to the lower order, as in revised Kneser
        pruning (Siivola et al., 2007). All classes share the lowest order, an equal mix of a uniform distribution and
        one proportional to each word's number of distinct predecessors in any class. A word unseen in one class
        therefore penalizes that class only as much as the evidence supports.
        """
        lower_order = _build_lower_order_model(
            _aggregate_word_counts(bigram_counts, vocabulary, classes), classes
        )
        bigrams = bigram_counts.filter("is_listed").select("context", "word", *classes)
        for join_key in ("context", "word"):
            word_params = lower_order.select(
                col("word").alias(join_key), F.struct(*classes).alias(f"of_{join_key}")
            )
            bigrams = lookup_join(bigrams, word_params, [join_key])

        def probability_terms(name: str) -> Column:
            context = col("of_context")[name]
            word = col("of_word")[name]
            direct = _apply_discount(col(name), DISCOUNT) / context["total"]
            return F.struct(
                direct.alias("direct"),
                (context["backoff"] * word["continuation"]).alias("backed_off"),
            )

        return cls(
            lower_order,
            bigrams.select(
                "context",
                "word",
                *(probability_terms(name).alias(name) for name in classes),
            ),
        )

    def log_ratio_weights(self, target: str, against: str) -> DataFrame:
        """Return a `weight` per (`context`, `word`) whose sum over a text is the two classes' log-likelihood ratio.

        Between boundary tokens, every word occurs once as a context and once as the predicted word. Its `ANY_CONTEXT`
        weight therefore covers both backoff and continuation, and an unpruned bigram adds only its gain over backoff.
        """

        def log_backed_off(name: str) -> Column:
            return F.log(col(name)["backoff"] * col(name)["continuation"])

        def log_gain(name: str) -> Column:
            return F.log1p(col(name)["direct"] / col(name)["backed_off"])

        unigram_weights = self.words.select(
            F.lit(ANY_CONTEXT), "word", log_backed_off(target) - log_backed_off(against)
        )
        return self.bigrams.select(
            "context", "word", (log_gain(target) - log_gain(against)).alias("weight")
        ).union(unigram_weights)


def _apply_discount(count: Column, discount: float) -> Column:
    return F.greatest(count - discount, F.lit(0.0))


def _aggregate_word_counts(
    bigram_counts: DataFrame, vocabulary: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Aggregate bigram counts by word.

    Returns each word's number of `predecessors` and, per class, its continuation count (`continuations_*`), its count
    as a context (`total_*`), and the part of that count retained after pruning and discounting (`kept_*`).
    """

    def retained_count(name: str, discount: float) -> Column:
        return F.when(col("is_listed"), _apply_discount(col(name), discount)).otherwise(
            0.0
        )

    context_counts = bigram_counts.select(
        col("context").alias("word"),
        *(col(name).alias(f"total_{name}") for name in classes),
        *(retained_count(name, DISCOUNT).alias(f"kept_{name}") for name in classes),
    )
    continuation_cols = (
        (col(name) - retained_count(name, 1)).alias(f"continuations_{name}")
        for name in classes
    )
    continuation_counts = bigram_counts.select(
        "word", F.lit(1).alias("predecessors"), *continuation_cols
    )
    all_counts = union_by_name(
        [vocabulary.select("word"), context_counts, continuation_counts]
    )
    sum_aggs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in all_counts.drop("word").columns
    )
    return materialize(all_counts.groupBy("word").agg(*sum_aggs))


def _build_lower_order_model(
    word_counts: DataFrame, classes: Sequence[str]
) -> DataFrame:
    corpus_totals = word_counts.agg(
        F.count("*").alias("words"),
        F.sum("predecessors").alias("predecessors"),
        *(
            F.sum(f"continuations_{name}").alias(f"continuations_{name}")
            for name in classes
        ),
        *(
            F.sum(_apply_discount(col(f"continuations_{name}"), DISCOUNT)).alias(
                f"own_{name}"
            )
            for name in classes
        ),
    ).first()
    base_prob = (
        col("predecessors") / corpus_totals["predecessors"] + 1 / corpus_totals["words"]
    ) / 2

    def build_class_params(name: str) -> Column:
        context_total = F.greatest(f"total_{name}", F.lit(DISCOUNT))
        continuation_total = corpus_totals[f"continuations_{name}"]
        smoothed_count = (
            _apply_discount(col(f"continuations_{name}"), DISCOUNT)
            + (continuation_total - corpus_totals[f"own_{name}"]) * base_prob
        )
        return F.struct(
            context_total.alias("total"),
            (1 - col(f"kept_{name}") / context_total).alias("backoff"),
            (smoothed_count / continuation_total).alias("continuation"),
        )

    return word_counts.select(
        "word", *(build_class_params(name).alias(name) for name in classes)
    )
