"""Quality rules for documents and for the hosts that they come from, with built-in functions only.

A host most of whose documents break a rule is a poor source even of those that happen to pass. Its failure rate is
shrunk towards that of all hosts by an empirical beta prior, so that a few bad documents don't condemn a small host.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.expressions import let, index_range, text_or_empty, total
from airmart.operators.skew import lookup_join
from airmart.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_SYMBOL_PERCENT = 25
MAX_DUPLICATE_LINE_PERCENT = 50
MAX_HOST_FAILURE_RATE = 0.5
# The prior weighs between 2 and 1,000 documents: at least as much as a uniform one, and never more than a large host.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """What to expect of a host before seeing it: as if `strength` of its documents had failed at the rate `mean`."""

    mean: float
    strength: float


def compute_quality_metrics(docs: DataFrame, host_column: str = "source") -> DataFrame:
    """For each row: `doc_id`, `host`, and counts over its whole `text`, which are 0 if that is null or empty.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_lines` (with a word), `n_dup_lines` (those equal to an
    earlier line) and `n_repeat_words` (words within a window of five that occurs more than once in the text).
    """
    text = text_or_empty()
    parts = docs.select(
        "doc_id",
        col(host_column).alias("host"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": col("symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return parts.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )


def get_document_rules() -> dict[str, Column]:
    """By name, the conditions on the counts of `measure` under which a document fails."""
    return {
        "too_short": col("n_words") < MIN_WORDS,
        "repetitive": 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words"),
        "symbol_heavy": 100 * col("n_symbols") > MAX_SYMBOL_PERCENT * col("n_words"),
        "repeated_lines": 100 * col("n_dup_lines")
        > MAX_DUPLICATE_LINE_PERCENT * col("n_lines"),
    }


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    max_failure_rate: float = MAX_HOST_FAILURE_RATE,
) -> DataFrame:
    """For each row: the columns of `measure`, its `broken_rules`, its `host_failure_rate` and whether it is `kept`.

    A document is kept if it breaks no rule and the shrunk failure rate of its host is at most `max_failure_rate`.
    One with a null host has a null rate and is judged alone. Repeated rows each count, null ids pass through, other
    columns are ignored, and an empty table gives an empty result. The texts are read once and never shuffled.
    """
    broken = F.array_compact(
        F.array(*(F.when(fails, name) for name, fails in get_document_rules().items()))
    )
    checked = materialize(
        compute_quality_metrics(docs, host_column).withColumn("broken_rules", broken)
    )
    failed = F.size("broken_rules") > 0
    hosts = materialize(
        checked.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if(failed).alias("failures"))
    )
    prior = fit_prior(hosts)
    shrunk = (col("failures") + prior.strength * prior.mean) / (
        col("documents") + prior.strength
    )
    judged = lookup_join(
        checked,
        hosts.select("host", shrunk.alias("host_failure_rate")),
        ["host"],
        "left",
    )
    is_bad_host = F.coalesce(col("host_failure_rate") > max_failure_rate, F.lit(False))
    return judged.select(
        *checked.columns, "host_failure_rate", (~failed & ~is_bad_host).alias("kept")
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to the `failures` among the `documents` of all hosts, by Kleinman's method of moments.

    The more the rates scatter beyond what chance explains, the weaker the prior.
    """
    size = col("documents").cast("double")
    failures = col("failures").cast("double")
    count, documents, failed, squared_rates, squared_sizes = hosts.agg(
        F.count("*"),
        F.sum(size),
        F.sum(failures),
        F.sum(failures * failures / size),
        F.sum(size * size),
    ).first()
    weakest, strongest = _PRIOR_STRENGTH_BOUNDS
    mean = failed / documents if count else 0.0
    if count < 2 or count == documents or mean in (0, 1):
        return BetaPrior(mean, weakest)
    scatter = (squared_rates - documents * mean**2) / (mean * (1 - mean))
    correlation = (scatter - (count - 1)) / (
        documents - squared_sizes / documents - (count - 1)
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, weakest), strongest)
            if correlation > 0
            else strongest
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    def starts_of_repeats(ordered: Column) -> Column:
        def has_twin(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(ordered, i - 1)["window"], F.get(ordered, i + 1)["window"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    def count_in(windows: Column) -> Column:
        placed = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeats, let(let(F.sort_array(placed), starts_of_repeats), covered)
        ).otherwise(0)

    starts = index_range(F.size(words) - WINDOW_WORDS + 1)
    return let(
        F.transform(
            starts, lambda i: F.concat_ws(" ", F.slice(words, i + 1, WINDOW_WORDS))
        ),
        count_in,
    )
