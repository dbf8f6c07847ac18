"""Finding and removing credentials in text, with built-in functions only and without a shuffle.

Patterns find the secrets of a known form. Entropy finds the others: a long run of characters of one class is a secret
if some window of it looks random, unless the allow-list knows it to be harmless.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.llm.expressions import (
    let,
    index_range,
    running_totals,
    substrings,
    text_or_empty,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_KEY_PATTERN = "[0-9a-f]{24,}"

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "entropy")
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class CharacterClass:
    """A run of `alphabet` looks random if `window` consecutive characters have `min_bits` of entropy each."""

    alphabet: str
    window: int
    min_bits: float

    @property
    def candidates(self) -> str:
        """The pattern of whole runs that fill at least one window."""
        members = "".join(
            character if character.isalnum() else f"\\{character}"
            for character in self.alphabet
        )
        return f"(?<![{members}])[{members}]{{{self.window},}}"


# Random windows of twenty have 3.4 bits on average in hexadecimal and 4.0 in base64. In a single case they have 3.9
# with all digits, 3.8 in base32 and 3.7 with letters alone.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=20, min_bits=2.9),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.7
    ),
    CharacterClass(string.ascii_lowercase + string.digits, window=20, min_bits=3.2),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.2),
)

# Two letters that seldom meet in words. Three such pairs tell a key in a single case from words run together.
_RARE_BIGRAM_PATTERN = (
    r"(?i:q[a-tv-z]|j[hlnrsy]|v[hnsy]|[xz][lnrs]|[hls][jxz]"
    r"|(?!bb|cc|dd|ff|gg|mm|pp|tt|zz|c[kt]|m[bp]|p[ft]|[fx]t|tz)[bcdfgjkmpqtvwxz]{2})"
)
_UNPRONOUNCEABLE_PATTERN = (
    rf"(?=[a-z0-9]*+$|[A-Z0-9]*+$)(?>.*?(?={_RARE_BIGRAM_PATTERN}).){{3}}"
)

ALLOW_LIST = (
    # Numbers and rules.
    r"^[^A-Za-z]*$",
    # Words, identifiers and paths: pronounceable, without digits between letters or capitals in quick succession.
    rf"^(?!.*(?:[A-Za-z][0-9]+[A-Za-z]|[a-z][A-Z][a-z]?[A-Z]))(?!{_UNPRONOUNCEABLE_PATTERN})",
    # UUIDs.
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders.
    r"(?i)example|placeholder|changeme|x{6}",
    # Spelled-out alphabets.
    r"(?i)abcdefgh|01234567|12345678",
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace `secrets`: the `kind`, `start` and `end` of each finding in the whole `text`.

    Places count code points from 0, end exclusive. Findings are ordered by start, then as in `KINDS`, and those of
    different kinds may overlap. A candidate in which a Java pattern of `allow_list` occurs is no entropy finding; the
    other kinds are never suppressed. Null and empty texts have no findings. All rows and other columns are kept.
    """
    text = text_or_empty()

    def is_long_enough(assignment: Column) -> Column:
        return (
            F.length(F.regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def random_runs(of: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            allowed = (
                run.rlike("|".join(f"(?:{entry})" for entry in allow_list))
                if allow_list
                else F.lit(False)
            )
            return ~allowed & (max_window_entropy(run, of) >= of.min_bits)

        return _find_matches(text, "entropy", of.candidates, is_secret)

    findings = F.concat(
        _find_matches(text, "assign", ASSIGNMENT_PATTERN, is_long_enough),
        _find_matches(text, "access", ACCESS_KEY_PATTERN),
        _find_matches(text, "hex", HEX_KEY_PATTERN),
        *map(random_runs, classes),
    )
    # Two classes may find the same run.
    distinct = let(
        F.sort_array(findings),
        lambda all_: F.filter(all_, lambda f, i: ~f.eqNullSafe(F.get(all_, i - 1))),
    )
    return docs.withColumn(
        "secrets",
        F.transform(distinct, lambda finding: finding.dropFields("precedence")),
    )


def redact(scanned: DataFrame, marker: str = REDACTION_MARKER) -> DataFrame:
    """Replace each stretch of `text` that `secrets` cover by `marker`. Other texts, null included, stay as they are."""
    # With starts and ends each in order, an end that precedes the next start is where uncovered text begins.
    gaps = F.zip_with(
        F.array_prepend(F.sort_array("secrets.end"), F.lit(0).cast("long")),
        F.array_append("secrets.start", F.length("text").cast("long")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    redacted = F.array_join(
        substrings(col("text"), F.filter(gaps, lambda gap: gap["start"] <= gap["end"])),
        marker,
    )
    return scanned.withColumn(
        "text", F.when(F.size("secrets") > 0, redacted).otherwise(col("text"))
    )


def max_window_entropy(run: Column, of: CharacterClass) -> Column:
    """The greatest Shannon entropy, in bits per character, of any window of a run; null if it fills no window.

    The entropy of a window of w characters is log2(w) - S / w, where S sums c * log2(c) over the counts c of its
    characters. A slide changes two counts, so the fold updates S from those two alone.
    """

    def term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def state(counts: Column, weight: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), weight.alias("weight"), least.alias("least")
        )

    def recount(before: Column, place: Column, change: int, is_whole: Column) -> Column:
        counts = before["counts"]
        count = F.element_at(before["counts"], place)
        changed = (
            F.slice(counts, 1, place - 1),
            F.array(count + change),
            F.slice(counts, place + 1, len(of.alphabet)),
        )
        weight = before["weight"] - term(count) + term(count + change)
        return state(
            F.concat(*changed),
            weight,
            F.least(before["least"], F.when(is_whole, weight)),
        )

    def least_weight(places: Column) -> Column:
        def slide(window: Column, i: Column) -> Column:
            shrunk = F.when(
                i >= of.window, recount(window, places[i - of.window], -1, F.lit(False))
            ).otherwise(window)
            return let(
                shrunk, lambda rest: recount(rest, places[i], 1, i >= of.window - 1)
            )

        empty = state(
            F.array_repeat(F.lit(0), len(of.alphabet)),
            F.lit(0.0),
            F.lit(None).cast("double"),
        )
        return F.aggregate(index_range(F.size(places)), empty, slide)["least"]

    places_in_alphabet = F.transform(
        F.split(run, ""), lambda character: F.position(character, F.lit(of.alphabet))
    )
    return F.log2(F.lit(of.window)) - let(places_in_alphabet, least_weight) / of.window


def _find_matches(
    text: Column,
    kind: str,
    pattern: str,
    accept: Callable[[Column], Column] | None = None,
) -> Column:
    """Locate the leftmost non-overlapping matches by adding up their lengths and those of the gaps between them."""

    def finding(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        precedence = F.lit(KINDS.index(kind)).alias("precedence")
        located = F.struct(
            start, precedence, end.alias("end"), F.lit(kind).alias("kind")
        )
        return F.when(accept(match), located) if accept else located

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = running_totals(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(F.zip_with(matches, ends, finding))
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate)
