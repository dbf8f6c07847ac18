"""Array and text expressions that use only built-in functions and scale near-linearly on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMS_PER_BLOCK = 256
_CHARACTERS_PER_BLOCK = 512


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column_name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    The optimizer may otherwise inline a column expression into a lambda, where it is evaluated repeatedly.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, ..., `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array().cast("array<int>")
    )


def total(numbers: Column) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    `aggregate` copies its accumulator array on every append, so the sums are computed in blocks.
    """

    def prefix_sums(initial: Column, block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        block_indices = index_range(F.ceil(F.size(values) / _SUMS_PER_BLOCK))
        return F.transform(
            block_indices,
            lambda i: F.slice(values, i * _SUMS_PER_BLOCK + 1, _SUMS_PER_BLOCK),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        return let(
            prefix_sums(F.lit(0).cast("long"), F.transform(blocks, total)),
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(
                    prefix_sums(offsets[i], block), 2, F.size(block)
                ),
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), accumulate_blocks))


def substrings(text: Column, spans: Column) -> Column:
    """Extract a substring for each (`start`, `end`) struct in `spans`. Offsets are 0-based code points, end exclusive.

    Spark locates a code point by scanning from the start of the string, so the text is first split into blocks.
    """

    def extract_span(span: Column, blocks: Column) -> Column:
        first_block, last_block = (
            (span[field] / _CHARACTERS_PER_BLOCK).cast("int")
            for field in ("start", "end")
        )
        enclosing_text = F.array_join(
            F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
        )
        return F.substr(
            enclosing_text,
            span["start"] % _CHARACTERS_PER_BLOCK + 1,
            span["end"] - span["start"],
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHARACTERS_PER_BLOCK}}}"), 0),
        lambda blocks: F.transform(spans, lambda span: extract_span(span, blocks)),
    )
