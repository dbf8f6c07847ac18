"""Ordered per-key computations that stay parallel under key skew.

A plain window sends all rows of a key to one task. Here each key's rows are split into *slices* (ranges of the ordering
column), and windows run within slices. Dependencies across slice boundaries are handled in one of three ways:

- `with_lookback` replicates the rows just before a boundary into the next slice, for windows with a short lookback.
- `merge_slice_boundaries` groups the first and last rows of a key's slices together, for adjacent rows at any distance.
- `with_prior_slices_aggregate` carries one aggregate per slice forward, for running totals.

Results equal those of the plain window for every slice width.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airmart.functions.instants import DAY_S, HOUR_S
from airmart.functions.numbers import zero_if_null
from airmart.scratch import materialize
from airmart.session import SHUFFLE_PARTITIONS

SLICE = "slice_no"
MAX_SLICE_S = 2 * HOUR_S
MIN_DEFAULT_SLICE_S = HOUR_S // 2
OFFSETS_PER_SLICE = 32_768

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
PRECEDING_FRAME = (Window.unboundedPreceding, -1)

_SAMPLE_FRACTION = 0.001
_MIN_SAMPLED_ROWS = 100


@dataclass(frozen=True)
class Ordering:
    """Partition keys, sort column and slice widths for a sliced window.

    Rows are partitioned by the non-null `keys` and ordered by the integer or timestamp column `by`, which must be
    unique per key. A slice spans `slice_width` units or seconds of that column, or `crowded_width` if the first key
    has one of the skewed values listed in `crowded`.
    """

    keys: tuple[str, ...]
    by: str
    slice_width: int
    crowded: tuple[str, ...] = ()
    crowded_width: int = 1

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify a slice."""
        return [*self.keys, SLICE]

    @property
    def within_slice(self) -> WindowSpec:
        """The window over the rows of a slice."""
        return Window.partitionBy(*self.slice_keys).orderBy(self.by)

    @property
    def across_slices(self) -> WindowSpec:
        """The window over a key's slices, for data with one row per slice."""
        return Window.partitionBy(*self.keys).orderBy(SLICE)

    def slice_number(self, ahead: int = 0) -> Column:
        """Return the slice number for a row's ordering value plus the offset `ahead`."""
        width = F.when(
            self.is_crowded(), min(self.crowded_width, self.slice_width)
        ).otherwise(self.slice_width)
        return F.floor((col(self.by).cast("long") + ahead) / width)

    def is_crowded(self) -> Column:
        """Return whether a row's key is skewed and therefore uses narrow slices."""
        return col(self.keys[0]).isin(*self.crowded) if self.crowded else F.lit(False)

    def is_short(self, lookback: int) -> bool:
        """Return whether `with_lookback` would replicate at most about half of the rows for this `lookback`."""
        return 2 * lookback <= self.slice_width

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the column `SLICE`."""
        return rows.withColumn(SLICE, self.slice_number())

    def previous_row(self, rows: DataFrame) -> Column:
        """Return the non-key columns of the preceding row in the slice as a struct, or null for the first row."""
        return F.lag(
            F.struct(*(name for name in rows.columns if name not in self.keys))
        ).over(self.within_slice)


def time_ordering(rows: DataFrame, key: str, timestamp_col: str) -> Ordering:
    """Build a timestamp ordering whose slices should each fit in a shuffle partition if `rows` covers a week.

    Narrow slices cost a second shuffle, so they are used only for skewed keys, detected by sampling `rows`. Each skewed
    key fills more partitions than there are wide slices in a week, which bounds the number of such keys.
    """
    target_width = max(
        7 * DAY_S // int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS)), 1
    )
    if target_width >= MIN_DEFAULT_SLICE_S:
        return Ordering((key,), timestamp_col, min(target_width, MAX_SLICE_S))
    counts = rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    skew_threshold = F.greatest(
        counts.agg(F.sum("count")).scalar() * (target_width / MAX_SLICE_S),
        F.lit(_MIN_SAMPLED_ROWS),
    )
    skewed_keys = tuple(
        key_value
        for key_value, _ in counts.filter(col("count") > skew_threshold).collect()
    )
    return Ordering((key,), timestamp_col, MAX_SLICE_S, skewed_keys, target_width)


def offset_ordering(*keys: str) -> Ordering:
    """Build an ordering by message offset."""
    return Ordering(keys, "message_offset", OFFSETS_PER_SLICE)


def with_lookback(
    rows: DataFrame, ordering: Ordering, lookback: int, **window_cols: Column
) -> DataFrame:
    """Add `SLICE` and columns computed over `ordering.within_slice`, with at least `lookback` units of history."""
    own_slice = ordering.slice_number()
    replicated_df = rows.withColumn(
        SLICE, F.explode(F.sequence(own_slice, ordering.slice_number(ahead=lookback)))
    )
    return replicated_df.withColumns(window_cols).filter(col(SLICE) == own_slice)


def merge_slice_boundaries(sliced_df: DataFrame, is_boundary: Column) -> DataFrame:
    """Move rows matching `is_boundary` into one shared slice per key. Each slice must have only a few such rows."""
    return sliced_df.withColumn(SLICE, F.when(~is_boundary, col(SLICE)))


def with_previous(rows: DataFrame, ordering: Ordering, lookback: int) -> DataFrame:
    """Add `SLICE` and the key's `previous` row, which may be null if it is more than `lookback` units earlier."""
    return _apply_by_slice_width(
        rows,
        ordering,
        lookback,
        wide=lambda df: with_lookback(
            df, ordering, lookback, previous=ordering.previous_row(rows)
        ),
        narrow=lambda df: ordering.sliced(
            _lag_across_slices(df, ordering, keep=F.lit(True))
        ),
    )


def consecutive_pairs(
    rows: DataFrame, ordering: Ordering, condition: Column
) -> DataFrame:
    """Pair each row with its key's `previous` row, at any distance, and return the pairs that satisfy `condition`."""
    return _lag_across_slices(rows, ordering, keep=condition).filter(
        col("previous").isNotNull() & condition
    )


def with_prior_slices_aggregate(
    sliced_df: DataFrame,
    ordering: Ordering,
    slice_agg: Column,
    merge_fn: Callable[[str], Column],
    name: str,
) -> DataFrame:
    """Add the column `name`: `slice_agg` combined by `merge_fn` over the key's earlier slices, or null if none exist.

    `sliced_df` is read twice, so it should be materialized or cached.
    """
    slice_aggs_df = sliced_df.groupBy(*ordering.slice_keys).agg(slice_agg.alias(name))
    prior_aggs_df = slice_aggs_df.withColumn(
        name, merge_fn(name).over(ordering.across_slices.rowsBetween(*PRECEDING_FRAME))
    )
    return sliced_df.join(prior_aggs_df, ordering.slice_keys)


def with_preceding_max(
    rows: DataFrame, ordering: Ordering, value: str, name: str
) -> DataFrame:
    """Add the column `name`: the maximum `value` over the key's earlier rows, else null. Reads `rows` twice."""
    max_in_slice = F.max(value).over(
        ordering.within_slice.rowsBetween(*PRECEDING_FRAME)
    )
    prior_max_df = with_prior_slices_aggregate(
        ordering.sliced(rows), ordering, F.max(value), F.max, name
    )
    return prior_max_df.select(
        *rows.columns, F.greatest(col(name), max_in_slice).alias(name)
    )


def with_recent_max(
    rows: DataFrame, ordering: Ordering, lookback: int, value: str, name: str
) -> DataFrame:
    """Like `with_preceding_max`, but rows more than `lookback` units earlier may be ignored."""
    max_in_slice = F.max(value).over(
        ordering.within_slice.rowsBetween(*PRECEDING_FRAME)
    )
    return _apply_by_slice_width(
        rows,
        ordering,
        lookback,
        wide=lambda df: with_lookback(
            df, ordering, lookback, **{name: max_in_slice}
        ).drop(SLICE),
        narrow=lambda df: with_preceding_max(materialize(df), ordering, value, name),
    )


def exact_medians(rows: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute the exact `median` of the integer column `ordering.by` for each key. Ties are allowed here."""
    value_counts_df = ordering.sliced(rows.groupBy(*ordering.keys, ordering.by).count())
    slice_sizes_df = value_counts_df.groupBy(*ordering.slice_keys).agg(
        F.sum("count").alias("size")
    )
    slice_offsets_df = slice_sizes_df.select(
        *ordering.slice_keys,
        zero_if_null(
            F.sum("size").over(ordering.across_slices.rowsBetween(*PRECEDING_FRAME))
        ).alias("in_earlier_slices"),
        F.sum("size").over(Window.partitionBy(*ordering.keys)).alias("total"),
    )
    smaller_count = col("in_earlier_slices") + zero_if_null(
        F.sum("count").over(ordering.within_slice.rowsBetween(*PRECEDING_FRAME))
    )
    lower_median = F.max(F.when(2 * col("smaller") < col("total"), col(ordering.by)))
    upper_median = F.max(F.when(2 * col("smaller") <= col("total"), col(ordering.by)))
    return (
        value_counts_df.join(slice_offsets_df, ordering.slice_keys)
        .withColumn("smaller", smaller_count)
        .groupBy(*ordering.keys)
        .agg(((lower_median + upper_median) / 2).alias("median"))
    )


def _apply_by_slice_width(
    rows: DataFrame, ordering: Ordering, lookback: int, wide: Callable, narrow: Callable
) -> DataFrame:
    """Apply `wide` to the rows whose slices are wide relative to `lookback`, and `narrow` to the rest."""
    if not ordering.is_short(lookback):
        return narrow(rows)
    if not ordering.crowded:
        return wide(rows)
    return wide(rows.filter(~ordering.is_crowded())).unionByName(
        narrow(rows.filter(ordering.is_crowded()))
    )


def _lag_across_slices(rows: DataFrame, ordering: Ordering, keep: Column) -> DataFrame:
    """Add the column `previous`. Non-boundary rows that do not match `keep` are dropped before the second shuffle."""
    previous = ordering.previous_row(rows)
    lagged_df = ordering.sliced(rows).withColumns(
        {
            "previous": previous,
            "closes_slice": F.lead(ordering.by).over(ordering.within_slice).isNull(),
        }
    )
    is_boundary = col("previous").isNull() | col("closes_slice")
    merged_df = merge_slice_boundaries(
        lagged_df.filter(is_boundary | keep), is_boundary
    )
    return merged_df.select(
        *rows.columns, F.coalesce("previous", previous).alias("previous")
    )
