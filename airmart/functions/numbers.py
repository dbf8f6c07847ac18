"""Numeric helpers for range checks, rounding and order-independent sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, a double lacks the precision for rounding to two decimals.
_MAX_ROUNDABLE = 1e13


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or(value: Column, default: float) -> Column:
    """Replace null, NaN and infinities with `default`."""
    return F.when(is_finite(value), value).otherwise(default)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def quantize(value: Column, step: float, linear_limit: float) -> Column:
    """Round to the nearest number of steps, switching to log2 bins for magnitudes above `linear_limit`."""
    magnitude = F.abs(value)
    log_bin = linear_limit / step + F.ceil(F.log2(magnitude / linear_limit))
    return (
        F.signum(value)
        * F.when(magnitude <= linear_limit, F.rint(magnitude / step)).otherwise(log_bin)
        + 0.0
    )


def two_decimals(value: Column) -> Column:
    """Round to two decimals, half away from zero, avoiding the built-in function's per-row BigDecimal."""
    magnitude = F.abs(value)
    return F.when(
        magnitude < _MAX_ROUNDABLE,
        F.signum(value) * F.floor(magnitude * 100 + 0.5) / 100,
    ).otherwise(value)


def to_hundredths(value: Column) -> Column:
    """Convert a value to hundredths, removing floating-point error.

    Readings with two decimals become whole numbers. Their sums are exact, so the mean is deterministic regardless
    of how the rows are split across tasks and batches.
    """
    return F.rint(value * 1e10) / 1e8


def mean_of_hundredths(total: Column, count: Column, *, rounded: bool) -> Column:
    """Return the mean in original units from a `to_hundredths` sum; if `rounded`, round half up to two decimals."""
    mean = total / count
    return (F.round(mean) if rounded else mean) / 100


def rounded_percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded half up to two decimals, or null if `total` is 0."""
    return F.round(F.try_divide(part * 1e4, total)) / 100
