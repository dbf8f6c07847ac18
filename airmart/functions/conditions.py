"""Helpers for combining boolean conditions and making them null-safe."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_true(condition: Column | str) -> Column:
    """Treat a null condition as false, so that negating it selects exactly the remaining rows."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine one or more conditions with OR, as a balanced tree that stays shallow for thousands of conditions."""
    mid = len(conditions) // 2
    return any_of(conditions[:mid]) | any_of(conditions[mid:]) if mid else conditions[0]
