"""Column predicates."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, equal_null, lit

type ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return the condition with null treated as false."""
    return to_column(condition).eqNullSafe(True)


def all_equal(pairs: Iterable[tuple[str, str]]) -> Column:
    """Check that every column pair is equal using null-safe equality, so the result is never null."""
    return reduce(and_, (equal_null(left, right) for left, right in pairs))


def in_range(value: ColumnOrName, low: int | None, high: int | None) -> Column:
    """Check whether the value is within the inclusive bounds; false if `low` is None (an empty range)."""
    return lit(False) if low is None else to_column(value).between(low, high)
