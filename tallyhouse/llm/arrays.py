"""Column expressions for per-document arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    floor,
    lit,
    log2,
    sequence,
    size,
    transform,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would recompute it per use, or per element in a lambda."""
    return transform(array(value), body)[0]


def drop_first(values: Column, count: int) -> Column:
    """Return the array without its first `count` elements."""
    return F.slice(values, count + 1, size(values))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers.

    Each pass doubles the offset (Hillis-Steele scan). Appending to an array per element would take quadratic time.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(lit(2), step).cast("int")
        shifted = F.slice(concat(array_repeat(lit(0), offset), acc), 1, size(acc))
        return zip_with(acc, shifted, combine)

    def scan(numbers: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(numbers) + 1))), numbers, scan_step
        )

    return let(values, scan)
