"""Exact decimal arithmetic. Amounts never use floating point, and ties round away from zero (HALF_UP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from tallyhouse.functions.columns import ColumnOrName, to_column

AMOUNT_TYPE = "decimal(22,6)"
TOTAL_TYPE = "decimal(38,6)"


def as_amount(value: ColumnOrName) -> Column:
    """Round to the decimal type used for stored amounts. Overflow fails the job."""
    return to_column(value).cast(AMOUNT_TYPE)


def as_total(value: ColumnOrName) -> Column:
    """Round to six decimal places in the wider type that reports use for sums and products."""
    return to_column(value).cast(TOTAL_TYPE)


def multiply_amounts(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two amounts, rounding once to six decimal places."""
    return as_total(to_column(left) * to_column(right))


def valid_exchange_rate() -> Column:
    """Return the invoice's exchange `rate` to home currency if positive, otherwise null."""
    return when(col("rate") > 0, col("rate"))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning null if there are none."""
    return as_total(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the values, treating nulls as 0."""
    return as_total(zeroifnull(F.sum(value)))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column and keep its name, for rolling up pre-aggregated sums or counts."""
    return [F.sum(name).alias(name) for name in names]
