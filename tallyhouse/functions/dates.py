"""Date expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    extract,
    lit,
    month,
    next_day,
    replace,
    trunc,
    weekofyear,
    year,
)

from tallyhouse.functions.columns import ColumnOrName, to_column
from tallyhouse.periods import Period

# Month partition key for rows with a null date.
NULL_MONTH_KEY = 0


def in_period(date_col: ColumnOrName, period: Period) -> Column:
    """Check whether the date falls within the period; null for a null date."""
    return to_column(date_col).between(period.start, period.end)


def week_start(date_col: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return next_day(date_sub(date_col, 7), "Sunday")


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def month_key(date_col: ColumnOrName) -> Column:
    """Return the month as a yyyymm integer, the partition key of stored tables."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(NULL_MONTH_KEY)).cast(
        "bigint"
    )


def month_index(date_col: ColumnOrName) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def iso_week(date_col: ColumnOrName) -> Column:
    """Return the ISO year and week as a yyyyww integer, e.g. 202601 for 2025-12-31."""
    return extract(lit("YEAROFWEEK"), date_col) * 100 + weekofyear(date_col)


def format_yyyymmdd(date_col: ColumnOrName) -> Column:
    """Format the date as a yyyymmdd string."""
    return replace(to_column(date_col).cast("string"), lit("-"))
