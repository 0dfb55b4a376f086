"""Surrogate keys and business codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, greatest, length, lit, lpad, md5

from tallyhouse.functions.columns import ColumnOrName, to_column

# Placeholder for null key components. Keys in existing marts depend on it, so it must not change.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Return the lowercase hex MD5 of the columns as dash-joined strings. Keys are stable across rebuilds."""
    string_cols = (
        coalesce(to_column(col).cast("string"), lit(NULL_KEY_PLACEHOLDER))
        for col in cols
    )
    return md5(concat_ws("-", *string_cols))


def zero_pad(number: ColumnOrName, width: int) -> Column:
    """Left-pad the number with zeros to `width`. Longer numbers are never truncated."""
    text = to_column(number).cast("string")
    return lpad(text, greatest(length(text), lit(width)), "0")
