"""Joins that let adaptive query execution (AQE) broadcast a small side or split a skewed key at runtime."""

from __future__ import annotations

from collections.abc import Sequence
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    expr,
    first,
    floor,
    isnotnull,
    isnull,
    last,
    lit,
    struct,
)

from tallyhouse.functions.columns import ColumnOrName, all_equal, is_true
from tallyhouse.operators.frames import distinct_values, union_all

# Logarithmic buckets per factor of e. At this resolution, all 64-bit keys fit in fewer than 3,000 buckets.
_BANDS_PER_LOG_UNIT = 32
_MAX_RANGES = 8

# Skew threshold: a key with more rows than this is hot and should not be processed by a single task.
_HOT_KEY_ROWS = 20_000


def join_aggregate(
    rows: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join a large DataFrame to `agg_df`, an aggregate grouped by the same keys.

    Spark splits a skewed key only when both sides come directly from a shuffle, and an aggregate that is
    already partitioned by the key is not reshuffled. A null-safe join hashes its keys differently, which
    forces that shuffle and enables the skew join optimization.
    """
    key_aliases = {key: f"_other_{key}" for key in keys}
    return rows.join(
        agg_df.withColumnsRenamed(key_aliases), all_equal(key_aliases.items()), how
    ).drop(*key_aliases.values())


def join_in_order(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an `inner` or `left` join in one shuffle, leaving the result range-partitioned by `keys` for writing.

    A regular join hash-partitions its output, so it takes a second shuffle to write few files. The last key must be
    the parent id. Rows with hot ids use a regular join, which Spark can split. If `parents` has duplicate keys,
    all rows use a regular join, at the cost of that second shuffle.
    """
    parent_id = keys[-1]
    hot_ids = distinct_values(
        rows.groupBy(parent_id).count().filter(col("count") > _HOT_KEY_ROWS), parent_id
    )
    is_hot = is_true(col(parent_id).isin(hot_ids)) if hot_ids else lit(False)

    unskewed_rows = rows.filter(~is_hot)
    unskewed_parents = parents.dropna(subset=list(keys)).filter(~is_hot)
    value_cols = [column for column in parents.columns if column not in keys]
    if unskewed_parents.groupBy(*keys).count().filter(col("count") > 1).isEmpty():
        unioned = union_all(
            [
                unskewed_rows,
                unskewed_parents.select(*keys, struct(*value_cols).alias("_parent")),
            ]
        )
        parent = first("_parent", ignorenulls=True).over(Window.partitionBy(*keys))
        with_parent = (
            unioned.repartitionByRange(*keys)
            .withColumn("_found", parent)
            .filter("_parent IS NULL")
        )
        join_filter = {"inner": isnotnull("_found"), "left": lit(True)}[how]
        joined = with_parent.filter(join_filter).select(*rows.columns, "_found.*")
    else:
        range_partitioned = unskewed_rows.join(
            unskewed_parents, list(keys), how
        ).repartitionByRange(*keys)
        joined = range_partitioned.sortWithinPartitions(*keys).select(
            *rows.columns, *value_cols
        )
    if not hot_ids:
        return joined
    return joined.unionByName(
        rows.filter(is_hot).join(parents.filter(is_hot), list(keys), how)
    )


def build_key_range_filters(batch_df: DataFrame, *keys: str) -> list[Column]:
    """Build one predicate per integer key column, made of a few ranges that cover all its values in the batch.

    Ids increase over time, so these predicates let Parquet statistics skip most historical data. Values are
    bucketed on a log scale so that an outlier, such as one old id or an id of 0, does not widen a range over the rest.
    """
    values = batch_df.unpivot([], list(keys), "name", "value").dropna()
    bucket = floor(_BANDS_PER_LOG_UNIT * asinh("value"))
    ranges = (
        values.groupBy("name", bucket)
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .collect()
    )
    return [
        _in_ranges(
            key, sorted((row.low, row.high) for row in ranges if row.name == key)
        )
        for key in keys
    ]


def filter_by_key_ranges(
    table_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter a large table to the key ranges of a batch. See `build_key_range_filters`."""
    return table_df.filter(*build_key_range_filters(batch_df, key))


def semi_join_on_key(
    table_df: DataFrame, batch_df: DataFrame, key: str, repeat: bool = False
) -> DataFrame:
    """Return the rows of a large table whose integer key occurs in a batch.

    Spark cannot split a skewed key on the batch side. If the batch may have one, set `repeat` to deduplicate its keys.
    """
    keys = batch_df.select(key)
    return join_aggregate(
        filter_by_key_ranges(table_df, keys, key),
        keys.distinct() if repeat else keys,
        [key],
        "left_semi",
    )


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    at: Column,
    valid_from: Column,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Join each row to the latest version of its key that is valid at the row's time, or to nulls if there is none.

    `at` is a date or similarly coarse value in `rows`, which is read twice. `valid_from` is its counterpart in
    `versions` and must be non-decreasing along `order`. The version is resolved once per distinct key and date,
    then joined back on both. Rows are therefore never sorted or compared with every version, and a task holds
    at most a key's dates and versions.
    """
    value_cols = [column for column in versions.columns if column != key]
    dated_rows = rows.withColumn("_at", at)
    changes = versions.filter(isnotnull(key)).withColumns(
        {"_at": valid_from, "_version": struct(*value_cols)}
    )
    events = changes.unionByName(
        dated_rows.select(key, "_at").distinct(), allowMissingColumns=True
    )
    key_window = Window.partitionBy(key).orderBy("_at", isnull("_version"), *order)
    effective_version = last("_version", ignorenulls=True).over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup = (
        events.filter("_at IS NOT NULL")
        .withColumn("_in_force", effective_version)
        .filter("_version IS NULL")
    )
    return join_aggregate(
        dated_rows, lookup.select(key, "_at", "_in_force.*"), [key, "_at"], "left"
    ).drop("_at")


def _in_ranges(key: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate on `key` that covers the sorted ranges, merging them across all but the widest gaps."""
    if not ranges:
        return lit(False)
    gaps = nlargest(
        _MAX_RANGES - 1, pairwise(ranges), key=lambda pair: pair[1][0] - pair[0][1]
    )
    bounds = [
        ranges[0][0],
        *(bound for before, after in sorted(gaps) for bound in (before[1], after[0])),
        ranges[-1][1],
    ]
    return expr(
        " OR ".join(
            f"({key} >= {low} AND {key} <= {high})" for low, high in batched(bounds, 2)
        )
    )
