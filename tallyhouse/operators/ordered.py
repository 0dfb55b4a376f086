"""Order-dependent computations that avoid moving a whole table or group into a single task.

A SQL window processes each window partition in one task. These operators instead range-partition the rows,
compute within each partition, and carry only a few values across partition boundaries. The ordering passed
to them must have no ties.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize

# Numbered rows are split into blocks of 2 ** _BLOCK_BITS rows.
_BLOCK_BITS = 12


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group in the given order, ranked from 1.

    Spark pushes the limit down to every map task, so a skewed group shuffles only `limit` rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def last_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row of each group in ascending `order`. Tied rows must be exact duplicates."""
    return top_n_per_group(
        df, group_cols, [desc(column) for column in order], 1, "_rank"
    ).drop("_rank")


def with_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add a global, consecutive row number in the given order, starting at 1."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds are sampled and can change on recomputation, so materialize the partitions before reusing them.
    partitioned = materialize(
        sorted_df.withColumns(
            {"_slice": spark_partition_id(), "_id": monotonically_increasing_id()}
        )
    )

    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_id"), count("*")).collect()
    )
    first_numbers = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (index, number - first_id)
        for (index, first_id, _), number in zip(
            partition_stats, first_numbers, strict=False
        )
    ]
    offsets_df = broadcast(
        create_local_df(df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    return partitioned.join(offsets_df, "_slice").select(
        *df.columns, expr("_id + _shift").alias(output_col)
    )


def with_previous_row(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row of the group, or null for the first row."""
    numbered = with_row_number(df, [*group_cols, *order], "_number")
    current_block = shiftright("_number", _BLOCK_BITS)
    next_row_block = shiftright(col("_number") + 1, _BLOCK_BITS)
    # Copy each block's last row into the next block so that lag works across block boundaries.
    blocks = numbered.withColumn(
        "_block", explode(sequence(current_block, next_row_block))
    )
    previous = lag(struct(*columns)).over(
        Window.partitionBy("_block", *group_cols).orderBy("_number")
    )
    return (
        blocks.withColumn("previous", previous)
        .filter(col("_block") == current_block)
        .drop("_number", "_block")
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's inclusive cumulative sum as `running_<measure>` and its group total as `total_<measure>`.

    Sums follow the given order within each group. `group_cols` may be empty. Measures must not be null.
    """
    range_partitioned = df.repartitionByRange(*group_cols, *order)
    partitioned = materialize(
        range_partitioned.withColumns(
            {"_slice": spark_partition_id(), "_all": lit(True)}
        )
    )
    group_keys = list(group_cols) or ["_all"]

    # Compute one subtotal per partition and group.
    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = partitioned.groupBy("_slice", *group_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = subtotals.select(
        "_slice",
        *group_keys,
        count("*").over(group_window).alias("_parts"),
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"_total_{name}") for name in measures),
    )
    # Small enough to broadcast: only the first and last group of a partition can cross its boundaries.
    boundary_offsets = broadcast(offsets.filter("_parts > 1"))

    local_window = Window.partitionBy("_slice", *group_keys)
    running_window = local_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {}
    for name in measures:
        sums[f"running_{name}"] = zeroifnull(f"_before_{name}") + F.sum(name).over(
            running_window
        )
        sums[f"total_{name}"] = coalesce(
            f"_total_{name}", F.sum(name).over(local_window)
        )
    return (
        join_aggregate(partitioned, boundary_offsets, ["_slice", *group_keys], "left")
        .withColumns(sums)
        .select(*df.columns, *sums)
    )


def lower_medians(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Return each group's `size` and exact lower `median`, the value at sorted position ceil(size / 2)."""
    counts = df.groupBy(*group_cols, value).agg(count("*").alias("rows"))
    cumulative_counts = with_running_totals(counts, group_cols, [value], ["rows"])
    median_rows = cumulative_counts.filter(
        "(total_rows + 1) DIV 2 BETWEEN running_rows - rows + 1 AND running_rows"
    )
    return median_rows.select(
        *group_cols, col(value).alias("median"), col("total_rows").alias("size")
    )
