"""Helpers for creating, combining, repartitioning and expanding DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A scan with fewer splits than this is small enough that a shuffle costs less than leaving cores idle.
_SMALL_SCAN_SPLITS = 16

_COPIES_PER_BLOCK = 4096


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Passing them as Arrow gives the planner size statistics."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def distinct_values(rows: DataFrame, *columns: str) -> list[Any]:
    """Collect the sorted, distinct non-null values of low-cardinality columns, such as months or run ids."""
    values = rows.select(explode(array(*columns))).distinct().collect()
    return sorted(value for (value,) in values if value is not None)


def row_counts[K](dfs: Mapping[K, DataFrame]) -> dict[K, int]:
    """Count the rows of each DataFrame in a single query."""
    tagged = union_all(
        df.select(lit(index).alias("place")) for index, df in enumerate(dfs.values())
    )
    counts = dict(tagged.groupBy("place").count().collect())
    return {name: counts.get(index, 0) for index, name in enumerate(dfs)}


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Rebalance a small file scan by `key` before expensive per-row work. Large scans are returned unchanged."""
    return (
        scan.hint("rebalance", key)
        if scan.rdd.getNumPartitions() < _SMALL_SCAN_SPLITS
        else scan
    )


def repartition_for_write(rows: DataFrame, partition_column: str) -> DataFrame:
    """Rebalance rows so that a small partition is written as one file and a large one is split across tasks."""
    return rows.hint("rebalance", partition_column)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the `with` block. Lineage is preserved, so partitions on a lost executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_column_computed_once(
    rows: DataFrame, name: str, expression: Column
) -> DataFrame:
    """Add an expensive column so that downstream filters reuse its value instead of re-evaluating the expression."""
    return rows.withColumn(name, explode(array(expression)))


def repeat_rows(rows: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row `count_column` times, numbering the copies from 1 in `index_column`.

    A count that is null or below 1 produces no rows. Large counts are split into blocks that are exploded in parallel.
    """
    copies = col(count_column)
    block_start = col("_first")
    single_block_df = rows.where(copies.between(1, _COPIES_PER_BLOCK)).withColumn(
        "_first", lit(1)
    )
    multi_block_df = rows.where(copies > _COPIES_PER_BLOCK).withColumn(
        "_first", explode(sequence(lit(1), copies, lit(_COPIES_PER_BLOCK)))
    )
    blocks = single_block_df.unionByName(
        multi_block_df.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    )
    block_end = block_start + least(copies - block_start, lit(_COPIES_PER_BLOCK - 1))
    return blocks.withColumn(
        index_column, explode(sequence(block_start, block_end))
    ).drop("_first")
