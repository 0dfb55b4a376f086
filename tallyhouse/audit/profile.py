"""Post-load data profiling: row counts, freshness and completeness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.operators.frames import create_local_df, union_all


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and extraction time range of each table, including empty tables."""
    metrics = [
        count("*").alias("row_count"),
        F.min("extractedat").alias("first_extracted"),
        F.max("extractedat").alias("last_extracted"),
    ]
    return union_all(
        df.agg(lit(name).alias("table_name"), *metrics) for name, df in tables.items()
    )


def summarize_line_counts(lines: DataFrame) -> DataFrame:
    """Return one row with the invoice count, line count, and minimum and maximum lines per invoice."""
    line_counts = lines.groupBy("invoiceid").agg(count("*").alias("size"))
    return line_counts.agg(
        count("*").alias("invoice_count"),
        zeroifnull(F.sum("size")).alias("line_count"),
        F.min("size").alias("min_lines"),
        F.max("size").alias("max_lines"),
    )


def profile_columns(views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count and exact distinct count for every column of the given views.

    Each view is scanned once and unpivoted to one narrow row per cell. A `count(DISTINCT)` for each column
    would instead replicate the entire wide row once per column.
    """

    def unpivot_view(name: str, view: DataFrame) -> DataFrame:
        string_df = view.to(
            StructType([StructField(column, StringType()) for column in view.columns])
        )
        return string_df.select(
            lit(name).alias("view_name"), posexplode(array("*")).alias("place", "value")
        )

    column_stats = (
        union_all(unpivot_view(name, view) for name, view in views.items())
        .groupBy("view_name", "place", "value")
        .agg(count("*").alias("rows"))
        .groupBy("view_name", (col("place") + 1).alias("position"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(isnotnull("value"), col("rows"))).alias("filled_rows"),
            count("value").alias("distinct_values"),
        )
    )
    column_metadata = create_local_df(
        column_stats.sparkSession,
        [
            (name, position, column)
            for name, view in views.items()
            for position, column in enumerate(view.columns, start=1)
        ],
        "view_name string, position int, column_name string",
    )
    return column_metadata.join(column_stats, ["view_name", "position"], "left").fillna(
        0
    )
