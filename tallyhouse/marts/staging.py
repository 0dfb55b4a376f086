"""Staging layer: the raw tables with analyst-friendly column names. Rows and values are unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import RAW_TABLES, RawTable


def stage(df: DataFrame, table: RawTable, *passthrough_columns: str) -> DataFrame:
    """Rename raw columns to their staging names, except `passthrough_columns`. `df` may omit some of the table's columns."""
    staged_names = {field.name: field.staged_name for field in table.fields} | {
        name: name for name in passthrough_columns
    }
    return df.toDF(*(staged_names[column] for column in df.columns))


def view_name(table: RawTable) -> str:
    return f"stg_{table.name.removeprefix('raw_')}"


def publish_views(raw: Dataset) -> list[str]:
    """Create or replace a temporary view over each raw table, and return the view names."""
    for table in RAW_TABLES:
        stage(raw.read(table), table).createOrReplaceTempView(view_name(table))
    return [view_name(table) for table in RAW_TABLES]
