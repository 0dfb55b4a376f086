"""Quarantine table for unparseable input, so that bad records do not block valid ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.sources.tables import Table

# `source_id` is the page or response id. `position` is the 1-based array index, or 0 if not applicable.
QUARANTINE = Table(
    "quarantine",
    {"kind": "string", "source_id": "bigint", "position": "int", "text": "string"},
    partition="run_id",
    key="source_id",
)


def to_quarantine_rows(
    df: DataFrame,
    kind: str,
    source_column: str,
    text_column: str,
    position_column: str | None = None,
) -> DataFrame:
    """Project `df` onto the quarantine schema with the given `kind`. Requires a `run_id` column."""
    return df.select(
        lit(kind), source_column, position_column or lit(0), text_column, "run_id"
    ).toDF(*QUARANTINE.columns, "run_id")
