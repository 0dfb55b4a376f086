"""The sales fact table, at a grain of one row per invoice line with a matching header."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tallyhouse.functions.dates import month_key
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.marts.staging import stage
from tallyhouse.marts.tables import (
    DIM_BRANCH,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_ITEM,
    DIM_WAREHOUSE,
    FACT_KEYS,
    FACT_MEASURES,
)
from tallyhouse.operators.edits import MAX_BROADCAST_KEYS
from tallyhouse.operators.frames import repartition_for_write, row_counts
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, MONTH_COLUMN, Table

# Raw columns required to build the fact table.
HEADER_COLUMNS = (
    "invoiceid",
    "transdate",
    "duedate",
    "shipdate",
    "customerid",
    "branchid",
)
LINE_COLUMNS = (
    "detailid",
    "invoiceid",
    "itemid",
    "warehouseid",
    "quantity",
    "unitratio",
    "unitprice",
    "grossamount",
    "salesamount",
)


class DimensionLookup(NamedTuple):
    """Join keys for a dimension lookup: the staged `source` column matches the dimension's `natural_key`."""

    dimension: Table
    source: str
    natural_key: str


DIMENSION_LOOKUPS = {
    "inv_date_id": DimensionLookup(DIM_DATE, "trans_date", "date_day"),
    "due_date_id": DimensionLookup(DIM_DATE, "due_date", "date_day"),
    "ship_date_id": DimensionLookup(DIM_DATE, "ship_date", "date_day"),
    "item_id": DimensionLookup(DIM_ITEM, "item_id", "item_nk"),
    "customer_id": DimensionLookup(DIM_CUSTOMER, "customer_id", "customer_nk"),
    "branch_id": DimensionLookup(DIM_BRANCH, "branch_id", "branch_nk"),
    "warehouse_id": DimensionLookup(DIM_WAREHOUSE, "warehouse_id", "warehouse_nk"),
}


def sales_fact(
    headers: DataFrame,
    lines: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    built_at: datetime | None = None,
    gathered: bool = False,
    keys: Collection[str] = FACT_KEYS,
) -> DataFrame:
    """Build fact rows with a month column from raw headers and lines, repartitioning by it if `gathered` is set.

    A foreign key is null if its dimension has no matching current row or is missing from `dimensions`. Keys not
    listed in `keys` are also null, so reports can skip unused joins. Amounts remain in the invoice currency.
    """
    dimensions_by_key = {
        key: dimensions.get(DIMENSION_LOOKUPS[key].dimension) for key in keys
    }
    headers = stage_headers(headers)
    lines = stage_lines(lines)
    # The customer and item dimensions may be too large to broadcast. Look up the customer only once per header.
    joined = lines.join(
        _with_surrogate_key(
            headers, "customer_id", dimensions_by_key.get("customer_id")
        ),
        "invoice_id",
    )
    joined = _with_surrogate_key(joined, "item_id", dimensions_by_key.get("item_id"))
    return _build_fact_rows(
        repartition_for_write(joined, MONTH_COLUMN) if gathered else joined,
        dimensions_by_key,
        built_at,
    )


def build_fact_from_joined(
    joined: DataFrame,
    dimensions: Mapping[Table, DataFrame],
    built_at: datetime | None = None,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Build month-partitioned `sales_fact` rows from staged lines already joined to headers and repartitioned.

    The rows are shuffled again only if the customer or item count exceeds `max_broadcast_keys`.
    """
    dimensions_by_key = {
        key: dimensions[lookup.dimension] for key, lookup in DIMENSION_LOOKUPS.items()
    }
    counts = row_counts(
        {key: dimensions_by_key[key] for key in ("customer_id", "item_id")}
    )
    for key, count in counts.items():
        joined = _with_surrogate_key(
            joined,
            key,
            dimensions_by_key[key].hint(
                "broadcast" if count <= max_broadcast_keys else "merge"
            ),
        )
    return _build_fact_rows(
        (
            joined
            if max(counts.values()) <= max_broadcast_keys
            else repartition_for_write(joined, MONTH_COLUMN)
        ),
        dimensions_by_key,
        built_at,
    )


def stage_headers(headers: DataFrame) -> DataFrame:
    """Stage the header columns required by the fact table and add the month partition column."""
    return stage(headers.select(*HEADER_COLUMNS), INVOICE).withColumn(
        MONTH_COLUMN, month_key("trans_date")
    )


def stage_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage the line columns required by the fact table, plus any `extra_columns`."""
    return stage(
        lines.select(*LINE_COLUMNS, *extra_columns), INVOICE_DETAIL, *extra_columns
    )


def join_dimension(
    df: DataFrame, dimension: Table, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join `dimension_df`, leaving its columns null for unmatched rows.

    The date dimension has one row per day and is always broadcast. Spark decides by size whether to broadcast others.
    """
    return df.join(
        broadcast(dimension_df) if dimension is DIM_DATE else dimension_df,
        join_key,
        "left",
    )


def _build_fact_rows(
    df: DataFrame,
    dimensions_by_key: Mapping[str, DataFrame | None],
    built_at: datetime | None,
) -> DataFrame:
    # The small dimensions' keys account for half the row size, so add them after the last shuffle.
    for key in (
        "branch_id",
        "warehouse_id",
        "inv_date_id",
        "due_date_id",
        "ship_date_id",
    ):
        df = _with_surrogate_key(df, key, dimensions_by_key.get(key))

    build_timestamp = lit(built_at or datetime.now(UTC))
    return df.select(
        surrogate_key("detail_id").alias("id"),
        col("detail_id").alias("detail_nk"),
        *(col(f"_{key}").alias(key) for key in FACT_KEYS),
        *FACT_MEASURES,
        build_timestamp.alias("created_at"),
        build_timestamp.alias("updated_at"),
        MONTH_COLUMN,
    )


def _with_surrogate_key(
    df: DataFrame, key: str, dimension_df: DataFrame | None
) -> DataFrame:
    """Look up the surrogate key for `key` and add it as column `_<key>`."""
    lookup = DIMENSION_LOOKUPS[key]
    if dimension_df is None:
        return df.withColumn(f"_{key}", lit(None).cast("string"))
    if "is_current" in lookup.dimension.columns:
        dimension_df = dimension_df.filter("is_current")
    key_mapping = dimension_df.select(lookup.natural_key, "id").toDF(
        lookup.source, f"_{key}"
    )
    return join_dimension(df, lookup.dimension, key_mapping, lookup.source)
