"""Referential integrity and reconciliation checks for the raw tables, which have no enforced foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tallyhouse.billing.totals import aggregate_lines
from tallyhouse.operators.frames import union_all
from tallyhouse.sources import tables
from tallyhouse.sources.tables import RawTable

ROUNDING_TOLERANCE = Decimal("0.01")


class ForeignKey(NamedTuple):
    source: RawTable
    column: str
    target: RawTable
    target_column: str = "id"


FOREIGN_KEYS = (
    ForeignKey(tables.INVOICE_DETAIL, "invoiceid", tables.INVOICE, "invoiceid"),
    ForeignKey(tables.INVOICE_DETAIL, "itemid", tables.ITEM),
    ForeignKey(tables.INVOICE_DETAIL, "warehouseid", tables.WAREHOUSE),
    ForeignKey(tables.INVOICE, "customerid", tables.CUSTOMER),
    ForeignKey(tables.INVOICE, "branchid", tables.BRANCH),
    ForeignKey(tables.CUSTOMER, "branchid", tables.BRANCH),
    ForeignKey(tables.CUSTOMER, "categoryname", tables.CUSTOMER_CATEGORY, "name"),
    ForeignKey(tables.ITEM, "itemcategoryname", tables.ITEM_CATEGORY, "name"),
)


def find_orphan_keys(raw_dfs: Mapping[RawTable, DataFrame]) -> DataFrame:
    """Return each foreign key value that is missing from its referenced table, with its row count."""

    def find_orphans(fk: ForeignKey) -> DataFrame:
        fk_values = (
            raw_dfs[fk.source]
            .select(fk.column)
            .toDF("value")
            .filter("value IS NOT NULL")
        )
        return (
            fk_values.groupBy("value")
            .agg(count("*").alias("row_count"))
            .join(
                raw_dfs[fk.target].select(fk.target_column).toDF("value"),
                "value",
                "left_anti",
            )
            .withColumn("source_column", lit(f"{fk.source.name}.{fk.column}"))
            .selectExpr(
                "source_column", "CAST(value AS string) AS missing_value", "row_count"
            )
        )

    return union_all(find_orphans(fk) for fk in FOREIGN_KEYS)


def find_header_line_mismatches(
    headers: DataFrame, lines: DataFrame, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return invoices with no header, no lines, or header amounts that do not match their line totals."""

    def amounts_differ(left_col: str, right_col: str) -> Column:
        return coalesce(
            F.abs(col(left_col) - col(right_col)) > tolerance,
            isnull(left_col) != isnull(right_col),
        )

    mismatch_type = (
        when(isnull("has_header"), "no_header")
        .when(isnull("line_count"), "no_lines")
        .when(amounts_differ("subtotal", "line_gross"), "subtotal")
        .when(amounts_differ("totalamount", "line_sales"), "total")
    )
    line_totals = aggregate_lines(lines).withColumnsRenamed(
        {"gross_amount": "line_gross", "sales_amount": "line_sales"}
    )
    return (
        headers.withColumn("has_header", lit(True))
        .join(line_totals, "invoiceid", "full")
        .select(
            "invoiceid",
            mismatch_type.alias("problem"),
            "subtotal",
            "totalamount",
            "line_gross",
            "line_sales",
        )
        .filter("problem IS NOT NULL")
    )
