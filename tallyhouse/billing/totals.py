"""Invoice totals computed from invoice lines.

Lines are always aggregated before being joined to headers, so the join is one-to-one no matter how many lines
a single invoice has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from tallyhouse.billing.pricing import balance_due, with_prices
from tallyhouse.functions.money import as_amount, total


def aggregate_lines(lines: DataFrame) -> DataFrame:
    """Return the `line_count` and total `quantity`, `gross_amount` and `sales_amount` per `invoiceid`."""
    return lines.groupBy("invoiceid").agg(
        count("*").alias("line_count"),
        total("quantity").alias("quantity"),
        total("grossamount").alias("gross_amount"),
        total("salesamount").alias("sales_amount"),
    )


def with_line_summary(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `line_count` (0 if there are no lines) and total `sales_amount` to each header."""
    return headers.join(aggregate_lines(lines), "invoiceid", "left").select(
        *headers.columns, zeroifnull("line_count").alias("line_count"), "sales_amount"
    )


def compute_header_totals(
    lines: DataFrame, gross_col: str = "grossamount", sales_col: str = "salesamount"
) -> DataFrame:
    """Return `line_count`, `sub_total` and `total_amount` per `invoiceid`, with amounts at header precision."""
    return lines.groupBy("invoiceid").agg(
        count("*").alias("line_count"),
        as_amount(F.sum(gross_col)).alias("sub_total"),
        as_amount(F.sum(sales_col)).alias("total_amount"),
    )


def sync_totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Recompute header totals and balances from their lines, and add a `synced` flag.

    Headers with no lines keep their existing values. Headers whose line amounts are all null get null totals.
    """
    has_lines = isnotnull("line_count")
    updates = {
        "subtotal": col("sub_total"),
        "totalamount": col("total_amount"),
        "outstanding": balance_due("total_amount"),
    }
    return (
        headers.join(compute_header_totals(lines), "invoiceid", "left")
        .withColumns(
            {
                name: when(has_lines, value).otherwise(col(name))
                for name, value in updates.items()
            }
        )
        .withColumn("synced", has_lines)
        .drop("line_count", "sub_total", "total_amount")
    )


def reprice(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Recompute invoice totals and balances at current list prices, excluding lines with no matching item."""
    matched_lines = lines.join(
        items.selectExpr("id AS itemid", "unitprice AS list_price"), "itemid"
    )
    return (
        compute_header_totals(
            with_prices(matched_lines, "list_price"), "gross_amount", "sales_amount"
        )
        .join(headers.select("invoiceid", "status"), "invoiceid")
        .select(
            "invoiceid",
            col("line_count").alias("priced_lines"),
            "sub_total",
            "total_amount",
            balance_due("total_amount").alias("outstanding"),
        )
    )
