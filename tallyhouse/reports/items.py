"""Item sales and margin reports. Lines without a header are excluded, as in the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, when

from tallyhouse.functions.money import as_total, multiply_amounts, total
from tallyhouse.operators.ordered import with_running_totals


def item_sales(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute `line_count` and `sales_amount` per `itemid`, including items missing from the catalogue."""
    matched_lines = lines.join(headers, "invoiceid", "left_semi")
    return matched_lines.groupBy("itemid").agg(
        count("*").alias("line_count"), total("salesamount").alias("sales_amount")
    )


def abc_classes(
    headers: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Rank items with positive sales and assign ABC classes by the cumulative share of higher-ranked items."""
    # Use an inner join: Spark would push a semi join below the aggregation, where it shuffles every line.
    items_with_sales = (
        item_sales(headers, lines)
        .filter("sales_amount > 0")
        .join(items.selectExpr("id AS itemid"), "itemid")
        .selectExpr("itemid AS item_nk", "sales_amount", "1 AS items")
    )
    running_sales = col("running_sales_amount")
    total_sales = col("total_sales_amount")

    def is_preceding_share_below(percent: int) -> Column:
        return (running_sales - col("sales_amount")) * 100 < total_sales * percent

    abc_class = when(is_preceding_share_below(a_percent), "A").when(
        is_preceding_share_below(b_percent), "B"
    )
    return with_running_totals(
        items_with_sales,
        [],
        [desc("sales_amount"), "item_nk"],
        ["items", "sales_amount"],
    ).select(
        "item_nk",
        "sales_amount",
        col("running_items").alias("sales_rank"),
        (running_sales.cast("double") / total_sales.cast("double")).alias(
            "cumulative_share"
        ),
        abc_class.otherwise("C").alias("abc_class"),
    )


def margins(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Compute revenue, cost at the current vendor price, and margin per item, in home currency.

    Only lines with both revenue and cost are summed, so a missing cost never inflates the margin.
    """
    line_amounts = (
        lines.join(headers.select("invoiceid", "rate"), "invoiceid")
        .select(
            col("itemid").alias("item_nk"),
            multiply_amounts("salesamount", "rate").alias("revenue"),
            multiply_amounts("quantity", "unitratio").alias("base_quantity"),
        )
        .join(items.selectExpr("id AS item_nk", "vendorprice"), "item_nk")
        .withColumn("cost", multiply_amounts("base_quantity", "vendorprice"))
    )
    is_costed = isnotnull("revenue") & isnotnull("cost")
    item_totals = line_amounts.groupBy("item_nk").agg(
        count("*").alias("line_count"),
        count_if(is_costed).alias("costed_lines"),
        *(
            total(when(is_costed, col(name))).alias(name)
            for name in ("base_quantity", "revenue", "cost")
        ),
    )
    return item_totals.withColumn("margin", as_total(col("revenue") - col("cost")))
