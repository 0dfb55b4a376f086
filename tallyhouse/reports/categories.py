"""Category hierarchies. Links are by name, so a name may have multiple parents, lack a row, or be part of a cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from tallyhouse.functions.money import as_total, sum_columns, sum_or_zero
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.graphs import shortest_paths, roll_up_hierarchy
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.reports.items import item_sales
from tallyhouse.sources.scratch import materialize


def ancestors(categories: DataFrame) -> DataFrame:
    """Return each category's ancestor names with their shortest distance, including its own name at distance 0."""
    ancestor_paths = shortest_paths(_parent_edges(categories))
    parent_ancestors = categories.selectExpr("id", "parentname AS source").join(
        ancestor_paths, "source"
    )
    all_ancestors = union_all(
        [
            categories.selectExpr("id", "name AS ancestor_name", "0 AS distance"),
            categories.selectExpr(
                "id", "parentname AS ancestor_name", "1 AS distance"
            ).dropna(),
            parent_ancestors.selectExpr(
                "id", "target AS ancestor_name", "distance + 1 AS distance"
            ),
        ]
    )
    min_distances = all_ancestors.groupBy("id", "ancestor_name").agg(
        F.min("distance").alias("distance")
    )
    known_names = categories.selectExpr(
        "name AS ancestor_name", "true AS has_row"
    ).distinct()
    return join_aggregate(
        min_distances, known_names, ["ancestor_name"], "left"
    ).selectExpr(
        "id AS category_id",
        "ancestor_name",
        "distance",
        "has_row IS NOT NULL AS has_row",
    )


def category_sales_rollup(
    headers: DataFrame, lines: DataFrame, items: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return each item category's direct sales and its total including descendants. A line counts once per name."""
    direct_sales = materialize(
        item_sales(headers, lines)
        .join(
            items.selectExpr("id AS itemid", "itemcategoryname AS node").dropna(),
            "itemid",
        )
        .groupBy("node")
        .agg(*sum_columns("line_count"), sum_or_zero("sales_amount").alias("sales"))
    )
    totals = roll_up_hierarchy(_parent_edges(categories), direct_sales).toDF(
        "node", "total_lines", "total_sales"
    )
    return totals.join(direct_sales, "node", "left").select(
        col("node").alias("category_name"),
        zeroifnull("line_count").alias("own_lines"),
        "total_lines",
        as_total(zeroifnull("sales")).alias("own_sales"),
        "total_sales",
    )


def _parent_edges(categories: DataFrame) -> DataFrame:
    return categories.selectExpr("name AS source", "parentname AS target")
