"""Rules that generate, number, route and enrich invoice lines."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    when,
)

from tallyhouse.operators.frames import repeat_rows
from tallyhouse.operators.ordered import with_row_number


class WarehouseRoute(NamedTuple):
    """Warehouse ids for a branch's even-numbered lines and for all its other lines."""

    even: int
    other: int

    def warehouse_id(self) -> Column:
        return when(expr("seq % 2 = 0"), self.even).otherwise(self.other)


BRANCH_ROUTES = {
    1: WarehouseRoute(1, 2),
    2: WarehouseRoute(3, 3),
    3: WarehouseRoute(4, 4),
    4: WarehouseRoute(5, 5),
}
DEFAULT_ROUTE = WarehouseRoute(6, 6)


def explode_line_slots(headers: DataFrame, count_expr: Column) -> DataFrame:
    """Explode each header into rows with `line_no` from 1 to `slot_count`, as computed by `count_expr`.

    A header whose count is null or less than 1 produces no rows.
    """
    return repeat_rows(
        headers.withColumn("slot_count", count_expr.cast("int")),
        "slot_count",
        "line_no",
    )


def assign_global_line_numbers(lines: DataFrame) -> DataFrame:
    """Assign global row numbers from 1, ordered by invoice and line number with `detailid` as the tiebreaker."""
    order_cols = ["invoiceid", asc_nulls_last("seq"), "detailid"]
    return with_row_number(
        lines.select("detailid", "invoiceid", "seq"), order_cols, "line_number"
    )


def route_lines(
    headers: DataFrame,
    lines: DataFrame,
    warehouses: DataFrame,
    routes: Mapping[int, WarehouseRoute] = BRANCH_ROUTES,
    default_route: WarehouseRoute = DEFAULT_ROUTE,
) -> DataFrame:
    """Route each line to a warehouse by branch, flagging lines whose recorded warehouse differs."""
    route_exprs = [
        when(col("branchid") == branch_id, route.warehouse_id())
        for branch_id, route in routes.items()
    ]
    routed_lines = lines.join(
        headers.select("invoiceid", "branchid"), "invoiceid"
    ).withColumn(
        "routed_warehouse_id",
        coalesce(*route_exprs, default_route.warehouse_id()).cast("bigint"),
    )
    # Small enough to broadcast: at most two rows per route.
    used_warehouses = warehouses.filter(
        col("id").isin(*{*default_route}.union(*routes.values()))
    )
    warehouse_names = broadcast(
        used_warehouses.selectExpr(
            "id AS routed_warehouse_id", "name AS routed_warehouse_name"
        )
    )
    is_rerouted = ~equal_null("warehouseid", "routed_warehouse_id")
    return routed_lines.join(warehouse_names, "routed_warehouse_id", "left").select(
        "detailid", "branchid", *warehouse_names.columns, is_rerouted.alias("rerouted")
    )


def with_master_details(
    lines: DataFrame, items: DataFrame, categories: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Enrich lines with current item, category and warehouse details, dropping lines that do not match all three.

    Items join to categories by name, which is not unique, so a line fans out to one row per matching category.
    """
    item_catalog = items.selectExpr(
        "id AS itemid",
        "no AS item_no",
        "name AS item_name",
        "unit1name AS unit_name",
        "unitprice AS list_price",
        "itemcategoryname",
    ).join(
        categories.selectExpr("id AS item_category_id", "name AS itemcategoryname"),
        "itemcategoryname",
    )
    return (
        lines.join(item_catalog, "itemid")
        .join(
            warehouses.selectExpr("id AS warehouseid", "name AS warehouse_name"),
            "warehouseid",
        )
        .select(
            "detailid",
            "item_category_id",
            "invoiceid",
            "item_no",
            "item_name",
            "unit_name",
            "list_price",
            "warehouse_name",
            "quantity",
        )
    )
