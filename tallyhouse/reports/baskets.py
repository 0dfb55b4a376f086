"""Market basket analysis. A basket is the set of items purchased on one invoice, excluding return lines."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.sources.scratch import materialize


def find_item_pairs(lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return the item pairs that co-occur in at least `min_baskets` baskets, with their confidence and lift."""
    basket_items, total_baskets = _get_basket_items(lines)
    frequent_items, pairs = find_frequent_itemsets(
        basket_items, min_baskets, max_size=2
    )
    confidence = col("together") / col("baskets_a")
    return (
        pairs.toDF("item_a", "item_b", "together")
        .join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
        .withColumns(
            {
                "confidence": confidence,
                "lift": confidence * total_baskets / col("baskets_b"),
            }
        )
    )


def find_bundles(
    lines: DataFrame,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 5000),
    max_size: int = 4,
) -> DataFrame:
    """Return the itemsets of up to `max_size` items that meet both the `min_baskets` and `min_support` thresholds."""
    basket_items, total_baskets = _get_basket_items(lines)
    levels = find_frequent_itemsets(
        basket_items, max(min_baskets, ceil(total_baskets * min_support)), max_size
    )
    return union_all(
        itemsets.select(
            concat_ws(",", *itemsets.columns[:size]).alias("item_set"),
            lit(size).alias("set_size"),
            "basket_count",
            (col("basket_count") / total_baskets).alias("support"),
        )
        for size, itemsets in enumerate(levels, start=1)
    )


def _get_basket_items(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (`basket`, `item`) rows and the number of baskets."""
    purchases = lines.filter("quantity > 0 AND itemid IS NOT NULL")
    basket_items = materialize(
        purchases.selectExpr("invoiceid AS basket", "itemid AS item").distinct()
    )
    return basket_items, basket_items.select("basket").distinct().count()
