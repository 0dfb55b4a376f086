"""Exact frequent itemset mining.

Itemsets are extended one item at a time, and only from frequent itemsets (the Apriori principle), so a basket
is never expanded into all its combinations. Two further optimizations limit the skew from large baskets:

* An itemset in at least `n` baskets must occur in one outside the `n - 1` largest. Those baskets are therefore
  excluded from candidate generation and counted through a per-item bitmask of the ones that contain the item.
* Any other large basket is salted into stripes to spread its work across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    zeroifnull,
)

from tallyhouse.operators.frames import create_local_df
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.scratch import materialize

_MASK_BITS = 63
_ITEMS_PER_STRIPE = 256


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int
) -> list[DataFrame]:
    """Return the itemsets of size 1 to `max_size` found in at least `min_baskets` baskets, one DataFrame per size.

    `basket_items` must have distinct integer (`basket`, `item`) rows and is read several times. The DataFrame for
    size k has the items in ascending order as `item_1` to `item_k`, and their `basket_count`.
    """
    basket_items = basket_items.withColumnRenamed("item", "item_1")
    is_frequent = col("basket_count") >= min_baskets
    levels = [
        materialize(
            basket_items.groupBy("item_1")
            .agg(count("*").alias("basket_count"))
            .filter(is_frequent)
        )
    ]
    occurrences = _separate_largest_baskets(
        basket_items.join(levels[0], "item_1", "left_semi"),
        min(min_baskets - 1, _MASK_BITS),
    )

    basket_count = (count("*") + bit_count(F.max("held_out"))).alias("basket_count")
    for size in range(2, max_size + 1):
        item_cols = [f"item_{position}" for position in range(1, size + 1)]
        candidates = _extend_itemsets(materialize(occurrences), item_cols)
        if size > 2:
            candidates = candidates.join(
                levels[-1].toDF(*item_cols[1:], "basket_count"),
                item_cols[1:],
                "left_semi",
            )
        levels.append(
            materialize(
                candidates.groupBy(*item_cols).agg(basket_count).filter(is_frequent)
            )
        )
        occurrences = candidates.join(levels[-1], item_cols, "left_semi")
    return levels


def _separate_largest_baskets(basket_items: DataFrame, num_largest: int) -> DataFrame:
    """Exclude the `num_largest` largest baskets, and add each item's bitmask and each basket's stripe count."""
    basket_sizes = materialize(
        basket_items.groupBy("basket").agg(count("*").alias("size")).filter("size > 1")
    )
    largest_ids = [
        row.basket
        for row in basket_sizes.orderBy(desc("size"), "basket").take(num_largest)
    ]
    bits = [(basket, 1 << position) for position, basket in enumerate(largest_ids)]
    masks = (
        basket_items.join(
            broadcast(
                create_local_df(
                    basket_items.sparkSession, bits, "basket bigint, bit bigint"
                )
            ),
            "basket",
        )
        .groupBy("item_1")
        .agg(bit_or("bit").alias("mask"))
    )
    remaining = basket_items.join(
        basket_sizes.filter(~col("basket").isin(largest_ids)), "basket"
    )
    return join_aggregate(remaining, masks, ["item_1"], "left").select(
        "basket",
        "item_1",
        zeroifnull("mask").alias("held_out"),
        ceil(col("size") / _ITEMS_PER_STRIPE).cast("int").alias("stripes"),
    )


def _extend_itemsets(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
    """Generate candidates with `item_cols` by joining a basket's frequent itemsets that differ only in the last item."""
    *prefix_cols, last_col, new_col = item_cols
    left = occurrences.withColumn(
        "stripe", explode(sequence(lit(0), col("stripes") - 1))
    )
    right = occurrences.select(
        "basket",
        *prefix_cols,
        pmod(F.hash(last_col), "stripes").alias("stripe"),
        col(last_col).alias(new_col),
        col("held_out").alias("partner_held_out"),
    )
    # The join output is far larger than its input, so force a shuffle even when one side could be broadcast.
    joined = left.join(right.hint("merge"), ["basket", *prefix_cols, "stripe"]).filter(
        col(last_col) < col(new_col)
    )
    return joined.select(
        "basket",
        *item_cols,
        expr("held_out & partner_held_out").alias("held_out"),
        "stripes",
    )
