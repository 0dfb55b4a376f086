"""Item recommendations based on the purchases of customers with the same favourite item.

Customers are grouped by their most frequently purchased item. An item's score for a customer is the fraction of
that group who bought it, smoothed towards the fraction among all customers. Smaller groups are smoothed more.
The model has at most one row per purchase, regardless of basket size or item popularity.

Candidates are the group's top N items and the global top N items, where N is the number of items the customer has
bought plus the number of recommendations requested. This gives the same ranking as scoring the full catalogue.

Joins use explicit strategy hints. Otherwise Spark would underestimate the candidate lists (exploded from a small
customer file) and the model (stored in highly compressed files), and collect them on the driver for a broadcast.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, min_by, struct

from tallyhouse.operators.frames import repeat_rows, union_all
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.operators.ordered import (
    with_row_number,
    with_running_totals,
    top_n_per_group,
)
from tallyhouse.sources.scratch import materialize

# Smoothing pseudo-count: each group is treated as having this many extra members who buy like the average customer.
PRIOR_GROUP_SIZE = 50


def recommend(
    headers: DataFrame, lines: DataFrame, cutoff: date, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` items not yet purchased as of `cutoff`, for each customer with a purchase before it."""
    past_invoices = headers.filter(
        isnotnull("customerid") & (col("transdate") < cutoff)
    ).select("invoiceid", "customerid")
    purchases = lines.filter("itemid IS NOT NULL AND quantity > 0").join(
        past_invoices.hint("merge"), "invoiceid"
    )
    purchase_counts = materialize(
        purchases.groupBy("customerid", "itemid").agg(count("*").alias("times"))
    )
    customers, item_popularity, group_rankings = fit_preferences(purchase_counts)

    candidate_ranks = repeat_rows(
        customers.withColumn("places", col("items_bought") + top_n), "places", "place"
    )
    candidates = [
        candidate_ranks.join(group_rankings.hint("merge"), ["favourite", "place"]),
        candidate_ranks.join(item_popularity.hint("shuffle_hash"), "place").withColumn(
            "score", _smoothed_score(lit(0))
        ),
        purchase_counts,
    ]
    grouped = union_all(candidates).groupBy("customerid", "itemid")
    unpurchased = grouped.agg(
        F.max("score").alias("score"), F.max("times").alias("times")
    ).filter("times IS NULL")
    ranked = top_n_per_group(
        unpurchased, ["customerid"], [desc("score"), "itemid"], top_n, "item_rank"
    )
    return ranked.select("customerid", "item_rank", "itemid", "score")


def fit_preferences(
    purchase_counts: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the model from purchase counts (`times`) per customer and item.

    Returns three DataFrames: each customer's `favourite` item and group size (`members`); each item's `share` of
    all customers and popularity rank (`place`); and the `score` and rank (`place`) of each group's purchased items.
    """
    favourite = min_by("itemid", struct(-col("times"), "itemid")).alias("favourite")
    customers = materialize(
        purchase_counts.groupBy("customerid").agg(
            favourite, count("*").alias("items_bought")
        )
    )
    item_shares = purchase_counts.groupBy("itemid").agg(
        (count("*") / max(customers.count(), 1)).alias("share")
    )
    item_popularity = with_row_number(item_shares, [desc("share"), "itemid"], "place")

    group_sizes = customers.groupBy("favourite").agg(count("*").alias("members"))
    customers = materialize(
        join_aggregate(customers, group_sizes.hint("shuffle_hash"), ["favourite"])
    )
    buyer_counts = (
        purchase_counts.join(customers.hint("merge"), "customerid")
        .groupBy("favourite", "members", "itemid")
        .count()
    )
    scores = buyer_counts.join(item_popularity.hint("shuffle_hash"), "itemid").select(
        "favourite",
        "itemid",
        _smoothed_score(col("count")).alias("score"),
        lit(1).alias("rows"),
    )
    ranked = with_running_totals(
        scores, ["favourite"], [desc("score"), "itemid"], ["rows"]
    )
    return (
        customers,
        item_popularity,
        ranked.selectExpr("favourite", "itemid", "score", "running_rows AS place"),
    )


def _smoothed_score(buyers_in_group: Column) -> Column:
    return (buyers_in_group + PRIOR_GROUP_SIZE * col("share")) / (
        col("members") + PRIOR_GROUP_SIZE
    )
