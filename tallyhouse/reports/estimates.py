"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    spark_partition_id,
    unix_date,
    when,
)

from tallyhouse.functions.dates import month_start, week_start
from tallyhouse.functions.money import as_amount, as_total
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.sources.tables import Table

WEEKLY_BUYERS = Table(
    "weekly_buyers",
    {
        "branchid": "bigint",
        "week_start": "date",
        "invoice_count": "bigint",
        "buyers": "binary",
    },
)

# 2^14 registers take at most 16 KiB and have a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000
# Number of quantile steps used to rank amounts that tie as doubles. Adds a rank error of at most 0.1% of the ties.
_TIE_STEPS = 500

# With this many counters, the error in an item's count is less than 0.03% of all lines.
_ITEM_COUNTERS = 10_000
_FIRST_LEVEL_MERGE_GROUPS = 1000


def weekly_buyer_sketches(headers: DataFrame) -> DataFrame:
    """Compute the invoice count and a HyperLogLog sketch of `buyers` per branch and week (starting Sunday)."""
    return (
        headers.filter("transdate IS NOT NULL AND customerid IS NOT NULL")
        .groupBy("branchid", week_start("transdate").alias("week_start"))
        .agg(
            count("*").alias("invoice_count"),
            hll_sketch_agg("customerid", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def active_customers(sketches: DataFrame, weeks: int = 13) -> DataFrame:
    """Estimate distinct buyers per branch for each week and the trailing `weeks`, using only the sketches."""
    trailing_window = (
        Window.partitionBy("branchid")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * (weeks - 1), 0)
    )
    return sketches.select(
        "branchid",
        "week_start",
        "invoice_count",
        hll_sketch_estimate("buyers").alias("week_customers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "quarter_customers"
        ),
    )


def invoice_quantiles(
    headers: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the invoice total per month and currency. Each result is an actual invoice total."""
    group_cols = ["month_start", "currencycode"]
    amounts = headers.filter(
        "transdate IS NOT NULL AND totalamount IS NOT NULL"
    ).select(
        month_start("transdate").alias("month_start"), "currencycode", "totalamount"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = approx_percentile(
        col("totalamount").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    group_estimates = amounts.groupBy(*group_cols).agg(estimates.alias("estimates"))
    quantiles = (
        _resolve_quantile_amount(
            get("estimates", index), col("totalamount"), percentile / 100
        ).alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        join_aggregate(amounts, group_estimates, group_cols)
        .groupBy(*group_cols)
        .agg(count("*").alias("invoice_count"), *quantiles)
    )


def _resolve_quantile_amount(
    estimate: Column, amount: Column, probability: float
) -> Column:
    """Build an aggregate that maps the `estimate` of the quantile at `probability` back to a decimal amount.

    Sketches store doubles, so large amounts that differ only in their last digits round to the same value. Their
    rounding residuals are small enough to be sketched without precision loss, and are ranked to break the tie.
    """
    double_amount = amount.cast("double")
    decimal_estimate = as_total(estimate)
    is_tied = double_amount == estimate
    steps = expr(
        f"array({', '.join(f'{step / _TIE_STEPS}D' for step in range(_TIE_STEPS + 1))})"
    )
    residuals = approx_percentile(
        when(is_tied, amount - decimal_estimate), steps, _QUANTILE_ACCURACY
    )
    tie_fraction = (
        count("*") * probability - count_if(double_amount < estimate)
    ) / count_if(is_tied)
    step = least(greatest(F.round(tie_fraction * _TIE_STEPS), lit(0)), lit(_TIE_STEPS))
    return as_amount(F.max(decimal_estimate) + get(residuals, step.cast("int")))


def frequent_items(lines: DataFrame, min_share: float = 0.003) -> DataFrame:
    """Return the items estimated to appear on at least `min_share` of the lines with a non-null `itemid`.

    Sketches are merged in two levels, so that no task has to merge one from every input split.
    """
    sketch = expr(f"approx_top_k_accumulate(itemid, {_ITEM_COUNTERS})")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_ITEM_COUNTERS}), {ceil(2 / min_share)})"
    )
    return (
        lines.filter("itemid IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _FIRST_LEVEL_MERGE_GROUPS)
        .groupBy("merger")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
        # Group by a constant: on empty input, a global aggregate would try to merge zero sketches and fail.
        .groupBy(lit(True))
        .agg(top_items.alias("leaders"), F.sum("lines").alias("total_lines"))
        .select(inline("leaders").alias("itemid", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") >= col("total_lines") * min_share)
    )
