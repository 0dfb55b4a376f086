"""Customer dashboard reports: summaries, top items, RFM scores and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    negative,
    zeroifnull,
)

from tallyhouse.functions.dates import in_period, month_index, month_start
from tallyhouse.functions.money import as_total, sum_columns, total, sum_or_zero
from tallyhouse.operators.ordered import with_running_totals, top_n_per_group
from tallyhouse.periods import Period
from tallyhouse.sources.scratch import materialize

_SCORE_LEVELS = 5


def customer_summaries(
    customers: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Summarize activity, sales, distinct items and open balance per customer, including those without invoices."""
    invoice_stats = headers.groupBy("customerid").agg(
        count("*").alias("invoice_count"),
        F.min("transdate").alias("first_date"),
        F.max("transdate").alias("last_date"),
        total("outstanding").alias("outstanding"),
    )
    purchase_stats = (
        _purchases_by_item(headers, lines)
        .groupBy("customerid")
        .agg(
            count("itemid").alias("item_count"),
            *sum_columns("line_count", "gross_amount", "sales_amount"),
        )
    )
    metric_cols = (
        "line_count",
        "item_count",
        "gross_amount",
        "sales_amount",
        "outstanding",
    )
    return (
        customers.selectExpr(
            "id AS customerid", "name AS customer_name", "categoryname AS category_name"
        )
        .join(invoice_stats, "customerid", "left")
        .join(purchase_stats, "customerid", "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("invoice_count", *metric_cols)}
        )
        .withColumnRenamed("customerid", "customer_nk")
        .select(
            "customer_nk",
            "customer_name",
            "category_name",
            "invoice_count",
            "first_date",
            "last_date",
            *metric_cols,
        )
    )


def top_items_by_customer(
    headers: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    limit: int = 5,
) -> DataFrame:
    """Return each customer's top `limit` items by sales, excluding customers and items not in the master data."""
    matched_headers = headers.join(
        customers.selectExpr("id AS customerid"), "customerid", "left_semi"
    )
    item_names = items.selectExpr("id AS itemid", "name AS item_name")
    purchases = _purchases_by_item(matched_headers, lines).join(item_names, "itemid")
    return top_n_per_group(
        purchases, ["customerid"], [desc("sales_amount"), "itemid"], limit, "item_rank"
    ).selectExpr(
        "customerid AS customer_nk",
        "item_rank",
        "itemid AS item_nk",
        "item_name",
        "line_count",
        "sales_amount",
    )


def rfm_metrics(headers: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` value for each customer with an invoice up to `as_of`."""
    return (
        headers.filter(isnotnull("customerid") & (col("transdate") <= as_of))
        .groupBy("customerid")
        .agg(
            datediff(lit(as_of), F.max("transdate")).alias("recency_days"),
            count("*").alias("frequency"),
            sum_or_zero("totalamount").alias("monetary"),
        )
    )


def rfm_scores(headers: DataFrame, as_of: date) -> DataFrame:
    """Score each of the `rfm_metrics` from 1 to 5 by the fraction of customers with a strictly worse value.

    Scores are computed from a histogram of the values, so ties always get the same score.
    """
    metrics = materialize(rfm_metrics(headers, as_of))
    # The input to each score. Recency is negated so that higher is always better.
    score_inputs = {
        "r_score": as_total(negative("recency_days")),
        "f_score": as_total("frequency"),
        "m_score": as_total("monetary"),
    }
    histogram = (
        metrics.withColumns(score_inputs)
        .unpivot([], list(score_inputs), "measure", "value")
        .groupBy("measure", "value")
        .agg(count("*").alias("customers"))
    )
    customers_below = col("running_customers") - col("customers")
    score = (1 + _SCORE_LEVELS * customers_below / col("total_customers")).cast("int")
    cumulative_counts = with_running_totals(
        histogram, ["measure"], ["value"], ["customers"]
    )
    scores = materialize(
        cumulative_counts.select("measure", "value", score.alias("score"))
    )

    scored = metrics
    for name, value in score_inputs.items():
        score_lookup = scores.filter(col("measure") == name).select(
            "value", col("score").alias(name)
        )
        scored = (
            scored.withColumn("value", value).join(score_lookup, "value").drop("value")
        )
    return scored


def cohort_retention(headers: DataFrame, period: Period) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by their first purchase month within the period."""
    active_months = (
        headers.filter(isnotnull("customerid") & in_period("transdate", period))
        .groupBy("customerid", month_start("transdate").alias("month"))
        .agg(count("*").alias("invoices"))
    )
    activity = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customerid"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(
            count("*").alias("active_customers"),
            F.sum("invoices").alias("invoice_count"),
        )
    )
    # Every customer in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        "invoice_count",
    ).withColumn("retention", col("active_customers") / col("cohort_size"))


def _purchases_by_item(headers: DataFrame, lines: DataFrame) -> DataFrame:
    return (
        lines.join(headers.select("invoiceid", "customerid"), "invoiceid")
        .groupBy("customerid", "itemid")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("grossamount").alias("gross_amount"),
            sum_or_zero("salesamount").alias("sales_amount"),
        )
    )
