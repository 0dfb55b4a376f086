"""Accounts receivable reports. An invoice is open if its outstanding amount is positive, regardless of status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    datediff,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.money import as_total, multiply_amounts, total, sum_or_zero
from tallyhouse.operators.ordered import with_running_totals


def aging(headers: DataFrame, as_of: date) -> DataFrame:
    """Compute the open balance per customer and currency, bucketed by days overdue. Overpayments are not netted."""
    days_overdue = datediff(lit(as_of), "duedate")
    outstanding = col("outstanding")
    buckets = {
        "not_due": days_overdue <= 0,
        "days_1_30": days_overdue.between(1, 30),
        "days_31_60": days_overdue.between(31, 60),
        "days_61_90": days_overdue.between(61, 90),
        "days_over_90": days_overdue > 90,
        "no_due_date": days_overdue.isNull(),
    }
    return (
        headers.filter(outstanding > 0)
        .groupBy("customerid", "currencycode")
        .agg(
            count("*").alias("open_invoices"),
            total(outstanding).alias("total_open"),
            *(
                sum_or_zero(when(in_bucket, outstanding)).alias(name)
                for name, in_bucket in buckets.items()
            ),
        )
    )


def limit_breaches(customers: DataFrame, headers: DataFrame, as_of: date) -> DataFrame:
    """Return the customers whose open invoices exceed an enabled credit limit, by amount or by age.

    Limits are in home currency, so each invoice is converted at its exchange rate; a null rate defaults to 1.
    """

    def exceeds_limit(value_col: str, limit_col: str, enabled_col: str) -> Column:
        return is_true(col(enabled_col) & (col(value_col) > col(limit_col)))

    return (
        headers.filter("outstanding > 0")
        .groupBy(col("customerid").alias("customer_nk"))
        .agg(
            total(multiply_amounts("outstanding", coalesce("rate", lit(1)))).alias(
                "exposure"
            ),
            datediff(lit(as_of), F.min("transdate")).alias("oldest_days"),
        )
        .join(customers.withColumnRenamed("id", "customer_nk"), "customer_nk")
        .select(
            "customer_nk",
            "exposure",
            "oldest_days",
            exceeds_limit(
                "exposure",
                "customerlimitamountvalue",
                enabled_col="customerlimitamount",
            ).alias("over_amount"),
            exceeds_limit(
                "oldest_days", "customerlimitagevalue", enabled_col="customerlimitage"
            ).alias("over_age"),
        )
        .filter("over_amount OR over_age")
    )


def statements(headers: DataFrame) -> DataFrame:
    """List invoices with running billed and outstanding totals per customer and currency.

    Credit notes and overpayments are netted, and a null amount counts as 0. Invoices with a null date sort last.
    """
    partition_cols = ["customerid", "currencycode"]
    entries = headers.filter("customerid IS NOT NULL").select(
        *partition_cols,
        "transdate",
        "invoiceid",
        zeroifnull("totalamount").alias("billed"),
        zeroifnull("outstanding").alias("outstanding"),
    )
    order_cols = [asc_nulls_last("transdate"), "invoiceid"]
    return with_running_totals(
        entries, partition_cols, order_cols, ["billed", "outstanding"]
    ).select(
        *entries.columns,
        as_total("running_billed").alias("billed_to_date"),
        as_total("running_outstanding").alias("balance"),
    )
