"""Rules that enrich invoice headers with age, payment terms and customer details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    datediff,
    greatest,
    lit,
    pmod,
    regexp_extract,
)

from tallyhouse.functions.columns import all_equal

DEFAULT_TERM_DAYS = 14
MAX_SHIPPING_LAG_DAYS = 3

_NET_TERM_PATTERN = r"^Net (\d{1,3})\z"


def compute_invoice_ages(headers: DataFrame, as_of: date) -> DataFrame:
    """Return each invoice's age in days, plus a clamped age that is 0 for future or null dates."""
    age_days = datediff(lit(as_of), "transdate")
    return headers.select(
        "invoiceid",
        age_days.alias("age_days"),
        greatest(age_days, lit(0)).alias("clamped_age_days"),
    )


def derive_payment_terms(
    headers: DataFrame,
    customers: DataFrame,
    default_days: int = DEFAULT_TERM_DAYS,
    max_lag_days: int = MAX_SHIPPING_LAG_DAYS,
) -> DataFrame:
    """Derive each invoice's payment term and due date from its customer's `Net n` term, plus a planned ship date.

    Other terms and unknown customers fall back to `default_days`. Ship dates are distributed by invoice id over
    the `max_lag_days` days after the invoice date.
    """
    net_days = regexp_extract("termname", _NET_TERM_PATTERN, 1).try_cast("int")
    customer_terms = customers.select(
        col("id").alias("customerid"), net_days.alias("net_days")
    )
    term_days = coalesce("net_days", lit(default_days))
    return headers.join(customer_terms, "customerid", "left").select(
        "invoiceid",
        term_days.alias("term_days"),
        concat(lit("Net "), term_days).alias("payment_term_name"),
        date_add("transdate", term_days).alias("due_date"),
        date_add(
            "transdate", 1 + pmod("invoiceid", lit(max_lag_days)).cast("int")
        ).alias("ship_date"),
    )


def lookup_customer_details(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Look up the current name and home branch for invoices of known customers, flagging headers that differ."""
    current_details = customers.selectExpr(
        "id AS customerid",
        "name AS customer_name",
        "branchid AS branch_id",
        "branchname AS branch_name",
    )
    is_unchanged = all_equal(
        [
            ("customer_name", "customername"),
            ("branch_id", "branchid"),
            ("branch_name", "branchname"),
        ]
    )
    return headers.join(current_details, "customerid").select(
        "invoiceid", *current_details.columns, (~is_unchanged).alias("changed")
    )
