"""Sales journal entries for the general ledger accounts assigned in the item catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, zeroifnull

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.money import (
    multiply_amounts,
    total,
    sum_or_zero,
    valid_exchange_rate,
)

_JOURNAL_COLUMNS = (
    "account_role, account_no, currencycode, debit, credit, open_lines, open_amount"
)
_JOURNAL_ENTRY_EXPRS = (
    "'receivable', NULL, NULL, revenue, NULL, NULL, NULL",
    "'sales', salesglaccountno, NULL, NULL, revenue, NULL, NULL",
    "'cogs', cogsglaccountno, NULL, cost, NULL, NULL, NULL",
    "'inventory', inventoryglaccountno, NULL, NULL, cost, NULL, NULL",
    "'unconverted', NULL, currencycode, NULL, NULL, if(is_converted, NULL, lines), billed",
    "'uncosted', NULL, NULL, NULL, NULL, if(is_converted AND cost IS NULL, lines, NULL), revenue",
)


def sales_journal(headers: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Compute monthly debits and credits per account in home currency, to reconcile with the general ledger.

    Revenue is debited to `receivable` and credited to the item's `sales` account. Cost, at the current vendor
    price, is debited to its `cogs` account and credited to its `inventory` account, so each month balances.
    Receivables and items without an account are posted with a null `account_no`.

    Two more roles report unposted lines in `open_lines` and `open_amount`. `unconverted` lines have no positive
    exchange rate and post neither revenue nor cost; their sales are reported in the original `currencycode`.
    `uncosted` lines post revenue but lack a quantity, unit ratio or vendor price; their revenue is reported.
    """
    rates = headers.select(
        "invoiceid", "transdate", "currencycode", valid_exchange_rate().alias("rate")
    )
    base_quantity = multiply_amounts("quantity", "unitratio")
    item_totals = (
        lines.join(rates, "invoiceid")
        .groupBy(
            month_start("transdate").alias("month_start"),
            col("itemid").alias("id"),
            isnotnull("rate").alias("is_converted"),
            when(isnull("rate"), col("currencycode")).alias("currencycode"),
            base_quantity.isNotNull().alias("has_quantity"),
        )
        .agg(
            count("*").alias("lines"),
            total("salesamount").alias("billed"),
            total(multiply_amounts("salesamount", "rate")).alias("revenue"),
            total(base_quantity).alias("base_quantity"),
        )
        .join(items, "id", "left")
        .withColumn(
            "cost",
            when(col("is_converted"), multiply_amounts("base_quantity", "vendorprice")),
        )
    )
    return (
        item_totals.selectExpr(
            "month_start",
            f"stack({len(_JOURNAL_ENTRY_EXPRS)}, {', '.join(_JOURNAL_ENTRY_EXPRS)}) AS ({_JOURNAL_COLUMNS})",
        )
        .filter("debit IS NOT NULL OR credit IS NOT NULL OR open_lines IS NOT NULL")
        .groupBy("month_start", "account_role", "account_no", "currencycode")
        .agg(
            sum_or_zero("debit").alias("debit"),
            sum_or_zero("credit").alias("credit"),
            zeroifnull(F.sum("open_lines")).alias("open_lines"),
            sum_or_zero("open_amount").alias("open_amount"),
        )
    )
