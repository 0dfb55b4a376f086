"""Billing queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallyhouse.billing import codes, headers, lines, pricing, totals
from tallyhouse.operators.frames import union_all
from tallyhouse.periods import Bound, parse_day
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    CUSTOMER,
    INVOICE,
    INVOICE_DETAIL,
    ITEM,
    ITEM_CATEGORY,
    WAREHOUSE,
    Table,
)

SYNCED_INVOICE = Table("synced_invoice", {**INVOICE.types, "synced": "boolean"})


def invoice_age(
    spark: SparkSession, data_dir: str, as_of: Bound = "2026-03-01"
) -> DataFrame:
    """Recompute each invoice's age as of a reporting date, since the stored age is fixed at extraction time."""
    return headers.compute_invoice_ages(
        Dataset(spark, data_dir).read(INVOICE), parse_day(as_of)
    )


def apply_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each invoice's payment term, due date and planned ship date from its customer's terms."""
    return headers.derive_payment_terms(
        *Dataset(spark, data_dir).read_all(INVOICE, CUSTOMER)
    )


def attach_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each invoice with its customer's current name and home branch."""
    return headers.lookup_customer_details(
        *Dataset(spark, data_dir).read_all(INVOICE, CUSTOMER)
    )


def outstanding_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each invoice's outstanding balance from its status and total."""
    invoices = Dataset(spark, data_dir).read(INVOICE)
    return invoices.select(
        "invoiceid", "status", pricing.balance_due("totalamount").alias("balance")
    )


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive gross and discounted amounts for every line from its quantity, unit price and line number."""
    priced_lines = pricing.with_prices(Dataset(spark, data_dir).read(INVOICE_DETAIL))
    return priced_lines.select(
        "detailid", "discount_percent", "gross_amount", "sales_amount"
    )


def route_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each invoice line to a warehouse by its branch's routing rule."""
    return lines.route_lines(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, WAREHOUSE)
    )


def expand_lines(
    spark: SparkSession, data_dir: str, count_rule: str = "2 + pmod(invoiceid, 4)"
) -> DataFrame:
    """Explode each invoice header into numbered line slots, with the count computed per header."""
    slots = lines.explode_line_slots(
        Dataset(spark, data_dir).read(INVOICE), expr(count_rule)
    )
    return slots.select(
        "invoiceid", "line_no", "slot_count", "invoicenumber", "branchid"
    )


def enrich_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich invoice lines with current item, category and warehouse master data."""
    return lines.with_master_details(
        *Dataset(spark, data_dir).read_all(
            INVOICE_DETAIL, ITEM, ITEM_CATEGORY, WAREHOUSE
        )
    )


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all invoice lines without gaps, in invoice and line order."""
    return lines.assign_global_line_numbers(
        Dataset(spark, data_dir).read(INVOICE_DETAIL)
    )


def assign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate business codes for items, customers and invoices from a prefix and a zero-padded key."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        codes.with_code(
            dataset.read(table)
            .select(lit(table.entity), table.key)
            .toDF("entity", "id"),
            "id",
            code_format,
        )
        for table, code_format in codes.CODE_FORMATS.items()
    )


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each invoice's line amounts before and after discounts."""
    return totals.compute_header_totals(Dataset(spark, data_dir).read(INVOICE_DETAIL))


def sync_header_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the headers with totals and outstanding balances recomputed from their lines."""
    synced_table = Dataset.in_scratch(spark, "billing").stored(SYNCED_INVOICE)
    synced_table.overwrite(
        totals.sync_totals(*Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL))
    )
    return synced_table.read().select(
        "invoiceid", "subtotal", "totalamount", "outstanding", "synced"
    )


def reprice_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice invoices at current list prices, recomputing line discounts, totals and outstanding balances."""
    return totals.reprice(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, ITEM)
    )
