"""Audit queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.audit import customers, integrity, invoices, profile
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import CUSTOMER, INVOICE, INVOICE_DETAIL, RAW_TABLES


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and freshness of every raw table."""
    dataset = Dataset(spark, data_dir)
    return profile.profile_tables(
        {table.name: dataset.read(table) for table in RAW_TABLES}
    )


def lines_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum and maximum number of lines per invoice."""
    return profile.summarize_line_counts(Dataset(spark, data_dir).read(INVOICE_DETAIL))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys, which cause dropped lines or null keys in the fact table."""
    dataset = Dataset(spark, data_dir)
    return integrity.find_orphan_keys(
        {table: dataset.read(table) for table in RAW_TABLES}
    )


def header_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invoices whose header amounts do not reconcile with their lines, and therefore with the fact table."""
    return integrity.find_header_line_mismatches(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL)
    )


def double_billed_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate invoices: same customer, same lines, within a week."""
    return invoices.find_duplicate_invoices(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL)
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in invoice numbering, which indicate invoices missed by the weekly loads."""
    return invoices.find_number_gaps(Dataset(spark, data_dir).read(INVOICE))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag mistyped prices by comparing each line with its item's median price."""
    return invoices.find_price_outliers(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL)
    )


def invoice_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic invoice sample stratified by branch, with weights for estimating totals."""
    return invoices.sample_by_branch(Dataset(spark, data_dir).read(INVOICE))


def customer_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate customer accounts that are transitively linked by shared contact details."""
    return customers.find_duplicate_groups(Dataset(spark, data_dir).read(CUSTOMER))
