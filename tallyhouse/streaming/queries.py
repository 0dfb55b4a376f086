"""Run the streaming jobs over all available data in a directory, writing their tables to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.billing.totals import with_line_summary
from tallyhouse.loading.warehouse import create_scratch_copy
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_DOCS,
    INVOICE_TABLES,
    LIST_PAGES,
)
from tallyhouse.streaming import documents, loads, sales
from tallyhouse.streaming.sinks import run_available_now


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landed weekly interval into a copy of the invoice tables, and summarise every invoice."""
    source = Dataset(spark, data_dir)
    warehouse = create_scratch_copy(source, INVOICE_TABLES)
    run_available_now(
        loads.load_intervals(source.stream(EXTRACT_RUNS), source, warehouse)
    )
    headers = warehouse.read(INVOICE).select(
        "invoiceid", "transdate", "status", "totalamount", "outstanding", "extractedat"
    )
    return with_line_summary(headers, warehouse.read(INVOICE_DETAIL))


def stream_master_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the customer table from streamed pages whenever a new snapshot is complete and valid."""
    source = Dataset(spark, data_dir)
    warehouse = create_scratch_copy(source, [CUSTOMER])
    run_available_now(
        loads.refresh_customers(
            source.stream(LIST_PAGES), source.stream(EXTRACT_RUNS), warehouse
        )
    )
    return warehouse.read(CUSTOMER).select(
        "id",
        "name",
        "categoryname",
        "billcity",
        "termname",
        "customerlimitamountvalue",
        "extractedat",
    )


def stream_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten incoming invoice responses into an append-only line log, processing each response exactly once."""
    target = Dataset.in_scratch(spark, "stream")
    run_available_now(
        documents.log_lines(Dataset(spark, data_dir).stream(INVOICE_DOCS), target)
    )
    return target.read(documents.LINE_LOG)


def stream_customer_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's billed and outstanding amounts as new invoice versions replace old ones."""
    target = Dataset.in_scratch(spark, "stream")
    run_available_now(
        documents.update_balances(Dataset(spark, data_dir).stream(INVOICE_DOCS), target)
    )
    return documents.current_balances(target)


def stream_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when invoices change status between fetches, such as from open to paid."""
    target = Dataset.in_scratch(spark, "stream")
    run_available_now(
        documents.track_status_changes(
            Dataset(spark, data_dir).stream(INVOICE_DOCS), target
        )
    )
    return documents.current_status_changes(target)


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows by joining the header and line streams, regardless of arrival order."""
    source = Dataset(spark, data_dir)
    target = Dataset.in_scratch(spark, "stream")
    run_available_now(
        sales.append_facts(
            source.stream(INVOICE), source.stream(INVOICE_DETAIL), source, target
        )
    )
    return target.read(sales.STREAMED_FACT).select(
        "detail_nk",
        "inv_date_id",
        "item_id",
        "customer_id",
        "branch_id",
        "warehouse_id",
        "quantity",
        "sales_amount",
    )


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly billing totals per branch and currency, including backdated invoices."""
    target = Dataset.in_scratch(spark, "stream")
    run_available_now(
        sales.update_weekly_sales(Dataset(spark, data_dir).stream(INVOICE), target)
    )
    return target.read(sales.WEEKLY_SALES)
