"""Load entry points for a directory of tables. Each load runs on a scratch copy and returns the resulting rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, when

from tallyhouse.billing.totals import with_line_summary
from tallyhouse.functions.columns import is_true
from tallyhouse.ingest.batches import Batches
from tallyhouse.ingest.landing import (
    read_delivered_batches,
    land_records,
    read_landed_batches,
)
from tallyhouse.ingest.responses import read_master_snapshots
from tallyhouse.ingest.runs import MANUAL, Run, list_runs
from tallyhouse.loading import loads, preview
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.loading.warehouse import import_tables, create_scratch_copy
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.periods import Bound, Period, parse_day
from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize, scratch_scope

# Code and amount columns used to spot-check loaded master rows, where available.
_SPOT_CHECK_COLUMNS = {
    tables.CUSTOMER: ["customerno AS code", "customerlimitamountvalue AS amount"],
    tables.ITEM: ["upcno AS code", "unitprice AS amount"],
    tables.WAREHOUSE: ["zipcode AS code"],
}


def load_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the five master tables from each manual run's CSV snapshots, skipping the run if any is invalid."""
    warehouse = _replay_manual_runs(
        Dataset(spark, data_dir), tables.MASTER_TABLES, loads.refresh_masters
    )
    master_rows = union_all(
        warehouse.read(table)
        .selectExpr("id", "name", "extractedat", *_SPOT_CHECK_COLUMNS.get(table, ()))
        .withColumn("entity", lit(table.entity))
        for table in tables.MASTER_TABLES
    )
    return master_rows.select("entity", "id", "name", "code", "amount", "extractedat")


def load_invoice_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the invoices and lines in each manual run's date window from its CSV files."""
    warehouse = _replay_manual_runs(
        Dataset(spark, data_dir), tables.INVOICE_TABLES, loads.replace_invoices
    )
    header_columns = ["transdate", "printedtime", "totalamount", "extractedat"]
    headers = warehouse.read(tables.INVOICE).select("invoiceid", *header_columns)
    lines = warehouse.read(tables.INVOICE_DETAIL).select(
        "invoiceid", "detailid", "quantity", "salesamount"
    )
    # Use a left join plus an anti join, since a full outer join cannot split a skewed invoice key.
    empty_invoices = join_aggregate(
        headers, lines.select("invoiceid").distinct(), ["invoiceid"], "left_anti"
    )
    return union_all([lines.join(headers, "invoiceid", "left"), empty_invoices]).select(
        "invoiceid",
        "detailid",
        isnotnull("extractedat").alias("has_header"),
        *header_columns,
        "quantity",
        "salesamount",
    )


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest fetched version of each invoice into the stored tables by key."""
    source = Dataset(spark, data_dir)
    warehouse = create_scratch_copy(source, tables.INVOICE_TABLES)
    upserted_ids = loads.upsert_documents(warehouse, source.read(tables.INVOICE_DOCS))
    action = when(isnull("extractedat"), "inserted").otherwise("updated")
    actions = upserted_ids.join(
        source.read(tables.INVOICE), "invoiceid", "left"
    ).select("invoiceid", action.alias("action"))
    headers = (
        warehouse.read(tables.INVOICE)
        .join(actions, "invoiceid", "left")
        .select(
            "invoiceid", "action", "transdate", "status", "totalamount", "outstanding"
        )
        .fillna({"action": "kept"})
    )
    return with_line_summary(headers, warehouse.read(tables.INVOICE_DETAIL))


def scan_date_range(
    spark: SparkSession,
    data_dir: str,
    start: Bound = "2025-11-24",
    end: Bound = "2026-01-06",
) -> DataFrame:
    """Partition invoices and lines by invoice month, then read a date range using partition pruning."""
    period = Period.parse(start, end)
    headers, lines = InvoiceStore(
        create_scratch_copy(Dataset(spark, data_dir), tables.INVOICE_TABLES)
    ).read_period(period)
    return with_line_summary(
        headers.selectExpr("invoiceid", "transdate", "customerid", "totalamount"), lines
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    start: Bound = "2024-01-01",
    end: Bound = "2024-12-31",
) -> DataFrame:
    """Delete the invoices in a period together with their lines, and return the remaining rows."""
    period = Period.parse(start, end)
    warehouse = create_scratch_copy(Dataset(spark, data_dir), tables.INVOICE_TABLES)
    InvoiceStore(warehouse).purge(period)
    return union_all(
        warehouse.read(table)
        .select(lit(table.entity), table.key, "invoiceid", amount_column)
        .toDF("entity", "row_id", "invoiceid", "amount")
        for table, amount_column in (
            (tables.INVOICE, "totalamount"),
            (tables.INVOICE_DETAIL, "salesamount"),
        )
    )


def window_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the late, deleted, redated and edited invoices for a reload of each manual run's window."""
    source = Dataset(spark, data_dir)
    batches = read_delivered_batches(
        source,
        list_runs(source.read(tables.EXTRACT_RUNS), MANUAL),
        tables.INVOICE_TABLES,
    )
    return preview.header_changes(source.read(tables.INVOICE), batches)


def master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows added, removed or edited by refreshing each master table from its latest valid snapshot."""
    source = Dataset(spark, data_dir)
    batches = read_master_snapshots(source, *tables.MASTER_TABLES)

    def diff_latest_snapshot(table: tables.RawTable) -> DataFrame:
        stored = source.read(table)
        runs = batches.valid_runs(table)
        return preview.snapshot_changes(
            stored, batches.batch(runs[-1], table) if runs else stored, table
        )

    return union_all(diff_latest_snapshot(table) for table in tables.MASTER_TABLES)


def assign_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each invoice to the weekly load intervals that contain it, to identify which weeks to rerun."""
    return preview.weekly_intervals(Dataset(spark, data_dir).read(tables.INVOICE))


def _replay_manual_runs(
    source: Dataset,
    target_tables: Sequence[tables.RawTable],
    load_fn: Callable[[Dataset, Batches, Run], loads.LoadResult],
) -> Dataset:
    """Land the manual runs as CSV files, apply them in order to a scratch copy of the tables, and return the copy."""
    runs = list_runs(source.read(tables.EXTRACT_RUNS), MANUAL)
    warehouse = Dataset.in_scratch(source.spark, "warehouse")

    def land_and_read() -> Batches:
        landing = Dataset.in_scratch(source.spark, "landing")
        land_records(
            source.read(tables.LANDED_CSV),
            [run.run_id for run in runs],
            target_tables,
            landing,
        )
        return read_landed_batches(landing, runs, target_tables)

    with scratch_scope(source.spark):
        batches, _ = run_concurrently(
            source.spark,
            [land_and_read, lambda: import_tables(source, warehouse, target_tables)],
        )
        for run in runs:
            load_fn(warehouse, batches, run)
    return warehouse
