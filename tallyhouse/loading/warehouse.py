"""Initialize a warehouse directory, either empty or from existing raw tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.tables import (
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_TABLES,
    MASTER_TABLES,
    RAW_TABLES,
    RawTable,
)


def create_tables(warehouse: Dataset) -> None:
    """Recover any interrupted master table refresh, then create the missing raw tables."""
    AtomicPartitionRewrite(warehouse, *MASTER_TABLES).finish()
    for table in RAW_TABLES:
        warehouse.stored(table).create()


def import_tables(
    source: Dataset, warehouse: Dataset, tables: Sequence[RawTable] = RAW_TABLES
) -> None:
    """Copy raw tables from `source`, partitioning invoices by month. Headers and lines are always copied together."""
    if source.folder == warehouse.folder:
        raise ValueError("a warehouse cannot be imported from its own folder")
    AtomicPartitionRewrite(warehouse, *MASTER_TABLES).finish()

    def copy_table(table: RawTable) -> None:
        warehouse.stored(table).overwrite(source.read(table))

    tasks = [
        partial(copy_table, table) for table in tables if table not in INVOICE_TABLES
    ]
    if not set(tables).isdisjoint(INVOICE_TABLES):
        tasks.insert(
            0,
            lambda: InvoiceStore(warehouse).fill(
                source.read(INVOICE), source.read(INVOICE_DETAIL)
            ),
        )
    run_concurrently(warehouse.spark, tasks)


def create_scratch_copy(
    source: Dataset, tables: Sequence[RawTable] = RAW_TABLES
) -> Dataset:
    """Copy the tables into a scratch warehouse for a dry run of a load."""
    warehouse = Dataset.in_scratch(source.spark, "warehouse")
    import_tables(source, warehouse, tables)
    return warehouse
