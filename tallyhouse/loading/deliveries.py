"""Load individual CSV files, created manually or by other tools, using their headers to identify columns."""

from __future__ import annotations

import logging
from datetime import datetime

from tallyhouse.ingest.landing import read_file_batch
from tallyhouse.ingest.runs import Run
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.loading.loads import LoadResult, count_stored_keys
from tallyhouse.operators.frames import create_local_df
from tallyhouse.periods import Period
from tallyhouse.sources.csv_files import InvalidHeaderError
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import INVOICE_TABLES, MASTER_TABLES, RawTable

log = logging.getLogger(__name__)


def load_csv_file(
    warehouse: Dataset, table: RawTable, path: str, loaded_at: datetime
) -> LoadResult:
    """Append a CSV file, or a directory of part files, to a raw table, creating the table if needed.

    Columns are matched by header name, ignoring order and case. Missing columns are null, except `extractedat`,
    which defaults to `loaded_at`; defaults do not apply to empty fields. The whole file is validated first. If it
    has an unknown column, a malformed record, an invalid value, or a duplicate or already stored key, nothing is
    written. The rejection reason is logged and returned so that the caller can continue with the next file.
    """
    spark = warehouse.spark
    _prepare_table(warehouse, table)
    run = Run(
        run_id=0,
        interval=Period(loaded_at.date(), loaded_at.date()),
        extracted_at=loaded_at,
    )
    with scratch_scope(spark):
        try:
            batches = read_file_batch(spark, path, table, run)
        except InvalidHeaderError as error:
            return _reject_file(path, str(error))
        if rejection_reason := batches.objection(run, table):
            return _reject_file(path, rejection_reason)
        if stored_key_count := count_stored_keys(warehouse, batches, run)[table]:
            return _reject_file(
                path, f"{table.entity}: {stored_key_count} keys are stored"
            )
        batch_df = batches.batch(run, table)
        if table in INVOICE_TABLES:
            invoice_dfs = (
                (
                    batch_df
                    if target is table
                    else create_local_df(spark, [], target.schema)
                )
                for target in INVOICE_TABLES
            )
            return LoadResult(months=InvoiceStore(warehouse).append(*invoice_dfs))
        warehouse.stored(table).append(batch_df)
        return LoadResult()


def _prepare_table(warehouse: Dataset, table: RawTable) -> None:
    """Recover from interrupted writes before creating any missing tables."""
    AtomicPartitionRewrite(warehouse, *MASTER_TABLES).finish()
    InvoiceStore(warehouse).recover()
    for required_table in INVOICE_TABLES if table in INVOICE_TABLES else [table]:
        warehouse.stored(required_table).create()


def _reject_file(path: str, reason: str) -> LoadResult:
    log.warning("%s refused: %s", path, reason)
    return LoadResult(refusal=reason)
