"""Streaming jobs that update raw tables as extracts land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import BACKFILL, WEEKLY, Run, list_runs
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.loading.loads import replace_invoices
from tallyhouse.operators.frames import distinct_values, create_local_df, union_all
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    INVOICE_TABLES,
    LIST_PAGES,
    Table,
)
from tallyhouse.streaming.sinks import BATCH_ID_COLUMN, BatchLog, create_batch_sink

ANNOUNCED_RUNS = Table("announced_runs", EXTRACT_RUNS.types, partition=BATCH_ID_COLUMN)
# The latest load attempt for each run: its micro-batch ID and rejection reason, if any.
INTERVAL_LOADS = Table(
    "interval_loads",
    {BATCH_ID_COLUMN: "bigint", "refusal": "string"},
    partition="run_id",
)

PENDING_PAGES = Table(
    "held_customer_pages", LIST_PAGES.types, partition=BATCH_ID_COLUMN
)
PENDING_RUNS = Table(
    "held_customer_runs", EXTRACT_RUNS.types, partition=BATCH_ID_COLUMN
)
# The run ID of the published customer snapshot after each micro-batch; null for the initial snapshot.
PUBLISHED_SNAPSHOTS = Table(
    "published_customer_snapshots", {"run_id": "bigint"}, partition=BATCH_ID_COLUMN
)
INITIAL_CUSTOMER_SNAPSHOT = Table("first_customer_snapshot", CUSTOMER.types)


def load_intervals(
    run_events: DataFrame, extracts: Dataset, warehouse: Dataset
) -> DataStreamWriter:
    """Replace the stored invoices in each weekly run's interval when `run_events` reports that the run has landed.

    The stream carries run events rather than invoices because a load needs its entire interval. Runs are
    applied in ID order. Each backs up the rows it replaces, so when an older run arrives late, the newer
    runs are rolled back and reapplied after it.
    """
    run_log = BatchLog(warehouse, ANNOUNCED_RUNS)
    attempts_table = warehouse.stored(INTERVAL_LOADS).create()

    def get_backup_dataset(run: Run) -> Dataset:
        return Dataset(warehouse.spark, f"{warehouse.folder}/before_runs/{run.run_id}")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_runs = list_runs(run_log.write(batch_id, batch_df), WEEKLY)
        if not new_runs:
            return
        runs = [
            run
            for run in list_runs(run_log.through(batch_id), WEEKLY)
            if run.run_id >= new_runs[0].run_id
        ]
        batches = SavedResponses(extracts, runs, INVOICE_TABLES).batches(
            warehouse.stored(QUARANTINE)
        )
        for run in reversed(runs):
            InvoiceStore(warehouse).take_back(get_backup_dataset(run))
        for run in runs:
            result = replace_invoices(warehouse, batches, run, get_backup_dataset(run))
            attempt_df = create_local_df(
                warehouse.spark, [(batch_id, result.refusal)], INTERVAL_LOADS.schema
            )
            attempts_table.overwrite_partition(run.run_id, attempt_df)

    return create_batch_sink(run_events, warehouse, "load_intervals", process_batch)


def refresh_customers(
    pages: DataFrame, run_events: DataFrame, warehouse: Dataset
) -> DataStreamWriter:
    """Sync the customer table to the latest snapshot that is complete and valid given the pages received so far.

    A run event may arrive before or after its pages. Pages are buffered because a later page can complete or
    invalidate a snapshot. If the published snapshot becomes invalid, the table reverts to the previous valid
    snapshot, or to its initial contents if there is none.
    """
    page_log = BatchLog(warehouse, PENDING_PAGES)
    run_log = BatchLog(warehouse, PENDING_RUNS)
    snapshot_log = BatchLog(warehouse, PUBLISHED_SNAPSHOTS)
    customer_table = warehouse.stored(CUSTOMER)
    initial_snapshot = warehouse.stored(INITIAL_CUSTOMER_SNAPSHOT)
    if not initial_snapshot.is_written():
        initial_snapshot.overwrite(customer_table.read())

    def publish_if_valid(run: Run, batch_id: int) -> bool:
        responses = SavedResponses(
            warehouse, [run], [CUSTOMER], page_log.through(batch_id)
        )
        if not responses.coverage[run, CUSTOMER].is_whole:
            return False
        batches = responses.batches()
        if batches.objection(run, CUSTOMER):
            return False
        customer_table.overwrite(batches.batch(run, CUSTOMER))
        return True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_run_event = isnotnull("run_kind")
        incoming_dfs = [
            page_log.write(batch_id, batch_df.filter(~is_run_event)),
            run_log.write(batch_id, batch_df.filter(is_run_event)),
        ]
        affected_run_ids = distinct_values(union_all(incoming_dfs), "run_id")
        (current_run_id,) = snapshot_log.of(batch_id - 1).agg(F.max("run_id")).first()
        selected_run_id = None
        for run in reversed(list_runs(run_log.through(batch_id), BACKFILL, WEEKLY)):
            # Earlier batches checked the published run and all newer runs, and found only the published one valid.
            already_checked = run.run_id not in affected_run_ids and (
                current_run_id is None or run.run_id >= current_run_id
            )
            if (
                run.run_id == current_run_id
                if already_checked
                else publish_if_valid(run, batch_id)
            ):
                selected_run_id = run.run_id
                break
        if selected_run_id is None and current_run_id is not None:
            customer_table.overwrite(initial_snapshot.read())
        snapshot_log.write(
            batch_id,
            create_local_df(
                warehouse.spark, [(selected_run_id,)], PUBLISHED_SNAPSHOTS.schema
            ),
        )

    combined_stream = union_all(
        [pages.filter(col("entity") == CUSTOMER.entity), run_events]
    )
    return create_batch_sink(
        combined_stream, warehouse, "refresh_customers", process_batch
    )
