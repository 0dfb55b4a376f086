"""The backfill job: append historical data to the raw tables without deleting rows or building marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.ingest.batches import Batches
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import BACKFILL, Run, find_run
from tallyhouse.loading.invoices import InvoiceStore
from tallyhouse.loading.loads import append_batches, count_stored_keys
from tallyhouse.loading.warehouse import create_tables
from tallyhouse.operators.frames import create_local_df, row_counts
from tallyhouse.periods import Bound, Period
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import (
    EXTRACT_RUNS,
    EXTRACTED_TABLES,
    INVOICE_TABLES,
    MASTER_TABLES,
)

REPORT_SCHEMA = "entity string, status string, batch_rows bigint, colliding_keys bigint, stored_rows bigint, refusal string"


def backfill_range(
    extracts: Dataset,
    warehouse: Dataset,
    start: Bound,
    end: Bound,
    run_id: int | None = None,
) -> DataFrame:
    """Append the master data and invoices extracted for a date range, creating the raw tables if needed.

    Returns the report from `append_run`. Raises if the bounds are invalid or the range was never extracted.
    """
    run = find_run(
        extracts.read(EXTRACT_RUNS), BACKFILL, Period.parse(start, end), run_id
    )
    create_tables(warehouse)
    with scratch_scope(warehouse.spark):
        batches = SavedResponses(extracts, [run], EXTRACTED_TABLES).batches(
            warehouse.stored(QUARANTINE)
        )
        return append_run(warehouse, batches, run)


def append_run(warehouse: Dataset, batches: Batches, run: Run) -> DataFrame:
    """Append a run's valid batches that do not collide with existing keys, and return a report row per table.

    A failed batch does not block the others, but headers and lines are `loaded` or `failed` together.
    """
    # Recover any interrupted append first, so that its keys are counted in both tables or in neither.
    InvoiceStore(warehouse).recover()
    collision_counts = count_stored_keys(warehouse, batches, run)
    table_groups = [INVOICE_TABLES, *((table,) for table in MASTER_TABLES)]
    outcomes = run_concurrently(
        warehouse.spark,
        [
            partial(append_batches, warehouse, batches, run, tables, collision_counts)
            for tables in table_groups
        ],
    )
    stored_counts = row_counts(
        {table: warehouse.read(table) for table in EXTRACTED_TABLES}
    )
    report = [
        (
            table.entity,
            "loaded" if outcome.loaded else "failed",
            batches.check(run, table).batch_rows,
            collision_counts[table],
            stored_counts[table],
            outcome.refusal,
        )
        for tables, outcome in zip(table_groups, outcomes, strict=True)
        for table in tables
    ]
    return create_local_df(warehouse.spark, report, REPORT_SCHEMA)
