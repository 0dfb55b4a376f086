"""CSV-based jobs: separate extract and load steps, and manually delivered corrections."""

from __future__ import annotations

from datetime import datetime

from tallyhouse.ingest.landing import (
    read_delivered_batches,
    land_extracts,
    read_interval_batches,
)
from tallyhouse.ingest.runs import MANUAL, WEEKLY, Run, find_run
from tallyhouse.loading.loads import LoadResult, replace_invoices
from tallyhouse.marts.refresh import refresh_fact
from tallyhouse.periods import CALENDAR, Bound, Period
from tallyhouse.plans.weekly import RunResult, apply_run
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import (
    EXTRACT_RUNS,
    EXTRACTED_TABLES,
    INVOICE_DETAIL,
    INVOICE_TABLES,
)


def extract_interval(
    extracts: Dataset,
    landing: Dataset,
    start: Bound,
    end: Bound,
    run_id: int | None = None,
) -> str | None:
    """Write a weekly interval's master data and invoices to the landing zone as CSV for review before loading.

    Returns the validation error, if any. It cannot always be detected from the files alone: a value that does
    not fit its column is written as empty, and a truncated listing leaves the previous files in place.
    """
    run = find_run(
        extracts.read(EXTRACT_RUNS), WEEKLY, Period.parse(start, end), run_id
    )
    with scratch_scope(extracts.spark):
        return land_extracts(extracts, [run], EXTRACTED_TABLES, landing).objection(
            run, *EXTRACTED_TABLES
        )


def load_landed_interval(
    landing: Dataset,
    warehouse: Dataset,
    start: Bound,
    end: Bound,
    calendar: Period = CALENDAR,
) -> RunResult:
    """Load an interval's CSV files from the landing zone and rebuild the marts. Raise if a file is missing."""
    # Use a placeholder run: landed rows carry their own extraction time but no longer identify their run.
    run = Run(run_id=0, interval=Period.parse(start, end), extracted_at=datetime.now())
    with scratch_scope(warehouse.spark):
        return apply_run(
            warehouse,
            read_interval_batches(landing, run, EXTRACTED_TABLES),
            run,
            calendar,
        )


def load_manual_run(
    extracts: Dataset,
    warehouse: Dataset,
    start: Bound,
    end: Bound,
    run_id: int | None = None,
    calendar: Period = CALENDAR,
) -> RunResult:
    """Load the master data and invoice window of a manual delivery, and rebuild the marts."""
    run = find_run(
        extracts.read(EXTRACT_RUNS), MANUAL, Period.parse(start, end), run_id
    )
    with scratch_scope(warehouse.spark):
        return apply_run(
            warehouse,
            read_delivered_batches(extracts, [run], EXTRACTED_TABLES),
            run,
            calendar,
        )


def correct_window(
    extracts: Dataset,
    warehouse: Dataset,
    start: Bound,
    end: Bound,
    run_id: int | None = None,
) -> LoadResult:
    """Load only the invoice window of a manual delivery, and merge its changes into the existing fact table.

    If the job is interrupted between the two steps, run `refresh_fact` over all months to update the fact table.
    """
    run = find_run(
        extracts.read(EXTRACT_RUNS), MANUAL, Period.parse(start, end), run_id
    )
    with scratch_scope(warehouse.spark):
        batches = read_delivered_batches(extracts, [run], INVOICE_TABLES)
        outcome = replace_invoices(warehouse, batches, run)
        if outcome.loaded:
            refresh_fact(warehouse, outcome.months, batches.batch(run, INVOICE_DETAIL))
    return outcome
