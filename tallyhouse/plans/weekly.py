"""The weekly job: refresh the master data, replace one interval of invoices, and rebuild the marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from tallyhouse.functions.money import TOTAL_TYPE
from tallyhouse.ingest.batches import Batches
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import WEEKLY, Run, find_run, list_runs
from tallyhouse.loading.invoices import Invoices
from tallyhouse.loading.loads import LoadResult, refresh_masters, replace_invoices
from tallyhouse.loading.warehouse import create_tables, import_tables
from tallyhouse.marts.joined import JoinedLines
from tallyhouse.marts.star import build_marts, publish_star, write_star
from tallyhouse.marts.tables import FACT_SALES
from tallyhouse.operators.frames import distinct_values, create_local_df, row_counts
from tallyhouse.periods import CALENDAR, Bound, Period
from tallyhouse.session import use_high_compression, disable_codegen, run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import is_smaller_than
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    EXTRACTED_TABLES,
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_DOCS,
    INVOICE_TABLES,
    ITEM,
    LIST_PAGES,
    RawTable,
    Table,
)

# Codegen produces hundreds of classes during a catch-up. Below this input size, compiling costs more than it saves.
_CODEGEN_MIN_BYTES = 2 << 20

_ROW_COUNT_TABLES = {
    "customer_rows": CUSTOMER,
    "item_rows": ITEM,
    "invoice_rows": INVOICE,
    "line_rows": INVOICE_DETAIL,
}

# One row per run processed by `catch_up`, with post-load row counts. Fact metrics are null unless it was rebuilt.
RUN_LOG = Table(
    "weekly_run_log",
    {
        "masters_loaded": "boolean",
        "invoices_loaded": "boolean",
        **dict.fromkeys([*_ROW_COUNT_TABLES, "fact_rows"], "bigint"),
        "fact_sales_amount": TOTAL_TYPE,
        "refusals": "string",
    },
    partition="run_id",
)


@dataclass(frozen=True)
class RunResult:
    """The results of a run's master data and invoice loads."""

    masters: LoadResult
    invoices: LoadResult

    @property
    def marts_rebuilt(self) -> bool:
        return self.masters.loaded and self.invoices.loaded

    @property
    def refusals(self) -> str | None:
        return (
            "; ".join(filter(None, [self.masters.refusal, self.invoices.refusal]))
            or None
        )


def run_interval(
    extracts: Dataset,
    warehouse: Dataset,
    start: Bound,
    end: Bound,
    run_id: int | None = None,
    calendar: Period = CALENDAR,
    start_from: Dataset | None = None,
) -> RunResult:
    """Load one weekly interval from its latest extraction, or from the one with `run_id`.

    The load is idempotent. Raises if the bounds are invalid or the interval was never extracted.
    Pass `start_from` to seed a new warehouse's raw tables from another dataset.
    """
    run = find_run(
        extracts.read(EXTRACT_RUNS), WEEKLY, Period.parse(start, end), run_id
    )
    with scratch_scope(warehouse.spark):
        return apply_run(
            warehouse, _read_runs(extracts, warehouse, [run], start_from), run, calendar
        )


def catch_up(
    extracts: Dataset,
    warehouse: Dataset,
    calendar: Period = CALENDAR,
    start_from: Dataset | None = None,
) -> DataFrame:
    """Apply every weekly run missing from the run log, oldest first, and return the log.

    Runs are idempotent and logged only after they are applied, so an interrupted job can safely be restarted.
    Only this job writes the log. A run that was loaded separately is reapplied in sequence, so that data from
    an older run never supersedes it. Pass `start_from` to seed the raw tables from another dataset before the
    warehouse's first run.
    """
    spark = warehouse.spark
    run_log = warehouse.stored(RUN_LOG).create()
    processed_ids = set(distinct_values(run_log.read(), "run_id"))
    pending = [
        run
        for run in list_runs(extracts.read(EXTRACT_RUNS), WEEKLY)
        if run.run_id not in processed_ids
    ]
    if pending:
        with scratch_scope(spark), use_high_compression(spark), _select_execution_mode(
            extracts, warehouse, start_from
        ):
            batches = _read_runs(
                extracts, warehouse, pending, None if processed_ids else start_from
            )
            table_counts: dict[RawTable, int] = {}
            joined = JoinedLines(warehouse)
            for run in pending:
                outcome = _load(warehouse, batches, run)
                if outcome.invoices.loaded:
                    joined.note_load(
                        run.interval,
                        Invoices(
                            *(batches.batch(run, table) for table in INVOICE_TABLES)
                        ),
                    )
                rebuild = (
                    partial(_rebuild_marts, warehouse, joined, calendar)
                    if outcome.marts_rebuilt
                    else dict
                )
                count_rows = partial(
                    _row_counts_after_load,
                    warehouse,
                    batches,
                    run,
                    outcome,
                    table_counts,
                )
                fact_metrics, table_counts = run_concurrently(
                    spark, [rebuild, count_rows]
                )
                entry = {
                    "masters_loaded": outcome.masters.loaded,
                    "invoices_loaded": outcome.invoices.loaded,
                    "refusals": outcome.refusals,
                    **{
                        name: table_counts[table]
                        for name, table in _ROW_COUNT_TABLES.items()
                    },
                    **fact_metrics,
                }
                row = [entry.get(column) for column in RUN_LOG.columns]
                run_log.overwrite_partition(
                    run.run_id, create_local_df(spark, [row], RUN_LOG.schema)
                )
        if warehouse.stored(FACT_SALES).is_written():
            publish_star(warehouse, warehouse)
    return run_log.read().selectExpr("run_id", *RUN_LOG.columns)


def apply_run(
    warehouse: Dataset, batches: Batches, run: Run, calendar: Period = CALENDAR
) -> RunResult:
    """Load a run's master data and invoices independently. The marts are rebuilt only if both loads succeed."""
    outcome = _load(warehouse, batches, run)
    if outcome.marts_rebuilt:
        build_marts(warehouse, warehouse, calendar)
    return outcome


def read_rebuilt_fact(warehouse: Dataset, outcome: RunResult) -> DataFrame:
    """Return the fact table if the run rebuilt it, otherwise an empty DataFrame."""
    return (
        warehouse.read(FACT_SALES)
        if outcome.marts_rebuilt
        else create_local_df(warehouse.spark, [], FACT_SALES.schema)
    )


def _select_execution_mode(
    extracts: Dataset, *raw_datasets: Dataset | None
) -> AbstractContextManager[None]:
    input_paths = [extracts.path(INVOICE_DOCS), extracts.path(LIST_PAGES)]
    input_paths += [
        dataset.path(table)
        for dataset in raw_datasets
        if dataset
        for table in _ROW_COUNT_TABLES.values()
    ]
    is_small = is_smaller_than(extracts.spark, input_paths, _CODEGEN_MIN_BYTES)
    return disable_codegen(extracts.spark) if is_small else nullcontext()


def _read_runs(
    extracts: Dataset,
    warehouse: Dataset,
    runs: Sequence[Run],
    start_from: Dataset | None,
) -> Batches:
    """Read the runs' batches. This does not depend on the raw tables, so any `start_from` import runs concurrently."""
    actions = [
        lambda: SavedResponses(extracts, runs, EXTRACTED_TABLES).batches(
            warehouse.stored(QUARANTINE)
        )
    ]
    if start_from:
        actions.append(partial(import_tables, start_from, warehouse))
    return run_concurrently(warehouse.spark, actions)[0]


def _load(warehouse: Dataset, batches: Batches, run: Run) -> RunResult:
    create_tables(warehouse)
    loads = [
        lambda: refresh_masters(warehouse, batches, run),
        lambda: replace_invoices(warehouse, batches, run),
    ]
    return RunResult(*run_concurrently(warehouse.spark, loads))


def _rebuild_marts(
    warehouse: Dataset, joined: JoinedLines, calendar: Period
) -> dict[str, int | Decimal | None]:
    return write_star(warehouse, warehouse, calendar, joined_lines=joined.read())


def _row_counts_after_load(
    warehouse: Dataset,
    batches: Batches,
    run: Run,
    outcome: RunResult,
    before: Mapping[RawTable, int],
) -> dict[RawTable, int]:
    """Return row counts for the logged tables, reusing counts from the previous run or the batch where possible."""
    known_counts = {
        table: count
        for table, count in before.items()
        if not (outcome.invoices.loaded and table in INVOICE_TABLES)
    }
    if outcome.masters.loaded:
        known_counts |= {
            table: batches.check(run, table).batch_rows for table in (CUSTOMER, ITEM)
        }
    tables_to_count = {
        table: warehouse.read(table)
        for table in _ROW_COUNT_TABLES.values()
        if table not in known_counts
    }
    return known_counts | (row_counts(tables_to_count) if tables_to_count else {})
