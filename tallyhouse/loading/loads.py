"""Load validated batches. A rejected load writes nothing, is reported, and does not block later loads."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.columns import in_range
from tallyhouse.ingest import documents
from tallyhouse.ingest.batches import Batches
from tallyhouse.ingest.runs import Run
from tallyhouse.loading.invoices import InvoiceStore, LoadRejectedError
from tallyhouse.operators.frames import persisted, row_counts
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import INVOICE_TABLES, MASTER_TABLES, RawTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of a load: the rejection reason, or the invoice month partitions it rewrote."""

    refusal: str | None = None
    months: Sequence[int] = ()

    @property
    def loaded(self) -> bool:
        return self.refusal is None


def refresh_masters(warehouse: Dataset, batches: Batches, run: Run) -> LoadResult:
    """Overwrite the five master tables with the run's snapshots, if all five are valid.

    Master tables reference each other by name, so none is committed until all five are written. The refresh
    does not depend on existing data, so it can be rerun if interrupted.
    """
    if rejection_reason := batches.objection(run, *MASTER_TABLES):
        return _reject_run(run, rejection_reason)
    rewrite = AtomicPartitionRewrite(warehouse, *MASTER_TABLES)
    rewrite.finish()
    rewrite.apply(*(batches.batch(run, table) for table in MASTER_TABLES))
    return LoadResult()


def replace_invoices(
    warehouse: Dataset, batches: Batches, run: Run, backup: Dataset | None = None
) -> LoadResult:
    """Replace the invoices in the run's interval with its batch, if valid. An empty batch clears the interval.

    If `backup` is given, the rollback data for `InvoiceStore.take_back` is saved there.
    """
    if rejection_reason := batches.objection(run, *INVOICE_TABLES):
        return _reject_run(run, rejection_reason)
    headers, lines = (batches.batch(run, table) for table in INVOICE_TABLES)
    try:
        return LoadResult(
            months=InvoiceStore(warehouse).replace_window(
                run.interval, headers, lines, backup
            )
        )
    except LoadRejectedError as error:
        return _reject_run(run, str(error))


def count_stored_keys(
    warehouse: Dataset, batches: Batches, run: Run
) -> dict[RawTable, int]:
    """Count the keys in each of the run's batches that already exist in the warehouse."""

    def find_key_conflicts(table: RawTable) -> DataFrame:
        validation = batches.check(run, table)
        stored_in_range = warehouse.read(table).filter(
            in_range(table.key, validation.min_key, validation.max_key)
        )
        batch_keys = batches.batch(run, table).select(table.key)
        return stored_in_range.join(
            batch_keys.distinct() if validation.repeated_keys else batch_keys,
            table.key,
            "left_semi",
        )

    return row_counts({table: find_key_conflicts(table) for table in batches.rows})


def append_batches(
    warehouse: Dataset,
    batches: Batches,
    run: Run,
    tables: Sequence[RawTable],
    stored_keys: Mapping[RawTable, int],
) -> LoadResult:
    """Append the run's batch to one master table or both invoice tables, if it is valid and its keys are new.

    `stored_keys` is the result of `count_stored_keys`.
    """
    conflict_messages = (
        f"{table.entity}: {stored_keys[table]} keys are stored"
        for table in tables
        if stored_keys[table]
    )
    if rejection_reason := batches.objection(run, *tables) or "; ".join(
        conflict_messages
    ):
        return _reject_run(run, rejection_reason)
    if tuple(tables) == INVOICE_TABLES:
        return LoadResult(
            months=InvoiceStore(warehouse).append(
                *(batches.batch(run, table) for table in tables)
            )
        )
    for table in tables:
        warehouse.stored(table).append(batches.batch(run, table))
    return LoadResult()


def upsert_documents(warehouse: Dataset, responses: DataFrame) -> DataFrame:
    """Upsert the latest fetched version of each invoice and return the upserted IDs.

    This captures updates to old invoices without reloading their windows. No validation is performed, and
    `extractedat` is set to the fetch timestamp.
    """
    audit_columns = ["extractedat"]
    parsed = documents.parse_responses(responses).withColumnRenamed(
        "fetched_at", "extractedat"
    )
    with persisted(documents.get_latest_documents(parsed)) as latest_documents:
        headers, lines = run_concurrently(
            warehouse.spark,
            [
                lambda: materialize(
                    documents.with_age_at_extraction(
                        documents.flatten_headers(latest_documents, audit_columns)
                    )
                ),
                lambda: materialize(
                    documents.flatten_lines(latest_documents, audit_columns)
                ),
            ],
        )
    InvoiceStore(warehouse).upsert(headers, lines)
    return headers.select("invoiceid")


def _reject_run(run: Run, reason: str) -> LoadResult:
    log.warning("run %d refused: %s", run.run_id, reason)
    return LoadResult(refusal=reason)
