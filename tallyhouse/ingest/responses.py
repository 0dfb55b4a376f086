"""Convert the JSON responses saved by extraction runs into batches."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.ingest import documents
from tallyhouse.ingest.batches import Batches, SourceCoverage
from tallyhouse.ingest.conform import conform_json
from tallyhouse.ingest.listings import Listings
from tallyhouse.ingest.runs import BACKFILL, WEEKLY, Run, extraction_time, list_runs
from tallyhouse.operators.frames import persisted
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset, StoredTable
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    EXTRACT_RUNS,
    INVOICE,
    INVOICE_DOCS,
    INVOICE_TABLES,
    LIST_PAGES,
    RawTable,
)


class SavedResponses:
    """The saved list pages and invoice documents for the given runs and tables.

    If `pages` is provided, it is used instead of the pages stored in `extracts`.
    """

    def __init__(
        self,
        extracts: Dataset,
        runs: Sequence[Run],
        tables: Sequence[RawTable],
        pages: DataFrame | None = None,
    ):
        self._extracts = extracts
        self._runs = runs
        self._tables = tables
        self._in_runs = col("run_id").isin([run.run_id for run in runs])
        self._stamps = {"extractedat": extraction_time(runs), "malformed": lit(False)}
        pages = (extracts.read(LIST_PAGES) if pages is None else pages).filter(
            self._in_runs
        )
        self._listings = Listings(
            pages.filter(
                col("entity").isin([_get_listing_entity(table) for table in tables])
            )
        )

    @cached_property
    def coverage(self) -> dict[tuple[Run, RawTable], SourceCoverage]:
        """Total and incomplete listing counts for each run and table."""
        counts = (
            self._listings.stops()
            .groupBy("run_id", "entity")
            .agg(
                count("*").alias("listings"),
                count_if(col("status") != "complete").alias("broken"),
            )
        )
        coverage_by_key = {
            (row.run_id, row.entity): SourceCoverage(row.listings, row.broken)
            for row in counts.collect()
        }
        return {
            (run, table): coverage_by_key.get(
                (run.run_id, _get_listing_entity(table)), SourceCoverage()
            )
            for run in self._runs
            for table in self._tables
        }

    def batches(self, quarantine: StoredTable | None = None) -> Batches:
        """Flatten the responses into batches. Rejects overwrite these runs' partitions in `quarantine`, if given."""
        with self._lookups() as lookups:
            dfs_by_table = dict.fromkeys(self._tables)

            def materialize_table(table: RawTable) -> None:
                dfs_by_table[table] = self._store_rows(table, lookups)

            listing_tasks = [
                partial(materialize_table, table)
                for table in self._tables
                if table not in INVOICE_TABLES
            ]
            lookup_tasks = [
                partial(materialize_table, table)
                for table in self._tables
                if table in INVOICE_TABLES
            ]
            if quarantine:
                lookup_tasks.append(partial(self._store_rejects, quarantine, lookups))
            # The first lookup task populates the cache. Run the rest afterwards to avoid recomputing the lookups.
            run_concurrently(
                self._extracts.spark,
                [*lookup_tasks[:1], *listing_tasks, lambda: self.coverage],
            )
            run_concurrently(self._extracts.spark, lookup_tasks[1:])
        return Batches(self._runs, dfs_by_table, self.coverage)

    def _lookups(self) -> AbstractContextManager[DataFrame | None]:
        """Persist the invoice lookups shared by headers, lines and rejects. Yields None if no table needs them."""
        if set(self._tables).isdisjoint(INVOICE_TABLES):
            return nullcontext()
        parsed = documents.parse_responses(
            self._extracts.read(INVOICE_DOCS).filter(self._in_runs)
        )
        return persisted(
            documents.lookup_documents(self._listings.invoice_ids(), parsed)
        )

    def _store_rows(self, table: RawTable, lookups: DataFrame | None) -> DataFrame:
        passthrough_columns = ["run_id", "copies", *self._stamps]
        if table not in INVOICE_TABLES:
            records = self._listings.records(table.entity).withColumns(
                {"copies": lit(1), **self._stamps}
            )
            return materialize(
                conform_json(records, table.fields, "record", passthrough_columns)
            )

        matched_docs = lookups.filter(
            "copies IS NOT NULL AND invoiceid IS NOT NULL"
        ).withColumns(self._stamps)
        if table is INVOICE:
            return materialize(
                documents.with_age_at_extraction(
                    documents.flatten_headers(matched_docs, passthrough_columns)
                )
            )
        return materialize(documents.flatten_lines(matched_docs, passthrough_columns))

    def _store_rejects(
        self, quarantine: StoredTable, lookups: DataFrame | None
    ) -> None:
        rejects = self._listings.rejects()
        if lookups is not None:
            rejects = rejects.unionByName(documents.get_lookup_rejects(lookups))
        quarantine.overwrite_partitions([run.run_id for run in self._runs], rejects)


def read_master_snapshots(
    extracts: Dataset, *master_tables: RawTable, after_run: int | None = None
) -> Batches:
    """Read master table batches from the backfill and weekly runs, optionally only those after `after_run`."""
    runs = list_runs(extracts.read(EXTRACT_RUNS), BACKFILL, WEEKLY)
    selected_runs = [run for run in runs if after_run is None or run.run_id > after_run]
    return SavedResponses(extracts, selected_runs, master_tables).batches()


def _get_listing_entity(table: RawTable) -> str:
    return INVOICE.entity if table in INVOICE_TABLES else table.entity
