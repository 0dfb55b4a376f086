"""A cached join of stored invoice lines and headers, reused across fact table rebuilds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import in_period
from tallyhouse.loading.invoices import Invoices, InvoiceStore
from tallyhouse.marts.fact import stage_headers, stage_lines
from tallyhouse.operators.edits import MAX_BROADCAST_KEYS
from tallyhouse.operators.frames import repartition_for_write, union_all
from tallyhouse.operators.joins import join_in_order
from tallyhouse.periods import Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import MONTH_COLUMN


class JoinedLines:
    """The input to the fact table: all stored lines joined to their headers, with staging column names.

    The join shuffles the full history, but a window load changes little of it. The result is therefore cached in
    scratch, and only invoices loaded since then are rejoined. Once their count exceeds `broadcast_keys`, the full
    join is recomputed. Every change to the stored invoices must be recorded with `note_load`.
    """

    def __init__(self, warehouse: Dataset, broadcast_keys: int = MAX_BROADCAST_KEYS):
        self._store = InvoiceStore(warehouse)
        self._broadcast_keys = broadcast_keys
        self._kept: DataFrame | None = None
        self._loads: list[tuple[Period, Invoices]] = []

    def note_load(self, window: Period, batch: Invoices) -> None:
        """Record that `batch` has replaced the invoices in `window`."""
        self._loads.append((window, batch))

    def read(self) -> DataFrame:
        """Return the join of the currently stored lines and headers, clustered by month."""
        stored = self._store.read()
        headers = stage_headers(stored.headers)
        lines = stage_lines(stored.lines, MONTH_COLUMN)
        if self._kept is not None and self._loads:
            invoice_ids = union_all(
                batch.keys() for _, batch in self._loads
            ).selectExpr("invoiceid AS invoice_id")
            loaded_ids = materialize(invoice_ids.distinct())
            if loaded_ids.count() <= self._broadcast_keys:
                return self._amended(
                    headers, lines.drop(MONTH_COLUMN), broadcast(loaded_ids)
                )
            self._kept = None
        if self._kept is None:
            self._kept, self._loads = (
                materialize(
                    join_in_order(lines, headers, [MONTH_COLUMN, "invoice_id"])
                ),
                [],
            )
        return self._kept

    def _amended(
        self, headers: DataFrame, lines: DataFrame, loaded_ids: DataFrame
    ) -> DataFrame:
        unchanged = self._kept.join(loaded_ids, "invoice_id", "left_anti")
        for window, _ in self._loads:
            unchanged = unchanged.filter(~is_true(in_period("trans_date", window)))
        headers, lines = (
            df.join(loaded_ids, "invoice_id", "left_semi") for df in (headers, lines)
        )
        return unchanged.unionByName(
            repartition_for_write(
                lines.join(headers.hint("shuffle_hash"), "invoice_id"), MONTH_COLUMN
            )
        )
