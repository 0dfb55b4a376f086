"""Read and write operations for the invoice header and line tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    when,
)

from tallyhouse.functions.columns import is_true
from tallyhouse.functions.dates import NULL_MONTH_KEY, in_period, month_key
from tallyhouse.operators.edits import PartitionUpdate
from tallyhouse.operators.frames import repartition_for_write, union_all
from tallyhouse.operators.joins import (
    join_in_order,
    build_key_range_filters,
    join_aggregate,
)
from tallyhouse.periods import Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.files import read_control_file, write_control_file
from tallyhouse.sources.rewrite import AtomicPartitionRewrite
from tallyhouse.sources.scratch import materialize, scratch_scope
from tallyhouse.sources.tables import INVOICE, INVOICE_DETAIL, MONTH_COLUMN, Table

_CHANGED_INVOICES = Table("changed_invoices", {"invoiceid": "bigint"})
_UNUSED = "unused"

# Maximum invoice count for broadcasting the invoice-to-month lookup used to partition lines.
_FEW_INVOICES = 100_000


class LoadRejectedError(Exception):
    """Raised when a batch is rejected, before any data is written."""


class Invoices(NamedTuple):
    headers: DataFrame
    lines: DataFrame

    def in_months(self, months: Collection[int]) -> Invoices:
        """Filter headers and lines to the given month partitions."""
        partition_filter = col(MONTH_COLUMN).isin(*months)
        return Invoices(
            self.headers.filter(partition_filter), self.lines.filter(partition_filter)
        )

    def keys(self) -> DataFrame:
        """Return the `invoiceid` of every row, plus the `detailid` for lines."""
        return union_all(
            [
                self.lines.select("invoiceid", "detailid"),
                self.headers.select("invoiceid"),
            ]
        )


class InvoiceStore:
    """Invoice header and line tables, both partitioned by the month of the header's date.

    Undated headers, their lines and orphan lines share the `NULL_MONTH_KEY` partition. A write rewrites
    only the affected months and returns them. Writes are atomic across both tables: lines are committed
    first, and every operation starts by recovering any interrupted write.
    """

    def __init__(self, warehouse: Dataset):
        self._spark = warehouse.spark
        self._headers = warehouse.stored(INVOICE)
        self._lines = warehouse.stored(INVOICE_DETAIL)
        self._rewrite = AtomicPartitionRewrite(warehouse, INVOICE_DETAIL, INVOICE)
        self._header_rewrite = AtomicPartitionRewrite(warehouse, INVOICE)

    def recover(self) -> None:
        """Recover from an interrupted write so that headers and lines are consistent."""
        self._rewrite.finish()
        self._header_rewrite.finish()

    def read(self) -> Invoices:
        """Read all headers and lines, including the month partition column."""
        self.recover()
        return Invoices(self._headers.read(), self._lines.read())

    def read_period(self, period: Period) -> Invoices:
        """Read the headers dated in the period and their lines, pruning other month partitions."""
        stored = self.read()
        headers = _filter_by_period(stored.headers, period)
        lines = stored.lines.filter(_month_partition_filter(period)).join(
            headers, "invoiceid", "left_semi"
        )
        return Invoices(
            headers.drop(MONTH_COLUMN), lines.select(*INVOICE_DETAIL.columns)
        )

    def fill(self, headers: DataFrame, lines: DataFrame) -> None:
        """Fully overwrite both tables with rows from another source, shuffling the lines once.

        For large inputs, lines are written in invoice ID ranges. If IDs increase over time, each range spans few months.
        """
        self.recover()
        headers_with_month = _with_month_partition(headers)
        invoice_months = headers_with_month.select("invoiceid", MONTH_COLUMN)
        lines = lines.select(*INVOICE_DETAIL.columns)
        if headers.count() <= _FEW_INVOICES:
            lines_with_month = repartition_for_write(
                lines.join(broadcast(invoice_months), "invoiceid", "left").fillna(
                    NULL_MONTH_KEY, MONTH_COLUMN
                ),
                MONTH_COLUMN,
            )
        else:
            lines_with_month = join_in_order(
                lines, invoice_months, ["invoiceid"], "left"
            ).fillna(NULL_MONTH_KEY, MONTH_COLUMN)
        self._rewrite.apply(
            lines_with_month,
            repartition_for_write(headers_with_month, MONTH_COLUMN),
            gathered=True,
        )

    def replace_window(
        self,
        window: Period,
        headers: DataFrame,
        lines: DataFrame,
        backup: Dataset | None = None,
    ) -> list[int]:
        """Replace the invoices dated in the window with a batch.

        An incoming invoice also replaces its stored version outside the window, so a date change does not
        create a duplicate. Raises `LoadRejectedError` if a line key conflicts with a retained line.
        If `backup` is given, the previous state of the affected invoices is saved there for `take_back`.
        """
        stored = self.read()
        batch = Invoices(headers, lines)
        with scratch_scope(self._spark):
            invoice_range_filter, line_range_filter = build_key_range_filters(
                batch.keys(), INVOICE.key, INVOICE_DETAIL.key
            )
            matching_lines = stored.lines.filter(line_range_filter).join(
                lines, INVOICE_DETAIL.key, "left_semi"
            )
            planned_moves = _moves(
                stored,
                batch,
                invoice_range_filter,
                _filter_by_period(stored.headers, window),
                matching_lines,
            )
            conflict_metrics = Observation()
            moves = materialize(
                planned_moves.observe(
                    conflict_metrics, F.sum("clashes").alias("clashes")
                )
            )
            if conflict_count := conflict_metrics.get["clashes"]:
                raise LoadRejectedError(
                    f"{INVOICE_DETAIL.entity}: {conflict_count} keys belong to stored lines that would stay"
                )
            partition_update = PartitionUpdate(moves, INVOICE.key, MONTH_COLUMN)
            if backup:
                _back_up(stored.in_months(partition_update.partitions), moves, backup)
            return self._apply(stored, batch, moves, partition_update)

    def take_back(self, backup: Dataset) -> None:
        """Roll back a window load by restoring the affected invoices from its backup, if not already restored.

        Later loads must be rolled back first. Retry the call if it is interrupted.
        """
        if read_control_file(self._spark, _backup_state_path(backup)) != _UNUSED:
            return
        stored = self.read()
        batch = Invoices(*backup.read_all(INVOICE, INVOICE_DETAIL))
        changed_ids = backup.read(_CHANGED_INVOICES)
        with scratch_scope(self._spark):
            (invoice_range_filter,) = build_key_range_filters(changed_ids, INVOICE.key)
            to_delete = (
                _get_invoice_partitions(stored)
                .filter(invoice_range_filter)
                .join(changed_ids, INVOICE.key, "left_semi")
            )
            moves = materialize(_moves(stored, batch, invoice_range_filter, to_delete))
            self._apply(
                stored, batch, moves, PartitionUpdate(moves, INVOICE.key, MONTH_COLUMN)
            )
        write_control_file(self._spark, _backup_state_path(backup), "taken back")

    def upsert(self, headers: DataFrame, lines: DataFrame) -> list[int]:
        """Upsert invoices by ID, replacing the stored header and all stored lines of each match."""
        stored = self.read()
        batch = Invoices(headers, lines)
        with scratch_scope(self._spark):
            moves = materialize(
                _moves(
                    stored, batch, *build_key_range_filters(batch.keys(), INVOICE.key)
                )
            )
            return self._apply(
                stored, batch, moves, PartitionUpdate(moves, INVOICE.key, MONTH_COLUMN)
            )

    def append(self, headers: DataFrame, lines: DataFrame) -> list[int]:
        """Append rows, which must have new keys. Stored orphan lines matching a new header move to its partition."""
        matched_orphans = (
            self.read()
            .in_months([NULL_MONTH_KEY])
            .lines.drop(MONTH_COLUMN)
            .join(headers, "invoiceid", "left_semi")
        )
        return self.upsert(headers, lines.unionByName(matched_orphans))

    def purge(self, period: Period) -> list[int]:
        """Delete the headers dated in the period together with their lines."""
        stored = self.read()
        is_purged = in_period("transdate", period)
        affected_partitions = (
            stored.headers.filter(_month_partition_filter(period))
            .groupBy(MONTH_COLUMN)
            .agg(
                bool_or(is_purged).alias("any_purged"),
                bool_and(is_purged).alias("all_purged"),
            )
            .filter("any_purged")
            .collect()
        )
        # Skip reading lines from partitions that are deleted entirely.
        headers, lines = stored.in_months(
            [row[MONTH_COLUMN] for row in affected_partitions if not row.all_purged]
        )
        months = sorted(row[MONTH_COLUMN] for row in affected_partitions)
        retained_lines = lines.join(headers.filter(is_purged), "invoiceid", "left_anti")
        self._rewrite.apply(
            retained_lines, headers.filter(~is_purged), partitions=months
        )
        return months

    def update_headers(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the headers with `transform(headers, lines)`, which must preserve IDs and dates."""
        self._header_rewrite.apply(_with_month_partition(transform(*self.read())))

    def _apply(
        self,
        stored: Invoices,
        batch: Invoices,
        moves: DataFrame,
        partition_update: PartitionUpdate,
    ) -> list[int]:
        lines_with_month = batch.lines.join(
            moves.select("invoiceid", col("entering").alias(MONTH_COLUMN)), "invoiceid"
        )
        self._rewrite.apply(
            partition_update.content(stored.lines, lines_with_month),
            partition_update.content(
                stored.headers, _with_month_partition(batch.headers)
            ),
            partitions=partition_update.partitions,
            gathered=True,
        )
        return partition_update.partitions


def _moves(
    stored: Invoices,
    batch: Invoices,
    invoice_range_filter: Column,
    to_delete: DataFrame | None = None,
    matching_lines: DataFrame | None = None,
) -> DataFrame:
    """Compute the partition to delete from (`leaving`) and insert into (`entering`) for each affected invoice.

    `invoice_range_filter` must cover the batch's IDs. Invoices in `to_delete` are deleted even if absent from the batch.
    `clashes` counts key conflicts: the stored lines in `matching_lines` that would not be deleted.
    """
    new_headers = batch.headers.select(
        "invoiceid", month_key("transdate").alias("header_month")
    )
    incoming = union_all(
        [new_headers.withColumn("replaced", lit(True)), batch.lines.select("invoiceid")]
    )
    existing = join_aggregate(
        _get_invoice_partitions(stored).filter(invoice_range_filter),
        incoming.select("invoiceid").distinct(),
        ["invoiceid"],
        "left_semi",
    )
    union_inputs = [
        incoming.selectExpr("*", "true AS incoming", "false AS same_key"),
        existing,
    ]
    if to_delete is not None:
        union_inputs.append(
            to_delete.selectExpr("invoiceid", MONTH_COLUMN, "true AS replaced")
        )
    if matching_lines is not None:
        union_inputs.append(matching_lines.selectExpr("invoiceid", "true AS same_key"))

    is_replaced = is_true(bool_or("replaced"))
    stored_month = F.max(MONTH_COLUMN)
    # A line with no header in the batch uses the stored header's partition, if that header is retained.
    new_month = coalesce(
        F.max("header_month"), when(~is_replaced, stored_month), lit(NULL_MONTH_KEY)
    )
    return (
        union_all(union_inputs)
        .groupBy("invoiceid")
        .agg(
            when(is_replaced, stored_month).alias("leaving"),
            when(bool_or("incoming"), new_month).alias("entering"),
            when(~is_replaced, count_if("same_key")).alias("clashes"),
        )
    )


def _get_invoice_partitions(stored: Invoices) -> DataFrame:
    """Return each invoice's month. Lines share their header's partition, so only potential orphans are scanned."""
    return union_all(
        df.select("invoiceid", MONTH_COLUMN)
        for df in (stored.headers, stored.in_months([NULL_MONTH_KEY]).lines)
    )


def _back_up(stored: Invoices, changed_ids: DataFrame, backup: Dataset) -> None:
    headers, lines = (df.join(changed_ids, "invoiceid", "left_semi") for df in stored)
    AtomicPartitionRewrite(backup, _CHANGED_INVOICES, INVOICE, INVOICE_DETAIL).apply(
        changed_ids, headers, lines, gathered=True
    )
    write_control_file(backup.spark, _backup_state_path(backup), _UNUSED)


def _backup_state_path(backup: Dataset) -> str:
    return f"{backup.folder}/state"


def _filter_by_period(headers: DataFrame, period: Period) -> DataFrame:
    return headers.filter(
        _month_partition_filter(period) & in_period("transdate", period)
    )


def _with_month_partition(headers: DataFrame) -> DataFrame:
    return headers.withColumn(MONTH_COLUMN, month_key("transdate"))


def _month_partition_filter(period: Period) -> Column:
    return col(MONTH_COLUMN).between(
        month_key(lit(period.start)), month_key(lit(period.end))
    )
