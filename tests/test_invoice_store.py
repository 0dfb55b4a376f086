"""Tests for InvoiceStore writes: affected rows and partitions, crash recovery and idempotent retries."""

from pathlib import Path

import pytest

from tallyhouse.billing.totals import sync_totals
from tallyhouse.functions.dates import NULL_MONTH_KEY
from tallyhouse.loading import invoices
from tallyhouse.loading.invoices import InvoiceStore, LoadRejectedError
from tallyhouse.loading.warehouse import create_tables, create_scratch_copy
from tallyhouse.periods import Period
from tallyhouse.sources.tables import (
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_TABLES,
    MONTH_COLUMN,
)
from tests.support.builder import DatasetBuilder
from tests.support.compare import assert_rows_equal, execute_and_get_plan
from tests.support.faults import stopped_at

WINDOW = Period.parse("2026-02-10", "2026-03-05")
STORED_DATES = {
    1: "2026-01-15",
    2: "2026-02-09",
    3: "2026-02-10",
    4: "2026-03-05",
    5: None,
}
HEADER_MONTHS = {1: 202601, 2: 202602, 3: 202602, 4: 202603, 5: NULL_MONTH_KEY}
ORPHAN_LINE = (901, 9, NULL_MONTH_KEY)


@pytest.fixture
def warehouse(dataset):
    """Return a warehouse with five single-line invoices and an orphan line for missing invoice 9."""
    builder = DatasetBuilder()
    for invoice_id, invoice_date in STORED_DATES.items():
        builder.invoice(
            invoice_id,
            invoice_date,
            {"salesamount": "10"},
            status="PARTIAL",
            ponumber="007",
        )
    builder.store(INVOICE_DETAIL, 901, invoiceid=9)
    return create_scratch_copy(dataset(builder), INVOICE_TABLES)


@pytest.fixture
def batch(dataset):
    """Return a factory that builds headers from {invoice_id: date} and lines from {detail_id: invoice_id}."""

    def make_batch(dates, lines):
        builder = DatasetBuilder()
        for invoice_id, invoice_date in dates.items():
            builder.invoice(invoice_id, invoice_date)
        for detail_id, invoice_id in lines.items():
            builder.store(INVOICE_DETAIL, detail_id, invoiceid=invoice_id)
        return dataset(builder).read_all(*INVOICE_TABLES)

    return make_batch


def assert_stored(warehouse, unchanged_ids, headers=(), lines=(ORPHAN_LINE,)):
    """Assert that the store holds the original `unchanged_ids` invoices plus the given rows, in the expected partitions."""
    stored = InvoiceStore(warehouse).read()
    original_headers = [
        (invoice_id, HEADER_MONTHS[invoice_id]) for invoice_id in unchanged_ids
    ]
    original_lines = [
        (invoice_id * 100 + 1, invoice_id, month)
        for invoice_id, month in original_headers
    ]
    assert_rows_equal(
        stored.headers.select("invoiceid", MONTH_COLUMN), [*original_headers, *headers]
    )
    assert_rows_equal(
        stored.lines.select("detailid", "invoiceid", MONTH_COLUMN),
        [*original_lines, *lines],
    )


def files(warehouse, month="*"):
    return sorted(
        Path(warehouse.folder).glob(f"*.parquet/{MONTH_COLUMN}={month}/*.parquet")
    )


def test_empty_batch_clears_window_without_rewriting_other_partitions(warehouse, batch):
    january_files = files(warehouse, 202601)
    assert InvoiceStore(warehouse).replace_window(WINDOW, *batch({}, {})) == [
        202602,
        202603,
    ]
    assert_stored(warehouse, [1, 2, 5])
    assert len(january_files) == 2
    assert files(warehouse, 202601) == january_files


@pytest.mark.parametrize("stop_before", INVOICE_TABLES, ids=lambda table: table.name)
def test_interrupted_load_of_redated_invoices_can_be_retried(
    warehouse, batch, stop_before
):
    redated_batch = batch({1: "2026-02-20", 5: "2026-03-01"}, {101: 1, 502: 5})
    with stopped_at(stop_before):
        InvoiceStore(warehouse).replace_window(WINDOW, *redated_batch)
    InvoiceStore(warehouse).replace_window(WINDOW, *redated_batch)
    assert_stored(
        warehouse,
        [2],
        [(1, 202602), (5, 202603)],
        [(101, 1, 202602), (502, 5, 202603), ORPHAN_LINE],
    )


def test_load_is_rejected_when_line_key_conflicts_with_retained_row(warehouse, batch):
    files_before = files(warehouse)
    with pytest.raises(LoadRejectedError, match="1 keys"):
        InvoiceStore(warehouse).replace_window(
            WINDOW, *batch({7: "2026-02-20"}, {201: 7, 301: 7})
        )
    assert files(warehouse) == files_before


def test_lines_without_header_in_batch_use_stored_header_partition(warehouse, batch):
    InvoiceStore(warehouse).replace_window(WINDOW, *batch({}, {102: 1, 302: 3, 801: 8}))
    assert_stored(
        warehouse,
        [1, 2, 5],
        lines=[
            (102, 1, 202601),
            (302, 3, NULL_MONTH_KEY),
            (801, 8, NULL_MONTH_KEY),
            ORPHAN_LINE,
        ],
    )


def test_appending_header_moves_orphan_lines_to_its_partition(warehouse, batch):
    InvoiceStore(warehouse).append(*batch({9: "2025-06-01"}, {902: 9}))
    assert_stored(
        warehouse, STORED_DATES, [(9, 202506)], [(901, 9, 202506), (902, 9, 202506)]
    )


def test_upsert_replaces_all_lines_and_is_idempotent(warehouse, batch):
    for _ in range(2):
        InvoiceStore(warehouse).upsert(*batch({1: None, 9: "2026-01-02"}, {902: 9}))
    assert_stored(
        warehouse, [2, 3, 4, 5], [(1, NULL_MONTH_KEY), (9, 202601)], [(902, 9, 202601)]
    )


def test_interrupted_initial_load_is_completed_on_next_access(dataset, batch):
    warehouse = dataset()
    create_tables(warehouse)
    with stopped_at(INVOICE):
        InvoiceStore(warehouse).append(*batch({1: "2026-01-15"}, {101: 1}))
    assert [df.count() for df in warehouse.read_all(*INVOICE_TABLES)] == [0, 1]
    assert_stored(warehouse, [1], lines=[])


def test_rollback_restores_previous_state_and_applies_only_once(
    warehouse, batch, dataset
):
    store, backup = InvoiceStore(warehouse), dataset()
    store.replace_window(
        WINDOW,
        *batch({1: "2026-02-20", 7: None, 9: "2026-03-01"}, {701: 7, 202: 2}),
        backup,
    )
    with stopped_at(INVOICE):
        store.take_back(backup)
    store.take_back(backup)
    assert_stored(warehouse, STORED_DATES)
    store.purge(WINDOW)
    store.take_back(backup)
    assert_stored(warehouse, [1, 2, 5])


def test_purge_interrupted_between_lines_and_headers_completes_on_retry(warehouse):
    with stopped_at(INVOICE):
        InvoiceStore(warehouse).purge(WINDOW)
    assert [df.count() for df in warehouse.read_all(*INVOICE_TABLES)] == [5, 4]
    InvoiceStore(warehouse).purge(WINDOW)
    assert_stored(warehouse, [1, 2, 5])


def test_read_period_prunes_month_partitions(warehouse):
    for path in files(warehouse, 202601):
        path.write_text("deliberately spoilt for the test")
    headers, lines = InvoiceStore(warehouse).read_period(WINDOW)
    assert_rows_equal(headers.select("invoiceid"), [(3,), (4,)])
    assert_rows_equal(lines.select("detailid"), [(301,), (401,)])
    assert "GreaterThanOrEqual(transdate,2026-02-10)" in execute_and_get_plan(headers)


def test_sync_totals_updates_only_amount_columns(warehouse):
    amount_columns = ["subtotal", "totalamount", "outstanding"]
    rows_before = warehouse.read(INVOICE).drop(*amount_columns).collect()
    InvoiceStore(warehouse).update_headers(sync_totals)
    assert_rows_equal(warehouse.read(INVOICE).drop(*amount_columns), rows_before)
    assert_rows_equal(
        warehouse.read(INVOICE).select(*amount_columns), [(None, 10, 3.5)] * 5
    )


def test_partitioning_is_identical_for_large_and_small_tables(warehouse, monkeypatch):
    monkeypatch.setattr(invoices, "_FEW_INVOICES", 0)
    assert_stored(create_scratch_copy(warehouse, INVOICE_TABLES), STORED_DATES)
