"""Test that streaming jobs produce the same tables regardless of input order, batch boundaries and restarts."""

from functools import partial
from itertools import permutations
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tallyhouse.billing.totals import with_line_summary
from tallyhouse.loading.warehouse import create_scratch_copy
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_DOCS,
    INVOICE_TABLES,
    LIST_PAGES,
    Table,
)
from tallyhouse.streaming import documents, loads, sales
from tallyhouse.streaming.documents import current_balances, current_status_changes
from tallyhouse.streaming.sinks import BATCH_ID_COLUMN, BatchLog, run_available_now
from tests.support.builder import DatasetBuilder, build_arrow_table, document
from tests.support.compare import assert_records_match, assert_rows_equal
from tests.support.faults import stopped_at
from tests.support.model import ReferenceModel

NUM_CHUNKS = 3


@pytest.fixture
def awkward(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def inbox(dataset):
    return dataset()


def deliver(inbox, table, rows):
    table_dir = Path(inbox.path(table))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        build_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def stream_in_chunks(source, inbox, tables, build_sink, fail_after_table):
    """Stream the tables in randomly ordered chunks, restarting for each. Interrupt and replay the second chunk."""
    rows_by_table = {
        table: pq.read_table(source.path(table)).to_pylist() for table in tables
    }
    for rows in rows_by_table.values():
        Random(4).shuffle(rows)
    for chunk_index in range(NUM_CHUNKS):
        for table, rows in rows_by_table.items():
            deliver(inbox, table, rows[chunk_index::NUM_CHUNKS])
        if chunk_index == 1:
            with stopped_at(fail_after_table, after_write=True):
                run_available_now(build_sink(*map(inbox.stream, tables)))
        run_available_now(build_sink(*map(inbox.stream, tables)))


def logged_lines(target):
    return target.read(documents.LINE_LOG)


@pytest.mark.parametrize(
    ("job", "written", "read", "expected"),
    [
        (
            documents.log_lines,
            documents.LINE_LOG,
            logged_lines,
            ReferenceModel.stream_invoice_lines,
        ),
        (
            documents.update_balances,
            documents.CUSTOMER_BALANCES,
            current_balances,
            ReferenceModel.stream_customer_balances,
        ),
        (
            documents.track_status_changes,
            documents.STATUS_CHANGES,
            current_status_changes,
            ReferenceModel.stream_status_changes,
        ),
    ],
)
def test_document_streams_match_reference_model(
    awkward, inbox, dataset, job, written, read, expected
):
    target = dataset()
    stream_in_chunks(
        awkward,
        inbox,
        [INVOICE_DOCS],
        lambda responses_df: job(responses_df, target),
        written,
    )
    model = ReferenceModel(awkward.folder)
    assert_records_match(read(target), expected(model))
    if job is documents.log_lines:
        rejects = [
            reject for reject in model.split_bad_records() if reject["kind"] != "record"
        ]
        assert_records_match(
            target.read(documents.LINE_LOG_QUARANTINE).drop("text"), rejects
        )


def test_lines_are_buffered_until_headers_arrive(awkward, inbox, dataset):
    target = dataset()

    def build_sink(headers_df, lines_df):
        return sales.append_facts(headers_df, lines_df, awkward, target)

    stream_in_chunks(awkward, inbox, INVOICE_TABLES, build_sink, sales.PENDING_LINES)
    assert_records_match(
        target.read(sales.STREAMED_FACT), ReferenceModel(awkward.folder).fact_sales()
    )


def test_weekly_totals_include_backdated_invoices(awkward, inbox, dataset):
    chunked_target = dataset()
    single_run_target = dataset()
    stream_in_chunks(
        awkward,
        inbox,
        [INVOICE],
        lambda headers_df: sales.update_weekly_sales(headers_df, chunked_target),
        sales.WEEKLY_SALES,
    )
    run_available_now(
        sales.update_weekly_sales(awkward.stream(INVOICE), single_run_target)
    )
    assert_rows_equal(
        chunked_target.read(sales.WEEKLY_SALES),
        single_run_target.read(sales.WEEKLY_SALES),
    )


def test_late_arriving_interval_does_not_overwrite_newer_data(inbox, dataset):
    builder = DatasetBuilder()
    builder.invoice(1, "2026-03-02", {})
    builder.run(1, "weekly", "2026-03-01", "2026-03-08")
    builder.invoices(
        1, document(2, "3/3/2026", 21), document(3, "8/3/2026", 31, status="OPEN")
    )
    builder.run(2, "weekly", "2026-03-08", "2026-03-15")
    builder.invoices(2, document(3, "8/3/2026", 31, 32, status="PAID"))
    builder.run(3, "weekly", "2026-03-01", "2026-03-08")
    extracts = dataset(builder)
    warehouse = create_scratch_copy(extracts, INVOICE_TABLES)
    first_run, *later_runs = builder.rows[EXTRACT_RUNS]

    def load_pending_runs():
        run_available_now(
            loads.load_intervals(inbox.stream(EXTRACT_RUNS), extracts, warehouse)
        )

    deliver(inbox, EXTRACT_RUNS, later_runs)
    load_pending_runs()
    deliver(inbox, EXTRACT_RUNS, [first_run])
    with stopped_at(loads.INTERVAL_LOADS, after_write=True):
        load_pending_runs()
    load_pending_runs()

    summary_df = with_line_summary(
        warehouse.read(INVOICE).select("invoiceid", "status"),
        warehouse.read(INVOICE_DETAIL),
    )
    assert_rows_equal(summary_df, [(2, None, 1, 10), (3, "PAID", 2, 20)])
    rejected_df = (
        warehouse.stored(loads.INTERVAL_LOADS).read().filter("refusal IS NOT NULL")
    )
    assert_rows_equal(rejected_df.select("run_id"), [(3,)])


def test_snapshot_is_published_when_complete_and_rolled_back_when_invalidated(
    inbox, dataset
):
    builder = DatasetBuilder()
    builder.store(CUSTOMER, 1, name="stored")
    for run_id in (1, 2):
        builder.run(run_id, "weekly", "2026-03-01", "2026-03-08")
    extracts = dataset(builder)
    warehouse = create_scratch_copy(extracts, [CUSTOMER])
    deliver(inbox, EXTRACT_RUNS, builder.rows[EXTRACT_RUNS])

    def refresh_and_get_names(*pages):
        for run_id, page_no, body in pages:
            builder.page(run_id, "customer", page_no, body)
        if pages:
            deliver(inbox, LIST_PAGES, builder.rows[LIST_PAGES][-len(pages) :])
        run_available_now(
            loads.refresh_customers(
                inbox.stream(LIST_PAGES), inbox.stream(EXTRACT_RUNS), warehouse
            )
        )
        return [row.name for row in warehouse.read(CUSTOMER).collect()]

    assert refresh_and_get_names((2, 1, [{"id": 2, "name": "newer"}])) == ["stored"]
    assert refresh_and_get_names((2, 2, [])) == ["newer"]
    assert refresh_and_get_names((1, 1, [{"id": 3, "name": "older"}]), (1, 2, [])) == [
        "newer"
    ]
    assert refresh_and_get_names((2, 2, None)) == ["older"]
    assert refresh_and_get_names((1, 1, [{"id": 3}])) == ["stored"]

    assert refresh_and_get_names(
        (3, 1, [{"id": 4, "name": "announced late"}]), (3, 2, [])
    ) == ["stored"]
    builder.run(3, "weekly", "2026-03-08", "2026-03-15")
    deliver(inbox, EXTRACT_RUNS, builder.rows[EXTRACT_RUNS][-1:])
    assert refresh_and_get_names() == ["announced late"]


def test_line_key_conflict_resolution_is_independent_of_arrival_order(spark, dataset):
    builder = DatasetBuilder()
    for run_id, line_ids in {1: [11], 2: [11, 22], 3: [22]}.items():
        builder.run(run_id, "weekly", f"2026-0{run_id}-01", f"2026-0{run_id}-08")
        builder.invoices(run_id, document(run_id, f"2/{run_id}/2026", *line_ids))
    extracts = dataset(builder)

    def load_and_get_lines(runs, inbox):
        warehouse = create_scratch_copy(extracts, INVOICE_TABLES)
        for run in runs:
            deliver(inbox, EXTRACT_RUNS, [run])
            run_available_now(
                loads.load_intervals(inbox.stream(EXTRACT_RUNS), extracts, warehouse)
            )
        return warehouse.read(INVOICE_DETAIL).select("invoiceid", "detailid").collect()

    load_jobs = [
        partial(load_and_get_lines, runs, dataset())
        for runs in permutations(builder.rows[EXTRACT_RUNS])
    ]
    for lines in run_concurrently(spark, load_jobs):
        assert_rows_equal(lines, [(1, 11), (3, 22)])


def test_small_balance_update_does_not_rewrite_existing_files(inbox, dataset):
    builder, target = DatasetBuilder(), dataset()
    for amount, invoice_id in enumerate([*range(50), 7]):
        builder.response(
            1,
            document(invoice_id, None, customer={"id": invoice_id}, outstanding=amount),
        )

    def update_and_list_files(responses):
        deliver(inbox, INVOICE_DOCS, responses)
        run_available_now(documents.update_balances(inbox.stream(INVOICE_DOCS), target))
        return set(Path(target.path(documents.CUSTOMER_BALANCES)).rglob("*.parquet"))

    files_before = update_and_list_files(builder.rows[INVOICE_DOCS][:-1])
    files_after = update_and_list_files(builder.rows[INVOICE_DOCS][-1:])
    assert files_before < files_after
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 1
    )
    assert_rows_equal(
        current_balances(target)
        .filter("customerid = 7")
        .select("invoice_count", "outstanding"),
        [(1, 50)],
    )


def test_batch_log_compacts_files_and_supports_replay(spark, dataset):
    log = BatchLog(
        dataset(), Table("log", {"id": "bigint"}, partition=BATCH_ID_COLUMN), fan_in=3
    )
    for batch_id in range(14):
        log.write(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    assert len(log.before(13).inputFiles()) == 3
    log.write(13, spark.range(99, 100))
    assert_rows_equal(log.through(13), [(row_id,) for row_id in (*range(13), 99)])
