"""Tests for ingestion side outputs: landing files and the quarantine table.

The malformed responses and records in these tests are synthetic.
"""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

from tallyhouse.ingest import documents
from tallyhouse.ingest.intake import add_run
from tallyhouse.ingest.landing import (
    MALFORMED_RECORDS,
    land_extracts,
    land_records,
    read_interval_batches,
    read_landed,
)
from tallyhouse.ingest.listings import Listings
from tallyhouse.ingest.quarantine import QUARANTINE
from tallyhouse.ingest.queries import extract_items
from tallyhouse.ingest.records import find_violations, refused_batches
from tallyhouse.ingest.responses import SavedResponses
from tallyhouse.ingest.runs import WEEKLY, Run, list_runs
from tallyhouse.ingest.triage import READABLE_LINES, READABLE_RECORDS, split_responses
from tallyhouse.periods import Period
from tallyhouse.sources.tables import (
    CUSTOMER,
    EXTRACT_RUNS,
    INVOICE,
    INVOICE_DETAIL,
    INVOICE_DOCS,
    INVOICE_TABLES,
    ITEM,
    ITEM_CATEGORY,
    LANDED_CSV,
    LIST_PAGES,
)
from tallyhouse.streaming.queries import incremental_load
from tests.support.builder import DatasetBuilder, document
from tests.support.compare import assert_rows_equal

WEEK = Period.parse("2026-03-01", "2026-03-08")


def test_landing_keeps_latest_complete_run_per_interval(dataset):
    builder = DatasetBuilder()
    for run_id in (1, 2, 3):
        builder.run(run_id, WEEKLY, "2026-03-01", "2026-03-08")
    builder.run(4, WEEKLY, "2026-03-08", "2026-03-15")
    builder.listing(
        1, "customer", [{"id": 1, "name": "First"}, {"id": 2, "name": "Gone"}]
    )
    builder.listing(2, "customer", [{"id": 1, "name": "Retried"}])
    builder.listing(
        3, "customer", [{"id": 1, "name": "Before a corrupt page"}], "<html>"
    )
    builder.page(4, "customer", 1, [{"id": 1, "name": "Before a gap"}])
    extracts, landing = dataset(builder), dataset()
    first_run, *later_runs = list_runs(extracts.read(EXTRACT_RUNS), WEEKLY)

    land_extracts(extracts, [first_run], [CUSTOMER], landing)
    land_extracts(extracts, later_runs, [CUSTOMER], landing)

    assert [folder.name for folder in Path(landing.folder).glob("customer*")] == [
        "customer_20260301"
    ]
    landed_df = read_interval_batches(landing, first_run, [CUSTOMER]).batch(
        first_run, CUSTOMER
    )
    assert_rows_equal(landed_df.select("id", "name"), [(1, "Retried")])


def test_skipped_records_are_quarantined_once_with_raw_text(dataset):
    builder = DatasetBuilder()
    builder.run(1, WEEKLY, "2026-03-01", "2026-03-08")
    builder.listing(1, "invoice", [{"id": 1}, "stray", {"id": 2}])
    builder.response(
        1, document(1, "2/3/2026", detailItem=[{"id": 10}, None, {"id": 11}]), copies=2
    )
    builder.response(1, '{"id": 2, "cut', copies=2)
    extracts, warehouse = dataset(builder), dataset()
    runs = list_runs(extracts.read(EXTRACT_RUNS), WEEKLY)

    for _ in range(2):
        batches = SavedResponses(extracts, runs, INVOICE_TABLES).batches(
            warehouse.stored(QUARANTINE)
        )

    assert batches.valid_runs(*INVOICE_TABLES) == runs
    assert_rows_equal(
        batches.batch(runs[0], INVOICE_DETAIL).select("detailid"), [(10,), (11,)]
    )
    assert_rows_equal(
        warehouse.read(QUARANTINE).select("kind", "position", "text"),
        [
            ("record", 2, '"stray"'),
            ("line", 2, "null"),
            ("invoice", 0, '{"id": 2, "cut'),
            ("no_document", 0, "2"),
        ],
    )


def test_split_responses_emits_valid_records_once_and_quarantines_invalid_ones(dataset):
    builder = DatasetBuilder()
    builder.listing(1, "item", [{"id": 1, "colour": "red"}, 7, {"id": 2}])
    builder.response(1, document(1, None, detailItem=[[], {"id": 10}]), copies=2)
    target = dataset()

    split_responses(dataset(builder), target)

    assert_rows_equal(
        target.read(READABLE_RECORDS).select("record"),
        [('{"colour":"red","id":1}',), ('{"id":2}',)],
    )
    assert_rows_equal(
        target.read(READABLE_LINES).select("invoiceid", "position", "line"),
        [(1, 2, '{"id":10}')],
    )
    assert_rows_equal(
        target.read(QUARANTINE).select("kind", "text"),
        [("record", "7"), ("line", "[]")],
    )


def test_malformed_csv_record_is_isolated_without_corrupting_next_record(dataset):
    builder = DatasetBuilder()
    builder.csv_text(1, "item", '1,"never closed')
    builder.csv(1, ITEM, 2)
    landing = dataset()

    land_records(dataset(builder).read(LANDED_CSV), [1, 2], [ITEM], landing)

    assert_rows_equal(
        landing.read(MALFORMED_RECORDS).select("csv_text"), [('1,"never closed',)]
    )
    records = read_landed(landing, [1, 2], ITEM)
    assert_rows_equal(
        records.selectExpr("run_id", "fields[0]", "malformed"),
        [(1, None, True), (1, "2", False)],
    )


def test_listing_missing_first_page_reports_gap(dataset):
    builder = DatasetBuilder()
    builder.page(1, "item", 0, [{"id": 1}])
    builder.page(2, "item", 2**31 - 1, [])
    summary = Listings(dataset(builder).read(LIST_PAGES)).summary()
    assert_rows_equal(
        summary, [(1, "item", 1, "gap", 1, 0, 0, 0), (2, "item", 1, "gap", 1, 0, 0, 1)]
    )


def test_single_external_csv_file_is_read_like_landing_directory(dataset):
    landing = dataset()
    Path(landing.folder, "itemCategory_20260301.csv").write_text(
        "id,name,defaultCategory,parentName,extractedAt\n12.0,007,True,,2026-03-08 01:02:03.5\n"
    )
    run = Run(1, WEEK, datetime(2026, 3, 9))
    batches = read_interval_batches(landing, run, [ITEM_CATEGORY])
    assert batches.objection(run, ITEM_CATEGORY) is None
    assert_rows_equal(
        batches.batch(run, ITEM_CATEGORY),
        [(12, "007", True, None, datetime(2026, 3, 8, 1, 2, 3, 500000))],
    )


def test_add_run_ingests_saved_files_and_uses_latest_response(dataset, tmp_path):
    files = {
        "first/invoice/page_1.json": '{"d": [\n{"id": 7}\n]}',
        "first/invoice/page_2.json": '{"d": []}',
        "first/invoice_docs/a.jsonl": '{"id": 7, "status": "DRAFT"}\n',
        "first/invoice_docs/b.jsonl": '{"id": 7, "status": "OPEN"}\n{"d": {"id": 7, "status": "PAID"}}\n',
        "second/invoice/page_1.json": '{"d": []}',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    extracts = dataset()
    extracted_at = datetime(2026, 3, 8, 2, 30)

    runs = [
        add_run(extracts, str(tmp_path / name), WEEKLY, WEEK, extracted_at)
        for name in ("first", "second")
    ]

    assert list_runs(extracts.read(EXTRACT_RUNS), WEEKLY) == runs
    assert_rows_equal(
        extracts.read(LIST_PAGES).select("run_id", "page_id"), [(1, 1), (1, 2), (2, 3)]
    )
    batches = SavedResponses(extracts, runs, [INVOICE]).batches()
    assert batches.valid_runs(INVOICE) == runs
    assert_rows_equal(
        batches.as_given(runs, INVOICE).select("run_id", "status", "extractedat"),
        [(1, "PAID", extracted_at)],
    )


def test_loads_response_bodies_exceeding_parser_limits(spark, dataset):
    long_note = 'long "é"\n' + "x" * 25_000_000
    builder = DatasetBuilder()
    builder.invoice(4, "2026-03-02", {})
    builder.run(1, WEEKLY, "2026-03-01", "2026-03-08")
    builder.listing(
        1, "item", [{"id": 1, "name": "A", "itemType": "GOODS", "notes": long_note}]
    )
    builder.invoices(
        1, document(4, "2/3/2026", 41, 42, status="PAID", remark=long_note)
    )
    data_dir = dataset(builder).folder
    assert [
        row.notes == long_note for row in extract_items(spark, data_dir).collect()
    ] == [True]
    assert_rows_equal(
        incremental_load(spark, data_dir).select("invoiceid", "status", "line_count"),
        [(4, "PAID", 2)],
    )


def test_parsing_preserves_numeric_literals_and_rejects_malformed_json(dataset):
    digits = "1234567890" * 4
    nested_json = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    builder = DatasetBuilder()
    for extra_field in (
        "",
        f', "deep": {nested_json}',
        f', "long": {digits * 60}',
        f', "{"k" * 60_000}": 1',
    ):
        builder.response(
            1,
            f'{{"id": 1.0, "number": 1.10, "totalAmount": 1.234567890123456789e12{extra_field}}}',
        )
        long_numbers = f'"number": {digits}, "totalAmount": 0.{digits}'
        builder.response(
            1, f'{{"id": 2, "status": "\\" 1.50, \\\\", {long_numbers}{extra_field}}}'
        )
        for malformed in (
            '{"id": 3%s},"end of body"',
            '{"id": 3%s, 1.5: 2}',
            '{"id": 3%s, "a": 01.5}',
            '{"id": 3%s',
        ):
            builder.response(1, malformed % extra_field)
    builder.response(1, f'{{"id": 3, "deep": {nested_json.replace("1", "NaN")}}}')
    valid_df = documents.filter_valid_documents(
        documents.parse_responses(dataset(builder).read(INVOICE_DOCS))
    )
    assert_rows_equal(
        documents.flatten_headers(valid_df, keep=[]).select(
            "invoiceid", "status", "invoicenumber", "totalamount"
        ),
        [
            (1, None, "1.10", Decimal("1234567890123.456789")),
            (2, '" 1.50, \\', digits, Decimal("0.123457")),
        ]
        * 4,
    )


def test_batch_with_violations_is_rejected(dataset):
    builder = DatasetBuilder()
    builder.csv(1, ITEM, 1)
    builder.csv(2, ITEM, "one", name="")
    assert_rows_equal(
        refused_batches(find_violations(dataset(builder).read(LANDED_CSV))),
        [(2, "item", 2)],
    )
