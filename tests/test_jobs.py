"""End-to-end tests that run the jobs through the CLI, as a scheduler would."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import discover_queries
from tallyhouse.cli import main
from tallyhouse.marts import joined
from tallyhouse.marts.star import build_marts
from tallyhouse.marts.tables import CUSTOMER_HISTORY, FACT_SALES
from tallyhouse.plans.backfill import backfill_range
from tallyhouse.plans.weekly import RUN_LOG, catch_up, run_interval
from tallyhouse.sources.tables import (
    BRANCH,
    CUSTOMER,
    EXTRACTED_TABLES,
    INVOICE,
    INVOICE_DETAIL,
)
from tallyhouse.streaming.sales import STREAMED_FACT
from tests.support.builder import DatasetBuilder, document
from tests.support.compare import assert_records_match, assert_rows_equal, to_multiset
from tests.support.faults import stopped_at
from tests.support.model import ReferenceModel

HISTORY_ARGS = ("--start", "2025-01-01", "--end", "2025-06-30")
WEEK_ARGS = ("--start", "2026-03-01", "--end", "2026-03-08")
BAD_WEEK_ARGS = ("--start", "2026-03-08", "--end", "2026-03-15")
FEBRUARY_ARGS = ("--start", "2026-02-01", "--end", "2026-02-28")


@pytest.fixture
def extracts(dataset):
    """Return raw tables plus four runs: a backfill, a valid week, a week missing a customer name, and a manual load."""
    builder = DatasetBuilder()
    builder.store(BRANCH, 1)
    builder.store(CUSTOMER, 5)
    builder.invoice(1, "2026-02-10", {"salesamount": "1"}, customerid=5, branchid=1)
    builder.invoice(2, "2026-03-01", {"salesamount": "2"})

    builder.run(1, "backfill", *HISTORY_ARGS[1::2])
    builder.masters(1)
    builder.invoices(1, document(10, "5/2/2025", 1001, 1002))
    builder.run(2, "weekly", *WEEK_ARGS[1::2])
    builder.masters(2)
    builder.invoices(2, document(20, "2/3/2026", 2001), document(21, "8/3/2026", 2101))
    builder.run(3, "weekly", *BAD_WEEK_ARGS[1::2])
    builder.masters(3, customer=[{"id": 1}])
    builder.invoices(3, document(21, "8/3/2026", 2101, 2102))
    builder.run(4, "manual", *FEBRUARY_ARGS[1::2])
    builder.csv(4, INVOICE, 30, transdate="11/02/2026")
    builder.csv(4, INVOICE_DETAIL, 3001, invoiceid="30.0", salesamount="7.5")
    return dataset(builder)


@pytest.fixture
def warehouse(dataset):
    return dataset()


@pytest.fixture
def folders(extracts, warehouse):
    return "--extracts", extracts.folder, "--warehouse", warehouse.folder


@pytest.fixture
def imported(extracts, warehouse):
    assert (
        main(["import", "--data", extracts.folder, "--warehouse", warehouse.folder])
        == 0
    )


def snapshot_raw_tables(warehouse):
    return [to_multiset(df) for df in warehouse.read_all(*EXTRACTED_TABLES)]


def read_fact_keys(warehouse):
    return sorted(row.detail_nk for row in warehouse.read(FACT_SALES).collect())


def test_backfill_initializes_warehouse_and_rejects_rerun(folders, warehouse):
    assert main(["backfill", *folders, *HISTORY_ARGS]) == 0
    snapshot = snapshot_raw_tables(warehouse)
    assert main(["backfill", *folders, *HISTORY_ARGS]) == 1
    assert snapshot_raw_tables(warehouse) == snapshot
    assert main(["build-marts", "--warehouse", warehouse.folder]) == 0
    assert read_fact_keys(warehouse) == [1001, 1002]


def test_weekly_load_into_new_warehouse_registers_catalog_tables(
    spark, extracts, folders, warehouse
):
    assert main(["weekly", *folders, *WEEK_ARGS]) == 0
    assert read_fact_keys(warehouse) == [2001, 2101]
    assert spark.newSession().table("marts.fact_sales").count() == 2

    assert main(["correct-window", *folders, *FEBRUARY_ARGS]) == 0
    assert spark.newSession().table("marts.fact_sales").count() == 3
    with pytest.raises(ValueError, match="another catalog prefix"):
        main(["register", "--warehouse", extracts.folder])


def test_weekly_job_publishes_new_partition_to_existing_session(
    spark, extracts, warehouse
):
    reader_session = spark.newSession()
    backfill_range(extracts, warehouse, *HISTORY_ARGS[1::2])
    build_marts(warehouse, warehouse)
    assert [
        reader_session.table(name).count()
        for name in ("marts.fact_sales", "marts.dim_customer")
    ] == [2, 1]

    run_interval(extracts, warehouse, *WEEK_ARGS[1::2])

    assert_rows_equal(
        reader_session.table("marts.fact_sales").groupBy("invoice_month").count(),
        [(202502, 2), (202603, 2)],
    )
    for name in ("marts.dim_customer", "staging.stg_customer"):
        assert_rows_equal(
            reader_session.table(name).select("customer_name"), [("customer of run 2",)]
        )


@pytest.mark.usefixtures("imported")
def test_reloading_week_from_csv_is_idempotent(extracts, folders, warehouse, tmp_path):
    assert main(["weekly", *folders, *WEEK_ARGS]) == 0
    snapshot = snapshot_raw_tables(warehouse)
    load_args = [
        "load",
        "--landing",
        str(tmp_path),
        "--warehouse",
        warehouse.folder,
        *WEEK_ARGS,
    ]
    with pytest.raises(FileNotFoundError):
        main(load_args)

    assert (
        main(
            [
                "extract",
                "--extracts",
                extracts.folder,
                "--landing",
                str(tmp_path),
                *WEEK_ARGS,
            ]
        )
        == 0
    )
    assert main(load_args) == 0
    assert snapshot_raw_tables(warehouse) == snapshot
    assert_records_match(
        warehouse.read(FACT_SALES), ReferenceModel(extracts.folder).weekly_run()
    )


@pytest.mark.usefixtures("imported")
def test_catch_up_recovers_from_interruptions_and_preserves_marts_on_load_failure(
    extracts, folders, warehouse
):
    for table in (INVOICE, FACT_SALES):
        with stopped_at(table):
            main(["catch-up", *folders])
    for _ in range(2):
        assert main(["catch-up", *folders]) == 1

    run_log = warehouse.stored(RUN_LOG).read()
    assert_records_match(
        run_log.drop("refusals"), ReferenceModel(extracts.folder).weekly_catch_up()
    )
    assert_rows_equal(
        run_log.select("run_id", "refusals"),
        [(2, None), (3, "customer: 1 missing rows")],
    )
    assert warehouse.read(INVOICE_DETAIL).count() == 4
    assert read_fact_keys(warehouse) == [101, 2001, 2101]


def test_catch_up_joins_history_once_and_compresses_fact_with_zstd(
    dataset, warehouse, monkeypatch
):
    builder = DatasetBuilder()
    builder.invoice(1, "2026-02-10", {"salesamount": "1"})
    for run_id, week in enumerate(
        [("2026-03-01", "2026-03-08"), ("2026-03-08", "2026-03-15")], start=2
    ):
        builder.run(run_id, "weekly", *week)
        builder.masters(run_id)
        builder.invoices(run_id, document(run_id, "8/3/2026", run_id * 100))
    extracts = dataset(builder)
    join_spy = Mock(wraps=joined.join_in_order)
    monkeypatch.setattr(joined, "join_in_order", join_spy)

    run_log = catch_up(extracts, warehouse, start_from=extracts)

    assert_records_match(
        run_log.drop("refusals"), ReferenceModel(extracts.folder).weekly_catch_up()
    )
    assert read_fact_keys(warehouse) == [101, 300]
    assert join_spy.call_count == 1
    files = Path(warehouse.path(FACT_SALES)).glob("*/*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


@pytest.mark.usefixtures("imported")
def test_corrections_propagate_to_fact_without_rebuild(folders, warehouse):
    warehouse_args = ("--warehouse", warehouse.folder)
    assert (
        main(["build-marts", *warehouse_args, "--calendar", "2025-01-01", "2026-12-31"])
        == 0
    )
    assert main(["correct-window", *folders, *FEBRUARY_ARGS]) == 0
    assert read_fact_keys(warehouse) == [201, 3001]

    assert main(["upsert", *folders]) == 0
    assert main(["purge", *warehouse_args, *WEEK_ARGS]) == 0
    assert main(["sync-totals", *warehouse_args]) == 0
    assert main(["refresh-fact", *warehouse_args]) == 0
    assert read_fact_keys(warehouse) == [1001, 1002, 3001]
    assert_rows_equal(
        warehouse.read(INVOICE).select("invoiceid", "totalamount"),
        [(10, 20), (30, 7.5)],
    )


@pytest.mark.usefixtures("imported")
def test_manual_load_without_master_data_truncates_masters_but_preserves_history(
    folders, warehouse
):
    assert main(["customer-history", *folders]) == 0
    assert main(["load-manual", *folders, *FEBRUARY_ARGS]) == 0
    assert warehouse.read(CUSTOMER).isEmpty()
    assert read_fact_keys(warehouse) == [201, 3001]
    versions = warehouse.read(CUSTOMER_HISTORY).select("customer_name", "is_current")
    assert_rows_equal(
        versions,
        [("name 5", False), ("customer of run 1", False), ("customer of run 2", True)],
    )


@pytest.mark.usefixtures("imported")
def test_stream_processes_available_data_and_exits(folders, warehouse):
    assert main(["stream", "facts", *folders]) == 0
    keys = warehouse.read(STREAMED_FACT).selectExpr(
        "detail_nk", "customer_id IS NOT NULL"
    )
    assert_rows_equal(keys, [(101, True), (201, False)])


def test_invalid_date_ranges_and_unknown_intervals_write_nothing(folders, warehouse):
    with pytest.raises(SystemExit):
        main(["weekly", *folders, "--start", "01/03/2026", "--end", "2026-03-08"])
    with pytest.raises(ValueError, match="ends before it starts"):
        main(["weekly", *folders, "--start", "2026-03-08", "--end", "2026-03-01"])
    with pytest.raises(LookupError):
        main(["weekly", *folders, *FEBRUARY_ARGS])
    assert not any(Path(warehouse.folder).iterdir())


@pytest.mark.parametrize(
    ("name", "setting", "expected"),
    [
        ("invoice_age", "as_of=2026-02-20", [(1, 10, 10), (2, -9, 0)]),
        (
            "monthly_sales_by_customer_category",
            "attributes=date.month,branch.branch_nk",
            [(2, 1, 1), (3, None, 1)],
        ),
    ],
)
def test_query_command_accepts_parameters_and_writes_result(
    spark, extracts, tmp_path, name, setting, expected
):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                name,
                "--data",
                extracts.folder,
                "--set",
                setting,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        [row[:3] for row in spark.read.parquet(output_path).collect()], expected
    )


def test_list_command_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
