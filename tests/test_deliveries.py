"""Tests for loading individual CSV files, matching columns by header name."""

from datetime import datetime

import pytest

from tallyhouse.cli import main
from tallyhouse.loading.deliveries import load_csv_file
from tallyhouse.sources.tables import BRANCH, INVOICE, INVOICE_DETAIL, MONTH_COLUMN
from tests.support.compare import assert_rows_equal

LOADED_AT = datetime(2026, 4, 1)


@pytest.fixture
def csv_file(tmp_path_factory):
    def write(text):
        path = tmp_path_factory.mktemp("delivery") / "rows.csv"
        path.write_text(text, encoding="utf-8", newline="")
        return str(path)

    return write


def test_matches_columns_by_name_and_defaults_extractedat_to_load_time(
    dataset, csv_file
):
    warehouse = dataset()
    assert load_csv_file(
        warehouse,
        BRANCH,
        csv_file('ZipCode,NAME,id\r\n007,"two\n""lines""",1\r\n'),
        LOADED_AT,
    ).loaded
    stored_df = warehouse.read(BRANCH).select(
        "id", "name", "zipcode", "city", "extractedat"
    )
    assert_rows_equal(stored_df, [(1, 'two\n"lines"', "007", None, LOADED_AT)])


# Each file is intentionally invalid but includes one well-formed record, to catch partial loads.
@pytest.mark.parametrize(
    ("text", "reason"),
    [
        ("id,name,colour\n1,a,red\n", "colour"),
        ("id,name,NAME\n1,a,b\n", "twice"),
        ('id,name\n1,a\n2,b"c\n', "1 malformed rows"),
        ("id,name,extractedat\n1,a,2026-01-01 00:00:00\n2,b,\n", "1 missing rows"),
        ("id,name\n1,a\n1,b\n", "1 repeated keys"),
    ],
)
def test_invalid_file_loads_no_rows_and_reports_reason(dataset, csv_file, text, reason):
    warehouse = dataset()
    assert reason in load_csv_file(warehouse, BRANCH, csv_file(text), LOADED_AT).refusal
    assert warehouse.read(BRANCH).isEmpty()


def test_cli_continues_after_file_with_key_conflict(dataset, csv_file):
    warehouse = dataset()
    files = [csv_file(f"id,name\n{rows}") for rows in ("1,a\n", "1,b\n2,b\n", "3,c\n")]
    assert (
        main(
            [
                "load-csv",
                "--warehouse",
                warehouse.folder,
                "--into",
                BRANCH.name,
                "--csv",
                *files,
            ]
        )
        == 1
    )
    assert_rows_equal(warehouse.read(BRANCH).select("id", "name"), [(1, "a"), (3, "c")])


def test_lines_are_partitioned_by_header_month_regardless_of_load_order(
    dataset, csv_file
):
    warehouse = dataset()
    for table, text in [
        (INVOICE_DETAIL, "detailId,invoiceId\n11,1\n"),
        (INVOICE, "invoiceId,transDate\n1,5/2/2026\n"),
        (INVOICE_DETAIL, "invoiceId,detailId\n1,12\n"),
    ]:
        assert load_csv_file(warehouse, table, csv_file(text), LOADED_AT).loaded
    assert_rows_equal(
        warehouse.stored(INVOICE_DETAIL).read().select("detailid", MONTH_COLUMN),
        [(11, 202602), (12, 202602)],
    )
