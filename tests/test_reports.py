"""Test reports on hand-computed cases where amounts could be dropped, and check the main report's joins."""

from tallyhouse.reports import queries
from tallyhouse.sources.tables import ITEM
from tests.support.builder import DatasetBuilder
from tests.support.compare import assert_rows_equal, get_physical_plan


def test_sales_journal_reports_unconverted_and_uncosted_lines(spark, dataset):
    def make_line(item_id, amount):
        return {
            "itemid": item_id,
            "quantity": "2",
            "unitratio": "3",
            "salesamount": amount,
        }

    builder = DatasetBuilder()
    builder.store(
        ITEM,
        1,
        vendorprice="5",
        salesglaccountno="40",
        cogsglaccountno="50",
        inventoryglaccountno="14",
    )
    builder.invoice(
        1,
        "2026-01-05",
        make_line(1, "100"),
        make_line(9, "7"),
        rate="2",
        currencycode="USD",
    )
    builder.invoice(2, "2026-01-06", make_line(1, "11"), currencycode="USD")
    builder.invoice(3, "2026-01-07", make_line(1, "13"), rate="-1", currencycode="EUR")
    assert_rows_equal(
        queries.sales_journal(spark, dataset(builder).folder).drop("month_start"),
        [
            ("receivable", None, None, 214, 0, 0, 0),
            ("sales", "40", None, 0, 200, 0, 0),
            ("sales", None, None, 0, 14, 0, 0),
            ("cogs", "50", None, 30, 0, 0, 0),
            ("inventory", "14", None, 0, 30, 0, 0),
            ("uncosted", None, None, 0, 0, 1, 14),
            ("unconverted", None, "USD", 0, 0, 1, 11),
            ("unconverted", None, "EUR", 0, 0, 1, 13),
        ],
    )


def test_customer_statement_orders_undated_invoices_last(spark, dataset):
    builder = DatasetBuilder()
    builder.invoice(1, None, customerid=5, totalamount="99", outstanding="99")
    builder.invoice(2, "2026-01-05", customerid=5, totalamount="30", outstanding="10")
    statement_df = queries.customer_statement(spark, dataset(builder).folder)
    assert_rows_equal(
        statement_df.select("invoiceid", "billed_to_date", "balance"),
        [(2, 30, 10), (1, 129, 109)],
    )


def test_monthly_sales_report_omits_unused_date_dimension_joins(spark, sample_dir):
    plan = get_physical_plan(
        queries.monthly_sales_by_customer_category(spark, sample_dir)
    )
    assert "duedate" not in plan
    assert "shipdate" not in plan
