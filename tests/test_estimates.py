"""Tests that approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from math import ceil

import pytest

from tallyhouse.reports import estimates, queries
from tests.support.compare import connect_duckdb


@pytest.fixture(params=["awkward", "large_sample", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def test_approx_distinct_customer_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH buyers AS (
            SELECT branchid, transdate - CAST(dayofweek(transdate) AS INTEGER) AS week, customerid
            FROM raw_invoice WHERE transdate IS NOT NULL AND customerid IS NOT NULL
        )
        SELECT w.branchid, w.week, count(*) FILTER (b.week = w.week),
               count(DISTINCT customerid) FILTER (b.week = w.week), count(DISTINCT customerid)
        FROM (SELECT DISTINCT branchid, week FROM buyers) w
        JOIN buyers b ON b.branchid IS NOT DISTINCT FROM w.branchid AND b.week BETWEEN w.week - 84 AND w.week
        GROUP BY ALL""")
    expected = {row[:2]: row[2:] for row in exact.fetchall()}
    rows = queries.approx_active_customers(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for row in rows:
        invoice_count, week_customers, quarter_customers = expected[
            row.branchid, row.week_start
        ]
        assert row.invoice_count == invoice_count
        assert (row.week_customers, row.quarter_customers) == pytest.approx(
            (week_customers, quarter_customers), rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """
        SELECT CAST(date_trunc('month', transdate) AS DATE), currencycode, list(totalamount ORDER BY totalamount)
        FROM raw_invoice WHERE transdate IS NOT NULL AND totalamount IS NOT NULL GROUP BY ALL"""
    )
    groups = {(month, currency): totals for month, currency, totals in exact.fetchall()}
    rows = queries.approx_invoice_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        totals = groups[row.month_start, row.currencycode]
        assert row.invoice_count == len(totals)
        assert row.p50 <= row.p90 <= row.p99
        tolerance = 0.002 * len(totals) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in totals
            assert (
                bisect_left(totals, value) - tolerance
                <= quantile * len(totals)
                <= bisect_right(totals, value) + tolerance
            )


def test_finds_all_frequent_items_with_counts_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        "SELECT itemid, count(*) FROM raw_invoice_detail WHERE itemid NOTNULL GROUP BY ALL"
    )
    assert_frequent_item_estimates(
        queries.approx_frequent_items(spark, data_dir).collect(), dict(exact.fetchall())
    )


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    lines_df = spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 10 = 0, id % 240, id) AS itemid"
    )
    assert_frequent_item_estimates(
        estimates.frequent_items(lines_df).collect(),
        dict(lines_df.groupBy("itemid").count().collect()),
    )


def assert_frequent_item_estimates(rows, exact_counts):
    total_lines = sum(exact_counts.values())
    assert {
        item for item, count in exact_counts.items() if count >= 0.004 * total_lines
    } <= {row.itemid for row in rows}
    for row in rows:
        assert row.total_lines == total_lines
        assert exact_counts[row.itemid] >= 0.002 * total_lines
        assert abs(row.estimated_lines - exact_counts[row.itemid]) <= ceil(
            0.001 * total_lines
        )
