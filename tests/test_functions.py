"""Tests for value parsing, keys, periods and pricing against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import lit

from tallyhouse.billing.pricing import balance_due, with_prices
from tallyhouse.billing.totals import compute_header_totals
from tallyhouse.functions.dates import iso_week, month_key, week_start
from tallyhouse.functions.keys import NULL_KEY_PLACEHOLDER, surrogate_key, zero_pad
from tallyhouse.functions.values import (
    AMOUNT,
    INTEGER,
    DAY_FIRST_DATE,
    DAY_FIRST_TIMESTAMP,
    BOOLEAN,
    ID,
    TIMESTAMP,
    TEXT,
)
from tallyhouse.operators.frames import create_local_df
from tallyhouse.periods import CALENDAR, Period

LINE_SCHEMA = (
    "invoiceid bigint, seq int, quantity decimal(22,6), unitprice decimal(22,6)"
)


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (TEXT, {" 007 ": " 007 "}, [""]),
        (
            ID,
            {"12": 12, "12.0": 12, "0": 0, "9007199254740993.0": 2**53 + 1},
            ["12.5", " 12", "1\n", str(2**63)],
        ),
        (INTEGER, {"-3.0": -3}, ["thirty", str(2**31)]),
        (
            AMOUNT,
            {
                "0.0000005": Decimal("0.000001"),
                "-0.0000005": Decimal("-0.000001"),
                "1e-06": Decimal("0.000001"),
            },
            ["1,5", "NaN", "1" + "0" * 16],
        ),
        (BOOLEAN, {"TRUE": True, "False": False}, ["1", "yes", "t", " true"]),
        (
            DAY_FIRST_DATE,
            {"05/02/2026": date(2026, 2, 5), "5/2/2026": date(2026, 2, 5)},
            ["31/02/2026", "2026-02-05", "05/02/26"],
        ),
        (
            DAY_FIRST_TIMESTAMP,
            {"9/3/2025, 2:5": datetime(2025, 3, 9, 2, 5)},
            ["9/3/2025", "9/3/2025, 24:00"],
        ),
        (
            TIMESTAMP,
            {"2026-03-08 02:30:00.25": datetime(2026, 3, 8, 2, 30, 0, 250000)},
            ["2026-03-08T02:30:00"],
        ),
    ],
)
def test_parses_valid_text_and_returns_null_for_invalid_text(
    spark, kind, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, None])
    input_df = create_local_df(spark, [(text,) for text in expected], "text string")
    assert dict(input_df.select("text", kind.read("text")).collect()) == expected


def test_surrogate_key_hashes_concatenated_string_values(spark):
    keys = [
        surrogate_key(lit(1)),
        surrogate_key(lit(date(2010, 1, 1))),
        surrogate_key(lit("a"), lit(None)),
    ]
    expected = [
        md5(text.encode()).hexdigest()
        for text in ("1", "2010-01-01", f"a-{NULL_KEY_PLACEHOLDER}")
    ]
    assert list(spark.range(1).select(*keys).first()) == expected


def test_zero_pad_does_not_truncate(spark):
    assert spark.range(1).select(
        zero_pad(lit(7), 4), zero_pad(lit(123456), 4)
    ).first() == ("0007", "123456")


def test_date_functions_handle_year_boundaries(spark):
    dates_df = create_local_df(
        spark, [(date(2025, 12, 31),), (date(2021, 1, 3),), (None,)], "day date"
    )
    assert dates_df.select(
        week_start("day"), iso_week("day"), month_key("day")
    ).collect() == [
        (date(2025, 12, 28), 202601, 202512),
        (date(2021, 1, 3), 202053, 202101),
        (None, None, 0),
    ]


def test_period_accepts_dates_timestamps_and_strings():
    assert Period.parse("2026-03-01T00:00:00+00:00", datetime(2026, 3, 8, 23)).days == 8
    assert CALENDAR.days == 36_888


@pytest.mark.parametrize("start", ["01/03/2026", "2026-02-30", "", None, "2026-03-09"])
def test_period_rejects_invalid_start(start):
    with pytest.raises(ValueError):
        Period.parse(start, "2026-03-08")


def test_computes_invoice_totals_and_balance_from_lines(spark):
    line_items = [(4, 67775), (5, 76525), (6, 11100), (7, 19850)]
    lines = [
        (1, seq, Decimal(quantity), Decimal(price))
        for seq, (quantity, price) in enumerate(line_items, start=1)
    ]
    totals_df = compute_header_totals(
        with_prices(create_local_df(spark, lines, LINE_SCHEMA)),
        "gross_amount",
        "sales_amount",
    )
    partially_paid_df = totals_df.withColumn("status", lit("PARTIAL"))
    result_df = partially_paid_df.select(
        "sub_total", "total_amount", balance_due("total_amount")
    )
    assert result_df.first() == (859275, 855945, Decimal("299580.75"))


def test_pricing_raises_on_decimal_overflow(spark):
    lines_df = create_local_df(
        spark, [(1, 1, Decimal(10**9), Decimal(10**9))], LINE_SCHEMA
    )
    with pytest.raises(ArithmeticException):
        with_prices(lines_df).collect()
