"""Line pricing and outstanding balances."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.money import as_amount


class Discount(NamedTuple):
    """A `percent` discount on each line whose line number is a multiple of `every`."""

    every: int
    percent: int


# In priority order: only the first matching discount is applied.
LINE_DISCOUNTS = (Discount(every=5, percent=10), Discount(every=3, percent=5))

# Fraction of the total assumed to be outstanding on a partially paid invoice.
PARTIAL_BALANCE_RATIO = Decimal("0.35")


def with_prices(
    lines: DataFrame,
    unit_price_col: str = "unitprice",
    discounts: Sequence[Discount] = LINE_DISCOUNTS,
) -> DataFrame:
    """Add `discount_percent`, `gross_amount` and `sales_amount` columns, rounding each amount only once."""
    discount_exprs = (
        when(col("seq") % discount.every == 0, discount.percent)
        for discount in discounts
    )
    price_multiplier = (100 - col("discount_percent")).cast("decimal(3,0)") * Decimal(
        "0.01"
    )
    # The discounted unit price is still exact, so rounding only happens in the final multiplication.
    net_price = col(unit_price_col) * price_multiplier
    return lines.withColumn(
        "discount_percent", coalesce(*discount_exprs, lit(0))
    ).withColumns(
        {
            "gross_amount": as_amount(col("quantity") * col(unit_price_col)),
            "sales_amount": as_amount(col("quantity") * net_price),
        }
    )


def balance_due(
    total_col: str, partial_ratio: Decimal = PARTIAL_BALANCE_RATIO
) -> Column:
    """Return the outstanding balance of `total_col`, based on an exact match of the invoice's `status`."""
    status, amount = col("status"), col(total_col)
    return as_amount(
        when(status == "PAID", 0)
        .when(status == "PARTIAL", amount * partial_ratio)
        .otherwise(amount)
    )
