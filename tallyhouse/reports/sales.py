"""Sales reports by period and location.

Window functions run on rows already aggregated by day or month, so the calendar bounds their partition size.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    grouping,
    isnull,
    lead,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tallyhouse.billing.totals import aggregate_lines
from tallyhouse.functions.dates import in_period, iso_week, month_index, month_start
from tallyhouse.functions.money import (
    multiply_amounts,
    sum_columns,
    total,
    sum_or_zero,
    valid_exchange_rate,
)
from tallyhouse.periods import CALENDAR, Period

_DATE_ROLES = {"transdate": "invoice", "duedate": "due", "shipdate": "ship"}
_TRAILING_DAYS = (7, 28)


def weekly_sales_by_date_role(
    headers: DataFrame, lines: DataFrame, calendar: Period = CALENDAR
) -> DataFrame:
    """Aggregate sales per ISO week by invoice, due and ship date. Dates outside the calendar get a null week."""
    measures = ["line_count", "quantity", "gross_amount", "sales_amount"]
    return (
        headers.withColumnsRenamed(_DATE_ROLES)
        .join(aggregate_lines(lines), "invoiceid")
        .unpivot(measures, list(_DATE_ROLES.values()), "date_role", "day")
        .groupBy(
            "date_role",
            when(in_period("day", calendar), iso_week("day")).alias("iso_week"),
        )
        .agg(*sum_columns(*measures))
    )


def build_sales_cube(
    headers: DataFrame,
    lines: DataFrame,
    branches: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Compute sales and exact invoice counts with all subtotals over year, branch, province and item category.

    `rolled_up` is a bitmask of the dimensions aggregated away: 8, 4, 2 and 1, respectively. An invoice has one
    year, branch and province, so once it is counted per category and across all categories, the counts are
    additive: no distinct count is needed, and only the base aggregates are expanded into subtotals.
    """
    invoice_totals = (
        lines.join(
            items.selectExpr("id AS itemid", "itemcategoryname AS item_category"),
            "itemid",
            "left",
        )
        .groupingSets(
            [["invoiceid", "item_category"], ["invoiceid"]],
            "invoiceid",
            "item_category",
        )
        .agg(
            grouping("item_category").alias("all_categories"),
            count("*").alias("line_count"),
            lit(1).alias("invoice_count"),
            total("salesamount").alias("sales_amount"),
        )
    )
    year = when(in_period("transdate", calendar), F.year("transdate"))
    enriched_headers = (
        headers.select("invoiceid", "customerid", "branchid", year.alias("year"))
        .join(
            customers.selectExpr("id AS customerid", "billprovince AS province"),
            "customerid",
            "left",
        )
        .join(
            branches.selectExpr("id AS branchid", "name AS branch_name"),
            "branchid",
            "left",
        )
    )
    invoice_dims = ["year", "branch_name", "province"]
    line_dims = ["item_category", "all_categories"]
    measures = ["line_count", "invoice_count", "sales_amount"]
    base_totals = (
        invoice_totals.join(enriched_headers, "invoiceid")
        .groupBy(*invoice_dims, *line_dims)
        .agg(*sum_columns(*measures))
    )

    grouping_sets = [
        [*dims, *line_dims]
        for size in range(len(invoice_dims) + 1)
        for dims in combinations(invoice_dims, size)
    ]
    grouping_id = expr(
        "8 * grouping(year) + 4 * grouping(branch_name) + 2 * grouping(province) + all_categories"
    )
    return (
        base_totals.groupingSets(grouping_sets, *invoice_dims, *line_dims)
        .agg(grouping_id.alias("rolled_up"), *sum_columns(*measures))
        .select("rolled_up", *invoice_dims, "item_category", *measures)
    )


def branch_trend(
    headers: DataFrame,
    lines: DataFrame,
    branches: DataFrame,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Compute monthly sales per branch, with sales one and twelve months earlier and the year-to-date total.

    Unknown branches are grouped under a null key. A comparison is null if that month had no sales.
    """
    monthly_sales = (
        headers.filter(in_period("transdate", calendar))
        .join(aggregate_lines(lines), "invoiceid")
        .join(
            branches.selectExpr("id AS branchid", "id AS branch_nk"), "branchid", "left"
        )
        .groupBy("branch_nk", month_start("transdate").alias("month_start"))
        .agg(sum_or_zero("sales_amount").alias("sales_amount"))
    )
    month_window = Window.partitionBy("branch_nk").orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy("branch_nk", F.year("month_start")).orderBy(
        "month_start"
    )
    sales_sum = F.sum("sales_amount")
    return monthly_sales.withColumns(
        {
            "previous_month": sales_sum.over(month_window.rangeBetween(-1, -1)),
            "previous_year": sales_sum.over(month_window.rangeBetween(-12, -12)),
            "year_to_date": sales_sum.over(ytd_window),
        }
    )


def daily_shipments(
    headers: DataFrame,
    lines: DataFrame,
    warehouses: DataFrame,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Compute shipped sales and rolling totals per warehouse for every day from its first shipment to its last."""
    daily_totals = (
        lines.join(
            headers.filter(in_period("shipdate", calendar)).select(
                "invoiceid", "shipdate"
            ),
            "invoiceid",
        )
        .groupBy(col("warehouseid").alias("warehouse_nk"), "shipdate")
        .agg(count("*").alias("lines"), sum_or_zero("salesamount").alias("sales"))
        .join(warehouses.selectExpr("id AS warehouse_nk"), "warehouse_nk")
    )
    # Fill date gaps by exploding each ship date into one row per day until the next ship date.
    warehouse_window = Window.partitionBy("warehouse_nk")
    days_to_next = datediff(
        lead("shipdate").over(warehouse_window.orderBy("shipdate")), "shipdate"
    )
    gap_filled_totals = (
        daily_totals.withColumn("idle_days", zeroifnull(days_to_next - 1))
        .withColumn("days_since", explode(sequence(lit(0), "idle_days")))
        .selectExpr(
            "warehouse_nk",
            "date_add(shipdate, days_since) AS date_day",
            "if(days_since = 0, lines, 0) AS line_count",
            "if(days_since = 0, sales, 0) AS sales_amount",
        )
    )
    day_window = warehouse_window.orderBy("date_day")
    return gap_filled_totals.withColumns(
        {
            f"sales_{days}_days": F.sum("sales_amount").over(
                day_window.rowsBetween(1 - days, 0)
            )
            for days in _TRAILING_DAYS
        }
    )


def sales_in_home_currency(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales and discounts per month and currency, converting each line at its invoice's exchange rate.

    Lines without a positive rate are counted as unconverted and excluded from the home currency amounts.
    """
    rates = headers.select(
        "invoiceid",
        month_start("transdate").alias("month_start"),
        "currencycode",
        valid_exchange_rate().alias("rate"),
    )
    return (
        lines.join(rates, "invoiceid")
        .groupBy("month_start", "currencycode")
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("rate")).alias("unconverted_lines"),
            total("salesamount").alias("sales_amount"),
            total(multiply_amounts("salesamount", "rate")).alias("home_sales"),
            total(
                multiply_amounts(col("grossamount") - col("salesamount"), "rate")
            ).alias("home_discount"),
        )
    )


def lead_times(headers: DataFrame) -> DataFrame:
    """Summarize days from invoice to shipment per branch and month. Early and missing shipments are only counted.

    The percentiles are exact, and are computed from a histogram of whole days to avoid sorting the invoices.
    """
    group_cols = ["branchid", "month_start"]
    days = col("days")

    def count_invoices(condition: Column) -> Column:
        return F.sum(when(condition, col("invoices")).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        return F.min(
            when((days >= 0) & (col("place") * 100 >= col("places") * percent), days)
        )

    shipped_count = count_invoices(days >= 0)
    window = Window.partitionBy(*group_cols)
    histogram = (
        headers.filter("transdate IS NOT NULL")
        .withColumns(
            {
                "month_start": month_start("transdate"),
                "days": datediff("shipdate", "transdate"),
            }
        )
        .groupBy(*group_cols, "days")
        .agg(count("*").alias("invoices"))
        .withColumns(
            {
                "place": shipped_count.over(window.orderBy("days")),
                "places": shipped_count.over(window),
            }
        )
    )
    return histogram.groupBy(*group_cols).agg(
        shipped_count.alias("shipped"),
        count_invoices(days < 0).alias("shipped_early"),
        count_invoices(days.isNull()).alias("unshipped"),
        try_divide(F.sum(when(days >= 0, days * col("invoices"))), shipped_count).alias(
            "mean_days"
        ),
        compute_percentile(50).alias("median_days"),
        compute_percentile(90).alias("p90_days"),
    )
