"""Report entry points that read their input tables from a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.marts.star import DATE_ROLES, StarSchema, group_attributes_by_key
from tallyhouse.operators.frames import union_all
from tallyhouse.periods import CALENDAR, Bound, Period, parse_day
from tallyhouse.reports import (
    baskets,
    categories,
    customers,
    estimates,
    items,
    ledger,
    receivables,
    sales,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import (
    BRANCH,
    CUSTOMER,
    CUSTOMER_CATEGORY,
    INVOICE,
    INVOICE_DETAIL,
    ITEM,
    ITEM_CATEGORY,
    WAREHOUSE,
)

# The default reporting date: the last day of the last closed month.
CLOSING_DATE = "2026-02-28"


def monthly_sales_by_customer_category(
    spark: SparkSession,
    data_dir: str,
    attributes: Sequence[str] = ("date.year", "date.month", "customer.category_name"),
    date_role: str = "invoice",
) -> DataFrame:
    """Run the main star schema report: sales by month and customer category, or by other attributes."""
    attributes_by_key = group_attributes_by_key(attributes, date_role)
    return StarSchema.derived(Dataset(spark, data_dir), attributes_by_key).sales_by(
        attributes, date_role
    )


def sales_calendar(
    spark: SparkSession, data_dir: str, date_role: str = "invoice"
) -> DataFrame:
    """Return every day in the date dimension with all its attributes and that day's sales."""
    return StarSchema.derived(
        Dataset(spark, data_dir), [DATE_ROLES[date_role]]
    ).daily_sales(date_role)


def sales_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly sales by invoice date, due date and ship date."""
    return sales.weekly_sales_by_date_role(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL)
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute sales with all subtotals over year, branch, customer province and item category."""
    return sales.build_sales_cube(
        *Dataset(spark, data_dir).read_all(
            INVOICE, INVOICE_DETAIL, BRANCH, CUSTOMER, ITEM
        )
    )


def branch_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales per branch with prior-month, prior-year and year-to-date sales."""
    return sales.branch_trend(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, BRANCH)
    )


def warehouse_rolling_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily shipped sales per warehouse with rolling totals, including days without shipments."""
    return sales.daily_shipments(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, WAREHOUSE)
    )


def base_currency_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert monthly sales and discounts to home currency at each invoice's exchange rate."""
    return sales.sales_in_home_currency(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL)
    )


def sales_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post monthly revenue and cost of goods to the items' accounts, to reconcile with the general ledger."""
    return ledger.sales_journal(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, ITEM)
    )


def shipping_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the days from invoice to shipment per branch and month, with exact percentiles."""
    return sales.lead_times(Dataset(spark, data_dir).read(INVOICE))


def item_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items by sales and classify them as A, B or C by cumulative share."""
    return items.abc_classes(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, ITEM)
    )


def item_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost of goods and margin per item in home currency."""
    return items.margins(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, ITEM)
    )


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ancestors of each category in the customer and item category trees."""
    trees = Dataset(spark, data_dir).read_all(CUSTOMER_CATEGORY, ITEM_CATEGORY)
    ancestor_dfs = run_concurrently(
        spark, [partial(categories.ancestors, tree) for tree in trees]
    )
    return union_all(
        df.selectExpr(f"'{tree_name}' AS tree", "*")
        for tree_name, df in zip(("customer", "item"), ancestor_dfs, strict=True)
    )


def category_tree_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll sales up the item category tree, so that each category includes its descendants."""
    return categories.category_sales_rollup(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, ITEM, ITEM_CATEGORY)
    )


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items that are bought together, with confidence and lift, for cross-selling."""
    return baskets.find_item_pairs(Dataset(spark, data_dir).read(INVOICE_DETAIL))


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine invoices for frequent itemsets of up to four items, as candidates for bundles."""
    return baskets.find_bundles(Dataset(spark, data_dir).read(INVOICE_DETAIL))


def customer_deep_dive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per customer for the customer dashboard."""
    return customers.customer_summaries(
        *Dataset(spark, data_dir).read_all(CUSTOMER, INVOICE, INVOICE_DETAIL)
    )


def customer_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's top five items by sales for the dashboard's drill-down."""
    return customers.top_items_by_customer(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL, CUSTOMER, ITEM)
    )


def customer_rfm(
    spark: SparkSession, data_dir: str, as_of: Bound = CLOSING_DATE
) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(
        Dataset(spark, data_dir).read(INVOICE), parse_day(as_of)
    )


def customer_cohorts(
    spark: SparkSession, data_dir: str, as_of: Bound = CLOSING_DATE
) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by the month of the first invoice."""
    return customers.cohort_retention(
        Dataset(spark, data_dir).read(INVOICE), Period.parse(CALENDAR.start, as_of)
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: Bound = CLOSING_DATE
) -> DataFrame:
    """Split each customer's open balance into aging buckets by days overdue."""
    return receivables.aging(Dataset(spark, data_dir).read(INVOICE), parse_day(as_of))


def customer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer's invoices in date order with a running balance, as on a statement of account."""
    return receivables.statements(Dataset(spark, data_dir).read(INVOICE))


def credit_limit_breaches(
    spark: SparkSession, data_dir: str, as_of: Bound = CLOSING_DATE
) -> DataFrame:
    """Find the customers whose open invoices exceed their credit limit by amount or by age."""
    return receivables.limit_breaches(
        *Dataset(spark, data_dir).read_all(CUSTOMER, INVOICE), parse_day(as_of)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per branch and week, and over trailing quarters, from stored weekly sketches."""
    sketches = Dataset.in_scratch(spark, "sketches").stored(estimates.WEEKLY_BUYERS)
    sketches.overwrite(
        estimates.weekly_buyer_sketches(Dataset(spark, data_dir).read(INVOICE))
    )
    return estimates.active_customers(sketches.read())


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of invoice totals per month and currency."""
    return estimates.invoice_quantiles(Dataset(spark, data_dir).read(INVOICE))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent items on invoice lines, using memory that does not grow with the catalogue."""
    return estimates.frequent_items(Dataset(spark, data_dir).read(INVOICE_DETAIL))
