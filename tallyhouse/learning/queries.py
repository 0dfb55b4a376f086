"""Train and apply models on a directory of tables. If `model_dir` is omitted, models are saved to scratch storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.learning.churn import predict_churn
from tallyhouse.learning.demand import forecast_demand
from tallyhouse.learning.payment_risk import predict_payment_risk
from tallyhouse.learning.recommendations import recommend
from tallyhouse.learning.segments import segment_customers
from tallyhouse.periods import Bound, Period, parse_day
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.scratch import create_scratch_folder
from tallyhouse.sources.tables import CUSTOMER, INVOICE, INVOICE_DETAIL


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    as_of: Bound = "2026-02-28",
    model_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        Dataset(spark, data_dir).read(INVOICE),
        parse_day(as_of),
        model_dir or _scratch_model_dir(spark),
    )


def customer_churn(
    spark: SparkSession,
    data_dir: str,
    train_cutoff: Bound = "2025-08-31",
    score_cutoff: Bound = "2025-11-30",
    model_dir: str | None = None,
) -> DataFrame:
    """Train a churn model on active customers and test it on a later period."""
    headers = Dataset(spark, data_dir).read(INVOICE)
    return predict_churn(
        headers,
        parse_day(train_cutoff),
        parse_day(score_cutoff),
        model_dir or _scratch_model_dir(spark),
    )


def unpaid_invoice_risk(
    spark: SparkSession,
    data_dir: str,
    due_from: Bound = "2025-10-01",
    due_until: Bound = "2025-12-31",
    model_dir: str | None = None,
) -> DataFrame:
    """Predict which invoices will remain unpaid after their due date, to help prioritize collections."""
    headers, customers = Dataset(spark, data_dir).read_all(INVOICE, CUSTOMER)
    return predict_payment_risk(
        headers,
        customers,
        Period.parse(due_from, due_until),
        model_dir or _scratch_model_dir(spark),
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: Bound = "2026-01-04"
) -> DataFrame:
    """Forecast each item's weekly demand eight weeks ahead and compare it with actual sales."""
    return forecast_demand(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL), parse_day(cutoff)
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: Bound = "2025-12-01"
) -> DataFrame:
    """Recommend the top ten items for each customer based on purchase history."""
    return recommend(
        *Dataset(spark, data_dir).read_all(INVOICE, INVOICE_DETAIL), parse_day(cutoff)
    )


def _scratch_model_dir(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark, 'model')}/model"
