"""Churn prediction for active customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lit,
    log1p,
    when,
)

from tallyhouse.learning.logistic import LogisticClassifier

# Active customers have an invoice in the last ACTIVE_WINDOW_DAYS; churned ones have none in the next CHURN_WINDOW_DAYS.
ACTIVE_WINDOW_DAYS = 365
CHURN_WINDOW_DAYS = 90

# Added to the date span of a customer's invoices so that orders on a single day do not inflate the order rate.
_ORDER_RATE_SMOOTHING_DAYS = 30

CHURN_CLASSIFIER = LogisticClassifier(
    "churned",
    ["log_silence", "log_frequency", "log_recent_frequency", "log_orders_missed"],
)


def build_churn_features(headers: DataFrame, cutoff: date) -> DataFrame:
    """Build point-in-time features for customers active at the cutoff. Only the `churned` label uses later data."""
    age_days = datediff(lit(cutoff), "transdate")
    past_age_days = when(age_days >= 0, age_days)
    order_rate = col("frequency") / (col("buying_days") + _ORDER_RATE_SMOOTHING_DAYS)
    return (
        headers.filter(
            isnotnull("customerid")
            & age_days.between(-CHURN_WINDOW_DAYS, ACTIVE_WINDOW_DAYS - 1)
        )
        .groupBy("customerid")
        .agg(
            F.min(past_age_days).alias("recency_days"),
            count(past_age_days).alias("frequency"),
            count_if(past_age_days < CHURN_WINDOW_DAYS).alias("recent_frequency"),
            (F.max(past_age_days) - F.min(past_age_days)).alias("buying_days"),
            bool_and(age_days >= 0).alias("churned"),
        )
        .filter("frequency > 0")
        .withColumns(
            {
                "log_silence": log1p("recency_days"),
                "log_frequency": log1p("frequency"),
                "log_recent_frequency": log1p("recent_frequency"),
                "log_orders_missed": log1p(col("recency_days") * order_rate),
            }
        )
    )


def predict_churn(
    headers: DataFrame, train_cutoff: date, score_cutoff: date, model_dir: str
) -> DataFrame:
    """Train on the customers active at `train_cutoff`, and score those active at `score_cutoff`."""
    if (score_cutoff - train_cutoff).days < CHURN_WINDOW_DAYS:
        raise ValueError(
            f"the cutoffs must be {CHURN_WINDOW_DAYS} days apart, or training would see the scored period"
        )
    CHURN_CLASSIFIER.train(build_churn_features(headers, train_cutoff), model_dir)
    scored = CHURN_CLASSIFIER.score(
        build_churn_features(headers, score_cutoff), model_dir, "churn_score"
    )
    return scored.select(
        "customerid", "recency_days", "frequency", "churned", "churn_score"
    )
