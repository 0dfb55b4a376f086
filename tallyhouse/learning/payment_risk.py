"""Predict which invoices will remain unpaid after their due date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    log,
    pmod,
    when,
    zeroifnull,
)

from tallyhouse.learning.logistic import LogisticClassifier
from tallyhouse.operators.joins import join_aggregate
from tallyhouse.periods import Period
from tallyhouse.sources.scratch import materialize

_NUM_FOLDS = 8

# Prior weights, as invoice pseudo-counts, for smoothing the category and customer unpaid rates.
_CATEGORY_PRIOR_INVOICES = 200
_CUSTOMER_PRIOR_INVOICES = 3

UNPAID_CLASSIFIER = LogisticClassifier(
    "unpaid", ["customer_log_odds", "category_log_odds", "log_term", "log_amount"]
)


def predict_payment_risk(
    headers: DataFrame, customers: DataFrame, due_period: Period, model_dir: str
) -> DataFrame:
    """Train on invoices due before `due_period` and score those due within it.

    The strongest predictor is the customer's payment history. Customers with little history are smoothed
    towards their category's unpaid rate, which is in turn smoothed towards the global rate.
    """
    training_fold = when(
        col("duedate") < due_period.start, pmod(F.hash("invoiceid"), lit(_NUM_FOLDS))
    )
    invoices = materialize(
        headers.filter("totalamount > 0 AND outstanding IS NOT NULL")
        .filter(col("duedate") <= due_period.end)
        .join(
            customers.selectExpr("id AS customerid", "categoryname"),
            "customerid",
            "left",
        )
        .selectExpr(
            "invoiceid",
            "customerid",
            "categoryname",
            "duedate",
            "log1p(totalamount) AS log_amount",
            "log1p(greatest(datediff(duedate, transdate), 0)) AS log_term",
            "outstanding > 0 AS unpaid",
        )
        .withColumn("fold", training_fold)
    )
    training_df = invoices.filter("fold IS NOT NULL")
    total_count, unpaid_count = training_df.agg(count("*"), count_if("unpaid")).first()
    features = invoices.withColumn("share", lit((unpaid_count + 1) / (total_count + 2)))
    features = _target_encode(
        features,
        training_df,
        "categoryname",
        _CATEGORY_PRIOR_INVOICES,
        "category_log_odds",
    )
    features = _target_encode(
        features,
        training_df,
        "customerid",
        _CUSTOMER_PRIOR_INVOICES,
        "customer_log_odds",
    )

    UNPAID_CLASSIFIER.train(features.filter("fold IS NOT NULL"), model_dir)
    predictions = UNPAID_CLASSIFIER.score(
        features.filter("fold IS NULL"), model_dir, "risk_score"
    )
    return predictions.select("invoiceid", "customerid", "unpaid", "risk_score")


def _target_encode(
    invoices: DataFrame,
    training_df: DataFrame,
    key: str,
    prior_weight: int,
    output_col: str,
) -> DataFrame:
    """Target-encode `key` as the log-odds of its smoothed unpaid rate in the training data.

    The `share` column supplies the prior and is replaced by the smoothed rate. Training invoices are encoded
    out-of-fold to prevent target leakage.
    """
    unpaid = col("unpaid")
    unpaid_rate = col("share")
    fold_conditions = [col("fold") == fold for fold in range(_NUM_FOLDS)]
    counts_by_key = (
        training_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            count("*").alias("seen"),
            count_if(unpaid).alias("missed"),
            array(*(count_if(in_fold) for in_fold in fold_conditions)).alias(
                "seen_by_fold"
            ),
            array(*(count_if(in_fold & unpaid) for in_fold in fold_conditions)).alias(
                "missed_by_fold"
            ),
        )
    )

    def out_of_fold_count(count_col: str) -> Column:
        return zeroifnull(count_col) - zeroifnull(get(f"{count_col}_by_fold", "fold"))

    smoothed_rate = (out_of_fold_count("missed") + unpaid_rate * prior_weight) / (
        out_of_fold_count("seen") + prior_weight
    )
    return (
        join_aggregate(invoices, counts_by_key, [key], "left")
        .withColumn("share", smoothed_rate)
        .select(
            *invoices.columns, log(unpaid_rate / (1 - unpaid_rate)).alias(output_col)
        )
    )
