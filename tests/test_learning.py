"""Tests comparing the ML models with simple baselines on holdout periods. Non-score columns are checked exactly."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from math import isfinite

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from tallyhouse.learning import queries
from tallyhouse.learning.churn import predict_churn
from tallyhouse.learning.demand import forecast_demand
from tallyhouse.learning.payment_risk import predict_payment_risk
from tallyhouse.learning.recommendations import fit_preferences, recommend
from tallyhouse.periods import Period
from tallyhouse.sources.dataset import Dataset
from tallyhouse.sources.tables import CUSTOMER, INVOICE, INVOICE_DETAIL
from tests.support.builder import DatasetBuilder
from tests.support.compare import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["awkward", "sample", "large_sample", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def is_realistic(data_dir, sample_dir, large_sample_dir):
    """Return whether the dataset has learnable patterns. Model quality checks are skipped if it does not."""
    return data_dir in (sample_dir, large_sample_dir)


def compute_roc_auc(labels, scores):
    labels = np.array(labels)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


def test_segment_inertia_does_not_exceed_spend_quintile_baseline(
    spark, data_dir, is_realistic, tmp_path
):
    rows = queries.customer_segments(
        spark, data_dir, model_dir=str(tmp_path / "model")
    ).collect()
    expected_rfm = connect_duckdb(data_dir).sql(
        """
        SELECT customerid, DATE '2026-02-28' - max(transdate), count(*), coalesce(sum(totalamount), 0)
        FROM raw_invoice WHERE customerid IS NOT NULL AND transdate <= '2026-02-28' GROUP BY ALL"""
    )
    assert_rows_equal([row[:4] for row in rows], expected_rfm.fetchall())
    assert {row.segment for row in rows} <= set(range(5))
    if not is_realistic:
        return

    rows.sort(key=lambda row: (row.monetary, row.customerid))
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(0))
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        return np.stack(
            [
                ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in range(5)
            ]
        )

    segments = np.array([row.segment for row in rows])
    quintiles = np.arange(len(rows)) * 5 // len(rows)
    assert len(set(segments)) == 5
    assert (
        compute_squared_distances(segments).argmin(axis=0) == segments
    ).mean() >= 0.95
    assert (
        segments.choose(compute_squared_distances(segments)).sum()
        <= quintiles.choose(compute_squared_distances(quintiles)).sum()
    )
    assert (
        len(PipelineModel.load(str(tmp_path / "model")).stages[-1].clusterCenters())
        == 5
    )


def test_churn_auc_is_comparable_to_recency_baseline(spark, data_dir, is_realistic):
    rows = queries.customer_churn(spark, data_dir).collect()
    active_customers = connect_duckdb(data_dir).sql("""
        SELECT customerid, min(age) FILTER (age >= 0), count(*) FILTER (age BETWEEN 0 AND 364) AS frequency,
               count(*) FILTER (age BETWEEN -90 AND -1) = 0
        FROM (SELECT customerid, DATE '2025-11-30' - transdate AS age FROM raw_invoice)
        WHERE customerid IS NOT NULL GROUP BY ALL HAVING frequency > 0""")
    assert_rows_equal([row[:4] for row in rows], active_customers.fetchall())
    assert all(0 <= row.churn_score <= 1 for row in rows)
    if is_realistic:
        _, recency, _, churned, scores = zip(*rows, strict=True)
        assert (
            compute_roc_auc(churned, scores) >= compute_roc_auc(churned, recency) - 0.03
        )


def test_payment_risk_auc_is_comparable_to_customer_unpaid_rate_baseline(
    spark, data_dir, is_realistic
):
    rows = queries.unpaid_invoice_risk(spark, data_dir).collect()
    baseline_rows = connect_duckdb(data_dir).sql("""
        WITH usable AS (
            SELECT *, outstanding > 0 AS unpaid, if(duedate < '2025-10-01', CAST(unpaid AS INTEGER), NULL) AS known
            FROM raw_invoice WHERE totalamount > 0 AND outstanding IS NOT NULL
        )
        SELECT invoiceid, customerid, unpaid,
               coalesce(if(customerid IS NULL, NULL, avg(known) OVER (PARTITION BY customerid)), avg(known) OVER ())
        FROM usable QUALIFY duedate BETWEEN '2025-10-01' AND '2025-12-31'""").fetchall()
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in baseline_rows])
    assert all(0 <= row.risk_score <= 1 for row in rows)
    if is_realistic:
        model_auc, baseline_auc = (
            compute_roc_auc(*list(zip(*scored, strict=True))[2:])
            for scored in (rows, baseline_rows)
        )
        assert model_auc >= baseline_auc - 0.03


def test_forecast_error_is_comparable_to_trailing_mean_baseline(
    spark, data_dir, is_realistic
):
    rows = queries.demand_forecast(spark, data_dir).collect()
    weekly_demand = connect_duckdb(data_dir).sql(
        """
        WITH sold AS (
            SELECT itemid, transdate - DATE '2026-01-04' AS day, quantity * coalesce(unitratio, 1) AS demand
            FROM raw_invoice_detail JOIN raw_invoice USING (invoiceid) WHERE itemid IS NOT NULL AND quantity > 0
        )
        SELECT itemid, DATE '2026-01-04' + CAST(first AS INTEGER),
               CAST(coalesce(sum(demand) FILTER (day BETWEEN first AND first + 6), 0) AS DOUBLE),
               coalesce(sum(demand) FILTER (day BETWEEN -56 AND -1), 0) / 8
        FROM sold, range(0, 56, 7) AS weeks(first) GROUP BY itemid, first HAVING min(day) < 0"""
    )
    assert_rows_equal([row[:4] for row in rows], weekly_demand.fetchall())
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    if is_realistic:
        actual, baseline, forecast = np.array([row[2:] for row in rows]).T
        assert abs(forecast - actual).sum() <= 1.05 * abs(baseline - actual).sum()
        assert forecast.sum() == pytest.approx(baseline.sum(), rel=0.3)


def test_recommendations_exclude_past_purchases_and_are_comparable_to_popularity_baseline(
    spark, data_dir, is_realistic
):
    purchases = connect_duckdb(data_dir).sql(
        """
        SELECT DISTINCT customerid, itemid, transdate >= '2025-12-01'
        FROM raw_invoice_detail JOIN raw_invoice USING (invoiceid)
        WHERE quantity > 0 AND itemid IS NOT NULL AND customerid IS NOT NULL AND transdate IS NOT NULL"""
    )
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    for customer, item, is_holdout in purchases.fetchall():
        (holdout_items if is_holdout else train_items)[customer].add(item)
    buyer_counts = Counter(item for items in train_items.values() for item in items)
    best_sellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    for row in sorted(queries.item_recommendations(spark, data_dir).collect()):
        recommendations[row.customerid].append(row)

    assert recommendations.keys() <= train_items.keys()
    hits = baseline_hits = 0
    for customer, purchased_items in train_items.items():
        rows, items = recommendations[customer], {
            row.itemid for row in recommendations[customer]
        }
        baseline = set(
            islice((item for item in best_sellers if item not in purchased_items), 10)
        )
        assert [row.item_rank for row in rows] == list(range(1, len(baseline) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.itemid))
        assert len(items & buyer_counts.keys() - purchased_items) == len(rows)
        hits += len(items & holdout_items[customer])
        baseline_hits += len(baseline & holdout_items[customer])
    if is_realistic:
        assert hits >= 0.9 * baseline_hits


def test_churn_scores_have_no_leakage_from_future_invoices(
    spark, awkward_dir, tmp_path
):
    def compute_scores(headers, model_name):
        scored = predict_churn(
            headers, date(2025, 8, 31), date(2025, 11, 30), str(tmp_path / model_name)
        )
        return dict(scored.select("customerid", "churn_score").collect())

    headers = Dataset(spark, awkward_dir).read(INVOICE)
    assert compute_scores(headers, "all") == pytest.approx(
        compute_scores(headers.where("transdate <= '2025-11-30'"), "past")
    )


def test_payment_risk_scores_have_no_target_leakage(spark, awkward_dir, tmp_path):
    headers, customers = Dataset(spark, awkward_dir).read_all(INVOICE, CUSTOMER)

    def compute_scores(invoices, model_name):
        scored = predict_payment_risk(
            invoices,
            customers,
            Period.parse("2025-10-01", "2025-12-31"),
            str(tmp_path / model_name),
        )
        return dict(scored.select("invoiceid", "risk_score").collect())

    paid_headers = headers.withColumn(
        "outstanding", expr("if(duedate < '2025-10-01', outstanding, outstanding * 0)")
    )
    assert compute_scores(headers, "true") == pytest.approx(
        compute_scores(paid_headers, "paid")
    )


def test_forecasts_have_no_leakage_from_future_sales(spark, awkward_dir):
    headers, lines = Dataset(spark, awkward_dir).read_all(INVOICE, INVOICE_DETAIL)
    with_future, without_future = (
        forecast_demand(input_headers, lines, date(2026, 1, 4)).drop("actual")
        for input_headers in (headers, headers.where("transdate < '2026-01-04'"))
    )
    assert_rows_equal(with_future, without_future)


@pytest.mark.parametrize("amounts", [["5"], ["5", "5"], ["5", "5", "900"]])
def test_customers_with_identical_features_share_segment(
    spark, dataset, tmp_path, amounts
):
    builder = DatasetBuilder()
    for customer, amount in enumerate(amounts):
        builder.invoice(customer, "2026-01-05", customerid=customer, totalamount=amount)
    rows = queries.customer_segments(
        spark, dataset(builder).folder, model_dir=str(tmp_path / "model")
    ).collect()
    assert (len(rows), len({row.segment for row in rows})) == (
        len(amounts),
        len(set(amounts)),
    )
    assert len(PipelineModel.load(str(tmp_path / "model")).stages[0].mean) == 3


def test_negative_demand_is_reported_but_forecast_is_clipped_to_zero(spark, dataset):
    builder = DatasetBuilder()
    builder.invoice(
        1,
        "2026-01-02",
        {"itemid": 1, "quantity": "8", "unitratio": "-1"},
        {"itemid": 2, "quantity": "16"},
    )
    forecasts = queries.demand_forecast(spark, dataset(builder).folder).select(
        "itemid", "baseline", "forecast"
    )
    assert_rows_equal(forecasts, [(1, -1.0, 0.0), (2, 2.0, 2.0)] * 8)


def test_preference_model_size_is_bounded_by_purchase_count(spark):
    purchases = spark.range(3000).selectExpr(
        "id % 3 AS customerid", "id DIV 3 AS itemid", "1 AS times"
    )
    assert [df.count() for df in fit_preferences(purchases)] == [3, 1000, 1000]


def test_candidates_and_preferences_are_not_broadcast(spark, capsys):
    headers = spark.range(200).selectExpr(
        "id AS invoiceid", "id AS customerid", "DATE '2025-01-01' AS transdate"
    )
    lines = spark.range(600).selectExpr(
        "id DIV 3 AS invoiceid", "id % 40 AS itemid", "1 AS quantity"
    )
    recommendations = recommend(headers, lines, date(2025, 12, 1))
    assert len(recommendations.collect()) == 2000

    recommendations.explain()
    join_nodes = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "Join" in node and "place#" in node
    ]
    assert join_nodes
    assert not [node for node in join_nodes if "Broadcast" in node]
