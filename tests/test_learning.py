"""Tests for the ML models: holdout quality, temporal data leakage and edge-case inputs."""

from collections import defaultdict
from datetime import date
from itertools import permutations

import numpy as np
import pytest

from guildhall.learning import (
    churn,
    demand,
    lead_time,
    segments,
    suggestions,
)
from tests.comparison import run_sql, assert_same_table, connect, values
from tests.samples import order, product, write_tables


def ties(data_dir, comparison_op):
    craftsmen_by_customer = defaultdict(set)
    sql = f"SELECT customer_id, craftsman_id FROM f_order WHERE order_created_date {comparison_op}"
    for customer_id, craftsman_id in run_sql(data_dir, f"{sql} '2024-07-01'"):
        craftsmen_by_customer[customer_id].add(craftsman_id)
    return craftsmen_by_customer


def collect_recommendations(model_results):
    recommendations = defaultdict(list)
    for row in sorted(
        model_results.rows(suggestions.recommend_craftsmen), key=lambda row: row.place
    ):
        recommendations[row.customer_id].append(row)
    return recommendations


def test_identical_customers_form_one_segment(spark, tmp_path):
    orders = [order(n, customer_id=n) for n in range(3)]
    data_dir = write_tables(tmp_path, d_product=[product(1)], f_order=orders)
    assert values(segments.segment_customers(spark, data_dir), "segment") == [(0,)] * 3


def test_market_forecast_depends_on_every_historical_month():
    history = np.tile([100.0] * 11 + [300.0], 3)
    forecast = demand.forecast_market_demand(history, 12)[-12:]
    assert forecast == pytest.approx(history[:12], rel=0.05)
    for month in range(len(history)):
        perturbed = history + 50 * (np.arange(len(history)) == month)
        assert demand.forecast_market_demand(perturbed, 12)[-12:] != pytest.approx(
            forecast, rel=0.005
        )
    assert demand.forecast_market_demand(history[:12], 12)[-1] > 200


@pytest.mark.parametrize(
    ("job", "truth", "cut_off", "change"),
    [
        (churn.predict_customer_churn, "churned", "2024-06-01", "DELETE FROM orders"),
        (
            demand.forecast_category_orders,
            "actual_orders",
            "2024-09-01",
            "DELETE FROM orders",
        ),
        (
            lead_time.predict_lead_time,
            "actual_days",
            "2024-07-01",
            "UPDATE orders SET order_completion_date = '2024-06-30'",
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, job, truth, cut_off, change
):
    connect(small_dir).execute(f"""
        CREATE TABLE orders AS FROM f_order;
        {change} WHERE order_created_date >= '{cut_off}';
        COPY orders TO '{tmp_path}/f_order.parquet';
        COPY (FROM d_product) TO '{tmp_path}/d_product.parquet';
        """)
    assert_same_table(
        *(job(spark, str(d)).drop(truth).toArrow() for d in (tmp_path, small_dir))
    )
