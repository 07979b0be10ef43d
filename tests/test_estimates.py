"""Test jobs with no SQL equivalent (sketches, network rank, lookalikes) against exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from guildhall.analytics import network, sketches
from guildhall.analytics.sql import PRICED_ORDERS
from guildhall.quality.identity import customer_lookalike_pairs
from guildhall.warehouse.sql import CUSTOMER_RECORDS
from tests.brute_force import edit_distance, network_scores
from tests.comparison import run_sql, values


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_period = defaultdict(list)
    for order_date, customer_id in run_sql(
        data_dir, "SELECT order_created_date, customer_id FROM f_order"
    ):
        if order_date:
            month = order_date.replace(day=1)
            for period in [
                ("month", month),
                ("year", month.replace(month=1)),
                ("total", None),
            ]:
                customers_by_period[period].append(customer_id)
    rows = values(sketches.approx_active_customers(spark, data_dir))
    assert {row[:2]: row[2] for row in rows} == {
        period: len(ids) for period, ids in customers_by_period.items()
    }
    for level, start, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(customers_by_period[level, start])), rel=0.05, abs=2
        )


def test_merged_sketches_stay_accurate_at_high_cardinality(spark):
    orders_df = spark.range(600_000).selectExpr(
        "id % 250000 AS customer_id",
        "make_date(2024, 1 + id div 200000, 9) AS order_created_date",
    )
    estimates_df = sketches.estimate_active_customers(
        sketches.build_monthly_customer_sketches(orders_df)
    )
    customer_counts = [count for _, count in values(estimates_df, "level", "customers")]
    assert customer_counts == pytest.approx([200_000] * 3 + [250_000] * 2, rel=0.05)


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    samples = defaultdict(list)
    orders = run_sql(
        data_dir,
        f"SELECT product_type, product_price, lead_days FROM ({PRICED_ORDERS})",
    )
    for product_type, *measure_values in orders:
        for measure, value in zip(["price", "lead_days"], measure_values):
            if value is not None:
                samples[product_type, measure].append(value)
    rows = values(sketches.approx_order_quantiles(spark, data_dir))
    assert len(rows) == 3 * len(samples)
    for product_type, measure, pct, n, estimate in rows:
        sample = sorted(samples[product_type, measure])
        assert n == len(sample) and estimate in sample
        assert bisect_left(sample, estimate) <= (pct + 0.5) / 100 * n
        assert bisect_right(sample, estimate) >= (pct - 0.5) / 100 * n


def test_source_overlap_error_is_within_three_percent_of_union(spark, data_dir):
    customers = defaultdict(set)
    for source, _, *key in run_sql(data_dir, CUSTOMER_RECORDS):
        if None not in key:
            customers[source].add(tuple(key))
    rows = values(sketches.approx_source_overlap(spark, data_dir))
    assert [row[:2] for row in rows] == list(
        combinations(["ext", "src1", "src2", "src3"], 2)
    )
    for left_source, right_source, left_size, right_size, overlap_size in rows:
        left = customers[left_source]
        right = customers[right_source]
        assert [left_size, right_size] == pytest.approx(
            [len(left), len(right)], rel=0.05
        )
        assert overlap_size == pytest.approx(
            len(left & right), abs=0.03 * len(left | right)
        )


def test_network_rank_matches_exact_solution(spark, data_dir):
    expected = network_scores(
        run_sql(data_dir, "SELECT craftsman_id, customer_id FROM f_order")
    )
    scores = values(
        network.craftsman_network_rank(spark, data_dir), "craftsman_id", "score"
    )
    assert [craftsman_id for craftsman_id, _ in scores] == list(expected)
    assert (
        sum(abs(score - expected[craftsman_id]) for craftsman_id, score in scores)
        < 1e-9
    )


def test_lookalikes_are_all_pairs_with_same_birthday_and_similar_names(spark, data_dir):
    same_birthday_sql = """
    SELECT a.customer_id, b.customer_id, a.customer_name, b.customer_name,
           (a.customer_email = b.customer_email) IS TRUE
    FROM d_customer a JOIN d_customer b USING (customer_birthday)
    WHERE a.customer_id < b.customer_id ORDER BY 1, 2
    """
    expected = [
        (left_id, right_id, edit_distance(*names), same_email)
        for left_id, right_id, *names, same_email in run_sql(
            data_dir, same_birthday_sql
        )
        if all(names) and edit_distance(*names) <= 2
    ]
    assert values(customer_lookalike_pairs(spark, data_dir)) == expected
