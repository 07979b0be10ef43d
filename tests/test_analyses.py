"""Boundary-value tests for the analytics queries, with hand-computed expected results."""

from datetime import date

import pytest

from guildhall.analytics import baskets, customers, fulfilment, sales
from guildhall.functions.dates import month_range
from guildhall.quality.identity import customer_identity_clusters
from guildhall.warehouse.provenance import customer_address_history
from tests.comparison import values
from tests.samples import (
    customer,
    default_dimensions,
    order,
    product,
    wide_order,
    write_tables,
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *columns, **tables):
        return values(
            query(spark, write_tables(tmp_path, **default_dimensions() | tables)),
            *columns,
        )

    return run_query


def test_revenue_class_changes_when_preceding_cumulative_share_reaches_threshold(
    answer,
):
    revenues = {4: "80.00", 3: "14.99", 2: "2.50", 1: "2.50", 5: "0.01", 6: "-50.00"}
    classes = answer(
        sales.craftsman_revenue_classes,
        "place",
        "craftsman_id",
        "revenue_class",
        d_product=[product(n, price) for n, price in revenues.items()],
        f_order=[order(n, craftsman_id=n, product_id=n) for n in revenues],
    )
    assert classes == [(1, 4, "A"), (2, 3, "B"), (3, 1, "B"), (4, 2, "C"), (5, 5, "C")]


def test_relative_change_is_null_when_previous_price_is_zero(answer):
    prices = {1: "8.00", 2: "0.00", 3: "5.00", 4: "8.00"}
    changes = answer(
        sales.product_price_changes,
        "product_price",
        "previous_price",
        "relative_change",
        d_product=[
            product(n, price, product_name="mug") for n, price in prices.items()
        ],
        f_order=[order(n, f"2024-0{n}-01", product_id=n) for n in prices],
    )
    assert changes == [(0, 8, -1), (5, 0, None)]


def test_tied_values_get_equal_rfm_scores(answer):
    frequencies = [1, 1, 1, 2, 2, 3, 4]
    orders = [
        order(10 * c + n, customer_id=c)
        for c, k in enumerate(frequencies)
        for n in range(k)
    ]
    scores = answer(customers.customer_rfm_scores, "frequency_score", f_order=orders)
    assert [score for (score,) in scores] == [1, 1, 1, 3, 3, 4, 5]


@pytest.mark.parametrize("spread_out", [False, True])
def test_rolling_spend_covers_current_and_previous_89_days(answer, request, spread_out):
    if spread_out:
        request.getfixturevalue("many_tasks")
    order_dates = ["2024-01-01", "2024-03-30", "2024-03-31", "2024-03-31"]
    metrics = answer(
        customers.customer_running_value,
        "order_number",
        "running_spend",
        "days_since_previous",
        "spend_90_days",
        f_order=[order(n, day) for n, day in enumerate(order_dates)],
    )
    assert metrics == [
        (1, 10, None, 10),
        (2, 20, 89, 20),
        (3, 30, 1, 30),
        (4, 40, 0, 30),
    ]


def test_age_increments_on_march_first_for_leap_day_birthday(answer):
    order_dates = ["1992-02-28", "2022-02-28", "2022-03-01", "2022-03-01"]
    groups = answer(
        customers.category_mix_by_age,
        "age_group",
        "orders",
        d_customer=[customer(1, customer_birthday=date(1992, 2, 29))],
        f_order=[order(n, day) for n, day in enumerate(order_dates)],
    )
    assert groups == [(20, 1), (30, 2), (None, 1)]


def test_counts_age_groups_without_broadcast_joins(answer, many_tasks):
    groups = answer(
        customers.category_mix_by_age,
        "age_group",
        "orders",
        "customers",
        d_customer=[customer(1, customer_birthday=date(1990, 1, 1))],
        f_order=[order(n, "2022-03-01") for n in range(2)],
    )
    assert groups == [(30, 2, 1)]


def test_backlog_includes_order_until_day_before_completion(answer):
    orders = [
        order(1, "2021-12-30", days=3),
        order(2, "2024-12-12", days=2),
        order(3, "2024-12-13", days=None, status="delivery"),
        order(4, "2024-12-13", days=None, status="cancelled"),
        order(5, "2024-12-13", days=0, status="created"),
    ]
    backlog = answer(
        fulfilment.open_order_backlog, "backlog_date", "open_orders", f_order=orders
    )
    december = [
        (date(2024, 12, day), count)
        for day, count in [(12, 1), (13, 2), (14, 1), (15, 1)]
    ]
    assert backlog == [(date(2022, 1, 1), 1), *december]


def test_order_is_overdue_only_above_p90_lead_time(answer):
    completed_orders = [order(days, days=days) for days in range(1, 11)]
    open_orders = [
        order(20 + day, f"2024-12-0{day}", None, "created") for day in (5, 6)
    ]
    columns = "order_id", "age_days", "usual_days"
    overdue = answer(
        fulfilment.overdue_open_orders, *columns, f_order=completed_orders + open_orders
    )
    assert overdue == [(25, 10, 9)]


def test_itemset_is_frequent_at_exactly_half_percent_support(answer):
    buyer_counts = {"yarn": 1200, "toys": 6, "soap": 5}
    itemsets = answer(
        baskets.frequent_category_sets,
        "categories",
        "baskets",
        d_product=[
            product(n, kind=category) for n, category in enumerate(buyer_counts)
        ],
        f_order=[
            order(3 * buyer + n, customer_id=buyer, product_id=n)
            for n, count in enumerate(buyer_counts.values())
            for buyer in range(count)
        ],
    )
    assert itemsets == [("toys", 6), ("toys|yarn", 6), ("yarn", 1200)]


def test_returning_to_previous_address_creates_new_version(answer):
    monthly_addresses = enumerate(
        ["Elm Row", "Elm Row", None, "Oak Lane", "Elm Row"], 1
    )
    orders = [
        wide_order(n, f"2024-0{n}-01", customer_address=address)
        for n, address in monthly_addresses
    ]
    columns = "version", "customer_address", "valid_from", "valid_to"
    assert answer(customer_address_history, *columns, src1_orders_wide=orders) == [
        (1, "Elm Row", date(2024, 1, 1), date(2024, 4, 1)),
        (2, "Oak Lane", date(2024, 4, 1), date(2024, 5, 1)),
        (3, "Elm Row", date(2024, 5, 1), None),
    ]


def test_identity_matching_is_transitive_and_ignores_blank_values(answer):
    customer_rows = [
        customer(1, customer_email=" Ann@x.test"),
        customer(2, customer_email="ann@x.test", customer_name="Ann"),
        customer(3, customer_name="Ann"),
        *(customer(n, customer_email=" ", customer_name="") for n in (4, 5)),
        customer(6, customer_email="É@x.test"),
        customer(7, customer_email="é@x.test"),
    ]
    clusters = answer(customer_identity_clusters, d_customer=customer_rows)
    assert clusters == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((n, n, 1) for n in range(4, 8)),
    ]


def test_month_range_is_inclusive_and_rejects_reversed_bounds():
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    assert month_range(date(2023, 12, 31), january) == [december, january]
    with pytest.raises(ValueError, match="before it starts"):
        month_range(january, december)
