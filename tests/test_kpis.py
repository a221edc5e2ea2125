"""Test intentional differences between KPI definitions against hand-computed results."""

import pytest

from ordermill.kpis import customers, delivery, marketplace, reviews, sales, sellers
from ordermill.operators.rollups import compute_order_totals
from ordermill.schemas import ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.star.facts import fact_orders
from tests.support import values

MONDAY = "2018-01-01"
TUESDAY = "2018-01-02"
WEDNESDAY = "2018-01-03"


@pytest.fixture(scope="module")
def orders(table_of):
    on_time_delivery = {
        "status": "delivered",
        "delivered": TUESDAY,
        "promised": WEDNESDAY,
    }
    return table_of(
        ORDERS,
        {"order": "a", "customer": "c1", "purchased": MONDAY, **on_time_delivery},
        {"order": "b", "customer": "c1", "purchased": MONDAY, "status": "canceled"},
        {"order": "c", "purchased": MONDAY, "status": "Delivered"},
        {"order": "d", "customer": "c1", "purchased": TUESDAY, "status": "shipped"},
        {"order": "e", "purchased": TUESDAY, "status": "shipped"},
        {"order": "f", "customer": "c2", "status": "approved"},
    )


@pytest.fixture(scope="module")
def items(table_of):
    item = {"order": "a", "seller": "s1", "price": 10, "freight_value": 1}
    other_items = [
        {"order": "b", "seller": "s1", "price": 5},
        {"order": "unknown", "price": 99},
    ]
    return table_of(ITEMS, item, item, item, *other_items)


@pytest.fixture(scope="module")
def payments(table_of):
    payment_rows = [("a", 30), ("a", 3), ("b", 6), ("f", 7)]
    return table_of(
        PAYMENTS, *({"order": order, "value": value} for order, value in payment_rows)
    )


@pytest.fixture(scope="module")
def ratings(table_of):
    return table_of(
        REVIEWS,
        {"order": "a", "score": "5", "created": MONDAY},
        {"order": "a", "score": "junk", "created": MONDAY},
        {"order": "b", "score": "1.0", "review_answer_timestamp": WEDNESDAY},
    )


def test_fact_orders_leaves_missing_totals_null(orders, items, payments):
    fact_df = fact_orders(orders, items, payments).filter("order_id IN ('a', 'c', 'f')")
    assert values(
        fact_df, "order_id", "total_items", "seller_count", "payment_total"
    ) == [
        ("a", 3, 1, "33.00"),
        ("c", None, None, None),
        ("f", None, None, "7.00"),
    ]


def test_gmv_differs_across_marketplace_daily_and_booked_reports(
    orders, items, payments, ratings
):
    marketplace_df = marketplace.compute_daily_marketplace_metrics(
        fact_orders(orders, items, payments), ratings
    )
    assert values(marketplace_df, "purchase_date", "gmv") == [
        (MONDAY, "39.00"),
        (TUESDAY, None),
        (None, "7.00"),
    ]
    daily_sales_df = sales.daily_sales(orders, items)
    assert values(daily_sales_df, "date_key", "items", "gmv") == [
        (MONDAY, 4, "35.00"),
        (TUESDAY, 0, "0.00"),
    ]
    booked_df = sales.compute_booked_daily_sales(
        orders, compute_order_totals(items, payments)
    )
    assert values(booked_df, "date", "gmv") == [
        (MONDAY, "33.00"),
        (TUESDAY, "0.00"),
        (None, "7.00"),
    ]


def test_booked_statuses_are_configurable(orders, items, payments):
    booked_df = sales.compute_booked_daily_sales(
        orders, compute_order_totals(items, payments), ["canceled"]
    )
    assert values(booked_df) == [(MONDAY, 1, 1, "6.00", "6.00")]


def test_second_order_on_first_day_counts_as_repeat_only_in_marketplace_metrics(
    orders, items, payments, ratings
):
    marketplace_df = marketplace.compute_daily_marketplace_metrics(
        fact_orders(orders, items, payments), ratings
    )
    assert values(marketplace_df, "purchase_date", "repeat_customers")[0] == (MONDAY, 1)
    assert values(customers.daily_customer(orders))[0] == (MONDAY, 2, 0, 0.0)


def test_null_customer_id_can_push_repeat_rate_above_one(orders):
    assert values(customers.daily_customer(orders))[1] == (TUESDAY, 0, 2, 2.0)
    assert values(customers.compute_daily_customer_for_days(orders, [TUESDAY])) == [
        (TUESDAY, 0, 2, 2.0)
    ]
    assert values(customers.compute_booked_daily_customer(orders)) == [
        (MONDAY, 1, 0, "0.0000"),
        (TUESDAY, 0, 1, "1.0000"),
        (None, 0, 0, "0.0000"),
    ]


def test_duplicate_order_across_days_is_not_a_repeat_purchase(table_of):
    order_dates = [("a", MONDAY), ("a", TUESDAY), ("b", WEDNESDAY)]
    orders_df = table_of(
        ORDERS, *({"order": o, "customer": "c", "purchased": d} for o, d in order_dates)
    )
    assert values(
        customers.compute_repeat_pct_to_date(orders_df), "purchase_date", "repeat_pct"
    ) == [
        (MONDAY, 0.0),
        (TUESDAY, 0.0),
        (WEDNESDAY, 1.0),
    ]


def test_open_orders_lower_overall_but_not_delivered_on_time_rate(orders):
    assert values(delivery.delivery_kpis(orders))[0] == (
        MONDAY,
        pytest.approx(1 / 3),
        0.0,
        0,
    )
    assert values(delivery.compute_delivered_on_time_rate(orders)) == [
        (MONDAY, 1, 1, 1.0),
        (TUESDAY, 0, 0, None),
    ]
    assert values(delivery.delivered_day_kpis(orders)) == [
        (TUESDAY, "1.0000", "0.0000", 1)
    ]


def test_review_kpis_group_by_purchase_date_or_review_date(orders, ratings):
    assert values(reviews.review_kpis(orders, ratings)) == [
        (MONDAY, 5.0, 2, 0.5),
        (TUESDAY, 0.0, 0, 0.0),
    ]
    assert values(reviews.review_day_kpis(ratings)) == [
        (MONDAY, "5.000", 2),
        (WEDNESDAY, "1.000", 1),
    ]


def test_seller_review_score_is_weighted_by_item_count(orders, items, ratings):
    assert values(sellers.seller_kpis(orders, items, ratings)) == [
        (MONDAY, "s1", 2, "35.00", 17.5, (3 * 5 + 1) / 4)
    ]
