"""Test analytical reports against hand-computed results."""

import pytest

from ordermill.analytics import history, logistics, sellers
from ordermill.schemas import ITEMS, ORDERS, PAYMENTS
from tests.support import values


def test_seller_with_inactive_month_churns_then_reactivates(table_of):
    sales = [
        ("steady", 1, 10),
        ("steady", 2, 12),
        ("steady", 3, 9),
        ("rare", 1, 5),
        ("rare", 3, 7),
    ]
    orders_df = table_of(
        ORDERS, *({"order": n, "purchased": f"2018-0{n}-15"} for n in (1, 2, 3))
    )
    items_df = table_of(
        ITEMS, *({"seller": s, "order": n, "price": price} for s, n, price in sales)
    )
    assert values(sellers.compute_seller_lifecycle(orders_df, items_df)) == [
        ("2018-01-01", 2, 0, 0, 0, "15.00", "0.00", "0.00", "0.00", "15.00"),
        ("2018-02-01", 0, 1, 0, 1, "0.00", "2.00", "0.00", "-5.00", "12.00"),
        ("2018-03-01", 0, 1, 1, 0, "0.00", "-3.00", "7.00", "0.00", "16.00"),
    ]


def test_delivery_curve_right_censors_open_orders(table_of):
    orders_df = table_of(
        ORDERS,
        {"order": "quick", "purchased": "2018-01-01", "delivered": "2018-01-03"},
        {"order": "slow", "purchased": "2018-01-01", "delivered": "2018-01-09"},
        {"order": "stuck", "purchased": "2018-01-01"},
        {"order": "recent", "purchased": "2018-01-17"},
        {"order": "latest", "purchased": "2018-01-20"},
        {"order": "dropped", "purchased": "2018-01-01", "status": "canceled"},
        {"order": "misdated", "purchased": "2018-01-05", "delivered": "2018-01-02"},
    )
    assert values(logistics.compute_delivery_curve(orders_df).drop("month")) == [
        (2, 4, 1, pytest.approx(1 / 4)),
        (8, 2, 1, pytest.approx(1 - 3 / 4 * 1 / 2)),
    ]


def test_payment_allocation_uses_largest_remainder_and_preserves_sign(table_of):
    line_items = [
        ("even", "a", 1),
        ("even", "b", 1),
        ("even", None, 1),
        ("unpaid", "a", 1),
    ]
    line_items += [("refund", "a", 1), ("refund", "b", 2), ("refund", "c", -9)]
    items_df = table_of(
        ITEMS,
        *({"order": o, "seller": s, "price": price} for o, s, price in line_items),
    )
    paid_by_order = {"even": "0.05", "refund": "-1.00", "unbilled": "3.00"}
    payments_df = table_of(
        PAYMENTS, *({"order": o, "value": value} for o, value in paid_by_order.items())
    )
    assert values(
        sellers.allocate_payments_to_sellers(items_df, payments_df).drop("billed")
    ) == [
        ("even", "a", "0.02"),
        ("even", "b", "0.02"),
        ("even", None, "0.01"),
        ("refund", "a", "-0.33"),
        ("refund", "b", "-0.67"),
        ("refund", "c", "0.00"),
    ]


def test_returning_to_previous_status_starts_new_period(table_of, updates_of):
    statuses = ["created", "shipped", "shipped", None, "shipped"]
    updates = [
        {
            "update_id": day,
            "changed_at": f"2018-07-0{day}",
            "order": "o",
            "status": status,
        }
        for day, status in enumerate(statuses, start=1)
    ]
    orders_df = table_of(ORDERS, {"order": "o", "status": "created"})
    history_df = history.build_order_status_history(
        orders_df, updates_of(*updates, *updates)
    )
    assert values(
        history_df, "period_no", "order_status", "valid_to", "is_current"
    ) == [
        (1, "created", "2018-07-02 00:00:00", False),
        (2, "shipped", "2018-07-04 00:00:00", False),
        (3, None, "2018-07-05 00:00:00", False),
        (4, "shipped", None, True),
    ]
