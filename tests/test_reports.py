"""Test the analytical reports against hand-computed results on a small synthetic dataset."""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from ordermill.analytics import queries
from ordermill.quality.queries import reconcile_payments
from ordermill.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from tests.awkward import write_exports
from tests.support import values

JAN, MAR = "2018-01-01", "2018-03-01"


def rows(entity, *records):
    """Map the entity name to row dicts, assigning values to its leading columns in schema order."""
    return {
        entity.name: [
            dict(zip(entity.columns, record, strict=False)) for record in records
        ]
    }


def january_timestamps(*times):
    return [time and f"2018-01-{time}" for time in times]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    """Return a function that runs a query on the synthetic dataset.

    Order a is delivered on the evening of its estimated date, b is two days late, and c is
    never delivered.
    """
    exports = write_exports(
        tmp_path_factory.mktemp("shop"),
        **rows(
            ORDERS,
            (
                "a",
                "ann",
                "delivered",
                *january_timestamps("01", "01 02:00", "02 02:00", "03 18:00", "03"),
            ),
            ("a", "ann", "shipped", *january_timestamps("02")),
            (
                "b",
                "bob",
                "delivered",
                *january_timestamps("03", "03 12:00", "03 06:00", "06", "04"),
            ),
            ("c", "ann", "canceled", MAR),
            ("d", None, "created", *january_timestamps("08")),
        ),
        **rows(
            ITEMS,
            *[("a", 1, "pot", "north", "2018-01-02 02:00", 10, 1)] * 2,
            ("a", 2, "pan", "south", "2018-01-02 01:59", 20, 2),
            ("b", 1, "toy", "north", None, None, 4),
            ("c", 1, "pot", "south", None, 60, None),
            ("lost", 1, "pot", "west", None, 20, 0),
        ),
        **rows(
            PAYMENTS,
            *[("a", 1, "card", 3, 22)] * 2,
            ("b", 1, None, None, 11),
            ("c", 1, "card", 1, Decimal("59.99")),
            ("stray", 1, "card", 1, None),
        ),
        **rows(
            REVIEWS,
            ("r", "a", "5"),
            ("r", "a", "4"),
            ("s", "b", "1"),
            ("t", "b", "5.0"),
        ),
        **rows(
            CUSTOMERS, ("ann", None, "01", None, "QL"), ("ann", None, "", None, "XM")
        ),
        **rows(SELLERS, ("north", " 01 ", None, "QL"), ("south", "1", None, "")),
        **rows(
            PRODUCTS,
            ("pot", "kitchen"),
            ("pot", "outdoor"),
            ("pan", "kitchen"),
            ("toy", ""),
        ),
        **rows(
            GEOLOCATION,
            ("01", -1, 0, "b", "QL"),
            (" 01", 1, 0, "a", "QL"),
            ("01", 91, 0, "b", "QL"),
            ("1", 0, 3, None, "QL"),
        ),
    )
    return lambda query: query(spark, exports)


def test_sales_cube(report):
    cube = report(queries.sales_cube)
    assert values(cube.filter("grouping_level IN (3, 6, 7)")) == [
        (3, JAN, None, None, 3, 2, 5, "100.00"),
        (6, None, None, "kitchen", 2, 1, 4, "100.00"),
        (6, None, None, "unknown", 1, 1, 1, "0.00"),
        (7, None, None, None, 3, 2, 5, "100.00"),
    ]
    assert cube.count() == 14


def test_rolling_sales_trend(report):
    series = values(report(queries.rolling_sales_trend))
    assert len(series) == 60
    assert series[6] == (
        "2018-01-07",
        0,
        "0.00",
        3,
        "80.00",
        "80.00",
        80 / 3,
        "80.00",
        None,
    )
    assert series[7] == (
        "2018-01-08",
        1,
        "0.00",
        3,
        "40.00",
        "80.00",
        40 / 3,
        "80.00",
        None,
    )
    assert series[28] == (
        "2018-01-29",
        0,
        "0.00",
        0,
        "0.00",
        "40.00",
        None,
        "80.00",
        None,
    )
    assert series[59] == (MAR, 1, "60.00", 1, "60.00", "60.00", 60.0, "60.00", None)


def test_top_products_break_ties_by_id(report):
    assert values(report(queries.top_products_by_category)) == [
        (JAN, "kitchen", 1, "pan", 1, "20.00", 0.5),
        (JAN, "kitchen", 2, "pot", 2, "20.00", 0.5),
        (JAN, "unknown", 1, "toy", 1, "0.00", None),
        (MAR, "kitchen", 1, "pot", 1, "60.00", 1.0),
    ]


def test_payment_mix(report):
    assert values(report(queries.payment_mix)) == [
        (JAN, "card", 2, 1, "44.00", 0.8, 3.0),
        (JAN, None, 1, 1, "11.00", 0.2, None),
        (MAR, "card", 1, 1, "59.99", 1.0, 1.0),
    ]


def test_seller_scorecard(report):
    assert values(report(queries.seller_scorecard)) == [
        ("north", JAN, 2, 2, "20.00", 0, 2, approx(10 / 3)),
        ("south", JAN, 1, 1, "20.00", 1, 1, 4.5),
        ("south", MAR, 1, 1, "60.00", 0, 0, None),
    ]


def test_seller_concentration(report):
    assert values(report(queries.seller_concentration)) == [
        ("north", "20.00", 2, "100.00", approx(1 / 6), approx(5 / 6)),
        ("south", "80.00", 1, "80.00", approx(4 / 6), approx(4 / 6)),
        ("west", "20.00", 3, "120.00", approx(1 / 6), 1.0),
    ]


def test_cohort_retention_includes_inactive_months(report):
    assert values(report(queries.cohort_retention)) == [
        (JAN, 0, 2, 2, 1.0, "55.00", "55.00"),
        (JAN, 1, 2, 0, 0.0, "0.00", "55.00"),
        (JAN, 2, 2, 1, 0.5, "59.99", "114.99"),
    ]


def test_customer_rfm(report):
    assert values(report(queries.customer_rfm)) == [
        ("ann", 0, 2, "103.99", 3, 3, 3),
        ("bob", 57, 1, "11.00", 1, 1, 1),
    ]


def test_delivery_stage_times(report):
    assert values(report(queries.delivery_stage_times)) == [
        (JAN, "approval", 3, 2, 0, approx(7), approx(11)),
        (JAN, "dispatch", 3, 1, 1, approx(24), approx(24)),
        (JAN, "total", 3, 2, 0, approx(69), approx(71.4)),
        (JAN, "transit", 3, 2, 0, approx(53), approx(63.4)),
        *(
            (MAR, stage, 1, 0, 0, None, None)
            for stage in ("approval", "dispatch", "total", "transit")
        ),
    ]


def test_open_order_backlog(report):
    backlog = [row[1:] for row in values(report(queries.open_order_backlog))]
    order_a_backlog = [(1, 0, 0.0), (1, 0, 1.0)]
    order_b_backlog = [(1, 0, 0.0), (1, 0, 1.0), (1, 1, 2.0)]
    assert backlog == [
        *order_a_backlog,
        *order_b_backlog,
        (0, 0, None),
        (0, 0, None),
        (1, 0, 0.0),
    ]


def test_shipping_lane_kpis(report):
    assert values(report(queries.shipping_lane_kpis)) == [
        ("QL", "QL", 1, "2.00", 1, 2.0, 1.0),
        ("QL", "unknown", 1, "4.00", 1, 3.0, 0.0),
        ("unknown", "QL", 2, "2.00", 1, 2.0, 1.0),
    ]


def test_freight_by_distance(report):
    assert values(report(queries.freight_by_distance)) == [
        (0, 2, 0.0, "20.00", "2.00", 0.1),
        (250, 2, approx(6371 * math.radians(3)), "80.00", "2.00", 0.025),
        (None, 2, None, "20.00", "4.00", 0.2),
    ]


def test_review_by_lateness(report):
    expected = [(0, 1, 2, 4.5, 0.5, 0.0), (2, 1, 1, 1.0, 0.0, 1.0)]
    assert values(report(queries.review_by_lateness)) == expected


def test_zip_locations(report):
    expected = [("01", 2, 0.0, 0.0, "a", "QL"), ("1", 1, 0.0, 3.0, None, None)]
    assert values(report(queries.zip_locations)) == expected


def test_reconcile_payments(report):
    assert values(report(reconcile_payments)) == [
        ("b", "4.00", "11.00", "7.00", "overpaid"),
        ("c", "60.00", "59.99", "-0.01", "underpaid"),
        ("lost", "20.00", None, "-20.00", "no_payments"),
        ("stray", None, "0.00", "0.00", "no_items"),
    ]


def test_frequent_category_sets_require_min_support_of_five_baskets(spark, tmp_path):
    baskets = ["xxy", *["xyz"] * 4, "x", "?"]
    item_rows = (
        (str(order), 1, product)
        for order, basket in enumerate(baskets)
        for product in basket
    )
    exports = write_exports(
        tmp_path, **rows(ITEMS, *item_rows), **rows(PRODUCTS, "xX", "yY", "zZ")
    )
    assert values(queries.frequent_category_sets(spark, exports)) == [
        ("X", 1, 6, 1.0),
        ("X|Y", 2, 5, 5 / 6),
        ("Y", 1, 5, 5 / 6),
    ]


def update(update_id, changed_offset, landed_offset, **fields):
    """Build an update record for order a. Offsets are in seconds from 2018-07-01 UTC."""
    start = datetime(2018, 7, 1, tzinfo=UTC)
    changed_at, landed_at = (
        start + timedelta(seconds=seconds)
        for seconds in (changed_offset, landed_offset)
    )
    version = {"update_id": update_id, "changed_at": changed_at, "landed_at": landed_at}
    return {**version, "order_id": "a", **fields}


def test_late_arrival_report(spark, tmp_path):
    updates = [update(3, 0, -0.5), *[update(2, 0, 86_400.9)] * 2, update(1, 1, 86_402)]
    exports = write_exports(tmp_path, order_updates=updates)
    assert values(queries.late_arrival_report(spark, exports)) == [
        ("2018-06-30", 1, 1, 0, -1, 0),
        ("2018-07-02", 3, 2, 1, 86_401, 1),
    ]


def test_restatements_ignore_stale_versions_and_net_zero_changes(spark, tmp_path):
    seconds_per_day = 86_400
    payment_fields = {"change_type": "upsert", "payment_sequential": 1}
    exports = write_exports(
        tmp_path,
        **rows(ORDERS, ("a", None, "shipped", JAN)),
        **rows(ITEMS, ("a", 1), ("a", 1), ("a", 2)),
        **rows(PAYMENTS, ("a", 1, None, None, 10)),
        item_updates=[update(1, 0, 0, change_type="delete", order_item_id=1)],
        payment_updates=[
            update(1, 5, seconds_per_day, payment_value=99, **payment_fields),
            update(2, 6, seconds_per_day, payment_value=10, **payment_fields),
            update(3, 4, 2 * seconds_per_day, payment_value=50, **payment_fields),
        ],
        order_updates=[update(1, 0, 3 * seconds_per_day, order_status="shipped")],
    )
    assert values(queries.sales_restatements(spark, exports)) == [
        ("2018-07-01", JAN, 1, 1, "10.00", 0, -2, "0.00"),
        ("2018-07-04", JAN, 0, 0, "0.00", -1, -1, "-10.00"),
        ("2018-07-04", None, 1, 1, "10.00", 1, 1, "10.00"),
    ]
