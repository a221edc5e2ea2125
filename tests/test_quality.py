"""Test the quality gate and anomaly checks against hand-computed results."""

import datetime

import pytest

from ordermill.functions.orders import PURCHASED_AT_COL
from ordermill.quality import anomalies, queries
from ordermill.schemas import ITEMS, ORDERS
from tests.awkward import write_exports
from tests.support import values


def test_quality_gate_fails_empty_tables_and_checks_exceeding_tolerance(
    spark, tmp_path
):
    valid_fields = {
        "customer_id": "c",
        "order_status": "created",
        PURCHASED_AT_COL: "2018-01-01",
    }
    orders = [{**valid_fields, "order_id": f"o{i}"} for i in (1, 1, 2, 3)]
    orders.append({**valid_fields, "order_id": "o4", PURCHASED_AT_COL: "n/a"})
    exports = write_exports(tmp_path, orders=orders, customers=[{"customer_id": "c"}])

    check_results = queries.quality_gate(spark, exports, {"required": 0.2})
    empty_tables = [
        "geolocation",
        "order_items",
        "order_payments",
        "order_reviews",
        "products",
        "sellers",
    ]
    assert values(check_results.filter("failed_rows > 0 OR NOT passed")) == [
        ("key", "orders", None, 5, 2, 0.4, 0.05, False),
        *(("not_empty", name, None, 0, 0, 0.0, 0.0, False) for name in empty_tables),
        ("overall", None, None, 40, 7, 7 / 40, 0.0, False),
        ("required", "orders", PURCHASED_AT_COL, 5, 1, 0.2, 0.2, True),
    ]


def test_tolerance_for_unknown_check_raises(spark, empty_exports):
    with pytest.raises(ValueError, match="unknown checks: keys"):
        queries.quality_gate(spark, empty_exports, {"keys": 0.5})


def test_flags_volume_anomalies_but_not_weekly_seasonality(table_of):
    weekday_counts = [80] * 6 + [5]
    counts = weekday_counts * 5 + [80, 0, 30, 160, 100, 80, 0] + weekday_counts
    days = [
        str(datetime.date(2018, 1, 1) + datetime.timedelta(n))
        for n in range(len(counts))
    ]
    rows = [
        {"purchased": day}
        for day, n in zip(days, counts, strict=True)
        for _ in range(n)
    ]

    volumes = anomalies.daily_volumes({ORDERS.name: table_of(ORDERS, *rows)})
    anomalous_days = volumes.filter("verdict NOT IN ('usual', 'unrated')").drop(
        "table_name"
    )
    assert values(anomalous_days) == [
        ("2018-02-06", 0, 80, "gap"),
        ("2018-02-07", 30, 80, "drop"),
        ("2018-02-08", 160, 80, "spike"),
    ]


def test_missing_latest_loads_are_flagged_as_gaps(spark):
    def make_daily_rows(num_days, column):
        timestamp_expr = "timestamp_seconds(1514764800 + id div 50 * 86400)"
        return spark.range(50 * num_days).selectExpr(f"{timestamp_expr} AS {column}")

    def find_gaps(**options):
        volumes = anomalies.daily_volumes(tables, **options)
        return values(volumes.filter("verdict = 'gap'"), "table_name", "date_key")

    tables = {
        "orders": make_daily_rows(41, PURCHASED_AT_COL),
        "order_reviews": make_daily_rows(40, "review_creation_date"),
    }
    assert find_gaps() == [("order_reviews", "2018-02-10")]
    assert ("orders", "2018-02-11") in find_gaps(through_day="2018-02-11")


def test_detects_high_and_low_price_outliers(table_of):
    prices = {
        "mug": ["0.20", 19, 20, 21, 2000, 0, -20, None],
        "rare": [1, 500],
        None: [1, 1, 99],
    }
    rows = [
        {"product": product, "price": price}
        for product in prices
        for price in prices[product]
    ]
    outliers = anomalies.price_outliers(table_of(ITEMS, *rows))
    assert values(outliers, "price", "median_price", "price_ratio") == [
        ("0.20", 20.0, 0.01),
        ("2000.00", 20.0, 100.0),
    ]
