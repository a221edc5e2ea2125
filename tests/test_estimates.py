"""Test fuzzy city name matching and the error bounds of approximate reports."""

import bisect

import pytest
from pyspark.sql.functions import unix_date

from ordermill.analytics import queries, sketches
from ordermill.analytics.spellings import match_city_spellings
from ordermill.schemas import CUSTOMERS, GEOLOCATION, SELLERS
from ordermill.star.dimensions import dim_geography
from tests.support import values


@pytest.fixture(scope="module")
def many_orders(spark):
    """Generate enough orders to fill the sketches, with a skewed customer key and some nulls."""
    return spark.range(0, 200_000, 1, 8).selectExpr(
        "string(id) AS order_id",
        "string(nullif(if(id % 3 = 0, 1, pmod(hash(id), 90000)), 0)) AS customer_id",
        "timestamp_seconds(1514764800 + nullif(id % 47, 5) * 86400) AS order_purchase_timestamp",
    )


def test_active_customer_estimates_are_within_five_percent(many_orders):
    customers_by_day = {}
    orders_df = many_orders.dropna().selectExpr(
        "unix_seconds(order_purchase_timestamp) div 86400", "*"
    )
    for day, _, customer_id, _ in values(orders_df):
        customers_by_day.setdefault(day, set()).add(customer_id)

    estimates_df = sketches.approx_active_customers(
        sketches.build_daily_customer_sketches(many_orders)
    )
    actual = values(estimates_df.withColumn("date_key", unix_date("date_key")))
    assert [row[0] for row in actual] == sorted(customers_by_day)
    for day, *counts in actual:
        for window_days, count in zip((1, 7, 30), counts, strict=True):
            active_customers = set().union(
                *(
                    customers_by_day.get(day - offset, ())
                    for offset in range(window_days)
                )
            )
            assert count == pytest.approx(len(active_customers), rel=0.05)


def test_quantiles_are_observed_values_within_rank_error(many_orders):
    payments_df = many_orders.selectExpr(
        "order_id",
        "CAST(exp(pmod(hash(order_id), 9000) / 1000) AS decimal(18,2)) AS payment_value",
    )
    amounts_by_month = {}
    paid_orders_df = many_orders.join(payments_df, "order_id").dropna(
        subset="order_purchase_timestamp"
    )
    for purchased_at, amount in values(
        paid_orders_df, "order_purchase_timestamp", "payment_value"
    ):
        for month in (f"{purchased_at[:8]}01", None):
            amounts_by_month.setdefault(month, []).append(float(amount))

    actual = values(sketches.approx_order_value_quantiles(many_orders, payments_df))
    assert {row[0] for row in actual} == set(amounts_by_month)
    for month, count, *quantiles in actual:
        sorted_amounts = sorted(amounts_by_month[month])
        assert count == len(sorted_amounts)
        for probability, value in zip(
            (0.5, 0.9, 0.99), map(float, quantiles), strict=True
        ):
            min_rank = bisect.bisect_left(sorted_amounts, value) + 1
            max_rank = bisect.bisect(sorted_amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - count / 1000
                <= probability * count
                <= max_rank + count / 1000
            )


@pytest.mark.parametrize("partitions", [1, 16])
def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, partitions
):
    total = 600_000
    items_df = spark.range(0, total + 50, 1, partitions).selectExpr(
        f"""CASE WHEN id >= {total} THEN null WHEN id % 1500 < 3 THEN 'notable'
            WHEN id % 1500 = 3 THEN 'minor' WHEN id % 1500 >= 1000 THEN 'hot' ELSE string(id)
            END AS product_id"""
    )
    assert values(sketches.approx_frequent_products(items_df)) == [
        ("hot", pytest.approx(total / 3, abs=total / 2000), total),
        ("notable", pytest.approx(total / 500, abs=total / 2000), total),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_customers,
        queries.approx_order_value_quantiles,
        queries.approx_frequent_products,
        queries.match_city_spellings,
    ],
)
def test_estimates_handle_edge_case_and_empty_exports(
    spark, awkward_exports, empty_exports, query
):
    assert query(spark, awkward_exports).collect()
    assert not query(spark, empty_exports).collect()


def test_matches_spellings_to_canonical_city_names(table_of):
    def build_addresses(entity, column_prefix, rows):
        columns = [
            f"{column_prefix}_{field}" for field in ("zip_code_prefix", "city", "state")
        ]
        return table_of(entity, *(dict(zip(columns, row, strict=True)) for row in rows))

    # Fictional places. The reference data includes a typo and two distinct towns one letter apart.
    locations = [("100", "São Vilaro", "QL")] * 9 + [("100", "são vlaro", "QL")]
    locations += [("200", "tormela", "QL")] * 20 + [("300", "tormila", "QL")] * 2
    locations += [("400", "ur", "XM")]
    expected = {
        ("100", "são vilaro", "QL"): ("são vilaro", "exact"),
        ("100", "são vilaro", "XM"): ("são vilaro", "exact"),
        ("100", "sao vilaro, old quarter", "QL"): ("são vilaro", "variant"),
        ("100", "são vlaro", "QL"): ("são vilaro", "typo"),
        (None, "sao vlaro", "QL"): ("são vilaro", "typo"),
        ("100", "sao vilrao", None): ("são vilaro", "typo"),
        ("300", "tormila", "QL"): ("tormila", "exact"),
        ("300", "tormla", "QL"): ("tormila", "typo"),
        ("999", "tormla", "QL"): ("tormela", "typo"),
        ("999", "tormla", "XM"): (None, "unmatched"),
        ("400", "ul", "XM"): ("ur", "typo"),
        ("999", "ul", "XM"): (None, "unmatched"),
        ("200", "ormelas", "QL"): (None, "unmatched"),
        ("100", "elsewhere", "QL"): (None, "unmatched"),
        ("100", "?", "QL"): (None, "unmatched"),
    }
    matches_df = match_city_spellings(
        build_addresses(
            CUSTOMERS, "customer", [*expected, *expected, ("100", None, "QL")]
        ),
        build_addresses(SELLERS, "seller", [(" 200", "TORMELA ", "ql")]),
        dim_geography(build_addresses(GEOLOCATION, "geolocation", locations)),
    )
    *customer_rows, seller_row = values(matches_df.drop("matched_state"))
    assert {row[1:4]: row[5:] for row in customer_rows} == expected
    assert [row[4] for row in customer_rows] == [2] * len(expected)
    assert seller_row == ("seller", "200", "tormela", "QL", 1, "tormela", "exact")
