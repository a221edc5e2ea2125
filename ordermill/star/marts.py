"""Denormalised data marts for dashboard tools that cannot join a star schema themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from ordermill.functions.orders import is_on_time, purchase_day
from ordermill.functions.scores import star_score
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import (
    UNKNOWN,
    deduplicate_orders,
    with_category,
    with_label,
)


def item_mart(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Enrich each item with order attributes, states, category and its order's mean review score.

    Each lookup table is first reduced to one row per join key, so the rows and prices match
    ``items`` exactly. Order-level attributes are combined before the join to the items.
    """
    unique_orders = deduplicate_orders(orders).select(
        "order_id",
        "customer_id",
        "order_status",
        purchase_day().alias("purchase_date"),
        is_on_time().cast("int").alias("delivered_on_time"),
    )
    scores = reviews.groupBy("order_id").agg(
        avg(star_score()).alias("order_review_score")
    )
    order_attrs = with_label(
        unique_orders.join(scores, "order_id", "full"),
        customers,
        "customer_id",
        "customer_state",
    )
    joined = lookup_join(items.drop("shipping_limit_date"), order_attrs, "order_id")
    enriched = with_category(
        with_label(joined, sellers, "seller_id", "seller_state"), products
    )
    trailing_cols = ("customer_state", "seller_state", "category", "order_review_score")
    leading_cols = (name for name in joined.columns if name not in trailing_cols)
    return enriched.fillna(UNKNOWN, "customer_state").select(
        *leading_cols, *trailing_cols
    )
