"""Order and order item fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.functions.orders import is_on_time, purchase_day
from ordermill.functions.times import utc_day
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import compute_order_totals_with_sellers


def fact_orders(
    orders: DataFrame, items: DataFrame, payments: DataFrame, skewed: bool = True
) -> DataFrame:
    """Enrich every order row with item and payment totals, purchase date and a 0/1 on-time flag.

    Totals are null, not 0, when an order has no items or no payments. If ``has_hot_order`` finds
    no skew, pass ``skewed=False`` to shuffle each table only once.
    """
    totals = compute_order_totals_with_sellers(items, payments, skewed)
    return lookup_join(orders, totals, "order_id", skewed=skewed).withColumns(
        {"purchase_date": purchase_day(), "delivered_on_time": is_on_time().cast("int")}
    )


def fact_order_items(items: DataFrame) -> DataFrame:
    """Build the item fact table: one row per unit sold, with a date column.

    Despite its name, which dashboards rely on, ``purchase_date`` is the date of the seller's
    shipping deadline. The KPIs use the order's purchase date instead.
    """
    return items.withColumn("purchase_date", utc_day("shipping_limit_date"))
