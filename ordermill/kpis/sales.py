"""Order counts, item counts and GMV by purchase date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ordermill.functions.numbers import (
    sum_money_or_zero,
    zero_if_null,
    divide_or_null,
    rounded_mean,
)
from ordermill.functions.orders import BOOKED_STATUSES, is_booked
from ordermill.operators.rollups import aggregate_items_by_order, aggregate_order_days


def _multiply_by_copies(total_col: str) -> Column:
    return col(total_col) * col("copies")


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute daily sales for all orders with a purchase date, with GMV from item prices.

    Items are counted again for each duplicate order row, but the order is counted only once.
    """
    return (
        aggregate_order_days(orders)
        .filter(col("date_key").isNotNull())
        .join(aggregate_items_by_order(items), "order_id", "left")
        .groupBy("date_key")
        .agg(
            count("*").alias("orders"),
            zero_if_null(F.sum(_multiply_by_copies("total_items"))).alias("items"),
            sum_money_or_zero(_multiply_by_copies("items_total")).alias("gmv"),
            sum_money_or_zero(_multiply_by_copies("freight_total")).alias("freight"),
        )
        .withColumn("aov", divide_or_null("gmv", "orders"))
    )


def compute_daily_sales_from_fact(fact_orders: DataFrame) -> DataFrame:
    """Compute ``daily_sales`` from the totals in the order fact table, without scanning items."""
    return (
        fact_orders.filter(col("purchase_date").isNotNull())
        .groupBy(col("purchase_date").alias("date_key"))
        .agg(
            count_distinct("order_id").alias("orders"),
            zero_if_null(F.sum("total_items")).alias("items"),
            sum_money_or_zero("items_total").alias("gmv"),
            sum_money_or_zero("freight_total").alias("freight"),
        )
        .withColumn("aov", divide_or_null("gmv", "orders"))
    )


def compute_booked_daily_sales(
    orders: DataFrame,
    order_totals: DataFrame,
    statuses: Sequence[str] = BOOKED_STATUSES,
) -> DataFrame:
    """Compute daily sales for booked orders, with GMV from payments.

    Orders without a purchase date are grouped under a null date. ``order_totals`` is the output of
    ``compute_order_totals``, which frequent callers materialise as a table.
    """
    return (
        aggregate_order_days(orders.filter(is_booked(statuses)))
        .join(order_totals, "order_id", "left")
        .groupBy(col("date_key").alias("date"))
        .agg(
            count("*").alias("orders_cnt"),
            zero_if_null(F.sum(_multiply_by_copies("total_items"))).alias("items_qty"),
            sum_money_or_zero(_multiply_by_copies("payment_total")).alias("gmv"),
        )
        .withColumn("aov", rounded_mean("gmv", "orders_cnt", 2))
    )
