"""Marketplace-wide headline metrics by purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, row_number

from ordermill.functions.numbers import (
    sum_money,
    zero_if_null,
    divide_or_null,
    divide_or_zero,
)
from ordermill.functions.orders import is_on_time, purchase_day
from ordermill.functions.scores import signed_score
from ordermill.functions.times import utc_day
from ordermill.operators.joins import full_outer_join

_DATE_COL = "purchase_date"


def compute_daily_marketplace_metrics(
    paid_orders: DataFrame, reviews: DataFrame, order_history: DataFrame | None = None
) -> DataFrame:
    """Compute order, payment GMV, customer, delivery and review metrics for each day with orders.

    ``paid_orders`` holds order rows with a ``payment_total``, such as the order fact table. Orders
    without a purchase date are grouped under a null date, which has no reviews or repeat customers.
    If ``paid_orders`` covers only some dates, ``order_history`` must contain all orders for its
    customers.
    """
    daily_customers = _aggregate_daily_customers(
        paid_orders if order_history is None else order_history
    )
    aggregates = [
        _aggregate_daily_sales(paid_orders),
        daily_customers,
        _aggregate_daily_reviews(reviews),
    ]
    return (
        full_outer_join(aggregates, _DATE_COL)
        .filter(col("orders").isNotNull())
        .select(
            _DATE_COL,
            "orders",
            "gmv",
            "active_customers",
            "on_time_pct",
            divide_or_null("gmv", "orders").alias("aov"),
            zero_if_null("avg_review").alias("avg_review"),
            "repeat_customers",
            divide_or_zero("repeat_customers", "active_customers").alias(
                "repeat_purchase_pct"
            ),
        )
    )


def _aggregate_daily_sales(paid_orders: DataFrame) -> DataFrame:
    return paid_orders.groupBy(purchase_day().alias(_DATE_COL)).agg(
        count_distinct("order_id").alias("orders"),
        sum_money("payment_total").alias("gmv"),
        avg(is_on_time().cast("int")).alias("on_time_pct"),
    )


def _aggregate_daily_customers(orders: DataFrame) -> DataFrame:
    """Count active and repeat customers per day.

    A customer counts as a repeat from their second order row, even on their first day. Null dates
    sort first, and rows with a null ``customer_id`` are treated as a single customer.
    """
    customer_days = orders.groupBy(
        "customer_id", purchase_day().alias(_DATE_COL)
    ).count()
    day_rank = row_number().over(Window.partitionBy("customer_id").orderBy(_DATE_COL))
    is_repeat = col(_DATE_COL).isNotNull() & (
        (col("visit_no") > 1) | (col("count") > 1)
    )
    return (
        customer_days.withColumn("visit_no", day_rank)
        .groupBy(_DATE_COL)
        .agg(
            count("customer_id").alias("active_customers"),
            count_if(is_repeat).alias("repeat_customers"),
        )
    )


def _aggregate_daily_reviews(reviews: DataFrame) -> DataFrame:
    return (
        reviews.groupBy(utc_day("review_creation_date").alias(_DATE_COL))
        .agg(avg(signed_score()).alias("avg_review"))
        .filter(col(_DATE_COL).isNotNull())
    )
