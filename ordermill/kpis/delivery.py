"""Daily on-time delivery KPIs. Every order row counts, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from ordermill.functions.numbers import divide_or_null, rounded_mean
from ordermill.functions.orders import (
    DELIVERED_AT_COL,
    PURCHASED_AT_COL,
    days_late,
    delivery_day,
    is_on_time,
    is_on_time_by_day,
    purchase_day,
)


def delivery_kpis(orders: DataFrame) -> DataFrame:
    """Compute delivery KPIs by purchase date; open orders count as neither on time nor late."""
    return (
        orders.filter(col(PURCHASED_AT_COL).isNotNull())
        .groupBy(purchase_day().alias("date_key"))
        .agg(
            avg(is_on_time().cast("int")).alias("on_time_rate"),
            avg(days_late()).alias("avg_delivery_lag_days"),
            count_if(days_late() > 0).alias("late_orders"),
        )
    )


def delivered_day_kpis(orders: DataFrame) -> DataFrame:
    """Compute KPIs for delivered orders by delivery date, comparing dates, not timestamps."""
    delivered_count = count("*")
    return (
        orders.filter(col(DELIVERED_AT_COL).isNotNull())
        .groupBy(delivery_day().alias("date"))
        .agg(
            rounded_mean(count_if(is_on_time_by_day()), delivered_count, 4).alias(
                "on_time_rate"
            ),
            rounded_mean(F.sum(days_late()), delivered_count, 4).alias(
                "avg_delivery_lag_days"
            ),
            delivered_count.alias("delivered_orders"),
        )
    )


def compute_delivered_on_time_rate(orders: DataFrame) -> DataFrame:
    """Compute the on-time rate by purchase date, excluding open orders from the denominator."""
    return (
        orders.filter(col(PURCHASED_AT_COL).isNotNull())
        .groupBy(purchase_day().alias("purchase_date"))
        .agg(
            count(DELIVERED_AT_COL).alias("delivered_orders"),
            count_if(is_on_time()).alias("on_time_orders"),
        )
        .withColumn("on_time_pct", divide_or_null("on_time_orders", "delivered_orders"))
    )
