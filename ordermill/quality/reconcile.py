"""Reconciliation of billed amounts against payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, when

from ordermill.functions.numbers import to_money, sum_money_or_zero, zero_if_null
from ordermill.functions.orders import is_booked
from ordermill.operators.rollups import aggregate_order_days, compute_order_totals


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return orders with no items, no payments, or payments that differ from prices plus freight."""
    charges = zero_if_null("items_total") + zero_if_null("freight_total")
    billed = when(col("total_items").isNotNull(), charges)
    paid = when(col("payment_instruments").isNotNull(), zero_if_null("payment_total"))
    mismatch_type = (
        when(col("billed").isNull(), "no_items")
        .when(col("paid").isNull(), "no_payments")
        .when(col("difference") > 0, "overpaid")
        .when(col("difference") < 0, "underpaid")
    )
    return (
        compute_order_totals(items, payments)
        .select(
            "order_id", to_money(billed).alias("billed"), to_money(paid).alias("paid")
        )
        .withColumn(
            "difference", to_money(zero_if_null("paid") - zero_if_null("billed"))
        )
        .withColumn("problem", mismatch_type)
        .filter(col("problem").isNotNull())
    )


def reconcile_gmv(
    orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Reconcile the three GMV definitions for each purchase date.

    ``item_gmv + freight + payment_gap = payment_gmv`` and
    ``payment_gmv - unbooked_gmv = booked_gmv`` both hold to the cent.
    """

    def weighted_sum(amount_col: str, weight_col: str = "copies") -> Column:
        return sum_money_or_zero(col(amount_col) * col(weight_col))

    item_gmv = weighted_sum("items_total")
    freight = weighted_sum("freight_total")
    payment_gmv = weighted_sum("payment_total")
    booked_gmv = weighted_sum("payment_total", "booked_copies")
    return (
        aggregate_order_days(orders, count_if(is_booked()).alias("booked_copies"))
        .filter(col("date_key").isNotNull())
        .join(compute_order_totals(items, payments), "order_id", "left")
        .groupBy("date_key")
        .agg(
            item_gmv.alias("item_gmv"),
            freight.alias("freight"),
            to_money(payment_gmv - item_gmv - freight).alias("payment_gap"),
            payment_gmv.alias("payment_gmv"),
            to_money(payment_gmv - booked_gmv).alias("unbooked_gmv"),
            booked_gmv.alias("booked_gmv"),
        )
    )
