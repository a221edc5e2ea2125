"""Validate orders and quarantine the invalid ones for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, greatest, lit, struct, when

from ordermill.functions.orders import (
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    DISPATCHED_AT_COL,
    PURCHASED_AT_COL,
)
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.schemas import ORDERS
from ordermill.session import run_concurrently
from ordermill.sources.exports import parse_timestamp_columns
from ordermill.sources.scratch import cached, materialize
from ordermill.sources.warehouse import Warehouse

VALID_ORDERS = "orders_valid"
QUARANTINED_ORDERS = "orders_quarantine"


def quarantine_orders(
    warehouse: Warehouse, raw_orders: DataFrame, customers: DataFrame
) -> None:
    """Write valid orders with parsed timestamps, and quarantine the rest unchanged with reasons.

    Invalid IDs are found first, using only the ID columns. As long as there are few of them, Spark
    broadcasts them and the order rows are never shuffled.
    """
    duplicate_ids, unknown_customers = run_concurrently(
        warehouse.spark,
        lambda ids: materialize(ids, "offending-ids"),
        [
            _find_duplicate_orders(raw_orders),
            _find_unknown_customers(raw_orders, customers),
        ],
    )
    flagged_df = lookup_join(
        lookup_join(raw_orders, duplicate_ids, "order_id"),
        unknown_customers,
        "customer_id",
    )
    typed_df = parse_timestamp_columns(
        flagged_df.withColumn("raw", struct(*ORDERS.columns)), ORDERS
    )
    is_valid = col("reasons") == ""
    classified_df = typed_df.withColumn("reasons", _rejection_reasons()).select(
        *ORDERS.columns, "reasons", when(~is_valid, col("raw")).alias("raw")
    )
    with cached(classified_df):
        warehouse.replace(
            VALID_ORDERS, classified_df.filter(is_valid).select(*ORDERS.columns)
        )
        warehouse.replace(
            QUARANTINED_ORDERS,
            classified_df.filter(~is_valid).select("raw.*", "reasons"),
        )


def _find_duplicate_orders(orders: DataFrame) -> DataFrame:
    flagged_df = orders.groupBy("order_id").agg((count("*") > 1).alias("is_repeated"))
    return flagged_df.filter("is_repeated")


def _find_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    known_ids = customers.select("customer_id", lit(True).alias("listed"))
    by_customer = union_by_name([orders.select("customer_id"), known_ids]).groupBy(
        "customer_id"
    )
    return by_customer.agg((count("listed") == 0).alias("is_unknown")).filter(
        "is_unknown"
    )


def _rejection_reasons() -> Column:
    """Return the comma-separated names of the validation rules that an order violates."""
    is_out_of_order = (
        (col(APPROVED_AT_COL) < col(PURCHASED_AT_COL))
        | (col(DISPATCHED_AT_COL) < greatest(PURCHASED_AT_COL, APPROVED_AT_COL))
        | (
            col(DELIVERED_AT_COL)
            < greatest(PURCHASED_AT_COL, APPROVED_AT_COL, DISPATCHED_AT_COL)
        )
    )
    is_delivered = col("order_status") == "delivered"
    rules = {
        "no_purchase_time": col(PURCHASED_AT_COL).isNull(),
        "unknown_customer": col("customer_id").isNull() | col("is_unknown"),
        "repeated_order": col("is_repeated"),
        "times_out_of_order": is_out_of_order,
        "delivered_without_time": is_delivered & col(DELIVERED_AT_COL).isNull(),
    }
    return concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
