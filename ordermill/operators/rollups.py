"""Aggregations that reduce the exports to one row per key.

Any export may contain duplicate keys, so joining two of them directly causes fan-out. Jobs
pre-aggregate each side, which also reduces the rows shuffled for a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from ordermill.functions.numbers import sum_money
from ordermill.functions.orders import PURCHASED_AT_COL, purchase_day
from ordermill.functions.places import null_if_empty
from ordermill.operators.joins import lookup_join, matching, sift, union_by_name

UNKNOWN = "unknown"


def aggregate_order_days(orders: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate by ``order_id`` and purchase day (``date_key``), with the row count as ``copies``.

    Multiplying an order's totals by ``copies`` is equivalent to joining them to every order row.
    """
    by_order_day = orders.groupBy("order_id", purchase_day().alias("date_key"))
    return by_order_day.agg(count("*").alias("copies"), *measures)


def deduplicate_orders(orders: DataFrame) -> DataFrame:
    """Return one row per order, taking the minimum non-null value of each column."""
    value_cols = [name for name in orders.columns if name != "order_id"]
    return orders.groupBy("order_id").agg(
        *(F.min(name).alias(name) for name in value_cols)
    )


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the deduplicated orders that have a purchase timestamp."""
    return deduplicate_orders(orders).filter(col(PURCHASED_AT_COL).isNotNull())


def _item_total_columns() -> list[Column]:
    return [
        count("*").alias("total_items"),
        sum_money("price").alias("items_total"),
        sum_money("freight_value").alias("freight_total"),
    ]


def aggregate_items_by_order(items: DataFrame) -> DataFrame:
    """Compute ``total_items``, ``items_total`` and ``freight_total`` per order."""
    return items.groupBy("order_id").agg(*_item_total_columns())


def aggregate_shipments(items: DataFrame, *measures: Column) -> DataFrame:
    """Compute item totals per order and seller."""
    return items.groupBy("order_id", "seller_id").agg(*_item_total_columns(), *measures)


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Compute ``payment_total`` and the ``payment_instruments`` count per order."""
    return payments.groupBy("order_id").agg(
        sum_money("payment_value").alias("payment_total"),
        count("*").alias("payment_instruments"),
    )


def _to_unit_totals(items: DataFrame) -> DataFrame:
    """Add the item total columns, treating each row as a single unit."""
    totals = {"items_total": col("price"), "freight_total": col("freight_value")}
    return items.withColumns({"total_items": lit(1), **totals})


def _union_payments(item_totals: DataFrame, payments: DataFrame) -> DataFrame:
    payment_rows = payments.select(
        "order_id", "payment_value", lit(1).alias("instruments")
    )
    return union_by_name([item_totals, payment_rows])


def _aggregate_by_order(df: DataFrame, *measures: Column) -> DataFrame:
    """Sum partial item totals and payment rows per order, in one shuffle and without a join."""
    return df.groupBy("order_id").agg(
        F.sum("total_items").alias("total_items"),
        *measures,
        sum_money("items_total").alias("items_total"),
        sum_money("freight_total").alias("freight_total"),
        sum_money("payment_value").alias("payment_total"),
        F.sum("instruments").alias("payment_instruments"),
    )


def compute_order_totals(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute item and payment totals per order in either table, with nulls for a missing side."""
    return _aggregate_by_order(_union_payments(_to_unit_totals(items), payments))


def compute_order_totals_with_sellers(
    items: DataFrame, payments: DataFrame, skewed: bool = True
) -> DataFrame:
    """Return the ``compute_order_totals`` columns plus a distinct ``seller_count``.

    Counting sellers costs an extra shuffle unless ``skewed`` is false.
    """
    if skewed:
        df = _union_payments(aggregate_shipments(items), payments)
        seller_count = count("seller_id")
    else:
        df = _union_payments(_to_unit_totals(items), payments).repartition("order_id")
        seller_count = count_distinct("seller_id")
    return _aggregate_by_order(
        df, when(F.sum("total_items").isNotNull(), seller_count).alias("seller_count")
    )


def build_label_lookup(dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Return a dimension's minimum non-empty ``label`` per ``key``, or null if there is none."""
    return dimension.groupBy(key).agg(F.min(null_if_empty(label)).alias(label))


def with_label(df: DataFrame, dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Add the dimension's ``label`` for each row's ``key``, defaulting to ``unknown``."""
    labelled = lookup_join(df, build_label_lookup(dimension, key, label), key)
    return labelled.withColumn(label, coalesce(label, lit(UNKNOWN)))


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``category`` of each row's product, defaulting to ``unknown``."""
    labelled = with_label(df, products, "product_id", "product_category_name")
    return labelled.withColumnRenamed("product_category_name", "category")


def filter_by_order_ids(
    df: DataFrame, orders: DataFrame, only: bool = True
) -> DataFrame:
    """Return the rows whose ``order_id`` is in ``orders``.

    With ``only=False``, the result may include Bloom filter false positives. This saves a shuffle
    when a downstream join to the orders drops them anyway.
    """
    filter_fn = matching if only else sift
    return filter_fn(df, orders, ["order_id"])


def filter_by_customer_ids(
    df: DataFrame, orders: DataFrame, only: bool = True
) -> DataFrame:
    """Filter like ``filter_by_order_ids``, but with a null-safe match on ``customer_id``."""
    join_key = struct("customer_id").alias("_buyer")
    filter_fn = matching if only else sift
    return filter_fn(
        df.select("*", join_key), orders.select(join_key), ["_buyer"]
    ).drop("_buyer")
