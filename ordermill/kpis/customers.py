"""New and repeat customer KPIs by purchase date.

Orders are deduplicated to one row per customer and date before windowing over customer history.
This bounds each window partition by the number of dates, regardless of the customer's order count.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, explode, lag, lit

from ordermill.functions.numbers import divide_or_null, divide_or_zero, rounded_mean
from ordermill.functions.orders import BOOKED_STATUSES, is_booked, purchase_day
from ordermill.operators.days import (
    filter_to_days,
    filter_by_purchase_days,
    stored_purchase_day,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import filter_by_customer_ids


def get_customer_purchase_days(orders: DataFrame) -> DataFrame:
    """Return distinct ``customer_id`` and purchase ``date_key`` pairs; either may be null."""
    return orders.select("customer_id", purchase_day().alias("date_key")).distinct()


def _count_new_and_repeat_buyers(buyer_days: DataFrame, buyer_col: str) -> DataFrame:
    """Count first-time, repeat and non-null buyers per day."""
    first_day = F.min("date_key").over(Window.partitionBy(buyer_col))
    return (
        buyer_days.withColumn("first_day", first_day)
        .groupBy("date_key")
        .agg(
            count_if(col("date_key") == col("first_day")).alias("new_customers"),
            count_if(col("date_key") > col("first_day")).alias("repeat_customers"),
            count(buyer_col).alias("known_customers"),
        )
    )


def with_repeat_rate(counts: DataFrame) -> DataFrame:
    """Replace ``known_customers`` with ``repeat_rate`` in the daily customer counts."""
    rate = divide_or_zero("repeat_customers", "known_customers")
    return counts.select(
        "date_key", "new_customers", "repeat_customers", rate.alias("repeat_rate")
    )


def daily_customer(orders: DataFrame) -> DataFrame:
    """Count new and repeat customers per day across all orders with a purchase date.

    A second order on a customer's first day does not count as a repeat. Orders with a null
    ``customer_id`` count as a single customer, which is excluded from the rate's denominator.
    """
    days_by_customer = orders.groupBy("customer_id").agg(
        collect_set(purchase_day()).alias("days")
    )
    customer_days = days_by_customer.select(
        "customer_id", explode("days").alias("date_key")
    )
    return with_repeat_rate(_count_new_and_repeat_buyers(customer_days, "customer_id"))


def compute_daily_customer_for_days(
    orders: DataFrame, days: Collection[str], target_orders: DataFrame | None = None
) -> DataFrame:
    """Compute ``daily_customer`` for ``days``, using only the history of those days' customers.

    Pass the orders placed on those days as ``target_orders``, if available, to avoid a scan.
    """
    if target_orders is None:
        target_orders = filter_by_purchase_days(orders, days)
    orders_to_date = orders.filter(
        stored_purchase_day(orders) <= lit(max(days, default=None))
    )
    history = get_customer_purchase_days(
        filter_by_customer_ids(orders_to_date, target_orders)
    )
    counts = filter_to_days(
        _count_new_and_repeat_buyers(history, "customer_id"), col("date_key"), days
    )
    return with_repeat_rate(counts)


def compute_booked_daily_customer(
    orders: DataFrame, statuses: Sequence[str] = BOOKED_STATUSES
) -> DataFrame:
    """Count daily new and repeat customers among booked orders. Both are 0 for the null date."""
    booked_orders = orders.filter(is_booked(statuses) & col("customer_id").isNotNull())
    return _count_new_and_repeat_buyers(
        get_customer_purchase_days(booked_orders), "customer_id"
    ).select(
        col("date_key").alias("date"),
        "new_customers",
        "repeat_customers",
        rounded_mean("repeat_customers", "known_customers", 4).alias("repeat_rate"),
    )


def compute_daily_person_repeat(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count daily new and repeat buyers by person, so a second account is not a new customer."""
    person_lookup = customers.groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("person")
    )
    account_days = orders.select("customer_id", purchase_day().alias("date_key"))
    person_days = lookup_join(
        account_days, person_lookup, "customer_id", "inner"
    ).select("person", "date_key")
    return _count_new_and_repeat_buyers(
        person_days.distinct().dropna(), "person"
    ).select(
        "date_key",
        col("new_customers").alias("new_persons"),
        col("repeat_customers").alias("repeat_persons"),
        divide_or_null("repeat_customers", "known_customers").alias("repeat_rate"),
    )


def compute_repeat_pct_to_date(orders: DataFrame) -> DataFrame:
    """Compute the cumulative share of customers with at least two distinct orders, per day."""
    customer_days = (
        orders.select("customer_id", "order_id", purchase_day().alias("purchase_date"))
        .dropna()
        .groupBy("customer_id", "purchase_date")
        .agg(F.min("order_id").alias("lowest"), F.max("order_id").alias("highest"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("purchase_date")
    # A customer has at least two distinct orders once their running min and max order IDs differ.
    is_repeat = F.min("lowest").over(customer_window) != F.max("highest").over(
        customer_window
    )
    daily_increments = (
        customer_days.withColumn("is_repeat", is_repeat)
        .withColumn("was_repeat", lag("is_repeat").over(customer_window))
        .groupBy("purchase_date")
        .agg(
            count_if(col("was_repeat").isNull()).alias("joined"),
            (count_if("is_repeat") - count_if("was_repeat")).alias("returned"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = Window.orderBy("purchase_date")
    return daily_increments.select(
        "purchase_date",
        F.sum("joined").over(cumulative_window).alias("customers_to_date"),
        F.sum("returned").over(cumulative_window).alias("repeat_customers_to_date"),
    ).withColumn(
        "repeat_pct", divide_or_null("repeat_customers_to_date", "customers_to_date")
    )
