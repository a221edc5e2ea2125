"""Queries that compute the daily KPIs directly from an export directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.kpis import customers, delivery, marketplace, reviews, sales, sellers
from ordermill.operators.days import sort_by_day
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import (
    compute_order_totals,
    aggregate_payments_by_order,
)
from ordermill.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.sources.exports import read_typed


def daily_marketplace_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics by purchase date."""
    orders, payments, reviews_df = read_typed(
        spark, data_dir, ORDERS, PAYMENTS, REVIEWS
    )
    paid_orders = lookup_join(orders, aggregate_payments_by_order(payments), "order_id")
    return marketplace.compute_daily_marketplace_metrics(paid_orders, reviews_df)


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and item counts, item-price GMV and freight by purchase date."""
    return sales.daily_sales(*read_typed(spark, data_dir, ORDERS, ITEMS))


def delivery_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate, mean delay and late order count by purchase date."""
    return delivery.delivery_kpis(*read_typed(spark, data_dir, ORDERS))


def review_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score, review count and five-star share for each day with orders."""
    return reviews.review_kpis(*read_typed(spark, data_dir, ORDERS, REVIEWS))


def daily_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and repeat customer counts by purchase date."""
    return customers.daily_customer(*read_typed(spark, data_dir, ORDERS))


def seller_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and mean review score by seller and purchase date."""
    return sellers.seller_kpis(*read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS))


def booked_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order and item counts and payment GMV for booked orders, sorted by date."""
    orders, items, payments = read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    return sort_by_day(
        sales.compute_booked_daily_sales(orders, compute_order_totals(items, payments)),
        "date",
    )


def booked_daily_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily new and repeat customer counts for booked orders, sorted by date."""
    [orders] = read_typed(spark, data_dir, ORDERS)
    return sort_by_day(customers.compute_booked_daily_customer(orders), "date")


def delivered_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and mean delay per delivery date, sorted by date."""
    return sort_by_day(
        delivery.delivered_day_kpis(*read_typed(spark, data_dir, ORDERS)), "date"
    )


def review_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and review count per review date, sorted by date."""
    return sort_by_day(
        reviews.review_day_kpis(*read_typed(spark, data_dir, REVIEWS)), "date"
    )


def on_time_delivered_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate of delivered orders by purchase date."""
    return delivery.compute_delivered_on_time_rate(*read_typed(spark, data_dir, ORDERS))


def repeat_pct_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative share of customers with at least two distinct orders, per day."""
    return customers.compute_repeat_pct_to_date(*read_typed(spark, data_dir, ORDERS))


def daily_person_repeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and repeat buyer counts per purchase date, by person rather than account."""
    return customers.compute_daily_person_repeat(
        *read_typed(spark, data_dir, ORDERS, CUSTOMERS)
    )
