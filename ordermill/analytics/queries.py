"""Analytics reports computed directly from a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import (
    baskets,
    customers,
    geography,
    history,
    logistics,
    restatements,
    sales,
    sellers,
    sketches,
    spellings,
)
from ordermill.kpis.queries import daily_sales
from ordermill.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from ordermill.sources.exports import read_order_updates, read_typed, read_updates
from ordermill.sources.warehouse import Warehouse
from ordermill.star.queries import dim_geography


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by quarter, customer state and product category, with all subtotals."""
    return sales.build_sales_cube(
        *read_typed(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, PRODUCTS)
    )


def rolling_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales with rolling totals and a year-over-year comparison."""
    return sales.compute_rolling_sales_trend(daily_sales(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and month."""
    return sales.get_top_products_by_category(
        *read_typed(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly payments by payment method."""
    return sales.compute_payment_mix(*read_typed(spark, data_dir, ORDERS, PAYMENTS))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, reach, on-time and review metrics per seller."""
    return sellers.build_seller_scorecard(
        *read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    )


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by GMV, with cumulative shares."""
    return sellers.compute_seller_concentration(*read_typed(spark, data_dir, ITEMS))


def seller_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reactivated and churned sellers per month, with their GMV impact."""
    return sellers.compute_seller_lifecycle(*read_typed(spark, data_dir, ORDERS, ITEMS))


def allocate_payments_to_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments across its sellers, exact to the cent."""
    return sellers.allocate_payments_to_sellers(
        *read_typed(spark, data_dir, ITEMS, PAYMENTS)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and cumulative payments per monthly acquisition cohort."""
    return customers.compute_cohort_retention(
        *read_typed(spark, data_dir, ORDERS, PAYMENTS)
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value (RFM) from 1 to 5."""
    return customers.compute_rfm_scores(*read_typed(spark, data_dir, ORDERS, PAYMENTS))


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one buyer key to all accounts connected through shared person ids."""
    return customers.link_customer_accounts(*read_typed(spark, data_dir, CUSTOMERS))


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fulfilment funnel, with each stage's median and p90 duration."""
    return logistics.compute_delivery_stage_durations(
        *read_typed(spark, data_dir, ORDERS)
    )


def delivery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of each month's orders delivered within N days, censoring open orders."""
    return logistics.compute_delivery_curve(*read_typed(spark, data_dir, ORDERS))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders at the end of each day."""
    return logistics.compute_open_order_backlog(*read_typed(spark, data_dir, ORDERS))


def shipping_lane_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, freight and on-time rate by seller state and customer state."""
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS)
    return logistics.compute_shipping_lane_kpis(*inputs)


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate freight cost by seller-to-customer distance."""
    *inputs, geolocation = read_typed(
        spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, GEOLOCATION
    )
    return logistics.compute_freight_by_distance(
        *inputs, geography.compute_zip_centres(geolocation)
    )


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    return logistics.compute_review_scores_by_lateness(
        *read_typed(spark, data_dir, ORDERS, REVIEWS)
    )


def zip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one location per zip prefix."""
    return geography.build_zip_locations(*read_typed(spark, data_dir, GEOLOCATION))


def match_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customer and seller city names to cities in the geography dimension."""
    parties = read_typed(spark, data_dir, CUSTOMERS, SELLERS)
    return spellings.match_city_spellings(*parties, dim_geography(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs, with confidence and lift."""
    return baskets.compute_product_pairs(*read_typed(spark, data_dir, ITEMS))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(*read_typed(spark, data_dir, ITEMS))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of categories that are frequently bought in the same order."""
    return baskets.find_frequent_category_sets(
        *read_typed(spark, data_dir, ITEMS, PRODUCTS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers over 1, 7 and 30 days from daily sketches in scratch storage."""
    table = Warehouse.scratch(spark).declare(sketches.CUSTOMER_SKETCHES)
    table.overwrite(
        sketches.build_daily_customer_sketches(*read_typed(spark, data_dir, ORDERS))
    )
    return sketches.approx_active_customers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and overall."""
    return sketches.approx_order_value_quantiles(
        *read_typed(spark, data_dir, ORDERS, PAYMENTS)
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products by share of total units sold."""
    return sketches.approx_frequent_products(*read_typed(spark, data_dir, ITEMS))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 order status history to scratch storage and read it back."""
    [orders] = read_typed(spark, data_dir, ORDERS)
    table = Warehouse.scratch(spark).declare(history.STATUS_HISTORY)
    table.overwrite(
        history.build_order_status_history(orders, read_order_updates(spark, data_dir))
    )
    return table.read()


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and out-of-order updates to orders per landing day."""
    return history.build_late_arrival_report(read_order_updates(spark, data_dir))


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which booked daily sales each day's update batches restated, and by how much."""
    feeds = (
        restatements.ChangeFeed(
            *read_typed(spark, data_dir, source), read_updates(spark, data_dir, source)
        )
        for source in (ORDERS, ITEMS, PAYMENTS)
    )
    return restatements.compute_sales_restatements(*feeds)
