"""Model backtests on a directory of exports.

Each backtest trains on the data before a cutoff date, saves its artifacts to scratch storage, and
returns predictions for the holdout data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.analytics.customers import compute_rfm_metrics
from ordermill.analytics.geography import compute_zip_centres
from ordermill.functions.orders import PURCHASED_AT_COL
from ordermill.functions.times import utc_midnight
from ordermill.models import comments, delivery, forecast, offers, segments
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
from ordermill.sources.exports import read_typed
from ordermill.sources.scratch import materialize, new_scratch_path
from ordermill.sources.warehouse import Warehouse

CUTOFF = "2018-03-01"


def predict_late_delivery(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the probability of late delivery for holdout orders with a known outcome."""
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS)
    features = materialize(delivery.build_order_features(*inputs), "order-features")
    model_dir = new_scratch_path(spark, "late-delivery-model")
    delivery.train_late_delivery(features, cutoff, model_dir)
    holdout = features.filter(col(PURCHASED_AT_COL) >= utc_midnight(cutoff))
    return delivery.score_late_delivery(holdout, model_dir).filter(
        col("is_late").isNotNull()
    )


def predict_delivery_days(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Return predicted and actual delivery times for delivered holdout orders."""
    orders, items, customers, sellers, products, geolocation = read_typed(
        spark, data_dir, ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION
    )
    base_features = delivery.build_order_features(
        orders, items, customers, sellers, products
    )
    centres = compute_zip_centres(geolocation)
    enriched = delivery.with_distance_features(
        base_features, items, customers, sellers, centres
    )
    features = materialize(enriched, "order-features")
    model_dir = new_scratch_path(spark, "delivery-days-model")
    delivery.train_delivery_days(features, cutoff, model_dir)
    holdout = features.filter(col(PURCHASED_AT_COL) >= utc_midnight(cutoff))
    return delivery.score_delivery_days(holdout, model_dir).filter(
        col("actual_days") >= 0
    )


def score_review_comments(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Predict the low-score probability for holdout reviews and those without a valid score."""
    commented = comments.get_commented_reviews(*read_typed(spark, data_dir, REVIEWS))
    model_dir = new_scratch_path(spark, "comment-model")
    comments.train_comment_model(commented, cutoff, model_dir)
    return comments.score_comments(
        commented.filter(~comments.is_training_example(cutoff)), model_dir
    )


def forecast_category_sales(
    spark: SparkSession, data_dir: str, first_day: str = "2018-06-03"
) -> DataFrame:
    """Return four weeks of forecast and actual daily units per category."""
    units = forecast.compute_daily_category_units(
        *read_typed(spark, data_dir, ORDERS, ITEMS, PRODUCTS)
    )
    return forecast.forecast_units(materialize(units, "category-units"), first_day)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: str = CUTOFF
) -> DataFrame:
    """Write and return ten recommendations per customer with a purchase before the cutoff."""
    history = offers.get_purchase_history(
        *read_typed(spark, data_dir, ORDERS, ITEMS), cutoff
    )
    table = Warehouse.scratch(spark).declare(offers.OFFERS)
    table.overwrite(offers.recommend_products(history))
    return table.read()


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all customers into five segments by recency, frequency and monetary value."""
    rfm_metrics = compute_rfm_metrics(*read_typed(spark, data_dir, ORDERS, PAYMENTS))
    return segments.segment_customers(rfm_metrics)
