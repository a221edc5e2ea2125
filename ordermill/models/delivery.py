"""Predict delivery time and whether an order will miss its estimated delivery date.

Features use only information available at purchase time. An order is complete when its slowest
shipment arrives, so distance, weight and freight are the maximum over its items.
"""

from __future__ import annotations

import math

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log1p, when

from ordermill.analytics.logistics import with_distance
from ordermill.functions.orders import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from ordermill.functions.places import normalise_address
from ordermill.functions.times import SECONDS_PER_DAY, seconds_between, utc_midnight
from ordermill.models.training import (
    apply_saved_model,
    fit_and_save,
    positive_probability,
)
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import get_dated_orders, build_label_lookup, with_label

_ORDER_FEATURES = (
    "destination",
    "is_local",
    "has_several_origins",
    "log_items",
    "log_weight",
    "log_freight",
)
_PROMISE_FEATURES = ("log_promised_days",)
_DISTANCE_FEATURES = ("log_km", "is_unlocated")

# Feature hashing keeps the model size fixed regardless of the state column's cardinality.
_NUM_HASH_FEATURES = 512


def _safe_log1p(value: Column) -> Column:
    """Apply log1p to dampen outliers, returning 0 unless the value is positive and finite."""
    number = value.cast("double")
    return when((number > 0) & (number < math.inf), log1p(number)).otherwise(0.0)


def _days_from_purchase(timestamp_col: str) -> Column:
    return seconds_between(PURCHASED_AT_COL, timestamp_col) / SECONDS_PER_DAY


def build_order_features(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return one row per dated order with its timestamps and features. Features are never null."""
    weights = products.groupBy("product_id").agg(
        F.max("product_weight_g").alias("grams")
    )
    origins = build_label_lookup(
        sellers.withColumn("origin", normalise_address("seller")["state"]),
        "seller_id",
        "origin",
    )
    item_stats = (
        lookup_join(lookup_join(items, weights, "product_id"), origins, "seller_id")
        .groupBy("order_id")
        .agg(
            count("*").alias("items"),
            F.max("grams").alias("grams"),
            F.max("freight_value").alias("freight"),
            F.min("origin").alias("first_origin"),
            F.max("origin").alias("last_origin"),
        )
    )
    destinations = customers.withColumn(
        "destination", normalise_address("customer")["state"]
    )
    enriched_orders = get_dated_orders(orders).join(item_stats, "order_id", "left")
    has_single_origin = col("first_origin").eqNullSafe(col("last_origin"))
    return with_label(
        enriched_orders, destinations, "customer_id", "destination"
    ).select(
        "order_id",
        "customer_id",
        PURCHASED_AT_COL,
        DELIVERED_AT_COL,
        ESTIMATED_DELIVERY_COL,
        "destination",
        (has_single_origin & col("destination").eqNullSafe(col("last_origin"))).alias(
            "is_local"
        ),
        (~has_single_origin).alias("has_several_origins"),
        _safe_log1p(col("items")).alias("log_items"),
        _safe_log1p(col("grams")).alias("log_weight"),
        _safe_log1p(col("freight")).alias("log_freight"),
        _safe_log1p(_days_from_purchase(ESTIMATED_DELIVERY_COL)).alias(
            "log_promised_days"
        ),
    )


def with_distance_features(
    features: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centres: DataFrame,
) -> DataFrame:
    """Add each order's maximum seller distance to the output of ``build_order_features``."""
    shipments = items.select("order_id", "seller_id")
    max_distances = (
        with_distance(shipments, features, customers, sellers, centres)
        .groupBy("order_id")
        .agg(F.max("km").alias("km"))
    )
    return features.join(max_distances, "order_id", "left").select(
        *features.columns,
        _safe_log1p(col("km")).alias("log_km"),
        col("km").isNull().alias("is_unlocated"),
    )


def _build_pipeline(estimator: Estimator, *extra_features: str) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=[*_ORDER_FEATURES, *extra_features],
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator])


def _filter_delivered_before(features: DataFrame, cutoff: str) -> DataFrame:
    cutoff_ts = utc_midnight(cutoff)
    return features.filter(
        (col(PURCHASED_AT_COL) < cutoff_ts) & (col(DELIVERED_AT_COL) < cutoff_ts)
    )


def _is_late() -> Column:
    return (col(DELIVERED_AT_COL) > col(ESTIMATED_DELIVERY_COL)).cast("int")


def train_late_delivery(features: DataFrame, cutoff: str, model_dir: str) -> None:
    """Fit and save a late-delivery logistic regression on orders delivered before the cutoff."""
    training_data = _filter_delivered_before(features, cutoff).withColumn(
        "label", _is_late()
    )
    estimator = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4)
    fit_and_save(
        _build_pipeline(estimator, *_PROMISE_FEATURES),
        training_data.dropna(subset="label"),
        model_dir,
    )


def score_late_delivery(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's ``late_probability``, with ``is_late`` where the outcome is known."""
    return apply_saved_model(model_dir, features).select(
        "order_id",
        _is_late().alias("is_late"),
        positive_probability().alias("late_probability"),
    )


def train_delivery_days(features: DataFrame, cutoff: str, model_dir: str) -> None:
    """Fit and save a delivery time model on orders delivered before the cutoff.

    The model is linear in log days, so it predicts a typical delivery time rather than a mean
    skewed by outliers. The estimated delivery date is excluded from the features because the model
    is meant to replace it.
    """
    training_data = (
        _filter_delivered_before(features, cutoff)
        .filter(col(DELIVERED_AT_COL) >= col(PURCHASED_AT_COL))
        .withColumn("label", _safe_log1p(_days_from_purchase(DELIVERED_AT_COL)))
    )
    estimator = LinearRegression(regParam=0.001, solver="normal")
    fit_and_save(
        _build_pipeline(estimator, *_DISTANCE_FEATURES), training_data, model_dir
    )


def score_delivery_days(features: DataFrame, model_dir: str) -> DataFrame:
    """Return each order's ``predicted_days``, with ``actual_days`` for delivered orders."""
    return apply_saved_model(model_dir, features).select(
        "order_id",
        _days_from_purchase(DELIVERED_AT_COL).alias("actual_days"),
        greatest(expm1("prediction"), lit(0.0)).alias("predicted_days"),
    )
