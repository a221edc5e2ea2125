"""Star schema tables, built directly from a directory of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import CUSTOMERS, GEOLOCATION, ITEMS, ORDERS, PAYMENTS, SELLERS
from ordermill.sources.exports import read_typed
from ordermill.star import dimensions, facts


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for each distinct purchase date."""
    return dimensions.dim_dates(*read_typed(spark, data_dir, ORDERS))


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct geolocation addresses, each with a stable surrogate key."""
    return dimensions.dim_geography(*read_typed(spark, data_dir, GEOLOCATION))


def customers_with_geokey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their foreign key to the geography dimension."""
    [customers] = read_typed(spark, data_dir, CUSTOMERS)
    return dimensions.with_geokey(customers, "customer", dim_geography(spark, data_dir))


def sellers_with_geokey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with their foreign key to the geography dimension."""
    [sellers] = read_typed(spark, data_dir, SELLERS)
    return dimensions.with_geokey(sellers, "seller", dim_geography(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its item and payment totals."""
    return facts.fact_orders(*read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS))


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit sold, with its product, seller and amounts."""
    return facts.fact_order_items(*read_typed(spark, data_dir, ITEMS))
