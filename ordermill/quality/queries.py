"""Data quality reports that run on a directory of exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.joins import union_by_name
from ordermill.quality import anomalies, checks, gate, profile, quarantine, reconcile
from ordermill.schemas import CUSTOMERS, ENTITIES, ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.sources.exports import read_raw, read_typed
from ordermill.sources.warehouse import Warehouse


def _read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {entity.name: read_raw(spark, data_dir, entity) for entity in ENTITIES}


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and conflicting keys in the exports that have a primary key."""
    keyed_tables = {
        entity.name: read_raw(spark, data_dir, entity)
        for entity in ENTITIES
        if entity.key
    }
    return checks.key_problems(keyed_tables)


def check_null_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and unparseable values in every column of the exports."""
    tables = _read_raw_tables(spark, data_dir)
    return union_by_name(
        profile.null_rates(tables[entity.name], entity) for entity in ENTITIES
    )


def check_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count amounts, scores, statuses, weights and coordinates outside their allowed ranges."""
    return union_by_name(
        checks.value_ranges(
            read_raw(spark, data_dir, entity), checks.VALUE_RULES[entity.name]
        )
        for entity in ENTITIES
        if entity.name in checks.VALUE_RULES
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys to missing orders, customers, products, sellers and zip prefixes."""
    return checks.find_orphan_keys(_read_raw_tables(spark, data_dir))


def check_daily_volumes(
    spark: SparkSession, data_dir: str, through_day: str | None = None
) -> DataFrame:
    """Count orders, items and reviews per day, and flag days with anomalous volumes."""
    tables = {
        entity.name: read_typed(spark, data_dir, entity)[0]
        for entity in (ORDERS, ITEMS, REVIEWS)
    }
    return anomalies.daily_volumes(tables, through_day=through_day)


def check_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items priced at least ten times above or below their product's median price."""
    return anomalies.price_outliers(*read_typed(spark, data_dir, ITEMS))


def quality_gate(
    spark: SparkSession, data_dir: str, tolerances: Mapping[str, float] | None = None
) -> DataFrame:
    """Check that the exports are non-empty and their value and key errors are within tolerance."""
    return gate.run_quality_gate(_read_raw_tables(spark, data_dir), tolerances)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quarantine in a scratch warehouse and return the rejected orders with reasons."""
    warehouse = Warehouse.scratch(spark)
    orders, customers = (
        read_raw(spark, data_dir, entity) for entity in (ORDERS, CUSTOMERS)
    )
    quarantine.quarantine_orders(warehouse, orders, customers)
    quarantined_df = warehouse.read(quarantine.QUARANTINED_ORDERS)
    return quarantined_df.select("order_id", "customer_id", "reasons")


def reconcile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose payments do not match their item prices plus freight."""
    return reconcile.reconcile_payments(*read_typed(spark, data_dir, ITEMS, PAYMENTS))


def reconcile_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile item GMV, payment GMV and booked GMV for each purchase date."""
    return reconcile.reconcile_gmv(
        *read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    )
