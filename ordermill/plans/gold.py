"""Silver to gold: build the star schema and the headline metrics."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.kpis.marketplace import compute_daily_marketplace_metrics
from ordermill.operators.skew import has_hot_order
from ordermill.plans.silver import read_silver, write_silver
from ordermill.schemas import (
    CUSTOMERS,
    GEOLOCATION,
    ITEMS,
    MONEY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from ordermill.session import run_concurrently
from ordermill.sources.lake import read_folder, write_folder
from ordermill.sources.tables import TableSpec
from ordermill.star.dimensions import dim_dates, dim_geography, with_geokey
from ordermill.star.facts import fact_order_items, fact_orders

_DAY = "purchase_date"

DIM_DATES = TableSpec(
    "dim_dates", "date date, year int, quarter int, month int, day int, dow string"
)
FACT_ORDERS = TableSpec(
    "fact_orders",
    f"{ORDERS.schema}, total_items bigint, seller_count bigint, items_total {MONEY}, "
    f"freight_total {MONEY}, payment_total {MONEY}, payment_instruments bigint, "
    f"{_DAY} date, delivered_on_time int",
    partition_by=_DAY,
)
FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items", f"{ITEMS.schema}, {_DAY} date", partition_by=_DAY
)
DAILY_METRICS = TableSpec(
    "daily_marketplace_metrics",
    f"{_DAY} date, orders bigint, gmv {MONEY}, active_customers bigint, on_time_pct double, "
    "aov double, avg_review double, repeat_customers bigint, repeat_purchase_pct double",
    partition_by=_DAY,
)

# Copied from silver as is, including any export columns missing from the declared schema.
COPIED_DIMENSIONS = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "dim_sellers": SELLERS,
}
FACTS = (FACT_ORDERS.name, FACT_ORDER_ITEMS.name)
METRICS = DAILY_METRICS.name
DATED_TABLES = (*FACTS, METRICS)
GOLD_TABLES = (DIM_DATES.name, *COPIED_DIMENSIONS, *DATED_TABLES)
GEOGRAPHY_TABLES = ("dim_geography", "customers_with_geokey", "sellers_with_geokey")


def build_gold(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    on_written: Callable[[str], None] | None = None,
    tables: Collection[str] = GOLD_TABLES,
    typed: Mapping[str, DataFrame] | None = None,
) -> None:
    """Overwrite the gold ``tables``, calling ``on_written`` with each name once it is written.

    Facts and metrics are partitioned by day. The date dimension and the metrics are derived from
    the stored order fact table, so its joins run only once. Orders, items, payments or reviews can
    be passed in ``typed``, keyed by entity name, and then need not exist in the silver directory.
    """
    typed = typed or {}

    def read_inputs(*entities: Entity) -> list[DataFrame]:
        return [
            (
                typed[entity.name]
                if entity.name in typed
                else read_silver(spark, silver_dir, entity)[0]
            )
            for entity in entities
        ]

    def build_order_fact() -> DataFrame:
        inputs = read_inputs(ORDERS, ITEMS, PAYMENTS)
        return fact_orders(*inputs, skewed=has_hot_order(*inputs))

    def read_order_fact() -> DataFrame:
        return read_folder(spark, f"{gold_dir}/{FACT_ORDERS.name}", FACT_ORDERS.columns)

    base_builders = {
        FACT_ORDERS.name: build_order_fact,
        FACT_ORDER_ITEMS.name: lambda: fact_order_items(*read_inputs(ITEMS)),
        **{
            name: partial(
                read_folder, spark, f"{silver_dir}/{entity.name}", merged=True
            )
            for name, entity in COPIED_DIMENSIONS.items()
        },
    }
    derived_builders = {
        DIM_DATES.name: lambda: dim_dates(read_order_fact()),
        METRICS: lambda: compute_daily_marketplace_metrics(
            read_order_fact(), *read_inputs(REVIEWS)
        ),
    }

    def write_table(name: str) -> None:
        df = (base_builders | derived_builders)[name]()
        write_folder(df, f"{gold_dir}/{name}", _DAY if name in DATED_TABLES else None)
        if on_written:
            on_written(name)

    for builders in (base_builders, derived_builders):
        run_concurrently(
            spark, write_table, [name for name in builders if name in tables]
        )


def build_dated_layers(
    spark: SparkSession, typed: Mapping[str, DataFrame], silver_dir: str, gold_dir: str
) -> None:
    """Write day-partitioned silver and gold from typed orders, items, payments and reviews."""
    write_silver(spark, typed, silver_dir, by_day=True)
    build_gold(spark, silver_dir, gold_dir, tables=DATED_TABLES)


def build_geography(spark: SparkSession, silver_dir: str, gold_dir: str) -> None:
    """Overwrite the geography dimension and the customer and seller tables that reference it."""
    geolocation, customers, sellers = read_silver(
        spark, silver_dir, GEOLOCATION, CUSTOMERS, SELLERS
    )
    geography_dir, customers_dir, sellers_dir = (
        f"{gold_dir}/{name}" for name in GEOGRAPHY_TABLES
    )
    write_folder(dim_geography(geolocation), geography_dir)
    geography = read_folder(spark, geography_dir)
    write_folder(with_geokey(customers, "customer", geography), customers_dir)
    write_folder(with_geokey(sellers, "seller", geography), sellers_dir)


def read_metrics(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read the daily marketplace metrics from the gold layer."""
    return read_folder(spark, f"{gold_dir}/{METRICS}", DAILY_METRICS.columns)
