"""Dry runs of the batch jobs on a directory of exports.

Each function runs the real job against a new scratch warehouse and returns the stored result, so a
job's output can be inspected without modifying production tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.kpis.customers import compute_booked_daily_customer, daily_customer
from ordermill.kpis.delivery import delivered_day_kpis
from ordermill.kpis.sales import daily_sales
from ordermill.operators.days import checked_day, day_range, sort_by_day, with_day_flag
from ordermill.operators.joins import union_by_name
from ordermill.operators.versions import VERSION_ORDER, upsert_orders
from ordermill.plans import audit, conform, gold, incremental, snapshots
from ordermill.plans.detail_tables import load_details
from ordermill.plans.kpi_tables import kpi_overview, rebuild_kpis_for_days, rebuild_kpis
from ordermill.plans.order_tables import (
    OrderTable,
    write_fact_orders,
    update_fact_orders,
)
from ordermill.plans.silver import ingest_records, quarantine_table_name
from ordermill.plans.summaries import summarize_day_partitions, unpivot_kpis
from ordermill.plans.updates import apply_order_updates, load_baseline
from ordermill.schemas import DETAILS, ITEMS, ORDERS, PAYMENTS, REVIEWS, Entity
from ordermill.session import run_concurrently
from ordermill.sources.csv_records import OK
from ordermill.sources.exports import (
    read_csv_records,
    read_order_updates,
    read_typed,
    read_updates,
)
from ordermill.sources.scratch import materialize, new_scratch_path
from ordermill.sources.warehouse import Warehouse
from ordermill.star.facts import fact_orders


def _ingest(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest_records(read_csv_records(spark, data_dir), entity, warehouse)
    accepted = warehouse.read(entity.name).withColumn("status", lit(OK))
    rejected = warehouse.read(quarantine_table_name(entity))
    return union_by_name([accepted, rejected]).select(
        "record_id", "status", *entity.columns
    )


def ingest_review_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw review records and return each one's status, plus its values if accepted."""
    return _ingest(spark, data_dir, REVIEWS)


def ingest_item_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw item records and return each one's status, plus its values if accepted."""
    return _ingest(spark, data_dir, ITEMS)


def build_dated_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the day-partitioned silver and gold tables and return daily row counts and amounts."""
    silver_dir = new_scratch_path(spark, "silver")
    gold_dir = new_scratch_path(spark, "gold")
    typed = {
        entity.name: read_typed(spark, data_dir, entity)[0]
        for entity in (ORDERS, *DETAILS)
    }
    gold.build_dated_layers(spark, typed, silver_dir, gold_dir)
    return summarize_day_partitions(spark, silver_dir, gold_dir)


def build_item_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the denormalized table of units sold."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_typed(spark, data_dir, *snapshots.ITEM_MART_INPUTS)
    snapshots.refresh_item_mart(warehouse, *inputs)
    return warehouse.read(snapshots.ITEM_MART)


def rebuild_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the five KPI tables and return the joined overview."""
    warehouse = Warehouse.scratch(spark)
    rebuild_kpis(
        warehouse, *read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS), all_days=True
    )
    return kpi_overview(warehouse)


def rebuild_one_day(
    spark: SparkSession, data_dir: str, day: str = "2017-10-01", runs: int = 2
) -> DataFrame:
    """Rebuild one day and return the stored KPI values. Reruns must be idempotent."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    for _ in range(runs):
        rebuild_kpis(warehouse, *inputs, day=day)
    return unpivot_kpis(warehouse)


def rebuild_emptied_day(
    spark: SparkSession, data_dir: str, day: str = "2016-12-25"
) -> DataFrame:
    """Build all KPIs, rebuild one day from the updated orders, and return the joined overview."""
    warehouse = Warehouse.scratch(spark)
    orders, items, reviews = read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    rebuild_kpis(warehouse, orders, items, reviews, all_days=True)
    merged_orders = upsert_orders(orders, read_order_updates(spark, data_dir))
    rebuild_kpis(warehouse, merged_orders, items, reviews, day=day)
    return kpi_overview(warehouse)


def backfill_kpi_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2017-11-01",
    last_day: str = "2017-11-30",
) -> DataFrame:
    """Backfill the five KPI tables for a date range in one pass and return the joined overview."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    rebuild_kpis_for_days(
        warehouse, *inputs, day_range(first_day, last_day), keep_empty_days=False
    )
    return kpi_overview(warehouse)


def audit_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored KPI rows that go stale if order updates are merged without a rebuild."""
    warehouse = Warehouse.scratch(spark)
    orders, items, reviews = read_typed(spark, data_dir, ORDERS, ITEMS, REVIEWS)
    rebuild_kpis(warehouse, orders, items, reviews, all_days=True)
    merged_orders = upsert_orders(orders, read_order_updates(spark, data_dir))
    return audit.kpi_drift(
        warehouse, materialize(merged_orders, "merged-orders"), items, reviews
    )


def refresh_snapshots(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Refresh the four snapshots and return the joined overview. Reruns must be idempotent."""
    warehouse = Warehouse.scratch(spark)
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS, REVIEWS)
    for _ in range(runs):
        snapshots.refresh_snapshots(warehouse, *inputs)
    return snapshots.snapshot_overview(warehouse)


def read_fact_orders_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2017-11-01",
    last_day: str = "2017-11-30",
) -> DataFrame:
    """Read a date range from the day-partitioned order fact table, pruning all other partitions."""
    inputs = read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    table = write_fact_orders(Warehouse.scratch(spark), *inputs)
    return table.read_range(checked_day(first_day), checked_day(last_day)).drop(
        *VERSION_ORDER
    )


def conform_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table in its declared schema, excluding primary key violations."""
    fact = fact_orders(*read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS))
    return conform.conform_fact_orders(Warehouse.scratch(spark), fact).read()


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order updates and return the stored orders."""
    order_table = OrderTable(Warehouse.scratch(spark))
    order_table.load(*read_typed(spark, data_dir, ORDERS))
    order_table.merge(read_order_updates(spark, data_dir))
    return order_table.read().select(*ORDERS.columns)


def merge_detail_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates and deletes into the item, payment and review tables and return their union."""
    tables = load_details(
        Warehouse.scratch(spark), *read_typed(spark, data_dir, *DETAILS)
    )
    run_concurrently(
        spark,
        lambda table: table.merge(read_updates(spark, data_dir, table.entity)),
        tables,
    )
    return union_by_name(
        table.read().select(lit(table.entity.name).alias("table_name"), "*")
        for table in tables
    )


def days_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose KPIs the order updates can affect, sorted by date."""
    [orders] = read_typed(spark, data_dir, ORDERS)
    updates = read_order_updates(spark, data_dir)
    return sort_by_day(incremental.find_days_to_rebuild(orders, updates), "date_key")


def incremental_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after upserting the updates into the affected partitions."""
    orders, items, payments = read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS)
    table = write_fact_orders(Warehouse.scratch(spark), orders, items, payments)
    update_fact_orders(table, read_order_updates(spark, data_dir), items, payments)
    return table.read().drop(*VERSION_ORDER)


def incremental_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales after an incremental refresh, flagging recomputed days as ``rebuilt``."""
    orders, items = read_typed(spark, data_dir, ORDERS, ITEMS)
    table = Warehouse.scratch(spark).declare(incremental.DAILY_SALES_BY_DAY)
    table.overwrite(daily_sales(orders, items))
    updates = read_order_updates(spark, data_dir)
    days = incremental.refresh_daily_sales(table, orders, updates, items)
    return with_day_flag(table.read(), "rebuilt", col("date_key"), days)


def incremental_daily_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new and repeat customer counts after an incremental refresh."""
    [orders] = read_typed(spark, data_dir, ORDERS)
    table = Warehouse.scratch(spark).declare(incremental.DAILY_CUSTOMER_BY_DAY)
    table.overwrite(daily_customer(orders))
    incremental.refresh_daily_customer(
        table, orders, read_order_updates(spark, data_dir)
    )
    return table.read()


def incremental_booked_daily_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of booked new and repeat customers after an incremental refresh."""
    warehouse = Warehouse.scratch(spark)
    [orders] = read_typed(spark, data_dir, ORDERS)
    table = incremental.declare_booked_customer_feed(warehouse)
    table.overwrite(compute_booked_daily_customer(orders))
    incremental.refresh_booked_daily_customer(
        table, orders, read_order_updates(spark, data_dir)
    )
    return warehouse.read(incremental.BOOKED_CUSTOMER_VIEW)


def incremental_delivered_day_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery dashboard view after an incremental refresh."""
    warehouse = Warehouse.scratch(spark)
    [orders] = read_typed(spark, data_dir, ORDERS)
    table = incremental.declare_delivery_feed(warehouse)
    table.overwrite(delivered_day_kpis(orders))
    incremental.refresh_delivered_day_kpis(
        table, orders, read_order_updates(spark, data_dir)
    )
    return warehouse.read(incremental.DELIVERY_VIEW)


def incremental_kpi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate order updates through the fact table to the KPIs and return the joined overview."""
    warehouse = Warehouse.scratch(spark)
    orders, *detail_dfs = read_typed(spark, data_dir, ORDERS, ITEMS, PAYMENTS, REVIEWS)
    load_baseline(warehouse, orders, *detail_dfs)
    apply_order_updates(warehouse, read_order_updates(spark, data_dir), *detail_dfs)
    return kpi_overview(warehouse)
