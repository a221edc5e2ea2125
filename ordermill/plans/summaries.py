"""Summary reports on job output, used to validate a run."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from ordermill.functions.numbers import (
    to_money,
    sum_money,
    sum_money_or_zero,
    zero_if_null,
)
from ordermill.operators.joins import full_outer_join, union_by_name
from ordermill.plans.gold import DATED_TABLES, METRICS
from ordermill.plans.kpi_tables import KPI_TABLES
from ordermill.plans.silver import DAY_COLUMNS, read_silver
from ordermill.quality.profile import stored_profile
from ordermill.schemas import ENTITIES, ITEMS, PAYMENTS
from ordermill.session import run_concurrently
from ordermill.sources.lake import read_folder
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse

# Key column and control total column (if any) of each gold table.
_GOLD_CONTROLS = {
    "dim_dates": ("date", None),
    "dim_customers": ("customer_id", None),
    "dim_products": ("product_id", None),
    "dim_sellers": ("seller_id", None),
    "fact_orders": ("order_id", "payment_total"),
    "fact_order_items": ("order_id", "price"),
    METRICS: ("purchase_date", "gmv"),
}
_SILVER_AMOUNTS = {ITEMS.name: "price", PAYMENTS.name: "payment_value"}


def _control_total(amount_col: str | None) -> Column:
    return (sum_money(amount_col) if amount_col else to_money(lit(None))).alias(
        "amount"
    )


def summarize_silver(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Return the row count, null count and total string length of every silver column."""
    tables = read_silver(spark, silver_dir, *ENTITIES)
    return union_by_name(map(stored_profile, tables, ENTITIES))


def summarize_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Return the row count, distinct key count and control total of every gold table."""

    def summarize_table(name: str) -> DataFrame:
        key_col, amount_col = _GOLD_CONTROLS[name]
        return read_folder(spark, f"{gold_dir}/{name}").select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(key_col).alias("distinct_keys"),
            _control_total(amount_col),
        )

    return union_by_name(run_concurrently(spark, summarize_table, _GOLD_CONTROLS))


def summarize_day_partitions(
    spark: SparkSession, silver_dir: str, gold_dir: str
) -> DataFrame:
    """Return the row count and control total of each date partition in silver and gold."""

    def summarize_table(name: str) -> DataFrame:
        if name in DAY_COLUMNS:
            layer_dir = silver_dir
            partition_col = DAY_COLUMNS[name]
            amount_col = _SILVER_AMOUNTS.get(name)
        else:
            layer_dir = gold_dir
            partition_col = "purchase_date"
            amount_col = _GOLD_CONTROLS[name][1]
        return (
            read_folder(spark, f"{layer_dir}/{name}")
            .groupBy(
                lit(name).alias("table_name"),
                col(partition_col).alias("partition_date"),
            )
            .agg(count("*").alias("row_count"), _control_total(amount_col))
        )

    return union_by_name(
        run_concurrently(spark, summarize_table, [*DAY_COLUMNS, *DATED_TABLES])
    )


def join_metrics_with_item_totals(
    metrics: DataFrame, order_fact: DataFrame
) -> DataFrame:
    """Join the headline metrics with daily item counts and item GMV from the order fact."""
    item_totals = order_fact.groupBy("purchase_date").agg(
        zero_if_null(F.sum("total_items")).alias("items"),
        sum_money_or_zero("items_total").alias("item_gmv"),
    )
    return full_outer_join([metrics, item_totals], "purchase_date")


def summarize_kpis(warehouse: Warehouse, statuses: Mapping[str, str]) -> DataFrame:
    """Return the rebuild status, row count and date range of each KPI table."""
    return union_by_name(
        warehouse.read(name).select(
            lit(name).alias("table_name"),
            lit(status).alias("status"),
            count("*").alias("row_count"),
            F.min("date_key").alias("first_day"),
            F.max("date_key").alias("last_day"),
        )
        for name, status in statuses.items()
    )


def unpivot_kpis(warehouse: Warehouse) -> DataFrame:
    """Unpivot all KPI tables to long format, with one row per table, key and metric."""

    def unpivot_table(spec: TableSpec) -> DataFrame:
        kpi_df = warehouse.read(spec.name)
        metric_names = [name for name in kpi_df.columns if name not in spec.primary_key]
        value_cols = [col(name).cast("double").alias(name) for name in metric_names]
        unpivoted_df = kpi_df.unpivot(
            list(spec.primary_key), value_cols, "metric", "value"
        )
        return unpivoted_df.withColumn("table_name", lit(spec.name))

    columns = ("table_name", "date_key", "seller_id", "metric", "value")
    return union_by_name(map(unpivot_table, KPI_TABLES)).select(*columns)
