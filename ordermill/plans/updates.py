"""Incrementally update the order fact and all five KPI tables from batches of order updates."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.plans.gold import FACT_ORDER_ITEMS
from ordermill.plans.incremental import refresh_customer_counts
from ordermill.plans.kpi_tables import (
    DAILY_CUSTOMER,
    KPI_TABLES,
    rebuild_kpis_for_days,
    rebuild_kpis,
)
from ordermill.plans.order_tables import (
    VERSIONED_FACT_ORDERS,
    compute_fact_changes,
    write_changes,
    write_fact_orders,
)
from ordermill.schemas import REVIEWS
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Warehouse
from ordermill.star.facts import fact_order_items


def load_baseline(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame | None,
) -> None:
    """Run the initial load of both fact tables, the reviews and the KPI tables from the exports.

    These replace the published tables, so dashboards and audits read the same order fact that
    later batches update.
    """
    item_fact = fact_order_items(items)
    write_tasks = [
        lambda: write_fact_orders(warehouse, orders, items, payments),
        lambda: warehouse.replace(
            FACT_ORDER_ITEMS.name, item_fact, FACT_ORDER_ITEMS.partition_by
        ),
    ]
    if reviews is not None:
        write_tasks.append(lambda: warehouse.replace(REVIEWS.name, reviews))
    fact_table, *_ = run_concurrently(warehouse.spark, operator.call, write_tasks)
    rebuild_kpis(warehouse, fact_table.read(), items, reviews, all_days=True)


def apply_order_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame | None,
) -> set[str]:
    """Apply one batch of updates to the ``load_baseline`` tables and return the rebuilt KPI days.

    KPIs are rebuilt for the old and new purchase dates of changed orders. Customer counts are also
    recomputed where a customer's first purchase date changes. The result matches a full rebuild
    from the latest version of every order. Batches may arrive out of order or be replayed.

    The fact table is written last because the old purchase dates are read from it. After a failure,
    reapply the same batch.
    """
    fact_table = warehouse.declare(VERSIONED_FACT_ORDERS)
    existing_df = fact_table.read()
    changes = compute_fact_changes(existing_df, updates, items, payments)
    affected_days = changes.days(col("purchase_date")) - {None}
    non_customer_specs = [spec for spec in KPI_TABLES if spec != DAILY_CUSTOMER]
    merged_df = changes.applied_to(fact_table.read_days(affected_days))
    rebuild_kpis_for_days(
        warehouse,
        merged_df,
        items,
        reviews,
        affected_days,
        keep_empty_days=False,
        tables=non_customer_specs,
    )
    recounted_days = refresh_customer_counts(
        warehouse.declare(DAILY_CUSTOMER), existing_df, changes
    )
    write_changes(fact_table, changes)
    return affected_days | recounted_days
