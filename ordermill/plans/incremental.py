"""Incrementally refresh stored KPIs, recomputing only the days that new data can affect.

These jobs expect ``orders`` in their pre-update state, because an order whose date changes must
also be removed from its old day. Pass the export for the first batch and ``OrderTable.read()`` for
later ones; its version columns identify stale updates. Refresh the KPIs before merging the updates
into the orders, so that both steps can safely be rerun after a failure between them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from ordermill.functions.orders import (
    BOOKED_STATUSES,
    PURCHASED_AT_COL,
    delivery_day,
    is_booked,
    purchase_day,
)
from ordermill.kpis.customers import compute_booked_daily_customer, daily_customer
from ordermill.kpis.delivery import delivered_day_kpis
from ordermill.kpis.sales import daily_sales
from ordermill.kpis.sellers import seller_kpis
from ordermill.operators.days import (
    Days,
    collect_distinct_days,
    filter_to_days,
    filter_by_purchase_days,
    stored_purchase_day,
)
from ordermill.operators.joins import lookup_join, full_outer_join
from ordermill.operators.rollups import filter_by_customer_ids, filter_by_order_ids
from ordermill.operators.versions import ChangeSet, compute_order_changes
from ordermill.plans.kpi_tables import DAILY_CUSTOMER, DAILY_SALES
from ordermill.plans.snapshots import BOOKED_DAILY_CUSTOMER, DELIVERED_DAY_KPIS
from ordermill.sources.scratch import materialize, measured
from ordermill.sources.tables import Table
from ordermill.sources.warehouse import Warehouse

# Day-partitioned variants of four daily tables, so a refresh rewrites only the affected partitions.
DAILY_SALES_BY_DAY = replace(
    DAILY_SALES, name="daily_sales_by_day", partition_by="date_key"
)
DAILY_CUSTOMER_BY_DAY = replace(
    DAILY_CUSTOMER, name="daily_customer_by_day", partition_by="date_key"
)
DELIVERIES_BY_DAY = replace(
    DELIVERED_DAY_KPIS, name="deliveries_by_day", partition_by="date"
)
BOOKED_CUSTOMERS_BY_DAY = replace(
    BOOKED_DAILY_CUSTOMER, name="booked_customers_by_day", partition_by="date"
)
DELIVERY_VIEW = "delivery_dashboard"
BOOKED_CUSTOMER_VIEW = "booked_customer_dashboard"


def _null_safe_customer_key() -> Column:
    """Wrap ``customer_id`` in a struct to get a join key on which null IDs match."""
    return struct("customer_id").alias("buyer")


def find_days_to_rebuild(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the purchase days whose KPIs a batch of updates can affect, with counts by cause.

    ``changed_orders`` counts changed orders whose old or new version falls on the day.
    ``affected_customers`` counts customers who ordered on the day and have a changed order on or
    before it, which can reclassify them between new and repeat.
    """
    changes = compute_order_changes(orders, updates)
    day_col = purchase_day().alias("date_key")
    changed_orders = changes.rows.select(
        "order_id", _null_safe_customer_key(), day_col
    ).dropna(subset="date_key")
    first_changed_days = changed_orders.groupBy("buyer").agg(
        F.min("date_key").alias("since")
    )
    history = changes.applied_to(filter_by_customer_ids(orders, changes.rows)).select(
        _null_safe_customer_key(), day_col
    )
    affected_customer_days = (
        lookup_join(history, first_changed_days, "buyer", "inner")
        .filter("date_key >= since")
        .distinct()
    )
    counts = [
        changed_orders.groupBy("date_key").agg(
            count_distinct("order_id").alias("changed_orders")
        ),
        affected_customer_days.groupBy("date_key").agg(
            count("*").alias("affected_customers")
        ),
    ]
    return full_outer_join(counts, "date_key").fillna(0)


def find_changed_first_order_days(
    orders: DataFrame, changes: ChangeSet, order_filter: Column
) -> DataFrame:
    """Return the old and new ``day`` for each customer whose first order day changes.

    Only orders matching ``order_filter`` are considered. Apart from days with a changed order,
    these are the only days on which a customer can be reclassified between new and repeat. A null
    day, unless filtered out, sorts before all others.
    """
    projected_orders = orders.select(
        "order_id", "customer_id", "order_status", PURCHASED_AT_COL
    )
    history = materialize(
        filter_by_customer_ids(projected_orders, changes.rows), "customer-history"
    )

    def get_first_order_days(df: DataFrame, alias: str) -> DataFrame:
        first_day = F.min(struct(purchase_day().alias("day")))
        return (
            df.filter(order_filter)
            .groupBy(_null_safe_customer_key())
            .agg(first_day.alias(alias))
        )

    first_day_dfs = [
        get_first_order_days(history, "before"),
        get_first_order_days(changes.applied_to(history), "after"),
    ]
    changed_first_days = full_outer_join(first_day_dfs, "buyer").filter(
        "before != after"
    )
    return changed_first_days.select(inline(array("before", "after")))


def _find_affected_customer_days(
    orders: DataFrame, changes: ChangeSet, order_filter: Column
) -> set[str | None]:
    """Return the days whose new and repeat customer counts can change."""
    changed_first_days = find_changed_first_order_days(
        orders, changes, order_filter & col(PURCHASED_AT_COL).isNotNull()
    )
    changed_order_days = changes.rows.filter(order_filter).select(
        purchase_day().alias("day")
    )
    return collect_distinct_days(
        changed_first_days.union(changed_order_days), col("day")
    )


def _get_customer_histories(
    orders: DataFrame, changes: ChangeSet, days: Days
) -> DataFrame:
    """Return the full post-update order history of the customers who ordered on ``days``.

    The result may also include some orders from other customers.
    """
    day_orders = changes.applied_to(filter_by_purchase_days(orders, days))
    customer_ids = materialize(day_orders.select("customer_id").distinct(), "buyers")
    return changes.applied_to(filter_by_customer_ids(orders, customer_ids, only=False))


def refresh_daily_sales(
    table: Table, orders: DataFrame, updates: DataFrame, items: DataFrame
) -> set[str]:
    """Recompute sales for the updated orders' old and new purchase days, and return those days."""
    changes = compute_order_changes(orders, updates)
    days = changes.days(purchase_day()) - {None}
    current_orders = changes.applied_to(filter_by_purchase_days(orders, days))
    with measured(current_orders.select("order_id", PURCHASED_AT_COL)) as day_orders:
        table.replace_days(
            daily_sales(day_orders, filter_by_order_ids(items, day_orders)),
            "date_key",
            days,
        )
    return days


def refresh_daily_customer(
    table: Table, orders: DataFrame, updates: DataFrame
) -> set[str]:
    """Recompute customer counts for the days that a batch can affect, and return those days."""
    return refresh_customer_counts(
        table, orders, compute_order_changes(orders, updates)
    )


def refresh_customer_counts(
    table: Table, orders: DataFrame, changes: ChangeSet
) -> set[str]:
    """Refresh customer counts like ``refresh_daily_customer``, from precomputed ``changes``."""
    days = _find_affected_customer_days(orders, changes, lit(True)) - {None}
    counts = daily_customer(_get_customer_histories(orders, changes, days))
    table.replace_days(filter_to_days(counts, col("date_key"), days), "date_key", days)
    return days


def declare_booked_customer_feed(warehouse: Warehouse) -> Table:
    """Declare the day-partitioned booked customer table and its dashboard view."""
    table = warehouse.declare(BOOKED_CUSTOMERS_BY_DAY)
    warehouse.declare_view(BOOKED_CUSTOMER_VIEW, table)
    return table


def refresh_booked_daily_customer(
    table: Table,
    orders: DataFrame,
    updates: DataFrame,
    statuses: Sequence[str] = BOOKED_STATUSES,
) -> set[str | None]:
    """Recompute booked customer counts for the days a batch can affect, and return those days."""
    changes = compute_order_changes(orders, updates)
    days = _find_affected_customer_days(
        orders, changes, is_booked(statuses) & col("customer_id").isNotNull()
    )
    counts = compute_booked_daily_customer(
        _get_customer_histories(orders, changes, days), statuses
    )
    table.replace_days(filter_to_days(counts, col("date"), days), "date", days)
    return days


def declare_delivery_feed(warehouse: Warehouse) -> Table:
    """Declare the day-partitioned delivery table and a dashboard view that hides its layout."""
    table = warehouse.declare(DELIVERIES_BY_DAY)
    warehouse.declare_view(DELIVERY_VIEW, table)
    return table


def refresh_delivered_day_kpis(
    table: Table, orders: DataFrame, updates: DataFrame
) -> set[str]:
    """Recompute KPIs for the updated orders' old and new delivery days, and return those days."""
    changes = compute_order_changes(orders, updates)
    days = changes.days(delivery_day()) - {None}
    current_orders = changes.applied_to(filter_to_days(orders, delivery_day(), days))
    table.replace_days(delivered_day_kpis(current_orders), "date", days)
    return days


def refresh_seller_kpis(
    table: Table,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame,
    new_reviews: DataFrame,
) -> set[str]:
    """Recompute seller KPIs for the purchase days of newly reviewed orders, and return those days.

    ``reviews`` must hold all reviews, including ``new_reviews``, so a rerun cannot double-count.
    """
    days = collect_distinct_days(
        filter_by_order_ids(orders, new_reviews), stored_purchase_day(orders)
    ) - {None}
    with measured(
        filter_by_purchase_days(orders, days).select("order_id", PURCHASED_AT_COL)
    ) as day_orders:
        kpis = seller_kpis(
            day_orders,
            filter_by_order_ids(items, day_orders),
            filter_by_order_ids(reviews, day_orders),
        )
        table.replace_days(kpis, "date_key", days)
    return days
