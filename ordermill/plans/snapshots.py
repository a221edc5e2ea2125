"""Full refresh of the four dashboard snapshots and the item mart from silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ordermill.functions.orders import BOOKED_STATUSES
from ordermill.kpis.customers import compute_booked_daily_customer
from ordermill.kpis.delivery import delivered_day_kpis
from ordermill.kpis.reviews import review_day_kpis
from ordermill.kpis.sales import compute_booked_daily_sales
from ordermill.operators.joins import full_outer_join
from ordermill.operators.rollups import compute_order_totals
from ordermill.schemas import (
    CUSTOMERS,
    ITEMS,
    MONEY,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
)
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.star.marts import item_mart

BOOKED_DAILY_SALES = TableSpec(
    "booked_daily_sales",
    f"date date, orders_cnt bigint, items_qty bigint, gmv {MONEY}, aov {MONEY}",
)
BOOKED_DAILY_CUSTOMER = TableSpec(
    "booked_daily_customer",
    "date date, new_customers bigint, repeat_customers bigint, repeat_rate decimal(18,4)",
)
DELIVERED_DAY_KPIS = TableSpec(
    "delivered_day_kpis",
    "date date, on_time_rate decimal(18,4), avg_delivery_lag_days decimal(18,4), "
    "delivered_orders bigint",
)
REVIEW_DAY_KPIS = TableSpec(
    "review_day_kpis", "date date, avg_review_score decimal(18,3), n_reviews bigint"
)
SNAPSHOTS = (
    BOOKED_DAILY_SALES,
    BOOKED_DAILY_CUSTOMER,
    DELIVERED_DAY_KPIS,
    REVIEW_DAY_KPIS,
)

ITEM_MART = "item_mart"
ITEM_MART_INPUTS = (ITEMS, ORDERS, REVIEWS, CUSTOMERS, SELLERS, PRODUCTS)


def refresh_snapshots(
    warehouse: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    booked_statuses: Sequence[str] = BOOKED_STATUSES,
) -> None:
    """Overwrite the snapshots in sequence. If one fails, it and all later ones stay unchanged."""
    totals = compute_order_totals(items, payments)
    snapshot_dfs = {
        BOOKED_DAILY_SALES: compute_booked_daily_sales(orders, totals, booked_statuses),
        BOOKED_DAILY_CUSTOMER: compute_booked_daily_customer(orders, booked_statuses),
        DELIVERED_DAY_KPIS: delivered_day_kpis(orders),
        REVIEW_DAY_KPIS: review_day_kpis(reviews),
    }
    for spec, df in snapshot_dfs.items():
        warehouse.declare(spec).overwrite(df)


def refresh_item_mart(warehouse: Warehouse, *inputs: DataFrame) -> None:
    """Rebuild the item mart from the tables listed in ``ITEM_MART_INPUTS``."""
    warehouse.replace(ITEM_MART, item_mart(*inputs))


def snapshot_overview(warehouse: Warehouse) -> DataFrame:
    """Join the stored snapshots into one row per date."""
    return full_outer_join([warehouse.read(spec.name) for spec in SNAPSHOTS], "date")
