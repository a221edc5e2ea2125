"""Define the five keyed KPI tables and rebuild them for selected days or in full."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ordermill.functions.numbers import to_money, sum_money, zero_if_null
from ordermill.functions.orders import APPROVED_AT_COL, DISPATCHED_AT_COL
from ordermill.functions.times import utc_day
from ordermill.kpis.customers import daily_customer, compute_daily_customer_for_days
from ordermill.kpis.delivery import delivery_kpis
from ordermill.kpis.reviews import compute_review_kpis_for_days
from ordermill.kpis.sales import daily_sales, compute_daily_sales_from_fact
from ordermill.kpis.sellers import seller_kpis
from ordermill.operators.days import (
    checked_day,
    build_day_table,
    collect_distinct_days,
    filter_to_days,
    filter_by_purchase_days,
    stored_purchase_day,
)
from ordermill.operators.joins import full_outer_join
from ordermill.operators.rollups import filter_by_order_ids
from ordermill.operators.skew import has_hot_order
from ordermill.operators.versions import VERSION_ORDER
from ordermill.plans.day_details import DAY_DETAILS, read_day_details
from ordermill.plans.gold import FACTS
from ordermill.schemas import MONEY, REVIEWS
from ordermill.session import run_concurrently
from ordermill.sources.scratch import cached, measured
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse

BUILT, SKIPPED = "built", "skipped"

# Four of the tables have one row per day and fit in one file. Only the seller table is partitioned.
DAILY_SALES = TableSpec(
    "daily_sales",
    f"date_key date, orders bigint, items bigint, gmv {MONEY}, freight {MONEY}, aov double",
    primary_key=("date_key",),
)
DELIVERY_KPIS = TableSpec(
    "delivery_kpis",
    "date_key date, on_time_rate double, avg_delivery_lag_days double, late_orders bigint",
    primary_key=("date_key",),
)
REVIEW_KPIS = TableSpec(
    "review_kpis",
    "date_key date, avg_review_score double, n_reviews bigint, pct_5_star double",
    primary_key=("date_key",),
)
DAILY_CUSTOMER = TableSpec(
    "daily_customer",
    "date_key date, new_customers bigint, repeat_customers bigint, repeat_rate double",
    primary_key=("date_key",),
)
SELLER_KPIS = TableSpec(
    "seller_kpis",
    f"date_key date, seller_id string, orders bigint, gmv {MONEY}, aov double, "
    "avg_review_score double",
    primary_key=("date_key", "seller_id"),
    partition_by="date_key",
)
DAILY_TABLES = (DAILY_SALES, DELIVERY_KPIS, REVIEW_KPIS, DAILY_CUSTOMER)
KPI_TABLES = (*DAILY_TABLES, SELLER_KPIS)


def rebuild_kpis(
    target: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame | None,
    *,
    day: str | None = None,
    all_days: bool = False,
) -> dict[str, str]:
    """Overwrite the KPIs for one ``day`` or for all days with orders, leaving other days unchanged.

    All five tables are created if missing. If ``reviews`` is None, the review and seller tables are
    skipped. Returns ``built`` or ``skipped`` for each table.
    """
    if all_days == (day is not None):
        raise ValueError("ask for either one day or all days")
    if day is not None:
        return rebuild_kpis_for_days(target, orders, items, reviews, [day])
    with cached(
        orders.drop("order_status", APPROVED_AT_COL, DISPATCHED_AT_COL)
    ) as projected_orders:
        days = _collect_purchase_days(projected_orders)
        return _write_kpis(
            target, compute_all_kpis(projected_orders, items, reviews, days), days
        )


def rebuild_kpis_for_days(
    target: Warehouse,
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame | None,
    days: Collection[str],
    *,
    keep_empty_days: bool = True,
    tables: Collection[TableSpec] = KPI_TABLES,
) -> dict[str, str]:
    """Rebuild ``tables`` for ``days`` like ``rebuild_kpis``, in one pass over items and reviews.

    A day without orders has no sales rows. It gets a row with rates of 0 in the other daily tables,
    unless ``keep_empty_days`` is False, in which case it is removed from those too.
    """
    days = {checked_day(day) for day in days}
    item_amounts = items.select("order_id", "seller_id", "price", "freight_value")
    with (
        measured(filter_by_purchase_days(orders, days)) as day_orders,
        cached(
            filter_by_order_ids(item_amounts, day_orders, only=False)
        ) as order_items,
    ):
        output_days = days if keep_empty_days else _collect_purchase_days(day_orders)
        date_spine = build_day_table(target.spark, output_days, "date_key")

        def fill_missing_days(kpis: DataFrame, rate_col: str) -> DataFrame:
            return date_spine.join(kpis, "date_key", "left").fillna(
                0.0, subset=[rate_col]
            )

        kpi_dfs = {
            DAILY_SALES: daily_sales(day_orders, order_items),
            DELIVERY_KPIS: fill_missing_days(delivery_kpis(day_orders), "on_time_rate"),
            DAILY_CUSTOMER: fill_missing_days(
                compute_daily_customer_for_days(orders, days, day_orders), "repeat_rate"
            ),
        }
        if reviews is not None:
            day_reviews = filter_to_days(reviews, utc_day("review_creation_date"), days)
            kpi_dfs[REVIEW_KPIS] = compute_review_kpis_for_days(date_spine, day_reviews)
            order_reviews = filter_by_order_ids(reviews, day_orders, only=False)
            kpi_dfs[SELLER_KPIS] = seller_kpis(
                day_orders,
                order_items,
                order_reviews,
                has_hot_order(day_orders, order_items),
            )
        return _write_kpis(
            target, {spec: kpi_dfs[spec] for spec in kpi_dfs if spec in tables}, days
        )


def rebuild_published_kpis(
    source: Warehouse,
    target: Warehouse,
    *,
    day: str | None = None,
    all_days: bool = False,
) -> dict[str, str]:
    """Run ``rebuild_kpis`` on the published fact tables, and on the reviews if published."""
    inputs = read_published_inputs(source, day and [checked_day(day)])
    return rebuild_kpis(target, *inputs, day=day, all_days=all_days)


def read_published_inputs(
    source: Warehouse, days: Collection[str] | None = None
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Read the order and item fact tables from a warehouse, plus the reviews if present.

    If ``days`` is given, only the items and reviews for those days are read, provided that no
    update can have changed an order's purchase day since they were partitioned.
    """
    orders, items = map(source.read, FACTS)
    has_reviews = source.has(REVIEWS.name)
    if (
        days
        and source.has(DAY_DETAILS.name)
        and set(VERSION_ORDER).isdisjoint(orders.columns)
    ):
        items, reviews = read_day_details(source, days)
        return orders, items, reviews if has_reviews else None
    return orders, items, source.read(REVIEWS.name) if has_reviews else None


def compute_all_kpis(
    orders: DataFrame,
    items: DataFrame,
    reviews: DataFrame | None,
    purchase_days: Collection[str] | None = None,
) -> dict[TableSpec, DataFrame]:
    """Compute each KPI table's rows for a full rebuild. Passing ``purchase_days`` saves a scan."""
    is_fact = "items_total" in orders.columns
    kpi_dfs = {
        DAILY_SALES: (
            compute_daily_sales_from_fact(orders)
            if is_fact
            else daily_sales(orders, items)
        ),
        DELIVERY_KPIS: delivery_kpis(orders),
        DAILY_CUSTOMER: daily_customer(orders),
    }
    if reviews is not None:
        date_spine = build_day_table(
            orders.sparkSession,
            purchase_days or _collect_purchase_days(orders),
            "date_key",
        )
        kpi_dfs[REVIEW_KPIS] = compute_review_kpis_for_days(date_spine, reviews)
        kpi_dfs[SELLER_KPIS] = seller_kpis(
            orders, items, reviews, has_hot_order(orders, items)
        )
    return kpi_dfs


def _collect_purchase_days(orders: DataFrame) -> set[str]:
    return collect_distinct_days(orders, stored_purchase_day(orders)) - {None}


def _write_kpis(
    target: Warehouse, kpi_dfs: Mapping[TableSpec, DataFrame], days: Collection[str]
) -> dict[str, str]:
    def write_table(spec: TableSpec) -> tuple[str, str]:
        table = target.declare(spec)
        if spec not in kpi_dfs:
            return spec.name, SKIPPED
        table.replace_days(kpi_dfs[spec], "date_key", days)
        return spec.name, BUILT

    return dict(run_concurrently(target.spark, write_table, KPI_TABLES))


def kpi_overview(warehouse: Warehouse) -> DataFrame:
    """Join the stored daily KPI tables on date, adding each day's seller row count and GMV."""
    daily_dfs = [warehouse.read(spec.name) for spec in DAILY_TABLES]
    seller_totals = (
        warehouse.declare(SELLER_KPIS)
        .read()
        .groupBy("date_key")
        .agg(count("*").alias("seller_rows"), sum_money("gmv").alias("seller_gmv"))
    )
    return full_outer_join([*daily_dfs, seller_totals], "date_key").withColumns(
        {
            "seller_rows": zero_if_null("seller_rows"),
            "seller_gmv": to_money(zero_if_null("seller_gmv")),
        }
    )
