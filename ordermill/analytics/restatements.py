"""Restatements of previously reported booked sales caused by each day's update files.

To avoid recomputing sales for every day, each row version emits a positive delta on the day it
arrives and a retraction on the day it is superseded. Running sums then give each day's totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, struct

from ordermill.functions.numbers import to_money, sum_money_or_zero, zero_if_null
from ordermill.functions.orders import BOOKED_STATUSES, is_booked, purchase_day
from ordermill.functions.times import utc_day
from ordermill.kpis.sales import compute_booked_daily_sales
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.rollups import filter_by_order_ids, compute_order_totals
from ordermill.operators.versions import VERSION_ORDER, is_delete, get_latest_records
from ordermill.schemas import ITEMS, ORDERS, PAYMENTS, Entity
from ordermill.sources.scratch import materialize


class ChangeFeed(NamedTuple):
    """A baseline export and its subsequent updates."""

    export: DataFrame
    updates: DataFrame


def compute_sales_restatements(
    orders: ChangeFeed,
    items: ChangeFeed,
    payments: ChangeFeed,
    statuses: Sequence[str] = BOOKED_STATUSES,
) -> DataFrame:
    """Return booked sales and deltas for each ``landed_day`` and purchase ``date`` that changed."""
    updated_ids = union_by_name(
        feed.updates.select("order_id") for feed in (orders, items, payments)
    )
    updated_ids = materialize(updated_ids.distinct(), "updated-orders")
    booked_orders = _build_signed_changelog(orders, ORDERS, updated_ids).filter(
        is_booked(statuses)
    )
    order_deltas = _compute_order_deltas(
        booked_orders,
        _build_signed_changelog(items, ITEMS, updated_ids),
        _build_signed_changelog(payments, PAYMENTS, updated_ids),
    )
    order_totals = compute_order_totals(items.export, payments.export)
    baseline_sales = compute_booked_daily_sales(
        orders.export, order_totals, statuses
    ).selectExpr(
        "date",
        "orders_cnt AS orders_change",
        "items_qty AS items_change",
        "gmv AS gmv_change",
    )
    running_window = Window.partitionBy("date").orderBy("landed_day")
    return (
        union_by_name([baseline_sales, _compute_daily_deltas(order_deltas)])
        .select(
            "landed_day",
            "date",
            F.sum("orders_change").over(running_window).alias("orders_cnt"),
            F.sum("items_change").over(running_window).alias("items_qty"),
            to_money(F.sum("gmv_change").over(running_window)).alias("gmv"),
            "orders_change",
            "items_change",
            "gmv_change",
        )
        .filter(col("landed_day").isNotNull())
        .filter("orders_change != 0 OR items_change != 0 OR gmv_change != 0")
    )


def _build_signed_changelog(
    feed: ChangeFeed, entity: Entity, updated_ids: DataFrame
) -> DataFrame:
    """Build the updated orders' changelog: ``sign`` is 1 when a row lands and -1 when superseded.

    Baseline rows are added with a null ``landed_day``, which sorts first.
    """
    key_cols = list(entity.key)
    daily_latest = get_latest_records(
        feed.updates.withColumn("since", utc_day("landed_at")), [*key_cols, "since"]
    )
    key_window = Window.partitionBy(*key_cols).orderBy("since")
    is_latest = struct(*VERSION_ORDER) == F.max(struct(*VERSION_ORDER)).over(key_window)
    versions = daily_latest.withColumn("is_newest", is_latest).filter("is_newest")
    versions = versions.withColumn("until", lead("since").over(key_window))
    first_changes = daily_latest.groupBy(*key_cols).agg(F.min("since").alias("until"))
    baseline = lookup_join(
        filter_by_order_ids(feed.export, updated_ids), first_changes, key_cols
    )
    history = union_by_name(
        [baseline, versions if entity == ORDERS else versions.filter(~is_delete())]
    )
    changelog = history.selectExpr(
        *entity.columns, "stack(2, since, 1, until, -1) AS (landed_day, sign)"
    )
    return changelog.filter("sign = 1 OR landed_day IS NOT NULL")


def _compute_order_deltas(
    booked_orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compute the ``copies``, ``units`` and ``paid`` deltas per order, date and landed day."""
    order_changes = booked_orders.select(
        "order_id",
        purchase_day().alias("date"),
        "landed_day",
        col("sign").alias("copies"),
    )
    detail_changes = union_by_name(
        [
            items.selectExpr("order_id", "landed_day", "sign AS units"),
            payments.selectExpr(
                "order_id", "landed_day", "sign * payment_value AS paid"
            ),
        ]
    )
    sum_exprs = [
        zero_if_null(F.sum("units")).alias("units"),
        sum_money_or_zero("paid").alias("paid"),
    ]
    daily_changes = detail_changes.groupBy("order_id", "landed_day").agg(*sum_exprs)
    dated_changes = daily_changes.join(
        order_changes.select("order_id", "date").distinct(), "order_id"
    )
    grouped = union_by_name([order_changes, dated_changes]).groupBy(
        "order_id", "date", "landed_day"
    )
    return grouped.agg(zero_if_null(F.sum("copies")).alias("copies"), *sum_exprs)


def _compute_daily_deltas(order_deltas: DataFrame) -> DataFrame:
    """Sum the net change in each order's sales contribution by landed day and purchase date."""
    running_window = Window.partitionBy("order_id", "date").orderBy("landed_day")

    def total_after(col_name: str) -> Column:
        return F.sum(col_name).over(running_window)

    def total_before(col_name: str) -> Column:
        return total_after(col_name) - col(col_name)

    def net_change(col_name: str) -> Column:
        return total_after("copies") * total_after(col_name) - total_before(
            "copies"
        ) * total_before(col_name)

    count_delta = (total_after("copies") > 0).cast("int") - (
        total_before("copies") > 0
    ).cast("int")
    return (
        order_deltas.withColumns(
            {
                "counted": count_delta,
                "sold": net_change("units"),
                "earned": net_change("paid"),
            }
        )
        .filter(col("landed_day").isNotNull())
        .groupBy("landed_day", "date")
        .agg(
            F.sum("counted").alias("orders_change"),
            F.sum("sold").alias("items_change"),
            sum_money_or_zero("earned").alias("gmv_change"),
        )
    )
