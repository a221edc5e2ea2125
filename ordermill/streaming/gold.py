"""Incremental silver and gold updates from order, item, payment and review change streams."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.kpis.marketplace import compute_daily_marketplace_metrics
from ordermill.operators.days import Days
from ordermill.operators.joins import sift, union_by_name
from ordermill.operators.rollups import filter_by_customer_ids, filter_by_order_ids
from ordermill.operators.skew import has_hot_order
from ordermill.operators.versions import ChangeSet
from ordermill.plans.detail_tables import PARTITION_DAY, DetailTable, load_details
from ordermill.plans.gold import DAILY_METRICS, DIM_DATES, FACT_ORDER_ITEMS, FACT_ORDERS
from ordermill.plans.incremental import find_changed_first_order_days
from ordermill.plans.order_tables import OrderTable, write_changes
from ordermill.schemas import DETAILS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.session import run_concurrently
from ordermill.sources.lake import is_compactly_partitioned_by
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import dim_dates
from ordermill.star.facts import fact_order_items, fact_orders
from ordermill.streaming.run import StreamRun

_PURCHASE_DATE_COLUMN = "purchase_date"

STALE_DAYS = TableSpec("stale_days", "batch_id bigint, table_name string, day date")


class LiveGold:
    """Maintains four silver tables, both fact tables, the date dimension and the daily metrics.

    All tables share one warehouse. Each batch first records which gold days it invalidates, because
    the previous dates of changed rows are lost once silver is merged. It then merges silver and
    recomputes those days. Every step is idempotent, so a replay recovers from failure at any point.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.orders = OrderTable(warehouse)
        self.items, self.payments, self.reviews = (
            DetailTable(warehouse, entity) for entity in DETAILS
        )
        self.dates, self.order_fact, self.item_fact, self.metrics, self._stale = map(
            warehouse.declare,
            (DIM_DATES, FACT_ORDERS, FACT_ORDER_ITEMS, DAILY_METRICS, STALE_DAYS),
        )
        self._silver = {
            ORDERS.name: self.orders,
            ITEMS.name: self.items,
            PAYMENTS.name: self.payments,
            REVIEWS.name: self.reviews,
        }

    def load(
        self,
        orders: DataFrame,
        items: DataFrame,
        payments: DataFrame,
        reviews: DataFrame,
    ) -> None:
        """Run a full refresh from the exports."""

        def load_order_gold() -> None:
            skewed = has_hot_order(orders, items, payments)
            self.order_fact.overwrite(fact_orders(orders, items, payments, skewed))
            fact = self.order_fact.read()
            self.dates.overwrite(dim_dates(fact))
            self.metrics.overwrite(compute_daily_marketplace_metrics(fact, reviews))

        def load_details_and_item_fact() -> None:
            load_details(self._warehouse, items, payments, reviews)
            # Silver items are already partitioned by the same date as the item fact table.
            self.item_fact.overwrite(fact_order_items(self.items.read()), in_place=True)

        steps = [
            load_order_gold,
            lambda: self.orders.load(orders),
            load_details_and_item_fact,
        ]
        run_concurrently(self._warehouse.spark, operator.call, steps)

    def follow(
        self, updates: Mapping[str, DataFrame], run: StreamRun
    ) -> StreamingQuery:
        """Start a query that merges each micro-batch of ``updates``, keyed by silver table name."""
        tagged = union_by_name(
            df.withColumn("table_name", lit(name)) for name, df in updates.items()
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            materialized = materialize(batch, "landed-updates")
            by_table = {
                name: materialized.filter(col("table_name") == name) for name in updates
            }
            self.merge(by_table, batch_id)

        return run.each_batch(tagged, process_batch)

    def merge(self, updates: Mapping[str, DataFrame], batch_id: int) -> None:
        """Merge one batch into silver and refresh gold. Retry with the same id after a failure."""
        spark = self._warehouse.spark
        change_sets = run_concurrently(
            spark, lambda name: self._silver[name].changes(updates[name]), updates
        )
        changes = dict(zip(updates, change_sets, strict=True))
        stale_days = self._note_stale_days(changes, batch_id)
        run_concurrently(
            spark,
            lambda name: write_changes(self._silver[name].table, changes[name]),
            changes,
        )
        fact_changes = [
            change_set.after
            for name, change_set in changes.items()
            if name != REVIEWS.name
        ]
        changed_ids = union_by_name(
            df.select("order_id")
            for df in (self.order_fact.read_days(()), *fact_changes)
        )
        order_days = stale_days[FACT_ORDERS.name]
        metric_days = stale_days[DAILY_METRICS.name]
        steps = [
            lambda: self._refresh_orders(changed_ids, order_days, metric_days),
            lambda: self._refresh_items(stale_days[FACT_ORDER_ITEMS.name]),
        ]
        run_concurrently(spark, operator.call, steps)

    def _note_stale_days(
        self, changes: Mapping[str, ChangeSet], batch_id: int
    ) -> dict[str, Days]:
        """Record and return each gold table's stale days, including those from earlier attempts."""
        orders = self.orders.read()
        affected = [
            days.toDF("day").withColumn("table_name", lit(spec.name))
            for name, change_set in changes.items()
            for spec, days in _get_affected_days(name, change_set, orders)
        ]
        previous = self._stale.read().filter(col("batch_id") == batch_id)
        combined = union_by_name([previous, *affected]).withColumn(
            "batch_id", lit(batch_id)
        )
        self._stale.overwrite(combined.distinct())
        stale_days = {
            spec.name: set() for spec in (FACT_ORDERS, FACT_ORDER_ITEMS, DAILY_METRICS)
        }
        for name, day in (
            self._stale.read().selectExpr("table_name", "string(day)").collect()
        ):
            stale_days[name].add(day)
        return stale_days

    def _refresh_items(self, days: Days) -> None:
        items = self.items.read(days)
        in_place = is_compactly_partitioned_by(items, PARTITION_DAY)
        self.item_fact.replace_days(
            fact_order_items(items), _PURCHASE_DATE_COLUMN, days, in_place
        )

    def _refresh_order_fact(self, changed_ids: DataFrame, days: Days) -> None:
        """Recompute the fact rows for ``changed_ids`` and copy the other orders in ``days``."""
        silver = (
            self.orders.table.read_days(days),
            self.items.read(),
            self.payments.read(),
        )
        existing = self.order_fact.read_days(days)
        recomputed = fact_orders(*(sift(df, changed_ids, ORDERS.key) for df in silver))
        unchanged = sift(existing, changed_ids, ORDERS.key, "left_anti")
        self.order_fact.amend_days(
            unchanged, recomputed.select(*existing.columns), days
        )

    def _refresh_orders(
        self, changed_ids: DataFrame, days: Days, extra_metric_days: Days
    ) -> None:
        self._refresh_order_fact(changed_ids, days)
        self.dates.replace_days(
            dim_dates(self.orders.table.read_days(days)), "date", days
        )
        days = {*days, *extra_metric_days}
        fact = self.order_fact.read_days(days)
        history = filter_by_customer_ids(self.orders.read(), fact, only=False)
        metrics = compute_daily_marketplace_metrics(
            fact, self.reviews.read(days), history
        )
        self.metrics.replace_days(metrics, _PURCHASE_DATE_COLUMN, days)


def _get_affected_days(
    table_name: str, changes: ChangeSet, orders: DataFrame
) -> list[tuple[TableSpec, DataFrame]]:
    """Return the days of each gold table that one silver table's changes invalidate.

    Daily metrics are also refreshed for every day returned for the order fact table.
    """
    if table_name == ORDERS.name:
        first_days = find_changed_first_order_days(orders, changes, lit(True))
        return [
            (FACT_ORDERS, changes.rows.select(_PURCHASE_DATE_COLUMN)),
            (DAILY_METRICS, first_days),
        ]
    partition_days = changes.rows.filter("NOT is_deleted").select(PARTITION_DAY)
    if table_name == REVIEWS.name:
        return [(DAILY_METRICS, partition_days)]
    order_fact_entry = FACT_ORDERS, filter_by_order_ids(orders, changes.after).select(
        _PURCHASE_DATE_COLUMN
    )
    return (
        [order_fact_entry, (FACT_ORDER_ITEMS, partition_days)]
        if table_name == ITEMS.name
        else [order_fact_entry]
    )
