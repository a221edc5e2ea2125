"""Streaming jobs for orders and order updates. Input timestamps must already be parsed."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.orders import purchase_day
from ordermill.functions.times import hour_start
from ordermill.kpis.sales import compute_booked_daily_sales
from ordermill.operators.joins import union_by_name
from ordermill.operators.rollups import filter_by_order_ids, compute_order_totals
from ordermill.plans.order_tables import OrderTable
from ordermill.plans.snapshots import BOOKED_DAILY_SALES
from ordermill.schemas import MONEY
from ordermill.session import run_concurrently
from ordermill.sources.scratch import cached, measured
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.ingest import batch_partitioned_spec
from ordermill.streaming.run import StreamRun
from ordermill.streaming.totals import (
    LAST_BATCH,
    apply_deltas_idempotent,
    summarize_batch_keys,
    with_key_counts,
)

ORDER_TOTALS = TableSpec(
    "order_totals", f"order_id string, total_items bigint, payment_total {MONEY}"
)
HOURLY_UPDATES = TableSpec(
    "hourly_updates",
    f"hour_start timestamp, order_status string, updates bigint, {LAST_BATCH} bigint",
)
_ORDER_COLUMNS = "customer_id string, purchase_date date"
_PAYMENT_COLUMNS = f"payment_sequential int, payment_type string, payment_value {MONEY}"
SEEN_ORDERS = batch_partitioned_spec(
    "seen_orders", f"order_id string, {_ORDER_COLUMNS}"
)
SEEN_PAYMENTS = batch_partitioned_spec(
    "seen_payments", f"order_id string, {_PAYMENT_COLUMNS}"
)
ORDER_PAYMENTS = batch_partitioned_spec(
    "paid_orders", f"order_id string, {_ORDER_COLUMNS}, {_PAYMENT_COLUMNS}"
)


def upsert_orders(
    updates: DataFrame, orders: OrderTable, run: StreamRun
) -> StreamingQuery:
    """Upsert each micro-batch into the orders table; older versions never overwrite newer ones."""
    return run.each_batch(updates, lambda batch, _batch_id: orders.merge(batch))


class BookedSales:
    """Maintains booked daily sales from a stream of order updates.

    Retracting an order from a day's sales requires its previous version, so the job keeps its own
    copy of the orders. Items and payments are static and are aggregated per order once.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.sales = warehouse.declare(BOOKED_DAILY_SALES)
        self._orders = OrderTable(warehouse, "booked_sales_orders")
        self._totals = warehouse.declare(ORDER_TOTALS)

    def load(self, orders: DataFrame, items: DataFrame, payments: DataFrame) -> None:
        """Run a full refresh from the exports."""

        def load_sales() -> None:
            self._totals.overwrite(compute_order_totals(items, payments))
            self.sales.overwrite(
                compute_booked_daily_sales(orders, self._totals.read())
            )

        steps = [load_sales, lambda: self._orders.load(orders)]
        run_concurrently(orders.sparkSession, operator.call, steps)

    def merge(self, updates: DataFrame) -> None:
        """Recompute the days affected by a batch of updates.

        Sales are written first, while the orders table still holds the previous purchase dates.
        Merging the same batch again therefore recovers from a failure between the two writes.
        """
        changes = self._orders.changes(updates)
        days = changes.days(purchase_day())
        with measured(changes.applied_to(self._orders.table.read_days(days))) as merged:
            totals = filter_by_order_ids(self._totals.read(), merged)
            self.sales.replace_days(
                compute_booked_daily_sales(merged, totals), "date", days
            )
            self._orders.table.replace_days(merged, "purchase_date", days)

    def follow(self, updates: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that merges each micro-batch of ``updates``."""
        return run.each_batch(updates, lambda batch, _batch_id: self.merge(batch))


def match_payments(
    orders: DataFrame, payments: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Join order rows to their payments and append each pair, regardless of arrival order.

    A stream-stream join could not split a skewed order key and would keep both tables in state.
    Instead, each batch writes its rows and then joins them to the stored rows for the same orders.
    """
    seen_orders, seen_payments, order_payments = map(
        warehouse.declare, (SEEN_ORDERS, SEEN_PAYMENTS, ORDER_PAYMENTS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("batch_id", lit(batch_id))) as incoming:
            seen_orders.overwrite_partitions(incoming.filter("is_order"))
            seen_payments.overwrite_partitions(incoming.filter("NOT is_order"))
        matched = join_new_order_payments(
            seen_orders.read(), seen_payments.read(), batch_id
        )
        order_payments.overwrite_partitions(
            matched.withColumn("batch_id", lit(batch_id))
        )

    streams = [
        orders.withColumns({"purchase_date": purchase_day(), "is_order": lit(True)}),
        payments.withColumn("is_order", lit(False)),
    ]
    return run.each_batch(union_by_name(streams), process_batch)


def join_new_order_payments(
    orders: DataFrame, payments: DataFrame, batch_id: int
) -> DataFrame:
    """Return the stored order-payment pairs whose later row arrived in ``batch_id``."""
    batch_col = col("batch_id")

    def join_on_order_id(new: DataFrame, existing: DataFrame) -> DataFrame:
        return new.drop("batch_id").join(
            filter_by_order_ids(existing, new).drop("batch_id"), "order_id"
        )

    new_order_matches = join_on_order_id(
        orders.filter(batch_col == batch_id), payments.filter(batch_col <= batch_id)
    )
    new_payment_matches = join_on_order_id(
        payments.filter(batch_col == batch_id), orders.filter(batch_col < batch_id)
    )
    return new_order_matches.unionByName(new_payment_matches)


def count_hourly_updates(
    updates: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Count order updates per ``changed_at`` hour and status, deduplicating redelivered updates."""
    table = warehouse.declare(HOURLY_UPDATES)
    group_cols = ["hour_start", "order_status"]
    hourly = updates.withColumn("hour_start", hour_start("changed_at"))
    versions = hourly.select("update_id", *group_cols)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_versions = summarize_batch_keys(batch, versions.columns).filter("is_new")
        deltas = new_versions.groupBy(*group_cols).agg(count("*").alias("updates"))
        table.overwrite(
            apply_deltas_idempotent(table.read(), deltas, group_cols, batch_id)
        )

    return run.each_batch(
        with_key_counts(versions, versions.columns), process_batch, mode="update"
    )
