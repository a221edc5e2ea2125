"""Store the orders table and the order fact table, and upsert order updates into them.

Both tables track each row's version, so upserts are idempotent and updates can arrive out of
order. An upsert scans the table once without shuffling it, and rewrites only the old and new
partitions of the updated orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.functions.orders import purchase_day
from ordermill.operators.rollups import filter_by_order_ids
from ordermill.operators.skew import has_hot_order
from ordermill.operators.versions import (
    VERSION_SCHEMA,
    ChangeSet,
    compute_changes,
    get_latest_order_versions,
    compute_order_changes,
    with_baseline_version,
)
from ordermill.plans.gold import FACT_ORDERS
from ordermill.schemas import ORDERS
from ordermill.sources.tables import Table, TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.star.facts import fact_orders

_DAY = "purchase_date"

VERSIONED_FACT_ORDERS = TableSpec(
    FACT_ORDERS.name, f"{FACT_ORDERS.columns}, {VERSION_SCHEMA}", partition_by=_DAY
)


def write_changes(table: Table, changes: ChangeSet) -> set[str | None]:
    """Apply ``changes`` to a day-partitioned table, and return the days that were rewritten."""
    days = changes.days(col(table.spec.partition_by))
    table.amend_days(*changes.split(table.read_days(days)), days)
    return days


class OrderTable:
    """The current silver orders, partitioned by purchase date."""

    def __init__(self, warehouse: Warehouse, name: str = ORDERS.name) -> None:
        schema = f"{ORDERS.schema}, {VERSION_SCHEMA}, {_DAY} date"
        self.table = warehouse.declare(TableSpec(name, schema, partition_by=_DAY))

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table with exported orders at the baseline version."""
        self.table.overwrite(
            with_baseline_version(orders).withColumn(_DAY, purchase_day())
        )

    def read(self) -> DataFrame:
        """Read the orders with their purchase date and the version used to detect stale updates."""
        return self.table.read()

    def changes(self, updates: DataFrame) -> ChangeSet:
        """Compute the change set for a batch of order updates without applying it."""
        return compute_order_changes(self.read(), updates)

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of order updates."""
        write_changes(self.table, self.changes(updates))


def write_fact_orders(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> Table:
    """Replace the warehouse's order fact table with a versioned one that supports upserts."""
    fact = fact_orders(orders, items, payments, has_hot_order(orders, items, payments))
    warehouse.replace(FACT_ORDERS.name, with_baseline_version(fact), _DAY)
    return warehouse.declare(VERSIONED_FACT_ORDERS)


def compute_fact_changes(
    fact: DataFrame, updates: DataFrame, items: DataFrame, payments: DataFrame
) -> ChangeSet:
    """Compute the fact table's change set, aggregating only updated orders' items and payments."""
    order_items = filter_by_order_ids(items, updates)
    order_payments = filter_by_order_ids(payments, updates)
    return compute_changes(
        fact,
        fact_orders(get_latest_order_versions(updates), order_items, order_payments),
    )


def update_fact_orders(
    table: Table, updates: DataFrame, items: DataFrame, payments: DataFrame
) -> set[str | None]:
    """Upsert order updates into the fact table, and return the days that were rewritten."""
    return write_changes(
        table, compute_fact_changes(table.read(), updates, items, payments)
    )
