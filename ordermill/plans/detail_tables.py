"""Versioned item, payment and review tables that support inserts, updates and deletes.

A delete leaves a versioned tombstone row, so a late-arriving older version cannot restore the key.
Tables are partitioned by day because changes are concentrated in recent days, and a merge rewrites
only the partitions that contain a changed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ordermill.functions.times import utc_day
from ordermill.operators.days import Days
from ordermill.operators.joins import lookup_join
from ordermill.operators.skew import has_hot_order
from ordermill.operators.versions import (
    VERSION_SCHEMA,
    ChangeSet,
    compute_changes,
    is_delete,
    get_latest_records,
    with_baseline_version,
)
from ordermill.plans.order_tables import write_changes
from ordermill.schemas import DETAILS, ITEMS, REVIEWS, Entity
from ordermill.session import run_concurrently
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse

PARTITION_DAY = "filed_day"

# Items and reviews are partitioned by their event time. Payments have no timestamp column.
_EVENT_TIME_COLUMNS = {
    ITEMS.name: "shipping_limit_date",
    REVIEWS.name: "review_creation_date",
}


class DetailTable:
    """The current rows of one entity, exposed to SQL users as a view named after the entity."""

    def __init__(self, warehouse: Warehouse, entity: Entity) -> None:
        self.entity = entity
        schema = f"{entity.schema}, {VERSION_SCHEMA}, is_deleted boolean, {PARTITION_DAY} date"
        spec = TableSpec(f"{entity.name}_versions", schema, partition_by=PARTITION_DAY)
        self.table = warehouse.declare(spec)
        warehouse.declare_view(
            entity.name, self.table, list(entity.columns), "NOT is_deleted"
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read the non-deleted rows, optionally limited to the given day partitions."""
        stored = self.table.read() if days is None else self.table.read_days(days)
        return stored.filter("NOT is_deleted").select(*self.entity.columns)

    def changes(self, updates: DataFrame) -> ChangeSet:
        """Compute a batch's change set. Deletes and payments are partitioned by change date."""
        event_time = when(is_delete(), col("changed_at"))
        event_time = event_time.otherwise(
            col(_EVENT_TIME_COLUMNS.get(self.entity.name, "changed_at"))
        )
        latest = get_latest_records(updates, self.entity.key)
        latest = latest.withColumns(
            {"is_deleted": is_delete(), PARTITION_DAY: utc_day(event_time)}
        )
        return compute_changes(self.table.read(), latest, self.entity.key)

    def merge(self, updates: DataFrame) -> set[str | None]:
        """Merge a batch of updates and return the rewritten day partitions."""
        return write_changes(self.table, self.changes(updates))


def load_details(
    warehouse: Warehouse, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> list[DetailTable]:
    """Overwrite all three tables from the exports. Payments use their order's earliest item day."""
    items = items.withColumn(PARTITION_DAY, utc_day(_EVENT_TIME_COLUMNS[ITEMS.name]))
    reviews = reviews.withColumn(
        PARTITION_DAY, utc_day(_EVENT_TIME_COLUMNS[REVIEWS.name])
    )
    first_item_days = items.groupBy("order_id").agg(
        F.min(PARTITION_DAY).alias(PARTITION_DAY)
    )

    def load_table(export: tuple[Entity, DataFrame]) -> DetailTable:
        entity, df = export
        detail_table = DetailTable(warehouse, entity)
        detail_table.table.overwrite(
            with_baseline_version(df).withColumn("is_deleted", lit(False))
        )
        return detail_table

    payments = lookup_join(
        payments, first_item_days, "order_id", skewed=has_hot_order(payments)
    )
    detail_dfs = (items, payments, reviews)
    return run_concurrently(
        warehouse.spark, load_table, zip(DETAILS, detail_dfs, strict=True)
    )
