"""Upserts of full-row updates that may arrive late, duplicated or out of order.

Versions are ordered by ``changed_at``, with ties broken by the larger ``update_id``.
Exported rows are unversioned and are superseded by any update.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct

from ordermill.functions.orders import purchase_day
from ordermill.operators.days import collect_distinct_days
from ordermill.operators.joins import lookup_join, matching, sift, union_by_name
from ordermill.schemas import ORDERS
from ordermill.sources.scratch import materialize

VERSION_ORDER = ("changed_at", "update_id")
VERSION_SCHEMA = "changed_at timestamp, update_id bigint"


@dataclass(frozen=True)
class ChangeSet:
    """The rows affected by an update batch: all rows ``before``, and one per key ``after``."""

    key: Sequence[str]
    before: DataFrame
    after: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The union of the ``before`` and ``after`` rows."""
        return union_by_name([self.before, self.after])

    def days(self, day: Column) -> set[str | None]:
        """Return the affected days, from both the ``before`` and ``after`` rows."""
        return collect_distinct_days(self.rows, day)

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Upsert all ``after`` rows into ``df``, which may be the full table or a subset."""
        untouched, merged = self.split(df)
        return untouched.unionByName(merged)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the ``applied_to`` result into unchanged rows needing no shuffle and the rest."""
        keys = self.after.select(*self.key)
        false_positives = lookup_join(
            sift(df, keys, self.key), keys, self.key, "left_anti"
        )
        merged = false_positives.unionByName(self.after.select(*df.columns))
        return sift(df, keys, self.key, "left_anti"), merged


def compute_changes(
    target: DataFrame, updates: DataFrame, key: Sequence[str] = ORDERS.key
) -> ChangeSet:
    """Compute the change set for ``updates`` in one scan of ``target``, ignoring stale versions."""
    updates = materialize(updates, "versions")
    before = materialize(matching(target, updates, key), "replaced-rows")
    return ChangeSet(
        key,
        before,
        materialize(
            get_latest_records(union_by_name([before, updates]), key), "new-rows"
        ),
    )


def get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record per key. Partial aggregation reduces hot keys before the shuffle."""
    values = struct(*(name for name in df.columns if name not in key))
    latest = max_by(values, struct(*VERSION_ORDER)).alias("latest")
    return df.groupBy(*key).agg(latest).select(*key, "latest.*")


def is_delete() -> Column:
    """Return whether an item, payment or review change record is a delete."""
    return col("change_type").eqNullSafe("delete")


def with_baseline_version(df: DataFrame) -> DataFrame:
    """Add null version columns to exported rows so that any update supersedes them."""
    return df.selectExpr(
        "*", "timestamp(null) AS changed_at", "bigint(null) AS update_id"
    )


def get_latest_order_versions(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, with its ``purchase_date`` partition column."""
    return get_latest_records(updates, ORDERS.key).withColumn(
        "purchase_date", purchase_day()
    )


def compute_order_changes(orders: DataFrame, updates: DataFrame) -> ChangeSet:
    """Compute the change set for a batch of updates to ``orders``."""
    return compute_changes(orders, get_latest_order_versions(updates))


def upsert_orders(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, returning one row per updated order and all other rows unchanged."""
    return compute_order_changes(orders, updates).applied_to(orders)
