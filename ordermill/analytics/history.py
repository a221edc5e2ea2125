"""Order status history and late-arriving update metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, lit, struct

from ordermill.functions.times import SECONDS_PER_DAY, seconds_between, utc_day
from ordermill.operators.joins import union_by_name
from ordermill.operators.rollups import deduplicate_orders
from ordermill.operators.running import (
    Frame,
    running_count,
    running_max,
    running_min,
    with_running_aggregates,
)
from ordermill.operators.skew import has_hot_key
from ordermill.operators.versions import VERSION_ORDER
from ordermill.sources.tables import TableSpec

STATUS_HISTORY = TableSpec(
    "order_status_history",
    "order_id string, period_no int, order_status string, valid_from timestamp, "
    "valid_to timestamp, is_current boolean",
)


def build_order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and status period.

    The first period has the exported status and a null ``valid_from``. Most orders have no
    updates and therefore only that period, so they skip the sort.
    """
    baseline = deduplicate_orders(orders.select("order_id", "order_status"))
    updated_ids = updates.select("order_id").distinct()
    unchanged = baseline.join(updated_ids, "order_id", "left_anti").withColumns(
        {"period_no": lit(1), "is_current": lit(True)}
    )
    versions = union_by_name(
        [
            baseline.join(updated_ids, "order_id", "left_semi"),
            updates.select("order_id", "order_status", *VERSION_ORDER).distinct(),
        ]
    )
    return union_by_name(
        [_build_status_periods(versions, has_hot_key(updates, "order_id")), unchanged]
    )


def _build_status_periods(versions: DataFrame, skewed: bool) -> DataFrame:
    previous = running_max(struct(*VERSION_ORDER, "order_status"), Frame.BEFORE)
    period_starts = (
        with_running_aggregates(
            versions, ["order_id"], VERSION_ORDER, {"previous": previous}, skewed
        )
        .filter("previous IS NULL OR NOT (previous.order_status <=> order_status)")
        .drop("previous")
    )
    newest_first = with_running_aggregates(
        period_starts,
        group_by=["order_id"],
        order_by=[desc(col_name) for col_name in VERSION_ORDER],
        columns={
            "age": running_count(),
            "periods": running_count(Frame.WHOLE),
            "valid_to": running_min("changed_at", Frame.BEFORE),
        },
        skewed=skewed,
    )
    return newest_first.select(
        "order_id",
        (col("periods") - col("age") + 1).cast("int").alias("period_no"),
        "order_status",
        col("changed_at").alias("valid_from"),
        "valid_to",
        (col("age") == 1).alias("is_current"),
    )


def build_late_arrival_report(
    updates: DataFrame, late_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Report duplicate, late and out-of-order updates per landing day."""
    distinct_updates = updates.groupBy("order_id", "landed_at", *VERSION_ORDER).agg(
        count("*").alias("sent")
    )
    # Versions sort oldest first within a batch, so only an earlier batch can make an update stale.
    version = struct(*VERSION_ORDER)
    with_latest_version = with_running_aggregates(
        distinct_updates,
        group_by=["order_id"],
        order_by=["landed_at", *VERSION_ORDER],
        columns={"newest": running_max(version)},
        skewed=has_hot_key(updates, "order_id"),
    )
    delay = floor(seconds_between("changed_at", "landed_at"))
    return with_latest_version.groupBy(utc_day("landed_at").alias("landed_day")).agg(
        F.sum("sent").alias("received_rows"),
        count("*").alias("updates"),
        count_if(delay > late_seconds).alias("late_updates"),
        F.max(delay).alias("max_delay_seconds"),
        count_if(col("newest") > version).alias("stale_updates"),
    )
