"""A narrow projection of items and reviews, partitioned by the KPI day they contribute to.

The item fact table is partitioned by shipping day and reviews are unpartitioned, so neither can be
pruned by purchase day. With this table, rebuilding a day reads only that day's partition.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
)

from ordermill.functions.times import utc_day
from ordermill.operators.days import stored_purchase_day
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.skew import has_hot_order
from ordermill.schemas import MONEY
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse

DAY_DETAILS = TableSpec(
    "day_details",
    f"is_item boolean, order_id string, seller_id string, price {MONEY}, freight_value {MONEY}, "
    "review_score string, review_creation_date timestamp, order_days array<date>, day date",
    partition_by="day",
)


def write_day_details(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, reviews: DataFrame | None
) -> None:
    """Overwrite the ``day_details`` table.

    Each row is written to the partition for every purchase day of its order. Reviews are also
    written to their creation day's partition. To avoid double counting, the purchase-day copy omits
    ``review_creation_date`` and the creation-day copy omits ``order_id``.
    """
    table = warehouse.declare(DAY_DETAILS)
    item_rows = items.selectExpr(
        "true AS is_item", "order_id", "seller_id", "price", "freight_value"
    )
    order_dfs = [item_rows]
    dated_dfs = [table.read_days(())]
    if reviews is not None:
        review_rows = reviews.withColumn("is_item", lit(False))
        order_dfs.append(review_rows.select("is_item", "order_id", "review_score"))
        creation_rows = review_rows.select(
            "is_item", "review_score", "review_creation_date"
        )
        dated_dfs.append(
            creation_rows.withColumn("day", utc_day("review_creation_date"))
        )
    order_days = orders.groupBy("order_id").agg(
        collect_set(stored_purchase_day(orders)).alias("order_days")
    )
    joined = lookup_join(
        union_by_name(order_dfs),
        order_days,
        "order_id",
        "inner",
        has_hot_order(*order_dfs),
    )
    table.overwrite(
        union_by_name([*dated_dfs, joined.withColumn("day", explode("order_days"))])
    )


def read_day_details(
    warehouse: Warehouse, days: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Read the items and reviews for the KPIs of ``days``, deduplicated across purchase days."""
    requested_days = lit(sorted(days)).cast("array<date>")
    first_matching_day = array_min(array_intersect("order_days", requested_days))
    details = warehouse.declare(DAY_DETAILS).read_days(days)
    deduplicated = details.filter(col("day") == coalesce(first_matching_day, "day"))
    return deduplicated.filter("is_item"), deduplicated.filter("NOT is_item")
