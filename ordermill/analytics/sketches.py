"""Approximate aggregations using sketches whose size does not grow with the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    unix_date,
    xxhash64,
)

from ordermill.functions.orders import purchase_day, purchase_month
from ordermill.operators.rollups import get_dated_orders, aggregate_payments_by_order
from ordermill.sources.tables import TableSpec

CUSTOMER_SKETCHES = TableSpec("customer_sketches", "date_key date, sketch binary")

# 2^14 registers: at most 16 KiB per day, and a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# With this many counters, the error in a product's count is below 1/4,000 of total units.
_TRACKED_PRODUCTS = 10_000
# Per-task top-k sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_customer_sketches(orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of customers per purchase day."""
    return (
        orders.select("customer_id", purchase_day().alias("date_key"))
        .dropna()
        .groupBy("date_key")
        .agg(hll_sketch_agg(xxhash64("customer_id"), _REGISTER_BITS).alias("sketch"))
    )


def approx_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over rolling windows, using only the daily sketches."""
    # The input has one row per day, so an unpartitioned window is safe.
    day_window = Window.orderBy(unix_date("date_key"))

    def estimate_active(days: int) -> Column:
        merged = hll_union_agg("sketch").over(
            day_window.rangeBetween(1 - days, Window.currentRow)
        )
        return hll_sketch_estimate(merged).alias(f"active_{days}d")

    return sketches.select("date_key", *map(estimate_active, window_days))


def approx_order_value_quantiles(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 order value per month; the null month covers all months."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = percentile_approx(
        "payment_total", list(percentiles.values()), _RANK_ACCURACY
    )
    return (
        get_dated_orders(orders)
        .join(aggregate_payments_by_order(payments).dropna(), "order_id")
        .select(purchase_month().alias("month"), "payment_total")
        .rollup("month")
        .agg(
            count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def approx_frequent_products(items: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find products whose estimated share of units is at least ``min_share``, in a single scan.

    The default leaves enough error margin that every product above 0.2% is reported and none
    below 0.1% is. Only the sketches are shuffled, not the item rows.
    """
    partial_sketches = (
        items.filter(col("product_id").isNotNull())
        .select(
            "product_id", pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(
            expr(
                f"approx_top_k_accumulate(product_id, {_TRACKED_PRODUCTS}) AS summary"
            ),
            count("*").alias("units"),
        )
    )
    # Merging zero sketches fails; grouping by a constant makes empty input yield no rows instead.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {_TRACKED_PRODUCTS}) AS summary"),
        F.sum("units").alias("total_items"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(summary, {_TRACKED_PRODUCTS})"))
    product_counts = merged.select(
        estimates.alias("product_id", "est_items"), "total_items"
    )
    return product_counts.filter(col("est_items") >= col("total_items") * min_share)
