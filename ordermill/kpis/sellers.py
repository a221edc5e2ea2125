"""Sales and review KPIs by seller and purchase date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermill.functions.numbers import sum_money, divide_or_null, divide_or_zero
from ordermill.functions.scores import unsigned_score
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import aggregate_order_days, aggregate_shipments


def seller_kpis(
    orders: DataFrame, items: DataFrame, reviews: DataFrame, skewed: bool = True
) -> DataFrame:
    """Compute order count, item-price GMV, AOV and mean review score by date and seller.

    Each review is weighted by the seller's item count in its order. To avoid a many-to-many join,
    reviews and items are pre-aggregated per order and their counts multiplied. If ``has_hot_order``
    finds no skew, pass ``skewed=False`` to co-partition and join orders and items in one shuffle.
    """
    if not skewed:
        orders = orders.repartition("order_id")
        items = items.repartition("order_id")
    scores = (
        reviews.select("order_id", unsigned_score().alias("score"))
        .groupBy("order_id")
        .agg(F.sum("score").alias("score_sum"), count("score").alias("score_count"))
    )
    scored_orders = (
        aggregate_order_days(orders)
        .filter(col("date_key").isNotNull())
        .join(scores, "order_id", "left")
    )
    shipments = aggregate_shipments(items.filter(col("seller_id").isNotNull()))

    weight = col("copies").cast("double") * col("total_items")
    gmv = sum_money(col("items_total") * col("copies"))
    avg_score = divide_or_zero(
        F.sum(weight * col("score_sum")), F.sum(weight * col("score_count"))
    )
    return (
        lookup_join(shipments, scored_orders, "order_id", "inner", skewed)
        .groupBy("date_key", "seller_id")
        .agg(
            count("*").alias("orders"),
            gmv.alias("gmv"),
            divide_or_null(gmv, count("*")).alias("aov"),
            avg_score.alias("avg_review_score"),
        )
    )
