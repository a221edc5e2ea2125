"""Seller performance, concentration and payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    nullif,
    when,
)

from ordermill.functions.numbers import (
    to_money,
    sum_money_or_zero,
    zero_if_null,
    divide_or_null,
)
from ordermill.functions.orders import (
    DELIVERED_AT_COL,
    DISPATCHED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    purchase_month,
)
from ordermill.functions.scores import star_score
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.rollups import get_dated_orders, aggregate_shipments
from ordermill.operators.running import (
    Frame,
    running_count,
    running_sum,
    with_running_aggregates,
)
from ordermill.operators.skew import has_hot_key

# Monthly seller lifecycle transitions, based on activity in previous months.
SELLER_TRANSITIONS = ("new", "retained", "returning", "lost")


def build_seller_scorecard(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute sales, customers, late orders and mean review score per seller and purchase month.

    A review counts once for each seller in its order, regardless of how many items they shipped.
    """
    scores = reviews.groupBy("order_id").agg(
        F.sum(star_score()).alias("stars"), count(star_score()).alias("ratings")
    )
    dated_orders = get_dated_orders(orders).select(
        "order_id",
        "customer_id",
        DISPATCHED_AT_COL,
        purchase_month().alias("month"),
        (col(DELIVERED_AT_COL) > col(ESTIMATED_DELIVERY_COL)).alias("delivered_late"),
    )
    deadline = F.min("shipping_limit_date").alias("deadline")
    shipments = aggregate_shipments(
        items.filter(col("seller_id").isNotNull()), deadline
    )
    return (
        lookup_join(
            shipments,
            dated_orders.join(scores, "order_id", "left"),
            "order_id",
            "inner",
        )
        .groupBy("seller_id", "month")
        .agg(
            count("*").alias("orders"),
            count_distinct("customer_id").alias("customers"),
            sum_money_or_zero("items_total").alias("gmv"),
            count_if(col(DISPATCHED_AT_COL) > col("deadline")).alias(
                "late_dispatch_orders"
            ),
            count_if("delivered_late").alias("late_delivery_orders"),
            divide_or_null(F.sum("stars"), F.sum("ratings")).alias("avg_review_score"),
        )
    )


def compute_seller_concentration(items: DataFrame) -> DataFrame:
    """Rank all sellers by GMV, with their individual and cumulative share of the total."""
    sellers = (
        items.filter(col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(sum_money_or_zero("price").alias("gmv"))
    )
    ranked = with_running_aggregates(
        sellers,
        group_by=[],
        order_by=[desc("gmv"), "seller_id"],
        columns={
            "sales_rank": running_count(),
            "gmv_so_far": running_sum("gmv"),
            "total": running_sum("gmv", Frame.WHOLE),
        },
    )
    return ranked.select(
        "seller_id",
        "gmv",
        "sales_rank",
        to_money("gmv_so_far").alias("cumulative_gmv"),
        divide_or_null("gmv", "total").alias("gmv_share"),
        divide_or_null("gmv_so_far", "total").alias("cumulative_share"),
    )


def compute_seller_lifecycle(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost sellers per month, with each group's GMV change.

    The four changes sum to the month-over-month change in GMV.
    """
    order_months = get_dated_orders(orders).select(
        "order_id", purchase_month().alias("month")
    )
    sales = (
        lookup_join(
            items.filter(col("seller_id").isNotNull()),
            order_months,
            "order_id",
            "inner",
        )
        .groupBy("seller_id", "month")
        .agg(sum_money_or_zero("price").alias("gmv"))
    )
    is_transition = {
        transition: col("move") == transition for transition in SELLER_TRANSITIONS
    }
    monthly = (
        _classify_seller_transitions(sales)
        .groupBy("month")
        .agg(
            *(
                count_if(is_transition[transition]).alias(f"{transition}_sellers")
                for transition in SELLER_TRANSITIONS
            ),
            *(
                sum_money_or_zero(when(is_transition[transition], col("change"))).alias(
                    f"{transition}_change"
                )
                for transition in SELLER_TRANSITIONS
            ),
            sum_money_or_zero("gmv").alias("gmv"),
        )
    )
    # One row per month remains. Drop the last: it is past the data, so all sellers appear lost.
    next_month = lead("month").over(Window.orderBy("month"))
    return (
        monthly.withColumn("following", next_month)
        .dropna(subset="following")
        .drop("following")
    )


def _classify_seller_transitions(sales: DataFrame) -> DataFrame:
    """Label a seller's transition (``move``) in each active month and each month of churn."""
    seller_window = Window.partitionBy("seller_id").orderBy("month")
    prev_active_month = lag("month").over(seller_window)
    next_active_month = lead("month").over(seller_window)
    is_retained = prev_active_month == add_months("month", -1)
    classified = sales.withColumns(
        {
            "move": when(prev_active_month.isNull(), "new")
            .when(is_retained, "retained")
            .otherwise("returning"),
            "change": to_money(
                col("gmv")
                - zero_if_null(when(is_retained, lag("gmv").over(seller_window)))
            ),
            "lost_in": nullif(add_months("month", 1), next_active_month),
        }
    )
    return classified.selectExpr(
        "stack(2, month, move, change, gmv, lost_in, 'lost', -gmv) AS (month, move, change, gmv)"
    ).dropna(subset="month")


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(18,0)")


def allocate_payments_to_sellers(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Allocate each order's payments to its sellers in proportion to their billed amounts.

    Shares are rounded down and leftover cents are assigned by the largest remainder method, so an
    order's allocations sum exactly to its payments. If no seller billed a positive amount, all are
    weighted equally.
    """
    skewed = has_hot_key(items, "order_id")
    ranked = with_running_aggregates(
        _compute_floored_shares(items, payments, skewed),
        group_by=["order_id"],
        order_by=[desc("remainder"), asc_nulls_last("seller_id")],
        columns={
            "turn": running_count(),
            "handed_out": running_sum("cents", Frame.WHOLE),
        },
        skewed=skewed,
    )
    unallocated_cents = _to_cents(F.abs("paid")) - col("handed_out")
    cents = col("cents") + (col("turn") <= unallocated_cents).cast("int")
    amount = cents.cast("decimal(19,0)") / 100
    allocated = to_money(when(col("paid") < 0, -amount).otherwise(amount))
    return ranked.select(
        "order_id", "seller_id", "billed", allocated.alias("allocated")
    )


def _compute_floored_shares(
    items: DataFrame, payments: DataFrame, skewed: bool
) -> DataFrame:
    """Compute each seller's share of an order's ``paid`` as whole ``cents`` and a ``remainder``.

    Each order's payment total is unioned with its seller rows to avoid a join.
    """
    billed_totals = items.groupBy("order_id", "seller_id").agg(
        to_money(sum_money_or_zero("price") + sum_money_or_zero("freight_value")).alias(
            "billed"
        )
    )
    payment_totals = payments.groupBy("order_id").agg(
        sum_money_or_zero("payment_value").alias("received")
    )
    weight = _to_cents(greatest("billed", lit(0)))
    with_totals = with_running_aggregates(
        union_by_name([billed_totals, payment_totals]),
        group_by=["order_id"],
        order_by=["received", "seller_id"],
        columns={
            "claimed": running_sum(weight, Frame.WHOLE),
            "sellers": running_sum(col("billed").isNotNull().cast("int"), Frame.WHOLE),
            "paid": running_sum("received", Frame.WHOLE),
        },
        skewed=skewed,
    )
    has_positive_weight = col("claimed") > 0
    weighted = with_totals.dropna(subset=["billed", "paid"]).withColumns(
        {
            "dividend": _to_cents(F.abs("paid"))
            * when(has_positive_weight, weight).otherwise(1),
            "divisor": when(has_positive_weight, col("claimed")).otherwise(
                col("sellers")
            ),
        }
    )
    return weighted.selectExpr(
        *billed_totals.columns,
        "paid",
        "dividend div divisor AS cents",
        "dividend % divisor AS remainder",
    )
