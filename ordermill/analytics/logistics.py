"""Fulfilment times, order backlog, shipping lanes and freight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    expm1,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from ordermill.analytics.geography import geocode_parties
from ordermill.functions.numbers import sum_money_or_zero, zero_if_null, divide_or_null
from ordermill.functions.orders import (
    ABANDONED_STATUSES,
    APPROVED_AT_COL,
    DELIVERED_AT_COL,
    DISPATCHED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
    days_past_estimate,
    delivery_day,
    is_on_time_by_day,
    purchase_day,
    purchase_month,
)
from ordermill.functions.places import great_circle_km
from ordermill.functions.scores import star_score
from ordermill.functions.times import SECONDS_PER_HOUR, seconds_between, utc_day
from ordermill.operators.days import fill_series_gaps
from ordermill.operators.joins import lookup_join
from ordermill.operators.percentiles import compute_exact_percentiles
from ordermill.operators.rollups import (
    get_dated_orders,
    aggregate_shipments,
    deduplicate_orders,
    with_label,
)

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "approval": (PURCHASED_AT_COL, APPROVED_AT_COL),
    "dispatch": (APPROVED_AT_COL, DISPATCHED_AT_COL),
    "transit": (DISPATCHED_AT_COL, DELIVERED_AT_COL),
    "total": (PURCHASED_AT_COL, DELIVERED_AT_COL),
}


def compute_delivery_stage_durations(orders: DataFrame) -> DataFrame:
    """Compute completion counts and exact duration percentiles per purchase month and stage.

    Negative durations are counted separately and excluded from the percentiles.
    """
    durations = [
        (seconds_between(start, end) / SECONDS_PER_HOUR).alias(stage)
        for stage, (start, end) in STAGES.items()
    ]
    order_durations = get_dated_orders(orders).select(
        purchase_month().alias("month"), *durations
    )
    hours = col("hours")
    # Unfinished and negative stages get a placeholder duration so the same pass can count them.
    stage_durations = order_durations.unpivot(
        "month", list(STAGES), "stage", "hours"
    ).withColumns({"measured": hours >= 0, "hours": greatest(hours, lit(0.0))})
    percentiles = {"median_hours": 0.5, "p90_hours": 0.9}
    is_measured = col("measured")
    count = col("value_count")
    return (
        compute_exact_percentiles(
            stage_durations, ["month", "stage", "measured"], "hours", percentiles
        )
        .groupBy("month", "stage")
        .agg(
            F.sum(count).alias("orders"),
            zero_if_null(F.sum(when(is_measured, count))).alias("measured_orders"),
            zero_if_null(F.sum(when(~is_measured, count))).alias("negative_orders"),
            *(F.max(when(is_measured, col(name))).alias(name) for name in percentiles),
        )
    )


def _exclude_abandoned_orders(orders: DataFrame) -> DataFrame:
    """Return dated orders, excluding those with an abandoned status in any of their rows."""
    not_abandoned = ~col("order_status").isin(*ABANDONED_STATUSES).eqNullSafe(True)
    return get_dated_orders(orders.withColumn("always_live", not_abandoned)).filter(
        "always_live"
    )


def compute_delivery_curve(orders: DataFrame) -> DataFrame:
    """Estimate the share of orders delivered within each number of ``days``, per purchase month.

    Averaging only delivered orders understates delivery times in recent months, whose slow orders
    are still open. This uses the Kaplan-Meier estimator instead, with open orders right-censored
    at the latest purchase day. Deliveries dated before their purchase are excluded.
    """
    delivery_days = datediff(delivery_day(), purchase_day())
    outcomes = (
        _exclude_abandoned_orders(orders)
        .select(
            purchase_month().alias("month"),
            purchase_day().alias("day"),
            delivery_days.alias("took"),
        )
        .filter("took IS NULL OR took >= 0")
        .groupBy(
            "month", "took", when(col("took").isNull(), col("day")).alias("open_since")
        )
        .agg(F.count("*").alias("orders"), F.max("day").alias("latest"))
    )
    # From here on the row count is bounded by the date range, not by order volume.
    censoring_days = datediff(F.max("latest").over(Window.partitionBy()), "open_since")
    event_counts = (
        outcomes.withColumn("days", coalesce("took", censoring_days))
        .groupBy("month", "days")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(when(col("took").isNotNull(), col("orders"))).alias(
                "delivered_orders"
            ),
        )
    )
    month_window = Window.partitionBy("month")
    at_risk_count = F.sum("orders").over(month_window.orderBy(desc("days")))
    hazard = divide_or_null("delivered_orders", "waiting_orders")
    delivered_share = -expm1(F.sum(log1p(-hazard)).over(month_window.orderBy("days")))
    return (
        event_counts.select(
            "month", "days", at_risk_count.alias("waiting_orders"), "delivered_orders"
        )
        .dropna()
        .withColumn("delivered_share", when(hazard < 1, delivered_share).otherwise(1.0))
    )


def compute_open_order_backlog(orders: DataFrame) -> DataFrame:
    """Compute end-of-day counts of open and overdue orders, and the mean age of open orders.

    To avoid exploding orders into one row per open day, each order emits a delta on the days it
    changes the backlog. The backlog is the running sum of these deltas by date.
    """
    order_dates = _exclude_abandoned_orders(orders).select(
        purchase_day().alias("opened"),
        _clamp_to_earliest(utc_day(ESTIMATED_DELIVERY_COL) + 1, purchase_day()).alias(
            "overdue"
        ),
        delivery_day().alias("delivered"),
    )
    daily_deltas = (
        order_dates.select(inline(_build_backlog_events()))
        .filter(col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            count_if(col("open") > 0).alias("purchases"),
            *(F.sum(name).alias(name) for name in ("open", "overdue", "opened_days")),
        )
    )
    # There is only one row per day, so unpartitioned windows are safe here.
    last_day = F.max(when(col("purchases") > 0, col("date_key"))).over(
        Window.partitionBy()
    )
    deltas_in_range = daily_deltas.withColumn("last_day", last_day).filter(
        "date_key <= last_day"
    )

    def running_sum(delta_col: str) -> Column:
        return F.sum(delta_col).over(Window.orderBy("date_key"))

    total_age = running_sum("open") * unix_date("date_key") - running_sum("opened_days")
    return fill_series_gaps(deltas_in_range, "date_key", last="last_day").select(
        "date_key",
        running_sum("open").alias("open_orders"),
        running_sum("overdue").alias("overdue_orders"),
        divide_or_null(total_age, running_sum("open")).alias("avg_age_days"),
    )


def _clamp_to_earliest(day: Column, earliest: Column) -> Column:
    """Return the later of two dates, or null if either is null."""
    return when(day >= earliest, day).when(day < earliest, earliest)


def _build_backlog_events() -> Column:
    """Build an order's backlog entry and exit events. An exit never precedes its entry."""

    def build_event(day: Column, open_delta: int = 0, overdue_delta: int = 0) -> Column:
        return struct(
            day.alias("date_key"),
            lit(open_delta).alias("open"),
            lit(overdue_delta).alias("overdue"),
            (unix_date("opened") * open_delta).alias("opened_days"),
        )

    opened = col("opened")
    overdue = col("overdue")
    delivered = col("delivered")
    return array(
        build_event(opened, open_delta=1),
        build_event(_clamp_to_earliest(delivered, opened), open_delta=-1),
        build_event(overdue, overdue_delta=1),
        build_event(_clamp_to_earliest(delivered, overdue), overdue_delta=-1),
    )


def compute_shipping_lane_kpis(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Compute volume, freight, delivery time and on-time rate by seller and customer state."""
    delivery_days = datediff(delivery_day(), purchase_day())
    deliveries = deduplicate_orders(orders).select(
        "order_id",
        "customer_id",
        delivery_days.alias("delivery_days"),
        when(delivery_days.isNotNull(), is_on_time_by_day().cast("int")).alias(
            "on_time"
        ),
    )
    destinations = with_label(deliveries, customers, "customer_id", "customer_state")
    shipments = aggregate_shipments(items.filter(col("seller_id").isNotNull()))
    origins = with_label(shipments, sellers, "seller_id", "seller_state")
    return (
        lookup_join(origins, destinations, "order_id", "inner")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("shipments"),
            sum_money_or_zero("freight_total").alias("freight"),
            F.count("delivery_days").alias("delivered_shipments"),
            avg("delivery_days").alias("avg_delivery_days"),
            avg("on_time").alias("on_time_rate"),
        )
    )


def with_distance(
    shipments: DataFrame,
    order_customers: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centres: DataFrame,
) -> DataFrame:
    """Add each shipment's seller-to-customer distance as ``km``, null unless both are geocoded.

    ``order_customers`` has one ``customer_id`` per order, and ``centres`` is the output of
    ``compute_zip_centres``.
    """
    customer_locations = geocode_parties(customers, "customer", centres)
    destinations = lookup_join(
        order_customers.select("order_id", "customer_id"),
        customer_locations,
        "customer_id",
    )
    origins = lookup_join(
        shipments, geocode_parties(sellers, "seller", centres), "seller_id"
    )
    km = great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    return lookup_join(origins, destinations, "order_id").select(
        *shipments.columns, km.alias("km")
    )


def compute_freight_by_distance(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    centres: DataFrame,
    band_km: int = 250,
) -> DataFrame:
    """Compute the freight-to-GMV ratio per distance band; unknown distances get a null band."""
    shipments = with_distance(
        aggregate_shipments(items),
        deduplicate_orders(orders),
        customers,
        sellers,
        centres,
    )
    units = col("total_items")
    return (
        shipments.groupBy(
            (floor(col("km") / band_km) * band_km).cast("int").alias("band_km")
        )
        .agg(
            F.sum(units).alias("items"),
            divide_or_null(F.sum(col("km") * units), F.sum(units)).alias("avg_km"),
            sum_money_or_zero("items_total").alias("gmv"),
            sum_money_or_zero("freight_total").alias("freight"),
        )
        .withColumn("freight_ratio", divide_or_null("freight", "gmv"))
    )


def compute_review_scores_by_lateness(
    orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate review scores by ``days_late``, which is null when the delay is unknown."""
    score = col("score")
    order_reviews = (
        reviews.select("order_id", star_score().alias("score"))
        .dropna()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("ratings"),
            F.sum(score).alias("stars"),
            count_if(score == 5).alias("best"),
            count_if(score == 1).alias("worst"),
        )
    )
    delay = when(days_past_estimate() < 0, 0).otherwise(days_past_estimate())
    review_count = F.sum("ratings")
    return (
        order_reviews.join(deduplicate_orders(orders), "order_id")
        .groupBy(delay.alias("days_late"))
        .agg(
            F.count("*").alias("orders"),
            review_count.alias("n_reviews"),
            divide_or_null(F.sum("stars"), review_count).alias("avg_review_score"),
            divide_or_null(F.sum("best"), review_count).alias("pct_5_star"),
            divide_or_null(F.sum("worst"), review_count).alias("pct_1_star"),
        )
    )
