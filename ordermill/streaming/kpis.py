"""Incremental daily KPIs from item, order and review streams with parsed timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_list,
    count_if,
    current_timestamp,
    explode,
    pmod,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.numbers import sum_money, zero_if_null, divide_or_zero
from ordermill.functions.orders import purchase_day
from ordermill.kpis.reviews import compute_review_day_means, compute_review_day_sums
from ordermill.operators.days import collect_distinct_days
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import filter_by_order_ids, aggregate_order_days
from ordermill.plans.kpi_tables import DAILY_CUSTOMER
from ordermill.plans.snapshots import REVIEW_DAY_KPIS
from ordermill.schemas import MONEY
from ordermill.sources.scratch import cached, measured
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.run import StreamRun
from ordermill.streaming.totals import (
    LAST_BATCH,
    apply_deltas_idempotent,
    summarize_batch_keys,
    with_key_counts,
)

SELLER_SALES = TableSpec(
    "seller_sales",
    f"date_key date, seller_id string, orders bigint, items bigint, gmv {MONEY}, "
    f"{LAST_BATCH} bigint",
    partition_by="date_key",
)
LIVE_DAILY_CUSTOMER = TableSpec(
    "daily_customer_live",
    f"{DAILY_CUSTOMER.columns}, known_customers bigint, {LAST_BATCH} bigint",
)

_SHIPMENT_KEY = ("order_id", "seller_id")
# Salting spreads duplicates of one (customer, date) key across this many tasks.
_VISIT_SALT_BUCKETS = 32


def track_review_days(
    reviews: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain the daily review snapshot. State holds exact sums; only the output is rounded."""
    table = warehouse.declare(REVIEW_DAY_KPIS)

    def process_batch(sums: DataFrame, _batch_id: int) -> None:
        table.overwrite(compute_review_day_means(sums))

    return run.each_batch(
        compute_review_day_sums(reviews), process_batch, mode="complete"
    )


def track_seller_sales(
    items: DataFrame, orders: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain order counts, units and GMV per purchase date and seller; ``orders`` is static.

    An order is counted for a seller in the batch containing its first item from that seller. Each
    batch filters ``orders`` to its own order ids, because a stream-static join would shuffle the
    whole table every time.
    """
    table = warehouse.declare(SELLER_SALES)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        shipments = summarize_batch_keys(
            batch, _SHIPMENT_KEY, sum_money("price").alias("billed")
        )
        with measured(shipments), cached(
            _compute_sales_deltas(shipments, orders)
        ) as deltas:
            days = collect_distinct_days(deltas, col("date_key"))
            totals = apply_deltas_idempotent(
                table.read_days(days), deltas, ["date_key", "seller_id"], batch_id
            )
            table.replace_days(totals, "date_key", days)

    seller_items = items.filter(col("seller_id").isNotNull()).select(
        *_SHIPMENT_KEY, "price"
    )
    return run.each_batch(
        with_key_counts(seller_items, _SHIPMENT_KEY), process_batch, mode="update"
    )


def _compute_sales_deltas(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    order_days = aggregate_order_days(filter_by_order_ids(orders, shipments)).filter(
        col("date_key").isNotNull()
    )
    return (
        lookup_join(shipments, order_days, "order_id", "inner")
        .groupBy("date_key", "seller_id")
        .agg(
            count_if("is_new").alias("orders"),
            F.sum(col("arrived") * col("copies")).alias("items"),
            sum_money(col("billed") * col("copies")).alias("gmv"),
        )
    )


def track_daily_customer(
    orders: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Maintain daily counts of new and repeat customers, allowing for late-arriving orders.

    State holds each customer's purchase dates. When they change, the old dates' contribution to
    the daily counts is retracted and the new dates' contribution is added.
    """
    table = warehouse.declare(LIVE_DAILY_CUSTOMER)

    def process_batch(histories: DataFrame, batch_id: int) -> None:
        counts = apply_deltas_idempotent(
            table.read(),
            _compute_customer_count_deltas(histories),
            ["date_key"],
            batch_id,
        )
        rate = divide_or_zero("repeat_customers", "known_customers")
        table.overwrite(counts.withColumn("repeat_rate", rate))

    return run.each_batch(_get_changed_histories(orders), process_batch, mode="update")


def _get_changed_histories(orders: DataFrame) -> DataFrame:
    """Return ``before`` and ``after`` purchase dates for customers who may have a new one.

    In a stream, ``current_timestamp`` is fixed per batch and stable across replays, so it
    distinguishes this batch's dates from earlier ones. A history's length is bounded by the number
    of calendar days times the number of salt buckets.
    """
    batch_time = current_timestamp()
    salt = pmod(spark_partition_id(), _VISIT_SALT_BUCKETS)
    visits = orders.select(
        "customer_id", purchase_day().alias("date_key"), salt.alias("lane")
    )
    previous_visits = F.filter("history", lambda visit: visit["seen"] != batch_time)
    return (
        visits.filter(col("date_key").isNotNull())
        .distinct()
        .withColumn("seen", batch_time)
        .groupBy("customer_id")
        .agg(collect_list(struct("date_key", "seen")).alias("history"))
        .select(
            "customer_id",
            array_distinct(previous_visits["date_key"]).alias("before"),
            array_distinct("history.date_key").alias("after"),
        )
    )


def _compute_customer_count_deltas(histories: DataFrame) -> DataFrame:
    """Compute the per-day delta of each customer count from the changed histories."""
    signed = (
        histories.selectExpr(
            "customer_id", "stack(2, -1, before, 1, after) AS (sign, days)"
        )
        .withColumn("first_day", array_min("days"))
        .withColumn("date_key", explode("days"))
    )
    conditions = {
        "new_customers": col("date_key") == col("first_day"),
        "repeat_customers": col("date_key") > col("first_day"),
        "known_customers": col("customer_id").isNotNull(),
    }
    return signed.groupBy("date_key").agg(
        *(
            zero_if_null(F.sum(when(condition, col("sign")))).alias(name)
            for name, condition in conditions.items()
        )
    )
