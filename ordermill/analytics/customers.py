"""Customer value, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    lit,
    months_between,
    unix_date,
    when,
)

from ordermill.functions.numbers import to_money, sum_money_or_zero, divide_or_null
from ordermill.functions.orders import purchase_day, purchase_month
from ordermill.functions.places import null_if_empty
from ordermill.operators.components import find_component_roots
from ordermill.operators.days import fill_series_gaps
from ordermill.operators.joins import lookup_join
from ordermill.operators.percentiles import compute_cumulative_counts
from ordermill.operators.rollups import get_dated_orders, aggregate_payments_by_order
from ordermill.sources.scratch import materialize

SCORE_LEVELS = 5


def _join_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    valid_orders = get_dated_orders(orders).filter(col("customer_id").isNotNull())
    return valid_orders.join(aggregate_payments_by_order(payments), "order_id", "left")


def compute_cohort_retention(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute monthly retention and payments for each cohort, by month of first purchase."""
    customer_months = (
        _join_order_payments(orders, payments)
        .groupBy("customer_id", purchase_month().alias("month"))
        .agg(sum_money_or_zero("payment_total").alias("paid"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # From here on there is at most one row per (cohort_month, month).
    cohort_activity = customer_months.groupBy("cohort_month", "month").agg(
        count("*").alias("active_customers"), sum_money_or_zero("paid").alias("paid")
    )
    latest_month = F.max("month").over(Window.partitionBy())
    with_offsets = cohort_activity.withColumns(
        {
            "month_no": months_between("month", "cohort_month").cast("int"),
            "last_no": months_between(latest_month, "cohort_month").cast("int"),
        }
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_no")
    cohort_size = first("active_customers").over(cohort_window)
    return fill_series_gaps(
        with_offsets.drop("month"), "month_no", ["cohort_month"], "last_no"
    ).select(
        "cohort_month",
        "month_no",
        cohort_size.alias("cohort_size"),
        "active_customers",
        divide_or_null("active_customers", cohort_size).alias("retention"),
        "paid",
        to_money(F.sum("paid").over(cohort_window)).alias("cumulative_paid"),
    )


def compute_rfm_metrics(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``orders`` and ``paid`` per customer.

    Recency is relative to the latest order date across all customers.
    """
    totals = materialize(
        _join_order_payments(orders, payments)
        .groupBy("customer_id")
        .agg(
            F.max(unix_date(purchase_day())).alias("last_day"),
            count("*").alias("orders"),
            sum_money_or_zero("payment_total").alias("paid"),
        ),
        "customer-values",
    )
    reference_day = totals.agg(F.max("last_day")).first()[0]
    recency = (lit(reference_day) - col("last_day")).alias("recency_days")
    return totals.select("customer_id", recency, "orders", "paid")


def compute_rfm_scores(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the exact share of customers with a worse value.

    Scores are monotonic in their metric, so the few score thresholds are collected first.
    Customers are then compared against the thresholds, which avoids joining ranks back.
    """
    customers = compute_rfm_metrics(orders, payments)
    metrics = {
        "recency_score": to_money(-col("recency_days")),
        "frequency_score": to_money("orders"),
        "monetary_score": col("paid"),
    }
    long_form = customers.withColumns(metrics).unpivot(
        [], list(metrics), "scale", "merit"
    )
    score = expr(f"1 + ({SCORE_LEVELS} * (at_most - equal)) div value_count").alias(
        "score"
    )
    counts = compute_cumulative_counts(long_form, ["scale"], "merit")
    thresholds = counts.groupBy("scale", score).agg(F.min("merit")).collect()

    scores = dict.fromkeys(metrics, lit(1))
    for score_name, level, threshold in sorted(thresholds):
        scores[score_name] = when(metrics[score_name] >= threshold, level).otherwise(
            scores[score_name]
        )
    return customers.withColumns(scores)


def link_customer_accounts(customers: DataFrame) -> DataFrame:
    """Assign one ``buyer_id`` to all accounts connected through shared person ids.

    Each person is represented by their minimum account id. Only the few accounts with multiple
    person ids link these representatives, so connected components runs on a small graph.
    """
    account_persons = customers.filter(col("customer_id").isNotNull()).select(
        "customer_id", null_if_empty("customer_unique_id").alias("person")
    )
    representatives = account_persons.groupBy("person").agg(
        F.min("customer_id").alias("stand_in")
    )
    representative_id = coalesce("stand_in", "customer_id").alias("stand_in")
    account_links = materialize(
        lookup_join(account_persons, representatives, "person").select(
            "customer_id", representative_id
        ),
        "listings",
    )
    accounts = account_links.groupBy("customer_id").agg(F.min("stand_in").alias("node"))
    edges = lookup_join(account_links, accounts, "customer_id", "inner").select(
        "stand_in", "node"
    )

    linked = lookup_join(accounts, find_component_roots(edges), "node").select(
        "customer_id", coalesce("root", "node").alias("buyer_id")
    )
    group_sizes = linked.groupBy("buyer_id").agg(
        count("customer_id").alias("group_accounts")
    )
    return lookup_join(linked, group_sizes, "buyer_id")
