"""Test the physical plans of fact and KPI queries for tables too large to broadcast."""

import re

import pytest

from ordermill.kpis import queries as kpis
from ordermill.star import queries as star

# Maximum number of shuffles per query when no table is small enough to broadcast.
SHUFFLE_COUNTS = {
    star.fact_order_items: 0,
    star.fact_orders: 4,
    kpis.daily_marketplace_metrics: 10,
    kpis.daily_sales: 4,
    kpis.delivery_kpis: 1,
    kpis.review_kpis: 2,
    kpis.daily_customer: 3,
    kpis.seller_kpis: 7,
    kpis.booked_daily_sales: 5,
    kpis.booked_daily_customer: 4,
    kpis.delivered_day_kpis: 2,
    # Exact means pre-aggregate by day and place, which adds a shuffle of a few rows per day.
    kpis.review_day_kpis: 3,
}


@pytest.fixture
def plan_of(spark, sample_exports, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def explain(query):
        query(spark, sample_exports).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SHUFFLE_COUNTS, ids=lambda query: query.__name__)
def test_plan_is_distributed_jvm_only_and_within_shuffle_limit(plan_of, query):
    plan = plan_of(query)
    assert not re.search(
        "SinglePartition|Cartesian|Broadcast|Python|review_comment", plan
    )
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_COUNTS[query]
    )


def test_booked_sales_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(kpis.booked_daily_sales)
    assert "In(order_status" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "order_id:string,order_status:string,order_purchase_timestamp:string",
        "order_id:string",
        "order_id:string,payment_value:decimal(18,2)",
    }
