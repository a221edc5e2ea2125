"""Check every report expressible in SQL against its reference SQL definition."""

import pytest

from ordermill.analytics import queries as analytics
from ordermill.definitions import load_definition
from ordermill.kpis import queries as kpis
from ordermill.plans import queries as plans
from ordermill.quality import queries as quality
from ordermill.star import queries as star
from tests.support import assert_same_rows, run_sql

SAME_NAME_QUERIES = [
    star.dim_dates,
    star.dim_geography,
    star.customers_with_geokey,
    star.sellers_with_geokey,
    star.fact_orders,
    star.fact_order_items,
    kpis.daily_marketplace_metrics,
    kpis.daily_sales,
    kpis.delivery_kpis,
    kpis.review_kpis,
    kpis.daily_customer,
    kpis.seller_kpis,
    kpis.booked_daily_sales,
    kpis.booked_daily_customer,
    kpis.delivered_day_kpis,
    kpis.review_day_kpis,
    kpis.on_time_delivered_only,
    kpis.repeat_pct_to_date,
    kpis.daily_person_repeat,
    plans.days_to_rebuild,
    quality.quality_gate,
    analytics.sales_cube,
    analytics.rolling_sales_trend,
    analytics.top_products_by_category,
    analytics.payment_mix,
    analytics.seller_scorecard,
    analytics.seller_concentration,
    analytics.seller_lifecycle,
    analytics.cohort_retention,
    analytics.customer_rfm,
    analytics.delivery_stage_times,
    analytics.delivery_curve,
    analytics.open_order_backlog,
    analytics.shipping_lane_kpis,
    analytics.freight_by_distance,
    analytics.review_by_lateness,
    analytics.zip_locations,
    analytics.product_pairs,
    analytics.product_centrality,
    analytics.frequent_category_sets,
    analytics.order_status_history,
    analytics.late_arrival_report,
    analytics.sales_restatements,
]

DEFINITIONS = {
    **{query: query.__name__ for query in SAME_NAME_QUERIES},
    analytics.allocate_payments_to_sellers: "seller_allocations",
    analytics.link_customer_accounts: "linked_accounts",
    quality.check_keys: "key_problems",
    quality.check_null_rates: "null_rates",
    quality.check_value_ranges: "value_ranges",
    quality.check_orphans: "orphans",
    quality.check_daily_volumes: "daily_volumes",
    quality.check_price_outliers: "price_outliers",
    quality.quarantine_orders: "quarantined_orders",
    quality.reconcile_payments: "payment_mismatches",
    quality.reconcile_gmv: "gmv_bridge",
    plans.ingest_review_csv: "ingested_reviews",
    plans.ingest_item_csv: "ingested_items",
    plans.rebuild_all_days: "kpi_overview",
    plans.rebuild_one_day: "kpi_values_of_one_day",
    plans.rebuild_emptied_day: "kpi_overview_after_correction",
    plans.backfill_kpi_range: "kpi_overview_of_one_month",
    plans.audit_kpi_tables: "kpi_drift",
    plans.refresh_snapshots: "snapshot_overview",
    plans.read_fact_orders_range: "fact_orders_in_range",
    plans.conform_fact_orders: "keyed_fact_orders",
    plans.merge_order_updates: "merged_orders",
    plans.incremental_fact_orders: "updated_fact_orders",
    plans.incremental_daily_sales: "updated_daily_sales",
    plans.incremental_daily_customer: "updated_daily_customer",
    plans.incremental_delivered_day_kpis: "updated_delivered_day_kpis",
    plans.incremental_kpi_tables: "updated_kpi_overview",
    plans.incremental_booked_daily_customer: "updated_booked_daily_customer",
    plans.merge_detail_updates: "merged_details",
    plans.build_dated_layers: "dated_layers",
    plans.build_item_mart: "item_mart",
}


@pytest.mark.parametrize("exports", ["sample_exports", "awkward_exports"])
@pytest.mark.parametrize("query", DEFINITIONS, ids=lambda query: query.__name__)
def test_report_matches_reference_sql(spark, request, query, exports):
    data_dir = request.getfixturevalue(exports)
    assert_same_rows(
        query(spark, data_dir), run_sql(load_definition(DEFINITIONS[query]), data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.allocate_payments_to_sellers,
        analytics.order_status_history,
        analytics.late_arrival_report,
        analytics.zip_locations,
        quality.check_price_outliers,
    ],
)
def test_splitting_skewed_keys_preserves_results(spark, settings, hot_exports, query):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = run_sql(load_definition(DEFINITIONS[query]), hot_exports)
    assert_same_rows(query(spark, hot_exports), expected)


@pytest.mark.parametrize(
    "query",
    [
        kpis.booked_daily_sales,
        kpis.booked_daily_customer,
        kpis.delivered_day_kpis,
        kpis.review_day_kpis,
        plans.days_to_rebuild,
    ],
)
def test_ordered_reports_sort_by_day_with_nulls_last(spark, awkward_exports, query):
    days = [row[0] for row in query(spark, awkward_exports).collect()]
    assert days == sorted(days, key=lambda day: (day is None, day))


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError):
        load_definition("no_such_report")
