"""Test that rebuilds and incremental refreshes write exactly the expected rows and partitions."""

import pytest

from ordermill.kpis.customers import compute_booked_daily_customer, daily_customer
from ordermill.kpis.delivery import delivered_day_kpis
from ordermill.kpis.sales import daily_sales
from ordermill.kpis.sellers import seller_kpis
from ordermill.operators.versions import upsert_orders
from ordermill.plans import (
    conform,
    incremental,
    kpi_tables,
    order_tables,
    snapshots,
    summaries,
)
from ordermill.plans.audit import kpi_drift, repair_kpis
from ordermill.plans.day_details import read_day_details, write_day_details
from ordermill.plans.detail_tables import DetailTable, load_details
from ordermill.plans.updates import apply_order_updates, load_baseline
from ordermill.quality import quarantine
from ordermill.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.sources.exports import read_raw
from ordermill.star.facts import fact_order_items, fact_orders
from tests.support import (
    assert_same_rows,
    with_injected_failure,
    partition_files,
    get_changed_partitions,
    values,
)

JAN, FEB, MAR, APR, MAY = (f"2018-0{month}-15" for month in range(1, 6))
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@pytest.fixture(scope="module")
def orders(table_of):
    duplicate_order = {
        "order": "twice",
        "customer": "c2",
        "purchased": APR,
        "delivered": MAY,
    }
    return table_of(
        ORDERS,
        {"order": "moves", "customer": "c1", "purchased": JAN, "delivered": FEB},
        {"order": "stays", "customer": "c1", "purchased": FEB, "status": "shipped"},
        duplicate_order,
        duplicate_order,
        {"order": "undated", "customer": "c3"},
    )


@pytest.fixture(scope="module")
def items(table_of):
    prices = {"moves": 1, "stays": 20, "twice": 300, "new": 4000}
    return table_of(
        ITEMS, *({"order": o, "seller": "s", "price": p} for o, p in prices.items())
    )


@pytest.fixture(scope="module")
def payments(table_of):
    return table_of(PAYMENTS, {"order": "new", "value": 5})


@pytest.fixture(scope="module")
def updates(updates_of):
    latest_version = {
        "order": "moves",
        "customer": "c1",
        "purchased": MAR,
        "delivered": APR,
    }
    return updates_of(
        {
            "update_id": 9,
            "changed_at": "2018-07-01",
            "order": "moves",
            "purchased": MAY,
        },
        {
            "update_id": 1,
            "changed_at": "2018-07-02",
            "order": "moves",
            "purchased": MAY,
        },
        {"update_id": 2, "changed_at": "2018-07-02", **latest_version},
        {"update_id": 3, "changed_at": "2018-07-02", "order": "new", "purchased": MAR},
        {
            "update_id": 4,
            "changed_at": "2018-07-02",
            "order": "undated",
            "purchased": MAR,
        },
    )


def test_rebuild_requires_exactly_one_scope(warehouse, orders, items):
    for scope in ({}, {"day": JAN, "all_days": True}):
        with pytest.raises(ValueError, match="either"):
            kpi_tables.rebuild_kpis(warehouse, orders, items, None, **scope)


def test_full_rebuild_overwrites_only_days_in_the_input(
    warehouse, table_of, orders, items
):
    reviews = table_of(REVIEWS)
    kpi_tables.rebuild_kpis(warehouse, orders, items, reviews, all_days=True)
    remaining_orders = orders.filter("order_id = 'stays'")
    empty_items = items.limit(0)
    kpi_tables.rebuild_kpis(
        warehouse, remaining_orders, empty_items, reviews, all_days=True
    )
    assert values(
        kpi_tables.kpi_overview(warehouse), "date_key", "gmv", "seller_rows"
    ) == [
        (JAN, "1.00", 1),
        (FEB, "0.00", 0),
        (APR, "600.00", 1),
    ]


def test_review_dependent_kpis_are_skipped_without_reviews(
    warehouse, orders, items, payments
):
    warehouse.replace("fact_orders", fact_orders(orders, items, payments))
    warehouse.replace("fact_order_items", fact_order_items(items))
    statuses = kpi_tables.rebuild_published_kpis(warehouse, warehouse, all_days=True)
    assert values(summaries.summarize_kpis(warehouse, statuses)) == [
        ("daily_customer", "built", 3, JAN, APR),
        ("daily_sales", "built", 3, JAN, APR),
        ("delivery_kpis", "built", 3, JAN, APR),
        ("review_kpis", "skipped", 0, None, None),
        ("seller_kpis", "skipped", 0, None, None),
    ]


def test_failed_snapshot_keeps_its_rows_while_others_are_overwritten(
    warehouse, table_of, orders, items, payments
):
    reviews = table_of(REVIEWS, {"score": "4", "created": JAN})
    snapshots.refresh_snapshots(warehouse, orders, items, payments, reviews)
    with pytest.raises(Exception, match="injected failure"):
        snapshots.refresh_snapshots(
            warehouse, orders.limit(0), items, payments, with_injected_failure(reviews)
        )
    assert values(snapshots.snapshot_overview(warehouse), "date", "n_reviews") == [
        (JAN, 1)
    ]


def test_merge_ignores_stale_versions_in_later_batch(warehouse, orders, updates):
    order_table = order_tables.OrderTable(warehouse)
    order_table.load(orders)
    order_table.merge(updates.filter("update_id BETWEEN 2 AND 4"))
    order_table.merge(updates.filter("update_id NOT BETWEEN 2 AND 4"))
    expected_days = [
        ("moves", MAR),
        ("new", MAR),
        ("stays", FEB),
        *[("twice", APR)] * 2,
        ("undated", MAR),
    ]
    assert values(order_table.read(), "order_id", "order_purchase_timestamp") == [
        (order, f"{day} 00:00:00") for order, day in expected_days
    ]


def test_retry_repairs_partially_applied_merge(warehouse, orders, updates, monkeypatch):
    order_table = order_tables.OrderTable(warehouse)
    order_table.load(orders)
    with monkeypatch.context() as patch:
        patch.setattr(order_table.table, "update_partitions", lambda *_: None)
        order_table.merge(updates)
    assert order_table.read().filter("order_id = 'moves'").count() == 2
    order_table.merge(updates)
    assert values(
        order_table.read().filter("order_id = 'moves'"), "order_purchase_timestamp"
    ) == [(f"{MAR} 00:00:00",)]


def test_fact_update_rewrites_only_affected_partitions(
    warehouse, orders, items, payments, updates
):
    table = order_tables.write_fact_orders(warehouse, orders, items, payments)
    before = partition_files(table)
    assert order_tables.update_fact_orders(table, updates, items, payments) == {
        JAN,
        MAR,
        None,
    }
    first_run_rows = values(table.read())
    order_tables.update_fact_orders(table, updates, items, payments)

    assert values(table.read()) == first_run_rows
    assert get_changed_partitions(before, table) == {JAN, MAR, NULL_PARTITION}
    assert set(partition_files(table)) == {FEB, MAR, APR}
    inserted = table.read().filter("order_id = 'new'")
    assert values(inserted, "items_total", "payment_total") == [("4000.00", "5.00")]


def test_sales_refresh_handles_changed_purchase_date(warehouse, orders, items, updates):
    table = warehouse.declare(incremental.DAILY_SALES_BY_DAY)
    table.overwrite(daily_sales(orders, items))
    before = partition_files(table)
    for _ in range(2):
        assert incremental.refresh_daily_sales(table, orders, updates, items) == {
            JAN,
            MAR,
        }
    assert get_changed_partitions(before, table) == {JAN, MAR}
    assert values(table.read(), "date_key", "orders", "gmv") == [
        (FEB, 1, "20.00"),
        (MAR, 3, "4001.00"),
        (APR, 1, "600.00"),
    ]


def test_first_order_date_change_refreshes_indirectly_affected_day(
    warehouse, orders, updates
):
    table = warehouse.declare(incremental.DAILY_CUSTOMER_BY_DAY)
    table.overwrite(daily_customer(orders))
    assert (FEB, 0, 1, 1.0) in values(table.read())
    before = partition_files(table)
    incremental.refresh_daily_customer(table, orders, updates)
    assert get_changed_partitions(before, table) == {JAN, FEB, MAR}
    assert values(table.read()) == [
        (FEB, 1, 0, 0.0),
        (MAR, 1, 1, 1.0),
        (APR, 1, 0, 0.0),
    ]


@pytest.mark.parametrize("newer_first", [True, False])
def test_refreshes_are_independent_of_batch_order(
    warehouse, orders, items, updates, newer_first
):
    order_table = order_tables.OrderTable(warehouse)
    order_table.load(orders)
    feeds = {
        incremental.DAILY_SALES_BY_DAY: (
            daily_sales,
            incremental.refresh_daily_sales,
            [items],
        ),
        incremental.DAILY_CUSTOMER_BY_DAY: (
            daily_customer,
            incremental.refresh_daily_customer,
            [],
        ),
        incremental.DELIVERIES_BY_DAY: (
            delivered_day_kpis,
            incremental.refresh_delivered_day_kpis,
            [],
        ),
    }
    for spec, (build, _, extra_args) in feeds.items():
        warehouse.declare(spec).overwrite(build(orders, *extra_args))
    for is_newer in (newer_first, not newer_first):
        batch = updates.filter(f"(update_id BETWEEN 2 AND 4) = {is_newer}")
        for spec, (_, refresh, extra_args) in feeds.items():
            refresh(warehouse.declare(spec), order_table.read(), batch, *extra_args)
        order_table.merge(batch)
    for spec, (build, _, extra_args) in feeds.items():
        assert_same_rows(
            warehouse.declare(spec).read(), build(order_table.read(), *extra_args)
        )


def test_canceling_first_order_updates_first_purchase_date(
    warehouse, table_of, updates_of
):
    booked = {"customer": "c", "status": "shipped"}
    orders_df = table_of(
        ORDERS, *({"order": d, "purchased": d, **booked} for d in (JAN, FEB, MAR))
    )
    canceled = {"order": JAN, "purchased": JAN, "customer": "c", "status": "canceled"}
    table = incremental.declare_booked_customer_feed(warehouse)
    table.overwrite(compute_booked_daily_customer(orders_df))
    before = partition_files(table)
    batch = updates_of({"update_id": 1, "changed_at": MAY, **canceled})
    incremental.refresh_booked_daily_customer(table, orders_df, batch)
    assert get_changed_partitions(before, table) == {JAN, FEB}
    view_df = warehouse.read(incremental.BOOKED_CUSTOMER_VIEW)
    assert values(view_df) == [(FEB, 1, 0, "0.0000"), (MAR, 0, 1, "1.0000")]


def test_stale_upsert_does_not_restore_deleted_row(warehouse, table_of, payments):
    def make_change(update_id, change_type, order, **fields):
        version = {
            "update_id": update_id,
            "changed_at": MAY,
            "change_type": change_type,
        }
        return table_of(
            schema, {**version, "order": order, "order_item_id": 1, **fields}
        )

    schema = (
        f"update_id bigint, changed_at timestamp, change_type string, {ITEMS.schema}"
    )
    item_rows = [
        {"order": day, "order_item_id": 1, "shipping_limit_date": day}
        for day in (JAN, FEB)
    ]
    item_table, *_ = load_details(
        warehouse, table_of(ITEMS, *item_rows * 2), payments, table_of(REVIEWS)
    )
    before = partition_files(item_table.table)
    item_table.merge(make_change(2, "delete", JAN))
    DetailTable(warehouse, ITEMS).merge(make_change(1, "upsert", JAN, price=5))
    with pytest.raises(Exception, match="injected failure"):
        item_table.merge(with_injected_failure(make_change(3, "delete", FEB)))
    assert values(warehouse.read(ITEMS.name), "order_id") == [(FEB,), (FEB,)]
    assert get_changed_partitions(before, item_table.table) == {JAN, MAY}
    item_table.merge(make_change(4, "upsert", JAN, price=7))
    assert values(item_table.read().filter("price > 0"), "order_id", "price") == [
        (JAN, "7.00")
    ]


def test_day_details_are_not_double_counted_across_partitions(
    warehouse, table_of, items, payments
):
    orders_df = table_of(
        ORDERS, *({"order": "twice", "purchased": day} for day in (JAN, FEB, MAR))
    )
    reviews = table_of(REVIEWS, {"order": "twice", "score": "4", "created": FEB})
    write_day_details(warehouse, orders_df, items, reviews)
    for days in ([JAN], [FEB, MAR]):
        kpi_tables.rebuild_kpis_for_days(
            warehouse, orders_df, *read_day_details(warehouse, days), days
        )
    assert values(kpi_drift(warehouse, orders_df, items, reviews)) == []


def test_delivery_view_reflects_refresh(warehouse, orders, updates):
    table = incremental.declare_delivery_feed(warehouse)
    table.overwrite(delivered_day_kpis(orders))
    assert values(warehouse.read(incremental.DELIVERY_VIEW), "date") == [(FEB,), (MAY,)]
    before = partition_files(table)
    incremental.refresh_delivered_day_kpis(table, orders, updates)
    assert get_changed_partitions(before, table) == {FEB, APR}
    assert values(warehouse.read(incremental.DELIVERY_VIEW), "date") == [(APR,), (MAY,)]


def test_new_reviews_rewrite_purchase_date_partitions(
    warehouse, table_of, orders, items
):
    existing_reviews = table_of(
        REVIEWS, {"order": "stays", "score": "5"}, {"order": "moves", "score": "4"}
    )
    new_reviews = table_of(
        REVIEWS, *({"order": o, "score": "2"} for o in ("stays", "undated", None))
    )
    table = warehouse.declare(kpi_tables.SELLER_KPIS)
    table.overwrite(seller_kpis(orders, items, existing_reviews))
    before = partition_files(table)
    for _ in range(2):
        incremental.refresh_seller_kpis(
            table, orders, items, existing_reviews.union(new_reviews), new_reviews
        )
    assert get_changed_partitions(before, table) == {FEB}
    assert_same_rows(
        table.read(), seller_kpis(orders, items, existing_reviews.union(new_reviews))
    )


def test_kpis_match_full_rebuild_after_out_of_order_batches(
    warehouse, table_of, orders, items, payments, updates
):
    reviews = table_of(REVIEWS, {"order": "moves", "score": "4", "created": MAR})
    load_baseline(warehouse, orders, items, payments, reviews)
    seller_table = warehouse.declare(kpi_tables.SELLER_KPIS)
    before = partition_files(seller_table)
    for batch in (updates.filter("update_id BETWEEN 2 AND 4"), updates):
        apply_order_updates(warehouse, batch, items, payments, reviews)

    merged = upsert_orders(orders, updates)
    assert values(kpi_drift(warehouse, merged, items, reviews)) == []
    assert get_changed_partitions(before, seller_table) == {JAN, MAR}


def test_detects_and_repairs_kpi_drift(warehouse, orders, items, updates):
    kpi_tables.rebuild_kpis(warehouse, orders, items, None, all_days=True)
    merged = upsert_orders(orders, updates)
    drift = kpi_drift(warehouse, merged, items, None).filter(
        "table_name = 'daily_customer'"
    )
    assert values(drift.drop("table_name")) == [
        (JAN, 0, 1, 0),
        (FEB, 0, 0, 1),
        (MAR, 1, 0, 0),
    ]
    assert repair_kpis(warehouse, merged, items, None) == {JAN, FEB, MAR}
    assert repair_kpis(warehouse, merged, items, None) == set()


def test_conflicting_orders_are_all_rejected(
    warehouse, table_of, orders, items, payments
):
    conflicting_order = table_of(ORDERS, {"order": "stays", "purchased": FEB})
    fact = fact_orders(orders.union(conflicting_order), items, payments)
    conformed_table = conform.conform_fact_orders(warehouse, fact)
    assert values(conformed_table.read(), "order_id") == [
        ("moves",),
        ("twice",),
        ("undated",),
    ]
    rejects = warehouse.read(conform.REJECTED_FACT_ORDERS.name)
    assert values(rejects, "order_id", "customer_id") == [
        ("stays", "c1"),
        ("stays", None),
    ]


def test_valid_and_quarantined_orders_reconcile_with_input(
    spark, warehouse, sample_exports
):
    raw_df, customers = (
        read_raw(spark, sample_exports, entity) for entity in (ORDERS, CUSTOMERS)
    )
    quarantine.quarantine_orders(warehouse, raw_df, customers)
    valid_df, quarantined_df = map(
        warehouse.read, (quarantine.VALID_ORDERS, quarantine.QUARANTINED_ORDERS)
    )
    assert dict(valid_df.dtypes) == ORDERS.columns
    assert quarantined_df.drop("reasons").exceptAll(raw_df).isEmpty()
    output_ids = valid_df.select("order_id").union(quarantined_df.select("order_id"))
    assert_same_rows(output_ids, raw_df.select("order_id"))
