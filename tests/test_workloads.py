"""Test that daily rebuilds and updates avoid full-table shuffles with auto-broadcast disabled."""

import pyarrow.parquet as pq
import pytest

from ordermill.analytics.baskets import compute_product_pagerank
from ordermill.kpis.marketplace import compute_daily_marketplace_metrics
from ordermill.kpis.sellers import seller_kpis
from ordermill.models.offers import recommend_products, assign_minhash_groups
from ordermill.operators import joins
from ordermill.operators.versions import upsert_orders
from ordermill.plans import gold, kpi_tables, publish, runs, silver
from ordermill.plans.day_details import DAY_DETAILS, write_day_details
from ordermill.plans.order_tables import OrderTable, write_fact_orders
from ordermill.plans.updates import apply_order_updates, load_baseline
from ordermill.schemas import DETAILS, ITEMS, ORDERS, PAYMENTS, REVIEWS
from ordermill.sources import lake
from ordermill.sources.exports import read_typed
from ordermill.sources.lake import write_folder
from ordermill.sources.scratch import materialize
from ordermill.sources.warehouse import Warehouse
from ordermill.star.facts import fact_order_items, fact_orders
from ordermill.streaming.gold import LiveGold
from ordermill.streaming.orders import BookedSales, join_new_order_payments
from tests.support import (
    assert_same_rows,
    make_csv_layers,
    partition_files,
    shuffle_sizes,
    values,
)

ROWS, DAYS = 20_000, 40
DAY = "2018-01-20"


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def tables(spark):
    """Generate orders distributed evenly across days, each with one item, payment and review."""
    timestamp_expr = f"timestamp_seconds(1514764800 + id % {DAYS} * 86400)"
    literals = {"order_status": "'shipped'", "seller_id": "'s'"}

    def build_table(entity):
        column_exprs = (
            f"CAST({timestamp_expr if dtype == 'timestamp' else literals.get(name, 'id')} AS {dtype}) AS {name}"
            for name, dtype in entity.columns.items()
        )
        return materialize(spark.range(ROWS).selectExpr(*column_exprs), entity.name)

    return {entity.name: build_table(entity) for entity in (ORDERS, *DETAILS)}


@pytest.fixture
def drop(updates_of):
    return updates_of(
        {"update_id": 1, "changed_at": DAY, "order": "7", "purchased": DAY}
    )


def test_single_day_kpi_rebuild_prunes_detail_partitions(
    spark, warehouse, tables, tmp_path
):
    orders, items, payments, reviews = tables.values()
    sources = {
        "fact_orders": fact_orders(orders, items, payments),
        "fact_order_items": fact_order_items(items),
        REVIEWS.name: reviews,
    }
    for name, df in sources.items():
        write_folder(df, f"{tmp_path}/{name}")
    publish.publish_tables({name: f"{tmp_path}/{name}" for name in sources}, warehouse)
    with shuffle_sizes(spark) as shuffle_records:
        kpi_tables.rebuild_published_kpis(warehouse, warehouse, day=DAY)
    assert 0 < max(shuffle_records) <= ROWS / DAYS
    for details in kpi_tables.read_published_inputs(warehouse, [DAY])[1:]:
        assert {path.split("/")[-2] for path in details.inputFiles()} == {f"day={DAY}"}


def test_update_batch_shuffles_only_affected_days(spark, warehouse, tables, drop):
    orders, *details = tables.values()
    load_baseline(warehouse, orders, *details)
    with shuffle_sizes(spark) as shuffle_records:
        assert apply_order_updates(warehouse, drop, *details) == {"2018-01-08", DAY}
    assert 0 < max(shuffle_records) <= 3 * ROWS / DAYS


def test_micro_batch_shuffles_only_affected_days(spark, warehouse, tables, drop):
    booked_sales = BookedSales(warehouse)
    booked_sales.load(tables[ORDERS.name], tables[ITEMS.name], tables[PAYMENTS.name])
    with shuffle_sizes(spark) as shuffle_records:
        booked_sales.merge(drop)
    assert 0 < max(shuffle_records) <= 3 * ROWS / DAYS


def test_skewed_join_splits_identical_payments_across_tasks(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    payments = spark.range(0, 60_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id div 300)) AS order_id", "1L AS batch_id"
    )
    orders = spark.range(200).selectExpr("string(id) AS order_id", "0L AS batch_id")
    joined_df = materialize(
        join_new_order_payments(orders, payments, batch_id=1), "pairs"
    )
    hot_key_counts = (
        joined_df.filter("order_id = '0'").groupBy("_metadata.file_name").count()
    )
    assert max(values(hot_key_counts, "count")) < (10_000,)


def test_pagerank_iterations_do_not_reshuffle_edges(spark):
    basket_size, num_baskets = 200, 3
    items = spark.range(basket_size * num_baskets).selectExpr(
        f"string(id div {basket_size}) AS order_id", "string(id) AS product_id"
    )

    def measure_shuffle(iterations):
        with shuffle_sizes(spark) as shuffle_records:
            scores = values(compute_product_pagerank(items, iterations), "score")
        assert scores == [(pytest.approx(1 / (basket_size * num_baskets)),)] * (
            basket_size * num_baskets
        )
        return sum(shuffle_records)

    assert measure_shuffle(6) - measure_shuffle(1) < num_baskets * basket_size * (
        basket_size - 1
    )


def test_resumed_run_skips_completed_gold_tables(warehouse, awkward_exports, tmp_path):
    layers = make_csv_layers(awkward_exports, tmp_path)
    written_tables = []

    def record_and_interrupt(table_name):
        written_tables.append(table_name)
        if table_name in ("fact_orders", gold.METRICS):
            raise KeyboardInterrupt

    for _ in range(2):
        with pytest.raises(KeyboardInterrupt):
            runs.run_raw_to_kpis(layers, warehouse, "nightly", record_and_interrupt)
    assert sorted(written_tables) == sorted(gold.GOLD_TABLES)


def test_fact_orders_shuffles_unskewed_inputs_once_and_is_compressed(
    spark, tables, tmp_path
):
    silver.write_silver(spark, tables, f"{tmp_path}/silver")
    with shuffle_sizes(spark) as shuffle_records:
        gold.build_gold(
            spark, f"{tmp_path}/silver", f"{tmp_path}/gold", tables=["fact_orders"]
        )
    assert sum(shuffle_records) < 4.5 * ROWS
    parquet_path = next(
        tmp_path.glob(f"gold/fact_orders/purchase_date={DAY}/*.parquet")
    )
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"


@pytest.mark.parametrize(
    ("job", "third"), [(fact_orders, PAYMENTS), (seller_kpis, REVIEWS)]
)
def test_results_match_with_and_without_skew_handling(
    spark, awkward_exports, job, third
):
    inputs = read_typed(spark, awkward_exports, ORDERS, ITEMS, third)
    assert_same_rows(job(*inputs, skewed=False), job(*inputs))


def test_date_partitioned_fact_is_published_without_shuffle(
    spark, warehouse, tables, tmp_path
):
    fact_df = fact_order_items(tables[ITEMS.name])
    write_folder(fact_df, f"{tmp_path}/fact", "purchase_date")
    with shuffle_sizes(spark) as shuffle_records:
        publish.publish_tables({"fact_order_items": f"{tmp_path}/fact"}, warehouse)
    assert sum(shuffle_records) == 0
    assert_same_rows(warehouse.read("fact_order_items"), fact_df)
    assert len(warehouse.read("fact_order_items").inputFiles()) == DAYS


def test_merge_shuffles_unchanged_rows_only_for_compaction(
    spark, warehouse, tables, drop, monkeypatch
):
    target = OrderTable(warehouse)
    target.load(tables[ORDERS.name])
    with shuffle_sizes(spark) as shuffle_records:
        target.merge(drop)
    assert 0 < max(shuffle_records) < 10
    monkeypatch.setattr(lake, "_FILES_PER_PARTITION", 1)
    target.merge(drop)
    assert len(partition_files(target.table)[DAY]) == 1
    assert target.read().count() == ROWS


def test_live_gold_is_correct_despite_key_filter_false_positives(
    warehouse, tables, drop, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 64)
    _, items, payments, reviews = tables.values()
    live_gold = LiveGold(warehouse)
    live_gold.load(*tables.values())
    live_gold.merge({ORDERS.name: drop}, batch_id=0)
    fact_df = fact_orders(
        live_gold.orders.read().select(*ORDERS.columns), items, payments
    )
    assert fact_df.count() == ROWS
    assert_same_rows(live_gold.order_fact.read(), fact_df)
    assert_same_rows(
        live_gold.metrics.read(), compute_daily_marketplace_metrics(fact_df, reviews)
    )


def test_write_day_details_shuffles_unskewed_orders_once(spark, warehouse, tables):
    with shuffle_sizes(spark) as shuffle_records:
        write_day_details(warehouse, tables[ORDERS.name], tables[ITEMS.name], None)
    assert sum(shuffle_records) < 3.5 * ROWS
    assert warehouse.read(DAY_DETAILS.name).count() == ROWS


def test_build_gold_uses_provided_dataframes_instead_of_silver(spark, tables, tmp_path):
    gold.build_gold(
        spark, f"{tmp_path}/absent", str(tmp_path), tables=gold.FACTS, typed=tables
    )
    orders, items, payments, _ = tables.values()
    actual = lake.read_folder(
        spark, f"{tmp_path}/fact_orders", gold.FACT_ORDERS.columns
    )
    assert_same_rows(actual, fact_orders(orders, items, payments))


def test_candidate_offers_are_shuffled_once(spark):
    num_products, num_customers = 80, 160
    pairs = spark.range(num_products * num_customers).selectExpr(
        f"id div {num_products} AS customer", f"id % {num_products} AS product"
    )
    history = pairs.filter(f"customer % {num_products} != product").selectExpr(
        "string(customer) AS customer_id", "string(product) AS product_id"
    )
    num_candidates = (
        num_products
        * assign_minhash_groups(history).selectExpr("sum(size(groups))").first()[0]
    )
    with shuffle_sizes(spark) as shuffle_records:
        offers = values(recommend_products(history))
    assert offers == sorted(
        (str(i), 1, str(i % num_products)) for i in range(num_customers)
    )
    assert sum(shuffle_records) < 1.6 * num_candidates


def test_long_ids_are_not_shuffled_with_each_candidate_offer(spark):
    num_customers = 1000
    offers_per_customer = 100
    id_length = 128
    history = spark.range(num_customers).selectExpr(
        "sha2('c' || id, 512) AS customer_id", "sha2('p' || id, 512) AS product_id"
    )
    with shuffle_sizes(spark, in_bytes=True) as shuffle_bytes:
        offers = materialize(recommend_products(history, offers_per_customer), "offers")
    assert offers.count() == num_customers * offers_per_customer
    assert sum(shuffle_bytes) < num_customers * offers_per_customer * id_length


def test_write_fact_orders_shuffles_unskewed_inputs_once(spark, warehouse, tables):
    orders, items, payments, _ = tables.values()
    with shuffle_sizes(spark) as shuffle_records:
        write_fact_orders(warehouse, orders, items, payments)
    assert sum(shuffle_records) < 4.5 * ROWS


def test_update_batch_is_correct_despite_key_filter_false_positives(
    spark, warehouse, tables, drop, monkeypatch
):
    monkeypatch.setattr(joins, "_SIEVE_BITS", 64)
    orders, items, payments, reviews = tables.values()
    load_baseline(warehouse, orders, items, payments, reviews)
    apply_order_updates(warehouse, drop, items, payments, reviews)
    rebuilt = Warehouse.scratch(spark)
    kpi_tables.rebuild_kpis(
        rebuilt, warehouse.read("fact_orders"), items, reviews, all_days=True
    )
    assert_same_rows(
        kpi_tables.kpi_overview(warehouse), kpi_tables.kpi_overview(rebuilt)
    )


def test_upsert_does_not_shuffle_unchanged_orders(spark, tables, drop):
    with shuffle_sizes(spark) as shuffle_records:
        updated_df = materialize(upsert_orders(tables[ORDERS.name], drop), "updated")
    assert 0 < max(shuffle_records) < 10
    assert updated_df.count() == ROWS
    assert values(updated_df.filter("order_id = '7'"), "order_status") == [(None,)]
