"""Test that streaming matches batch results with out-of-order data, crashes and replays."""

import random
from pathlib import Path

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.definitions import load_definition
from ordermill.plans.order_tables import OrderTable
from ordermill.plans.silver import read_silver, write_silver
from ordermill.plans.snapshots import REVIEW_DAY_KPIS
from ordermill.plans.summaries import join_metrics_with_item_totals
from ordermill.schemas import DETAILS, ITEMS, ORDERS, PAYMENTS, REVIEWS, UPDATE_FEEDS
from ordermill.sources.exports import export_path, read_typed, parse_timestamp_columns
from ordermill.streaming import ingest, kpis, orders
from ordermill.streaming.gold import LiveGold
from ordermill.streaming.run import StreamRun
from ordermill.streaming.totals import LAST_BATCH
from tests.awkward import SCHEMAS
from tests.support import assert_same_rows, run_sql, values

NUM_LANDING_FILES = 3


class CrashingRun(StreamRun):
    """Force a replay by failing between the second micro-batch's write and checkpoint commit."""

    def each_batch(self, stream_df, write_batch, mode="append"):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError("injected crash")

        return super().each_batch(stream_df, write_and_crash, mode)


class LandingZone:
    """Streaming source directories that receive export rows in random order, one file at a time."""

    def __init__(self, spark, exports_dir, root):
        self.spark = spark
        self.exports = exports_dir
        self.root = root
        self.progress = str(root / "progress")

    def folder(self, name):
        path = self.root / name
        path.mkdir(exist_ok=True)
        return path

    def drop(self, name, file_index):
        table = pq.read_table(export_path(self.exports, name))
        shuffled_indices = random.Random(name).sample(
            range(table.num_rows), table.num_rows
        )
        return table.take(shuffled_indices[file_index::NUM_LANDING_FILES])

    def land(self, name, *file_indices):
        for file_index in file_indices:
            pq.write_table(
                self.drop(name, file_index), self.folder(name) / f"{file_index}.parquet"
            )

    def stream(self, name, entity=None):
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", 1
        )
        raw_df = reader.parquet(str(self.folder(name)))
        return parse_timestamp_columns(raw_df, entity) if entity else raw_df

    def crash_and_resume(self, name, entity, start_query):
        self.land(name, 0, 1)
        with pytest.raises(StreamingQueryException, match="injected crash"):
            start_query(
                self.stream(name, entity), CrashingRun(self.progress)
            ).awaitTermination()
        self.land(name, 2)
        start_query(
            self.stream(name, entity), StreamRun(self.progress)
        ).awaitTermination()

    def expected(self, name):
        return run_sql(load_definition(name), self.exports)


@pytest.fixture
def landing(spark, awkward_exports, tmp_path):
    return LandingZone(spark, awkward_exports, tmp_path)


@pytest.mark.parametrize("by_day", [False, True])
def test_csv_ingestion_appends_to_silver_exactly_once(spark, landing, tmp_path, by_day):
    def run_ingestion(run):
        ingest.ingest_csv_files(
            spark, str(csv_dir), silver_dir, ORDERS, run, 1
        ).awaitTermination()

    csv_dir = landing.folder("landed csv")
    silver_dir = str(tmp_path / "silver")
    [source] = read_typed(spark, landing.exports, ORDERS)
    write_silver(spark, {ORDERS.name: source}, silver_dir, by_day)
    for i in range(NUM_LANDING_FILES):
        pyarrow.csv.write_csv(
            landing.drop(ORDERS.name, i), Path(csv_dir, f"{i}%41.csv")
        )
    with pytest.raises(StreamingQueryException, match="injected crash"):
        run_ingestion(CrashingRun(landing.progress))
    run_ingestion(StreamRun(landing.progress))
    assert_same_rows(
        *read_silver(spark, silver_dir, ORDERS), source.union(source.replace("", None))
    )


def test_audit_counts_match_routed_records(landing, warehouse):
    landing.crash_and_resume(
        "csv_records",
        None,
        lambda records, run: ingest.route_records(records, warehouse, run),
    )
    audit = ingest.load_audit(warehouse)
    assert_same_rows(audit, landing.expected("load_audit"))
    item_count, review_count, quarantined_count = (
        warehouse.read(spec.name).count()
        for spec in (
            ingest.LANDED_ITEMS,
            ingest.LANDED_REVIEWS,
            ingest.LANDED_QUARANTINE,
        )
    )
    totals = audit.selectExpr(
        "sum(ok_records)", "sum(malformed_records + bad_value_records)"
    )
    assert values(totals) == [(item_count + review_count, quarantined_count)]


def test_streaming_upserts_match_batch_merge(spark, landing, warehouse):
    target = OrderTable(warehouse)
    target.load(*read_typed(spark, landing.exports, ORDERS))
    landing.crash_and_resume(
        "order_updates",
        ORDERS,
        lambda updates, run: orders.upsert_orders(updates, target, run),
    )
    assert_same_rows(
        target.read().select(*ORDERS.columns), landing.expected("merged_orders")
    )


def test_booked_sales_retract_superseded_order_versions(spark, landing, warehouse):
    booked_sales = orders.BookedSales(warehouse)
    booked_sales.load(*read_typed(spark, landing.exports, ORDERS, ITEMS, PAYMENTS))
    landing.crash_and_resume("order_updates", ORDERS, booked_sales.follow)
    assert_same_rows(
        booked_sales.sales.read(), landing.expected("updated_booked_daily_sales")
    )


def test_hourly_counts_ignore_duplicate_updates(landing, warehouse):
    landing.crash_and_resume(
        "order_updates",
        ORDERS,
        lambda df, run: orders.count_hourly_updates(df, warehouse, run),
    )
    actual = warehouse.read(orders.HOURLY_UPDATES.name).drop(LAST_BATCH)
    assert_same_rows(actual, landing.expected("hourly_updates"))


def test_seller_sales_count_each_order_once_across_batches(spark, landing, warehouse):
    [orders_df] = read_typed(spark, landing.exports, ORDERS)
    landing.crash_and_resume(
        ITEMS.name,
        ITEMS,
        lambda df, run: kpis.track_seller_sales(df, orders_df, warehouse, run),
    )
    actual = warehouse.declare(kpis.SELLER_SALES).read().drop(LAST_BATCH)
    assert_same_rows(actual, landing.expected("seller_sales"))


def test_late_arriving_first_order_corrects_customer_counts(landing, warehouse):
    landing.crash_and_resume(
        ORDERS.name,
        ORDERS,
        lambda df, run: kpis.track_daily_customer(df, warehouse, run),
    )
    expected = landing.expected("daily_customer")
    actual = warehouse.read(kpis.LIVE_DAILY_CUSTOMER.name)
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_review_averages_avoid_intermediate_rounding(landing, warehouse):
    landing.crash_and_resume(
        REVIEWS.name,
        REVIEWS,
        lambda reviews, run: kpis.track_review_days(reviews, warehouse, run),
    )
    assert_same_rows(
        warehouse.read(REVIEW_DAY_KPIS.name), landing.expected("review_day_kpis")
    )


def test_payments_join_to_orders_across_restarts(landing, warehouse):
    def start_query(payments, run):
        landing.land(ORDERS.name, *([0] if isinstance(run, CrashingRun) else [1, 2]))
        return orders.match_payments(
            landing.stream(ORDERS.name, ORDERS), payments, warehouse, run
        )

    landing.crash_and_resume(PAYMENTS.name, None, start_query)
    actual = warehouse.read(orders.ORDER_PAYMENTS.name).drop("batch_id")
    assert_same_rows(actual, landing.expected("order_payments"))


def test_live_gold_applies_all_feeds_after_crash_between_silver_and_gold(
    spark, landing, warehouse, monkeypatch
):
    def process_feeds(*file_indices):
        streams = {}
        for entity in (ORDERS, *DETAILS):
            landing.land(UPDATE_FEEDS[entity.name], *file_indices)
            streams[entity.name] = landing.stream(UPDATE_FEEDS[entity.name], entity)
        live_gold.follow(streams, StreamRun(landing.progress)).awaitTermination()

    def crash(*_):
        raise OSError("injected crash")

    live_gold = LiveGold(warehouse)
    live_gold.load(*read_typed(spark, landing.exports, ORDERS, *DETAILS))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="injected crash"
    ):
        for fact_table in (live_gold.order_fact, live_gold.item_fact):
            patch.setattr(fact_table, "replace_days", crash)
        process_feeds(0)
    process_feeds(1, 2)

    report = join_metrics_with_item_totals(
        live_gold.metrics.read(), live_gold.order_fact.read()
    )
    assert_same_rows(report, landing.expected("updated_metrics"))
    overrides = {
        f"typed_{name}": f"merged_{name}" for name in ("orders", "items", "payments")
    }
    for table in (live_gold.order_fact, live_gold.item_fact, live_gold.dates):
        expected = run_sql(
            load_definition(table.spec.name, **overrides), landing.exports
        )
        assert_same_rows(table.read(), expected)
