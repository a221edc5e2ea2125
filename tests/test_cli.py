"""End-to-end CLI tests, from CSV ingestion to audited KPI tables."""

import shutil
from datetime import datetime

import pytest

from ordermill import cli
from ordermill.definitions import load_definition
from ordermill.plans import gold, kpi_tables, silver, snapshots, summaries
from ordermill.schemas import SELLERS, UPDATE_FEEDS
from ordermill.sources.exports import export_path
from ordermill.sources.warehouse import Warehouse
from tests.awkward import write_exports
from tests.support import assert_same_rows, make_csv_layers, run_sql, values


def run_cli(*args):
    cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def lake(spark, sample_exports, tmp_path_factory):
    layers = make_csv_layers(sample_exports, tmp_path_factory.mktemp("lake"))
    run_cli("silver", "--raw", layers.raw, "--silver", layers.silver)
    run_cli("gold", "--silver", layers.silver, "--gold", layers.gold, "--geography")
    return layers


@pytest.fixture
def expected(sample_exports):
    return lambda name: run_sql(load_definition(name), sample_exports)


def test_warehouse_jobs_read_options_from_file(spark, lake, expected, tmp_path):
    args_file = tmp_path / "warehouse.args"
    args_file.write_text(
        f"--schema=from_command_line\n--location={tmp_path / 'warehouse'}\n"
    )
    run_cli(
        "publish",
        "--silver",
        lake.silver,
        "--gold",
        lake.gold,
        "--geography",
        f"@{args_file}",
    )
    run_cli("kpis", "--day", "2017-10-01", f"@{args_file}")
    run_cli("snapshots", "--silver", lake.silver, f"@{args_file}")

    warehouse = Warehouse(spark, "from_command_line")
    assert_same_rows(
        summaries.unpivot_kpis(warehouse), expected("kpi_values_of_one_day")
    )
    assert_same_rows(
        snapshots.snapshot_overview(warehouse), expected("snapshot_overview")
    )
    for name in gold.GEOGRAPHY_TABLES:
        assert_same_rows(warehouse.read(name), expected(name))


def test_new_schema_audits_and_repairs_partial_backfill(
    spark, lake, expected, tmp_path
):
    first_options, later_options = (
        ("--schema", name, "--location", tmp_path)
        for name in ("first_session", "later_session")
    )
    run_cli("publish", "--silver", lake.silver, "--gold", lake.gold, *first_options)
    run_cli("kpis", "--days", "2017-11-01", "2017-11-30", *first_options)
    with pytest.raises(SystemExit, match="out of date"):
        run_cli("audit", *later_options)
    warehouse = Warehouse(spark, "later_session")
    assert_same_rows(
        kpi_tables.kpi_overview(warehouse), expected("kpi_overview_of_one_month")
    )

    run_cli("audit", "--repair", *later_options)
    run_cli("audit", *later_options)
    assert_same_rows(kpi_tables.kpi_overview(warehouse), expected("kpi_overview"))


def test_update_batch_refreshes_kpi_tables_and_passes_audit(
    warehouse, lake, sample_exports, expected
):
    options = ("--silver", lake.silver, "--schema", warehouse.schema)
    run_cli("update", "--baseline", *options)
    run_cli("update", "--drop", export_path(sample_exports, "order_updates"), *options)
    run_cli("audit", "--schema", warehouse.schema)
    assert_same_rows(
        kpi_tables.kpi_overview(warehouse), expected("updated_kpi_overview")
    )


def test_date_partitioned_silver_feeds_live_tables_and_mart(warehouse, tmp_path):
    item_key = {"order_id": "o1", "order_item_id": 1}
    change_metadata = {
        "update_id": 1,
        "changed_at": datetime(2018, 7, 1),
        "change_type": "upsert",
    }
    exports_dir = write_exports(
        tmp_path,
        orders=[{"order_id": "o1", "order_purchase_timestamp": "2018-01-01"}],
        order_items=[item_key | {"price": 1}],
        item_updates=[item_key | change_metadata | {"price": 2}],
    )
    layers = make_csv_layers(exports_dir, tmp_path)
    schema_options = ("--schema", warehouse.schema)
    for feed in UPDATE_FEEDS.values():
        (tmp_path / feed).mkdir()
        shutil.copy(export_path(exports_dir, feed), tmp_path / feed)
    options = ("--by-day", "--single-line", "orders")
    run_cli("silver", "--raw", layers.raw, "--silver", layers.silver, *options)
    run_cli("compact", f"{layers.silver}/order_items")
    run_cli("mart", "--silver", layers.silver, *schema_options)
    run_cli("follow", "--baseline", layers.silver, *schema_options)
    run_cli("follow", "--drops", tmp_path, tmp_path / "progress", *schema_options)
    assert values(warehouse.read("item_mart"), "purchase_date", "price") == [
        ("2018-01-01", "1.00")
    ]
    assert values(warehouse.read("fact_orders"), "items_total") == [("2.00",)]


def test_landing_files_are_ingested_exactly_once(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    silver_dir = tmp_path / "silver"
    landing_dir.mkdir()
    shutil.copy(f"{lake.raw}/sellers.csv", landing_dir)
    options = (
        "--landing",
        landing_dir,
        "--silver",
        silver_dir,
        "--checkpoint",
        tmp_path / "progress",
    )
    for _ in range(2):
        run_cli("stream-silver", "sellers", *options)
    streamed_df, batch_df = (
        silver.read_silver(spark, path, SELLERS)[0]
        for path in (silver_dir, lake.silver)
    )
    assert_same_rows(streamed_df, batch_df)


@pytest.mark.parametrize("layer", ["raw", "silver"])
def test_report_reads_csv_exports_and_silver_tables(
    spark, lake, expected, tmp_path, layer
):
    run_cli(
        "report",
        "daily_sales",
        "--data",
        getattr(lake, layer),
        "--out",
        tmp_path / "sales",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sales")), expected("daily_sales")
    )


def test_quality_gate_exits_with_error_and_lists_failed_checks(lake, capsys):
    with pytest.raises(SystemExit, match="quality gate"):
        run_cli(
            "check",
            "--data",
            lake.raw,
            "--key",
            0,
            "--required",
            1,
            "--range",
            1,
            "--link",
            1,
        )
    *failures, summary = capsys.readouterr().out.splitlines()
    assert failures and "check_name='overall'" in summary
    assert all("check_name='key'" in failure for failure in failures)


@pytest.mark.parametrize(
    "scope", [[], ["--day", "2018-01-01", "--all-days"], ["--day", "today"]]
)
def test_rebuild_requires_exactly_one_valid_scope(scope):
    with pytest.raises(SystemExit):
        run_cli("kpis", "--schema", "unused", *scope)
