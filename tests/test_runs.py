"""End-to-end tests for the CSV-to-KPI pipeline, including reruns and failures."""

from pathlib import Path

import pytest

from ordermill.definitions import load_definition
from ordermill.plans import gold, kpi_tables, publish, runs, silver, summaries
from ordermill.schemas import ENTITIES
from ordermill.sources.exports import read_typed
from ordermill.sources.lake import read_folder
from tests.support import assert_same_rows, make_csv_layers, run_sql, values


@pytest.fixture(scope="module")
def built(spark, sample_exports, tmp_path_factory):
    layers = make_csv_layers(sample_exports, tmp_path_factory.mktemp("lake"))
    for _ in range(2):
        runs.run_raw_to_gold(spark, layers)
    return layers


@pytest.mark.parametrize(("terminator", "by_day"), [("\n", False), ("\r\n", True)])
def test_silver_preserves_edge_case_values_except_empty_strings(
    spark, awkward_exports, tmp_path, terminator, by_day
):
    layers = make_csv_layers(awkward_exports, tmp_path, terminator)
    options = silver.SilverOptions(by_day=by_day)
    silver.build_silver(spark, layers.raw, layers.silver, options=options)
    silver_dfs = silver.read_silver(spark, layers.silver, *ENTITIES)
    for actual, source in zip(
        silver_dfs, read_typed(spark, awkward_exports, *ENTITIES), strict=True
    ):
        assert_same_rows(actual, source.replace("", None))


@pytest.mark.parametrize("name", ["dim_dates", *gold.FACTS, gold.METRICS])
def test_gold_matches_sql_definition_after_rerun(spark, built, sample_exports, name):
    expected = run_sql(load_definition(name), sample_exports)
    actual = read_folder(spark, f"{built.gold}/{name}")
    assert_same_rows(actual.select(*expected.column_names), expected)


def test_summaries_match_stored_data(spark, built, sample_exports):
    expected = run_sql(
        "SELECT count(*), count(DISTINCT order_id), sum(price)::VARCHAR,"
        " count(*) - count(seller_id), sum(length(seller_id))::BIGINT FROM raw_order_items",
        sample_exports,
    )
    row_count, order_count, total_price, null_count, char_count = expected.to_pylist()[
        0
    ].values()
    gold_summary = values(summaries.summarize_gold(spark, built.gold))
    assert len(gold_summary) == len(gold.GOLD_TABLES)
    assert ("fact_order_items", row_count, order_count, total_price) in gold_summary
    silver_summary = values(summaries.summarize_silver(spark, built.silver))
    assert (
        "order_items",
        "seller_id",
        row_count,
        null_count,
        char_count,
    ) in silver_summary


def test_publish_skips_missing_source_and_keeps_existing_table(
    built, warehouse, tmp_path
):
    sources = publish.get_default_sources(built.silver, built.gold)
    first_results = publish.publish_tables(sources, warehouse)
    missing_sources = dict.fromkeys(
        ["dim_sellers", "never_there"], str(tmp_path / "nothing")
    )
    *second_results, unknown_result = publish.publish_tables(
        sources | missing_sources, warehouse
    )

    assert {result.status for result in first_results} == {"loaded"}
    assert second_results == [
        (
            result._replace(status="skipped")
            if result.table_name in missing_sources
            else result
        )
        for result in first_results
    ]
    assert unknown_result == ("never_there", "skipped", None, None)
    assert all(
        warehouse.read(name).count() == row_count
        for name, _, row_count, _ in first_results
    )
    assert ("purchase_date", "date") in warehouse.read(gold.METRICS).dtypes


def test_publish_lowercases_column_names_and_rejects_collisions(spark):
    assert publish.with_lower_case_names(spark.sql("SELECT 1 AS Order_ID")).columns == [
        "order_id"
    ]
    with pytest.raises(ValueError, match="only in case"):
        publish.with_lower_case_names(spark.sql("SELECT 1 AS id, 2 AS ID"))


def test_failed_stage_is_retried_only_once(spark):
    calls = []

    def make_stage(name, num_failures):
        def run():
            calls.append(name)
            if calls.count(name) <= num_failures:
                raise OSError(name)

        return name, run

    with pytest.raises(OSError, match="broken"):
        runs.run_stages(
            spark,
            dict(
                [
                    make_stage("flaky", 1),
                    make_stage("broken", 2),
                    make_stage("later", 0),
                ]
            ),
        )
    assert calls == ["flaky", "flaky", "broken", "broken"]


def test_missing_export_fails_run_before_any_write(spark, built, tmp_path):
    options = silver.SilverOptions(layout="{name}_*.csv")
    layers = runs.LakeConfig(
        built.raw, f"{tmp_path}/silver", f"{tmp_path}/gold", options
    )
    with pytest.raises(FileNotFoundError, match="sellers"):
        runs.run_raw_to_gold(spark, layers)
    assert not list(tmp_path.iterdir())


def test_interrupted_run_resumes_and_partitions_facts(
    warehouse, sample_exports, tmp_path
):
    def interrupt_at_fact_orders(table_name):
        if table_name == "fact_orders":
            raise KeyboardInterrupt

    layers = make_csv_layers(sample_exports, tmp_path)
    with pytest.raises(KeyboardInterrupt):
        runs.run_raw_to_kpis(layers, warehouse, "monday", interrupt_at_fact_orders)
    assert not warehouse.has("fact_orders")
    assert not Path(layers.gold, gold.METRICS).exists()

    silver_files = set(Path(layers.silver).rglob("*.parquet"))
    runs.run_raw_to_kpis(layers, warehouse, "monday")
    assert set(Path(layers.silver).rglob("*.parquet")) == silver_files
    assert all(
        "/purchase_date=" in path for path in warehouse.read("fact_orders").inputFiles()
    )
    expected = run_sql(load_definition("kpi_overview"), sample_exports)
    assert_same_rows(kpi_tables.kpi_overview(warehouse), expected)
