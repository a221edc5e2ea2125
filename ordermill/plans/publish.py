"""Gold to warehouse: publish the tables that dashboards query by name."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from ordermill.plans.day_details import write_day_details
from ordermill.plans.gold import FACTS, GEOGRAPHY_TABLES, GOLD_TABLES
from ordermill.plans.kpi_tables import read_published_inputs
from ordermill.schemas import REVIEWS
from ordermill.session import run_concurrently
from ordermill.sources import folders
from ordermill.sources.lake import is_compactly_partitioned_by, read_folder
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADED, SKIPPED = "loaded", "skipped"


class PublishResult(NamedTuple):
    """Publish status of one source, with final row and column counts if its table exists."""

    table_name: str
    status: str
    row_count: int | None
    column_count: int | None


def get_default_sources(
    silver_dir: str, gold_dir: str, include_geography: bool = False
) -> dict[str, str]:
    """Map table names to source paths for the gold tables and the reviews that the KPIs need."""
    table_names = GOLD_TABLES + GEOGRAPHY_TABLES if include_geography else GOLD_TABLES
    gold_paths = {name: f"{gold_dir}/{name}" for name in table_names}
    return {**gold_paths, REVIEWS.name: f"{silver_dir}/{REVIEWS.name}"}


def with_lower_case_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names so that SQL tools do not need to quote them."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"column names differ only in case: {df.columns}")
    return df.toDF(*names)


def publish_tables(
    sources: Mapping[str, str], warehouse: Warehouse
) -> list[PublishResult]:
    """Copy each Parquet directory in ``sources`` to its warehouse table, replacing that table.

    Copying isolates dashboards from the next rebuild of the directory. A missing directory is
    skipped and its table is left unchanged. Finally, items and reviews are partitioned by purchase
    day to support single-day KPI rebuilds.
    """
    spark = warehouse.spark

    def publish_table(name: str) -> PublishResult:
        path = sources[name]
        if folders.exists(spark, path):
            df = with_lower_case_names(read_folder(spark, path))
            partition_by = "purchase_date" if name in FACTS else None
            already_partitioned = name in FACTS and is_compactly_partitioned_by(
                df, partition_by
            )
            row_count = warehouse.replace(name, df, partition_by, already_partitioned)
            log.info("published %s: %d rows", name, row_count)
            return PublishResult(name, LOADED, row_count, len(df.columns))
        log.warning("skipped %s: nothing at %s", name, path)
        if not warehouse.has(name):
            return PublishResult(name, SKIPPED, None, None)
        existing_df = warehouse.read(name)
        return PublishResult(
            name, SKIPPED, existing_df.count(), len(existing_df.columns)
        )

    results = run_concurrently(spark, publish_table, sources)
    loaded_tables = {result.table_name for result in results if result.status == LOADED}
    if loaded_tables & {*FACTS, REVIEWS.name} and all(map(warehouse.has, FACTS)):
        write_day_details(warehouse, *read_published_inputs(warehouse))
    return results
