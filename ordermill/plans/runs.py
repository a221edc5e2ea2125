"""Entry points for scheduled pipelines that run several jobs in sequence."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from ordermill.plans.gold import GOLD_TABLES, build_gold
from ordermill.plans.kpi_tables import rebuild_published_kpis
from ordermill.plans.publish import publish_tables, get_default_sources
from ordermill.plans.silver import SilverOptions, build_silver, check_bronze
from ordermill.sources import folders
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], object]]


@dataclass(frozen=True)
class LakeConfig:
    """Paths of the raw, silver and gold layers, and the options for building silver."""

    raw: str
    silver: str
    gold: str
    options: SilverOptions = SilverOptions()


def run_stages(
    spark: SparkSession, stages: Stages, progress_dir: str | None = None
) -> None:
    """Run the stages in order, retrying a failed stage once. A second failure aborts the run.

    If ``progress_dir`` is set, completion markers are written there and reruns skip those stages.
    """
    for name, stage in stages.items():
        marker = progress_dir and f"{progress_dir}/{name}.done"
        if marker and folders.exists(spark, marker):
            log.info("stage %s is already done", name)
            continue
        log.info("stage %s starts", name)
        try:
            stage()
        except Exception:
            log.warning("stage %s failed and is tried once more", name, exc_info=True)
            stage()
        if marker:
            folders.make_folder(spark, marker)


def _build_lake_stages(
    spark: SparkSession,
    config: LakeConfig,
    on_written: Callable[[str], None] | None = None,
    progress_dir: str | None = None,
) -> Stages:
    markers = {
        table: f"{progress_dir}/gold.{table}.done"
        for table in GOLD_TABLES
        if progress_dir
    }

    def mark_written(table: str) -> None:
        if markers:
            folders.make_folder(spark, markers[table])
        if on_written:
            on_written(table)

    def get_pending_tables() -> set[str]:
        written = {
            table for table, marker in markers.items() if folders.exists(spark, marker)
        }
        return set(GOLD_TABLES) - written

    return {
        "bronze": lambda: check_bronze(spark, config.raw, config.options.layout),
        "silver": lambda: build_silver(
            spark, config.raw, config.silver, options=config.options
        ),
        "gold": lambda: build_gold(
            spark, config.silver, config.gold, mark_written, get_pending_tables()
        ),
    }


def run_raw_to_gold(spark: SparkSession, config: LakeConfig) -> None:
    """Check that the CSV exports exist, then rebuild silver and gold."""
    run_stages(spark, _build_lake_stages(spark, config))


def run_raw_to_kpis(
    config: LakeConfig,
    warehouse: Warehouse,
    run_id: str | None = None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Rebuild silver and gold, publish them, and rebuild the KPI tables for all days.

    Rerunning with the same ``run_id`` resumes from the first incomplete stage and skips gold tables
    that were already written. All other output is overwritten, so an interrupted run needs no
    cleanup. ``on_written`` is called with the name of each gold table once it is written.
    """
    spark = warehouse.spark
    progress_dir = run_id and f"{config.gold}/_runs/{run_id}"
    stages = {
        **_build_lake_stages(spark, config, on_written, progress_dir),
        "publish": lambda: publish_tables(
            get_default_sources(config.silver, config.gold), warehouse
        ),
        "kpis": lambda: rebuild_published_kpis(warehouse, warehouse, all_days=True),
    }
    run_stages(spark, stages, progress_dir)
