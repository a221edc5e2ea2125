"""Command-line interface with one subcommand per job, for scheduled and manual runs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.orders import BOOKED_STATUSES
from ordermill.operators.days import checked_day, day_range
from ordermill.plans import (
    audit,
    gold,
    kpi_tables,
    mirror,
    publish,
    runs,
    silver,
    snapshots,
)
from ordermill.plans.updates import apply_order_updates, load_baseline
from ordermill.quality.gate import TOLERANCES
from ordermill.quality.queries import quality_gate
from ordermill.reports import REPORTS
from ordermill.schemas import (
    DETAILS,
    ENTITIES,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    UPDATE_FEEDS,
)
from ordermill.sources.compaction import TARGET_FILE_BYTES, compact_daily_partitions
from ordermill.sources.exports import read_update_files, stream_update_files
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.gold import LiveGold
from ordermill.streaming.ingest import ingest_csv_files
from ordermill.streaming.run import StreamRun

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_MAX_DISPLAY_ROWS = 50
_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}

_SHARED_OPTIONS: dict[str, dict[str, Any]] = {
    "--raw": {"required": True, "help": "folder of the CSV exports"},
    "--layout": {
        "default": silver.RAW_LAYOUT,
        "help": "name of an export in that folder",
    },
    "--single-line": {
        "nargs": "+",
        "default": (),
        "choices": _ENTITIES_BY_NAME,
        "metavar": "TABLE",
        "help": "tables without line breaks in their fields, whose files many tasks can share",
    },
    "--by-day": {
        "action": "store_true",
        "help": "partition the large silver tables by day",
    },
    "--silver": {"required": True, "help": "folder of the typed tables"},
    "--gold": {"required": True, "help": "folder of the star schema"},
    "--data": {"required": True, "help": "folder of exports or of silver tables"},
    "--schema": {"required": True, "help": "warehouse schema"},
    "--location": {"help": "folder for the schema, if it has to be created"},
    "--interval": {"help": "keep running and look this often, such as '5 minutes'"},
}
_RAW_OPTIONS = ("--raw", "--layout", "--single-line", "--by-day")
_LAKE_OPTIONS = ("--silver", "--gold")
_WAREHOUSE_OPTIONS = ("--schema", "--location")


def _build_silver_options(args: argparse.Namespace) -> silver.SilverOptions:
    return silver.SilverOptions(args.layout, args.single_line, args.by_day)


def _build_layers(args: argparse.Namespace) -> runs.LakeConfig:
    return runs.LakeConfig(
        args.raw, args.silver, args.gold, _build_silver_options(args)
    )


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.schema, args.location)
    warehouse.attach_stored_tables()
    return warehouse


def _fail_on_findings(findings: DataFrame, error_message: str) -> None:
    """If there are any findings, print the first rows and exit with a non-zero status."""
    if sample_rows := findings.take(_MAX_DISPLAY_ROWS):
        print(*sample_rows, sep="\n")
        raise SystemExit(error_message)


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Type the CSV exports."""
    silver.build_silver(
        spark, args.raw, args.silver, options=_build_silver_options(args)
    )


def _run_stream_silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append newly landed CSV files to one silver table."""
    run = StreamRun(args.checkpoint, args.interval)
    entity = _ENTITIES_BY_NAME[args.table]
    multi_line = not args.single_line
    query = ingest_csv_files(
        spark, args.landing, args.silver, entity, run, multi_line=multi_line
    )
    query.awaitTermination()


def _run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star schema and the headline metrics."""
    gold.build_gold(spark, args.silver, args.gold)
    if args.geography:
        gold.build_geography(spark, args.silver, args.gold)


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy gold and the reviews to warehouse tables."""
    sources = publish.get_default_sources(args.silver, args.gold, args.geography)
    publish.publish_tables(sources, _warehouse(spark, args))


def _run_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the keyed KPI tables from the published facts."""
    warehouse = _warehouse(spark, args)
    if args.days:
        days = day_range(*args.days)
        inputs = kpi_tables.read_published_inputs(warehouse, days)
        kpi_tables.rebuild_kpis_for_days(
            warehouse, *inputs, days, keep_empty_days=False
        )
    else:
        scope = {"day": args.day, "all_days": args.all_days}
        kpi_tables.rebuild_published_kpis(warehouse, warehouse, **scope)


def _run_snapshots(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the dashboard snapshots."""
    inputs = silver.read_silver(spark, args.silver, ORDERS, ITEMS, PAYMENTS, REVIEWS)
    snapshots.refresh_snapshots(_warehouse(spark, args), *inputs, args.booked)


def _run_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the flat table of sold units."""
    inputs = silver.read_silver(spark, args.silver, *snapshots.ITEM_MART_INPUTS)
    snapshots.refresh_item_mart(_warehouse(spark, args), *inputs)


def _run_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep silver and gold tables current from order, item, payment and review updates."""
    live_gold = LiveGold(_warehouse(spark, args))
    entities = (ORDERS, *DETAILS)
    if args.baseline:
        live_gold.load(*silver.read_silver(spark, args.baseline, *entities))
        return
    landing_dir, checkpoint_dir = args.drops
    feeds = {
        entity.name: stream_update_files(
            spark, f"{landing_dir}/{UPDATE_FEEDS[entity.name]}", entity
        )
        for entity in entities
    }
    live_gold.follow(feeds, StreamRun(checkpoint_dir, args.interval)).awaitTermination()


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a day-partitioned folder."""
    days = compact_daily_partitions(
        spark, args.folder, args.day_column, args.target_mib << 20
    )
    log.info("compacted %d days", len(days))


def _run_update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply order updates to the order fact and the KPI tables."""
    warehouse = _warehouse(spark, args)
    orders, *details = silver.read_silver(
        spark, args.silver, ORDERS, ITEMS, PAYMENTS, REVIEWS
    )
    if args.baseline:
        load_baseline(warehouse, orders, *details)
    else:
        days = apply_order_updates(
            warehouse, read_update_files(spark, args.drop), *details
        )
        log.info("rebuilt %d days", len(days))


def _run_mirror(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy warehouse tables to another catalog, such as a database."""
    mirror.mirror_tables(
        _warehouse(spark, args), args.tables, args.to, args.connections
    )


def _run_raw_to_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run bronze, silver and gold, retrying each once."""
    runs.run_raw_to_gold(spark, _build_layers(args))


def _run_raw_to_kpis(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run everything from the CSV exports to the KPI tables."""
    runs.run_raw_to_kpis(_build_layers(args), _warehouse(spark, args), args.run_id)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if the exports are too dirty to load."""
    check_results = quality_gate(
        spark, args.data, {name: getattr(args, name) for name in TOLERANCES}
    )
    _fail_on_findings(
        check_results.filter("NOT passed"), "the exports failed the quality gate"
    )


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if the KPI tables disagree with the warehouse's facts."""
    warehouse = _warehouse(spark, args)
    inputs = kpi_tables.read_published_inputs(warehouse)
    if args.silver:
        inputs = inputs[0], *silver.read_silver(spark, args.silver, ITEMS, REVIEWS)
    if args.repair:
        log.info("rebuilt %d days", len(audit.repair_kpis(warehouse, *inputs)))
    else:
        _fail_on_findings(
            audit.kpi_drift(warehouse, *inputs), "the KPI tables are out of date"
        )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute one report, and show its first rows or store all of them."""
    report = REPORTS[args.name](spark, args.data)
    if args.out:
        report.write.parquet(args.out)
    else:
        report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("ordermill", fromfile_prefix_chars="@")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, command: Command, *shared_options: str
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job.set_defaults(command=command)
        for option in shared_options:
            job.add_argument(option, **_SHARED_OPTIONS[option])
        return job

    _add_lake_jobs(add_job)
    _add_warehouse_jobs(add_job)
    _add_inspection_jobs(add_job)
    return parser


def _add_lake_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    add_job("silver", _silver, *_RAW_OPTIONS, "--silver")

    job = add_job("stream-silver", _run_stream_silver, "--silver", "--interval")
    job.add_argument("table", choices=_ENTITIES_BY_NAME)
    job.add_argument(
        "--landing", required=True, help="folder in which the CSV files land"
    )
    job.add_argument(
        "--checkpoint", required=True, help="folder for the job's progress"
    )
    job.add_argument(
        "--single-line", action="store_true", help="no field holds a line break"
    )

    job = add_job("compact", _run_compact)
    job.add_argument("folder")
    job.add_argument(
        "--day-column", default="purchase_date", help="the partition column"
    )
    job.add_argument(
        "--target-mib", type=int, default=TARGET_FILE_BYTES >> 20, help="file size"
    )

    job = add_job("gold", _run_gold, *_LAKE_OPTIONS)
    job.add_argument(
        "--geography", action="store_true", help="build the geography tables too"
    )
    add_job("raw-to-gold", _run_raw_to_gold, *_RAW_OPTIONS, *_LAKE_OPTIONS)


def _add_warehouse_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    job = add_job("publish", _run_publish, *_LAKE_OPTIONS, *_WAREHOUSE_OPTIONS)
    job.add_argument(
        "--geography", action="store_true", help="publish the geography tables too"
    )

    scope = add_job(
        "kpis", _run_kpis, *_WAREHOUSE_OPTIONS
    ).add_mutually_exclusive_group(required=True)
    scope.add_argument(
        "--day", type=checked_day, help="rebuild this day, given as yyyy-MM-dd"
    )
    scope.add_argument("--days", type=checked_day, nargs=2, metavar=("FIRST", "LAST"))
    scope.add_argument(
        "--all-days", action="store_true", help="rebuild every day with orders"
    )

    job = add_job(
        "raw-to-kpis",
        _run_raw_to_kpis,
        *_RAW_OPTIONS,
        *_LAKE_OPTIONS,
        *_WAREHOUSE_OPTIONS,
    )
    job.add_argument("--run-id", help="give the same id again to go on after a stop")

    job = add_job("snapshots", _run_snapshots, "--silver", *_WAREHOUSE_OPTIONS)
    job.add_argument(
        "--booked", nargs="+", default=BOOKED_STATUSES, help="statuses of revenue"
    )

    job = add_job("update", _run_update, "--silver", *_WAREHOUSE_OPTIONS)
    mode = job.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--baseline", action="store_true", help="start from the silver orders"
    )
    mode.add_argument("--drop", help="Parquet file or folder of order updates")

    add_job("mart", _run_mart, "--silver", *_WAREHOUSE_OPTIONS)

    job = add_job("follow", _run_follow, *_WAREHOUSE_OPTIONS, "--interval")
    mode = job.add_mutually_exclusive_group(required=True)
    mode.add_argument(
        "--baseline", metavar="SILVER", help="start from this silver folder"
    )
    mode.add_argument(
        "--drops", nargs=2, metavar=("LANDING", "CHECKPOINT"), help="apply new drops"
    )

    job = add_job("mirror", _run_mirror, *_WAREHOUSE_OPTIONS)
    job.add_argument("tables", nargs="+")
    job.add_argument("--to", required=True, metavar="CATALOG.SCHEMA")
    job.add_argument(
        "--connections", type=int, help="most tasks that write at the same time"
    )


def _add_inspection_jobs(add_job: Callable[..., argparse.ArgumentParser]) -> None:
    job = add_job("check", _run_check, "--data")
    for name, tolerance in TOLERANCES.items():
        job.add_argument(
            f"--{name}", type=float, default=tolerance, help="share that may fail"
        )

    job = add_job("audit", _run_audit, *_WAREHOUSE_OPTIONS)
    job.add_argument(
        "--repair", action="store_true", help="rebuild those days instead of failing"
    )
    job.add_argument(
        "--silver", help="take items and reviews from here, as 'update' does"
    )

    job = add_job("report", _run_report, "--data")
    job.add_argument("name", choices=REPORTS, metavar="name", help=", ".join(REPORTS))
    job.add_argument("--out", help="new Parquet folder for the result")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Master, memory and catalog come from the Spark configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("ordermill").config(
        "spark.ui.enabled", "false"
    )
    args.command(builder.getOrCreate(), args)
