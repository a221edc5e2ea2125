"""Micro-batch ingestion of CSV files and landed CSV records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from ordermill.plans.silver import append_silver
from ordermill.schemas import CSV_RECORDS_SCHEMA, ITEMS, REVIEWS, Entity
from ordermill.session import run_concurrently
from ordermill.sources.csv_files import stream_file_paths, read_csv_files
from ordermill.sources.csv_records import (
    OUTCOMES,
    get_accepted_rows,
    classify_records,
    get_rejected_records,
)
from ordermill.sources.scratch import cached
from ordermill.sources.tables import TableSpec
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.run import StreamRun

_AUDIT_COUNTS = ("records", *(f"{outcome}_records" for outcome in OUTCOMES))


def batch_partitioned_spec(name: str, columns: str) -> TableSpec:
    """Return a table spec partitioned by ``batch_id``, so a replay overwrites its own partition."""
    return TableSpec(name, f"{columns}, batch_id bigint", partition_by="batch_id")


LANDED_ITEMS = batch_partitioned_spec(
    "landed_order_items", f"record_id bigint, {ITEMS.schema}"
)
LANDED_REVIEWS = batch_partitioned_spec(
    "landed_order_reviews", f"record_id bigint, {REVIEWS.schema}"
)
LANDED_QUARANTINE = batch_partitioned_spec(
    "landed_quarantine", f"{CSV_RECORDS_SCHEMA}, status string"
)
LANDED_AUDIT = batch_partitioned_spec(
    "landed_audit",
    "entity string, file_name string, "
    + ", ".join(f"{name} bigint" for name in _AUDIT_COUNTS),
)


def ingest_csv_files(
    spark: SparkSession,
    landing_dir: str,
    silver_dir: str,
    entity: Entity,
    run: StreamRun,
    files_per_batch: int | None = None,
    multi_line: bool = True,
) -> StreamingQuery:
    """Cast each CSV file in ``landing_dir`` to its schema and append it to silver exactly once.

    Files are parsed as in ``read_csv``. Rows are appended to the existing table as plain Parquet
    files, so they are visible to every reader.
    """

    def process_batch(files: DataFrame, batch_id: int) -> None:
        paths = sorted(row.path for row in files.collect())
        load_id = uuid.uuid5(
            uuid.NAMESPACE_URL, repr((run.checkpoint_dir, batch_id, paths))
        ).hex
        append_silver(
            read_csv_files(spark, paths, entity, multi_line),
            silver_dir,
            entity,
            load_id,
        )

    return run.each_batch(
        stream_file_paths(spark, landing_dir, files_per_batch), process_batch
    )


def route_records(
    records: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Route each landed record to its entity's table or to quarantine, and write audit counts.

    All four tables are partitioned by batch, so a replay overwrites the previous attempt.
    """
    specs = (LANDED_ITEMS, LANDED_REVIEWS, LANDED_QUARANTINE, LANDED_AUDIT)
    tables = {spec: warehouse.declare(spec) for spec in specs}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(classify_records(batch)) as classified:
            outputs = {
                LANDED_ITEMS: get_accepted_rows(classified, ITEMS),
                LANDED_REVIEWS: get_accepted_rows(classified, REVIEWS),
                LANDED_QUARANTINE: get_rejected_records(classified),
                LANDED_AUDIT: _count_outcomes(classified),
            }

            def write_output(spec: TableSpec) -> None:
                df = outputs[spec].withColumn("batch_id", lit(batch_id))
                tables[spec].overwrite_partitions(df)

            run_concurrently(warehouse.spark, write_output, specs)

    return run.each_batch(records, process_batch)


def _count_outcomes(classified: DataFrame) -> DataFrame:
    return classified.groupBy("entity", "file_name").agg(
        count("*").alias("records"),
        *(
            count_if(col("status") == name).alias(f"{name}_records")
            for name in OUTCOMES
        ),
    )


def load_audit(warehouse: Warehouse) -> DataFrame:
    """Return the audit counts per entity and file, summed across batches."""
    by_file = warehouse.read(LANDED_AUDIT.name).groupBy("entity", "file_name")
    return by_file.agg(*(F.sum(name).alias(name) for name in _AUDIT_COUNTS))
