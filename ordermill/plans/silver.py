"""Raw to silver: load CSV exports and landed CSV records into typed tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.functions.orders import PURCHASED_AT_COL, purchase_day
from ordermill.functions.times import utc_day
from ordermill.operators.joins import lookup_join
from ordermill.operators.rollups import filter_by_order_ids
from ordermill.schemas import ENTITIES, ITEMS, ORDERS, PAYMENTS, REVIEWS, Entity
from ordermill.session import run_concurrently
from ordermill.sources import folders
from ordermill.sources.csv_files import read_csv
from ordermill.sources.csv_records import (
    get_accepted_rows,
    classify_records,
    get_rejected_records,
)
from ordermill.sources.lake import append_idempotent, read_folder, write_folder
from ordermill.sources.scratch import cached
from ordermill.sources.warehouse import Warehouse

# Path template (file, directory or glob) for a table's export, relative to the raw directory.
RAW_LAYOUT = "{name}.csv"

# Partition column of each table that supports date partitioning. Orders and reviews derive it from
# their own event time.
DAY_COLUMNS = {
    ORDERS.name: "purchase_date",
    ITEMS.name: "purchase_date",
    PAYMENTS.name: "purchase_date",
    REVIEWS.name: "creation_date",
}
_EVENT_TIME_COLUMNS = {
    ORDERS.name: PURCHASED_AT_COL,
    REVIEWS.name: "review_creation_date",
}


@dataclass(frozen=True)
class SilverOptions:
    """Options for locating and reading the exports. ``by_day`` partitions silver by date.

    ``single_line`` lists the tables with no multiline fields. Their files can be split across
    tasks, while every other file is read by a single task.
    """

    layout: str = RAW_LAYOUT
    single_line: Collection[str] = ()
    by_day: bool = False


def _raw_path(raw_dir: str, entity: Entity, layout: str) -> str:
    return f"{raw_dir}/{layout.format(name=entity.name)}"


def check_bronze(spark: SparkSession, raw_dir: str, layout: str = RAW_LAYOUT) -> None:
    """Check that all exports exist. The raw files are the bronze layer, so nothing is written."""
    paths = [_raw_path(raw_dir, entity, layout) for entity in ENTITIES]
    if missing := [path for path in paths if not folders.glob_exists(spark, path)]:
        raise FileNotFoundError(f"missing exports: {', '.join(missing)}")


def build_silver(
    spark: SparkSession,
    raw_dir: str,
    silver_dir: str,
    entities: Sequence[Entity] = ENTITIES,
    options: SilverOptions = SilverOptions(),
) -> None:
    """Overwrite the silver tables with the typed CSV exports, without filtering or deduplicating."""

    def read_export(entity: Entity) -> tuple[str, DataFrame]:
        path = _raw_path(raw_dir, entity, options.layout)
        return entity.name, read_csv(
            spark, path, entity, entity.name not in options.single_line
        )

    write_silver(
        spark,
        dict(run_concurrently(spark, read_export, entities)),
        silver_dir,
        options.by_day,
    )


def write_silver(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    silver_dir: str,
    by_day: bool = False,
) -> None:
    """Overwrite the given silver tables. With ``by_day``, partition those in ``DAY_COLUMNS``."""

    def write_table(name: str) -> None:
        if by_day and name in DAY_COLUMNS:
            dated_df = _with_day(tables[name], name, silver_dir)
            write_folder(dated_df, f"{silver_dir}/{name}", DAY_COLUMNS[name])
        else:
            write_folder(tables[name], f"{silver_dir}/{name}")

    dependent_tables = [
        name for name in tables if by_day and name in (ITEMS.name, PAYMENTS.name)
    ]
    run_concurrently(
        spark, write_table, [name for name in tables if name not in dependent_tables]
    )
    run_concurrently(spark, write_table, dependent_tables)


def append_silver(df: DataFrame, silver_dir: str, entity: Entity, load_id: str) -> None:
    """Append to a silver table using its existing partitioning. Idempotent per ``load_id``."""
    path = f"{silver_dir}/{entity.name}"
    partition_col = DAY_COLUMNS.get(entity.name)
    if partition_col and folders.glob_exists(
        df.sparkSession, f"{path}/{partition_col}=*"
    ):
        append_idempotent(
            _with_day(df, entity.name, silver_dir, are_few=True),
            path,
            load_id,
            partition_col,
        )
    else:
        append_idempotent(df, path, load_id)


def _with_day(
    df: DataFrame, name: str, silver_dir: str, are_few: bool = False
) -> DataFrame:
    """Add the table's date partition column.

    Items and payments use the earliest purchase date of their order in silver.
    """
    if name in _EVENT_TIME_COLUMNS:
        return df.withColumn(DAY_COLUMNS[name], utc_day(_EVENT_TIME_COLUMNS[name]))
    [orders] = read_silver(df.sparkSession, silver_dir, ORDERS)
    by_order = (filter_by_order_ids(orders, df) if are_few else orders).groupBy(
        "order_id"
    )
    return lookup_join(
        df, by_order.agg(F.min(purchase_day()).alias(DAY_COLUMNS[name])), "order_id"
    )


def read_silver(
    spark: SparkSession, silver_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Read the given silver tables with their declared schemas."""
    return [
        read_folder(spark, f"{silver_dir}/{entity.name}", entity.schema)
        for entity in entities
    ]


def quarantine_table_name(entity: Entity) -> str:
    """Return the name of the table that holds an entity's rejected records."""
    return f"{entity.name}_quarantine"


def ingest_records(records: DataFrame, entity: Entity, warehouse: Warehouse) -> None:
    """Write an entity's valid landed CSV records as typed rows and quarantine the rest."""
    with cached(
        classify_records(records.filter(col("entity") == entity.name))
    ) as classified_df:
        warehouse.replace(entity.name, get_accepted_rows(classified_df, entity))
        warehouse.replace(
            quarantine_table_name(entity), get_rejected_records(classified_df)
        )
