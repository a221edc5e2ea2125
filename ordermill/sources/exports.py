"""Read report inputs from a folder that stores each table in one of three formats.

* ``raw_<name>.parquet``: a Parquet export, with timestamps as strings;
* ``<name>.csv``: a CSV export with a header;
* ``<name>``: a typed silver table. Checks on the raw exported text cannot use this format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import parse_time
from ordermill.schemas import (
    CSV_RECORDS_SCHEMA,
    ORDERS,
    UPDATE_FEEDS,
    Entity,
    updates_schema,
)
from ordermill.sources import folders
from ordermill.sources.csv_files import read_csv
from ordermill.sources.lake import read_folder


def parse_timestamp_columns(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's timestamp columns. Unparseable values become null; no rows are dropped."""
    return raw_df.withColumns({name: parse_time(name) for name in entity.time_columns})


def export_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet export."""
    return f"{data_dir}/raw_{name}.parquet"


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's first existing path: Parquet export, CSV export or silver table."""
    candidates = (
        export_path(data_dir, name),
        f"{data_dir}/{name}.csv",
        f"{data_dir}/{name}",
    )
    for path in candidates:
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(f"the table {name} is at none of {', '.join(candidates)}")


def read_raw(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a raw export, leaving timestamps as strings."""
    return _read_export(
        spark, _resolve_table_path(spark, data_dir, entity.name), entity
    )


def _read_export(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.schema(entity.raw.schema).parquet(path)
    if path.endswith(".csv"):
        return read_csv(spark, path, entity.raw)
    raise ValueError(f"{path} is a typed table, but the exported text is needed")


def read_typed(
    spark: SparkSession, data_dir: str, *entities: Entity
) -> list[DataFrame]:
    """Read the given tables with their silver schemas."""

    def read_entity(entity: Entity) -> DataFrame:
        path = _resolve_table_path(spark, data_dir, entity.name)
        if path.endswith(entity.name):
            return read_folder(spark, path, entity.schema)
        return parse_timestamp_columns(_read_export(spark, path, entity), entity)

    return [read_entity(entity) for entity in entities]


def read_update_files(
    spark: SparkSession, path: str, entity: Entity = ORDERS
) -> DataFrame:
    """Read a batch of Parquet update files and parse their timestamps."""
    return parse_timestamp_columns(
        spark.read.schema(updates_schema(entity)).parquet(path), entity
    )


def stream_update_files(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Stream the Parquet update files that land in a folder and parse their timestamps."""
    return parse_timestamp_columns(
        spark.readStream.schema(updates_schema(entity)).parquet(folder), entity
    )


def read_updates(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read a table's update feed from the export folder."""
    return read_update_files(
        spark, export_path(data_dir, UPDATE_FEEDS[entity.name]), entity
    )


def read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order update feed from the export folder."""
    return read_updates(spark, data_dir, ORDERS)


def read_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed CSV records without parsing them."""
    return spark.read.schema(CSV_RECORDS_SCHEMA).parquet(
        export_path(data_dir, "csv_records")
    )
