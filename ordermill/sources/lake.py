"""Read and write the Parquet folders of the silver and gold layers.

Rows are always written to a hidden staging folder first, and moved into place only once the whole
job has succeeded. A failed job therefore leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ordermill.session import session_defaults
from ordermill.sources import folders

_CODEC_SETTING = "spark.sql.parquet.compression.codec"

# Partitions with more files than this, on average, are compacted when they are next written.
_FILES_PER_PARTITION = 8


def read_folder(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Read a Parquet folder, including its partition column if it is partitioned.

    Passing ``schema`` skips the inference job and puts the partition column in its declared
    position. Otherwise the schema is inferred from one file, or from all files if ``merged``.
    """
    with listing_by_core(spark):
        if schema is None:
            df = spark.read.parquet(path, mergeSchema=merged)
            # If only the null partition exists, Spark cannot infer the partition column's type.
            void_columns = [name for name, dtype in df.dtypes if dtype == "void"]
            return df.withColumns(
                {name: df[name].cast("date") for name in void_columns}
            )
        read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return spark.read.schema(read_schema).parquet(path).select(*read_schema.names)


@contextmanager
def listing_by_core(spark: SparkSession) -> Iterator[None]:
    """Run partition discovery with one task per core instead of Spark's one per folder."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with session_defaults(
        spark, {conf_key: str(spark.sparkContext.defaultParallelism)}
    ):
        yield


def write_folder(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite the table in a Parquet folder. ``rows`` may be read from the same table."""
    spark = rows.sparkSession
    with folders.staging_beside(spark, path) as staging_path:
        _write(rows, staging_path, partition_by)
        has_partitions = folders.glob_exists(spark, f"{staging_path}/{partition_by}=*")
        # An empty overwrite truncates the table. If there are no partitions, it also leaves an
        # empty file, so readers can infer the schema even when the new data has no rows.
        rows.limit(0).write.option("partitionOverwriteMode", "static").parquet(
            path, mode="overwrite", partitionBy=partition_by if has_partitions else None
        )
        folders.move_contents(spark, staging_path, path)


def append_idempotent(
    rows: DataFrame, path: str, load_id: str, partition_by: str | None = None
) -> None:
    """Append ``rows`` to a Parquet folder. Reusing a ``load_id`` only completes that load."""
    staging_path = f"{path}/_loads/{load_id}"
    if not folders.exists(rows.sparkSession, f"{staging_path}/_complete"):
        _write(rows, staging_path, partition_by)
        folders.make_folder(rows.sparkSession, f"{staging_path}/_complete")
    folders.move_contents(rows.sparkSession, staging_path, path)


def overwrite_dynamic_partitions(rows: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite the partitions present in ``rows``; Spark stages them until the job succeeds."""
    writer = _create_writer(rows).option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def _create_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer with the session's codec or zstd; Snappy barely compresses random IDs."""
    return rows.write.option(
        "compression", rows.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    )


def _write(rows: DataFrame, path: str, partition_by: str | None) -> None:
    if partition_by is None:
        _create_writer(rows).parquet(path, mode="overwrite")
        return
    with clustered(rows, partition_by) as clustered_df:
        writer = _create_writer(clustered_df).option("partitionOverwriteMode", "static")
        writer.parquet(path, mode="overwrite", partitionBy=partition_by)


def is_compactly_partitioned_by(df: DataFrame, partition_by: str) -> bool:
    """Return whether the input files are partitioned by the column and need no compaction."""
    parent_dirs = [path.split("/")[-2] for path in df.inputFiles()]
    is_partitioned = all(
        parent_dir.startswith(f"{partition_by}=") for parent_dir in parent_dirs
    )
    return is_partitioned and len(parent_dirs) <= _FILES_PER_PARTITION * len(
        set(parent_dirs)
    )


@contextmanager
def clustered(
    rows: DataFrame, partition_by: str, in_place: bool = False
) -> Iterator[DataFrame]:
    """Yield ``rows`` clustered for a partitioned write, which must run inside the context.

    Rebalancing gives a small partition one file and spreads a large one over many tasks. Opening
    files is the main cost of a small write, so small writes stay spread over all cores too.
    Set ``in_place`` to skip the shuffle for rows that satisfy ``is_compactly_partitioned_by``.
    """
    parallelism_conf = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    with session_defaults(rows.sparkSession, parallelism_conf):
        yield rows if in_place else rows.hint("rebalance", partition_by)
