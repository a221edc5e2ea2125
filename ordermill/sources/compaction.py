"""Compact the small files that repeated appends leave in a day-partitioned Parquet folder."""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    spark_partition_id,
)

from ordermill.operators.days import filter_to_days
from ordermill.sources.lake import (
    listing_by_core,
    overwrite_dynamic_partitions,
    read_folder,
)

TARGET_FILE_BYTES = 128 << 20


class _CompactionTarget(NamedTuple):
    day: str | None
    files: int


def get_daily_file_stats(spark: SparkSession, path: str, day_column: str) -> DataFrame:
    """Return each day's number of data ``files`` and total ``bytes``, using only file metadata."""
    with listing_by_core(spark):
        files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    day_value = regexp_extract("path", rf"/\Q{day_column}\E=([^/]+)/[^/]+$", 1)
    by_day = files_df.filter(day_value != "").groupBy(
        day_value.try_cast("date").alias(day_column)
    )
    return by_day.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact_daily_partitions(
    spark: SparkSession,
    path: str,
    day_column: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[str | None]:
    """Compact partitions with more files than their size requires, and return their days.

    Rows are unchanged, and a failed job modifies no files. Compacted files take less space than
    their inputs, so a large partition may need a second pass; afterwards another call is a no-op.
    The table must have no concurrent writers.
    """
    completed: set[_CompactionTarget] = set()
    while (
        rewrites := _plan_compaction(spark, path, day_column, target_bytes) - completed
    ):
        _rewrite_partitions(spark, path, day_column, rewrites)
        completed |= rewrites
    return {rewrite.day for rewrite in completed}


def _plan_compaction(
    spark: SparkSession, path: str, day_column: str, target_bytes: int
) -> set[_CompactionTarget]:
    return {
        _CompactionTarget(day and day.isoformat(), target_file_count)
        for day, file_count, total_bytes in get_daily_file_stats(
            spark, path, day_column
        ).collect()
        if file_count > (target_file_count := math.ceil(total_bytes / target_bytes))
    }


def _rewrite_partitions(
    spark: SparkSession, path: str, day_column: str, rewrites: set[_CompactionTarget]
) -> None:
    """Rewrite with one task per output file, assigning rows round-robin to spread duplicates."""
    days, file_counts = zip(*rewrites, strict=True)

    def lookup_by_day(values: Iterable[int]) -> Column:
        day_map = map_from_arrays(lit([day or "" for day in days]), lit(list(values)))
        return day_map[coalesce(col(day_column).cast("string"), lit(""))]

    file_index = pmod(
        monotonically_increasing_id() + spark_partition_id(), lookup_by_day(file_counts)
    )
    task_id = (
        lookup_by_day(accumulate(file_counts[:-1], initial=0)) + file_index
    ).cast("int")
    df = filter_to_days(read_folder(spark, path, merged=True), col(day_column), days)
    repartitioned_df = df.withColumn("_task", task_id).repartitionById(
        sum(file_counts), "_task"
    )
    overwrite_dynamic_partitions(repartitioned_df.drop("_task"), path, day_column)
