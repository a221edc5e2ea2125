"""Stored running totals that apply each micro-batch's deltas exactly once.

Joins and distinct counts run on the micro-batch, where Spark can broadcast it and split skewed
keys. Neither optimisation is available in the streaming query itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from ordermill.operators.joins import union_by_name

LAST_BATCH = "last_batch"

_RUNNING_COUNT_COLUMN = "_rows_so_far"


def with_key_counts(stream: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union a stream with its running row count per key, for use in update output mode.

    Unlike ``dropDuplicates``, a count partially aggregates duplicate keys before the shuffle.
    """
    return union_by_name(
        [stream, stream.groupBy(*key_cols).agg(count("*").alias(_RUNNING_COUNT_COLUMN))]
    )


def summarize_batch_keys(
    batch: DataFrame, key_cols: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate a ``with_key_counts`` batch by key, with ``arrived`` (row count) and ``is_new``."""
    row_count = count_if(col(_RUNNING_COUNT_COLUMN).isNull())
    is_new = row_count == F.max(_RUNNING_COUNT_COLUMN)
    return batch.groupBy(*key_cols).agg(
        row_count.alias("arrived"), is_new.alias("is_new"), *measures
    )


def apply_deltas_idempotent(
    existing: DataFrame, deltas: DataFrame, key_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Add a batch's ``deltas`` to the ``existing`` totals. Key matching is null-safe.

    Each row records the last batch applied to it, so a replay does not double count rows that an
    earlier attempt already wrote.
    """
    is_existing = col(LAST_BATCH).isNotNull()
    is_replay = F.max(LAST_BATCH) == batch_id
    totals = [
        when(is_replay, F.sum(when(is_existing, col(name))))
        .otherwise(F.sum(name))
        .alias(name)
        for name in deltas.columns
        if name not in key_cols
    ]
    updated = union_by_name([existing, deltas]).groupBy(*key_cols).agg(*totals)
    return updated.withColumn(LAST_BATCH, lit(batch_id))
