"""Detect key skew before shuffling a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from ordermill.operators.joins import union_by_name

# A bucket is skewed if it exceeds this multiple of the mean size plus a margin for random noise.
_SKEW_FACTOR = 2
_NOISE_MARGIN_ROWS = 1_000
_MIN_BUCKETS = 64


def has_hot_key(df: DataFrame, key: str) -> bool:
    """Return whether shuffling by ``key`` would produce a skewed partition.

    This scans the key column and counts rows per hash bucket, so very little data is shuffled.
    """
    num_buckets = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
    )
    bucket_counts = df.groupBy(pmod(F.hash(key), num_buckets)).count()
    max_count, total = bucket_counts.agg(F.max("count"), F.sum("count")).first()
    return (
        bool(total)
        and max_count > _SKEW_FACTOR * total / num_buckets + _NOISE_MARGIN_ROWS
    )


def has_hot_order(*dfs: DataFrame) -> bool:
    """Return whether the ``order_id`` join key is skewed across the combined DataFrames."""
    return has_hot_key(union_by_name(df.select("order_id") for df in dfs), "order_id")
