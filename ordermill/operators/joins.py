"""Skew-tolerant joins and unions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_KEY_HASH = "_key_hash"
# Bloom filter size in bits, which limits the bitmap to 2 ** 22 rows of two longs.
_SIEVE_BITS = 1 << 28


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    skewed: bool = True,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup ``table`` with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition across tasks only if both sides of the
    join come directly from a shuffle. A table just aggregated by the join key keeps its
    partitioning instead, so one task would get every row of the hot key. Adding the key's hash to
    the join keys forces a shuffle of the lookup side. Spark still broadcasts that side if it is
    small enough. With ``skewed=False``, the join uses the key alone, so either side can keep its
    partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hash_cols = {_KEY_HASH: F.hash(*keys)} if skewed else {}
    left, right = (side.withColumns(hash_cols) for side in (rows, table))
    joined = left.join(right, [*keys, *hash_cols], how)
    lookup_cols = [name for name in joined.columns if name not in left.columns]
    return joined.select(*rows.columns, *lookup_cols)


def sift(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may be in ``keys``, or the remaining rows with ``left_anti``.

    The keys may be too large to broadcast, so this broadcasts a fixed-size, single-hash Bloom
    filter and applies it during the scan, without shuffling ``rows``. The false positive rate is
    about 0.4% per million ``keys``, and all rows of a false positive key pass the filter.
    """
    bit_index = pmod(xxhash64(*on), _SIEVE_BITS)
    word_index = shiftright(bit_index, 6)
    mask = call_function("shiftleft", lit(1).cast("long"), (bit_index % 64).cast("int"))
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return rows.join(broadcast(bloom_filter), might_contain, how)


def matching(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi-join a large table to ``keys``, applying a Bloom filter first to reduce the shuffle."""
    return lookup_join(
        sift(rows, keys, on), keys.select(*on).distinct(), on, "left_semi"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames with one row per ``key`` in a single shuffle. Null keys match."""
    unioned = union_by_name(dfs)
    value_cols = [name for name in unioned.columns if name != key]
    return unioned.groupBy(key).agg(*(F.max(name).alias(name) for name in value_cols))
