"""Exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from ordermill.operators.running import Frame, running_sum, with_running_aggregates


def compute_cumulative_counts(
    df: DataFrame, group_by: Sequence[str], value_col: str, skewed: bool = True
) -> DataFrame:
    """Return the frequency (``equal``), cumulative frequency (``at_most``) and group total
    (``value_count``) for each group and distinct non-null value.
    """
    grouped = df.filter(col(value_col).isNotNull()).groupBy(*group_by, value_col)
    return with_running_aggregates(
        grouped.agg(count("*").alias("equal")),
        group_by,
        [value_col],
        {
            "at_most": running_sum("equal"),
            "value_count": running_sum("equal", Frame.WHOLE),
        },
        skewed,
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    skewed: bool = True,
) -> DataFrame:
    """Return each group's ``value_count`` and one column per named quantile.

    Matches Spark's ``percentile`` (linear interpolation at position ``quantile * (n - 1)`` of the
    sorted values), but avoids holding all distinct values of a group in memory.
    See ``with_running_aggregates`` for ``skewed``.
    """

    def value_at(position: Column) -> Column:
        return F.min(when(col("at_most") > position, col(value_col)))

    def percentile(quantile: float) -> Column:
        position = (col("value_count") - 1) * quantile
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return (
        compute_cumulative_counts(df, group_by, value_col, skewed)
        .groupBy(*group_by)
        .agg(
            F.max("value_count").alias("value_count"),
            *(percentile(quantile).alias(name) for name, quantile in quantiles.items()),
        )
    )
