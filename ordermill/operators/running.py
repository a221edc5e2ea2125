"""Running sums, ranks, minimums and maximums over groups of any size.

A window function sorts each group in a single task. This module range-partitions the rows into
slices instead, so a large group spans many slices. The window is evaluated within each slice, and
the result is combined with the group's partial aggregates from the other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from ordermill.sources.scratch import materialize

_SLICE = "_slice"


class Frame(Enum):
    """Row-based window frame bounds for a running aggregate."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over a window frame, with a ``combine`` function to merge partial results."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str
    frame: Frame


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


def running_sum(value: Column | str, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Define a sum of ``value`` over the frame; null if the frame has no non-null values."""
    return RunningAggregate(F.sum, _null_safe_add, value, frame)


def running_count(frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Define a row count over the frame; by default this is the 1-based row number."""
    return running_sum(lit(1), frame)


def running_max(value: Column | str, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Define a maximum of ``value`` over the frame."""
    return RunningAggregate(F.max, greatest, value, frame)


def running_min(value: Column | str, frame: Frame = Frame.THROUGH) -> RunningAggregate:
    """Define a minimum of ``value`` over the frame."""
    return RunningAggregate(F.min, least, value, frame)


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
    skewed: bool = True,
) -> DataFrame:
    """Add running aggregates per group. ``order_by`` must be unique within each group.

    Range partitioning costs a second shuffle and a materialized copy. Callers that have ruled out
    skew with ``has_hot_key`` can pass ``skewed=False`` to use a plain window instead.
    """
    if not skewed:
        return _with_window_aggregates(df, group_by, order_by, columns)

    # Range bounds are sampled, so materialize to ensure both consumers see the same slices.
    partitioned = df.repartitionByRange(*group_by, *order_by)
    sliced = materialize(partitioned.withColumn(_SLICE, spark_partition_id()), "slices")
    local_aggs = _with_window_aggregates(sliced, [_SLICE, *group_by], order_by, columns)
    other_aggs = broadcast(_aggregate_other_slices(sliced, group_by, columns))
    join_condition = [
        col(key).eqNullSafe(col(f"other.{key}")) for key in (_SLICE, *group_by)
    ]
    return local_aggs.join(other_aggs, join_condition, "left").select(
        *df.columns,
        *(
            spec.combine(col(name), col(f"other.{name}")).alias(name)
            for name, spec in columns.items()
        ),
    )


def _with_window_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumns(
        {
            name: spec.aggregate(spec.value).over(window.rowsBetween(*spec.frame.value))
            for name, spec in columns.items()
        }
    )


def _aggregate_other_slices(
    sliced: DataFrame, group_by: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    """For each slice and group, aggregate the other slices in the frame into the struct ``other``.

    Only the first and last groups of a slice can cross its boundaries, so the result has at most
    two rows per slice and is safe to broadcast.
    """
    partial_aggs = sliced.groupBy(_SLICE, *group_by).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )
    window = Window.partitionBy(*group_by)
    preceding = window.orderBy(_SLICE).rowsBetween(*Frame.BEFORE.value)
    following = window.orderBy(desc(_SLICE)).rowsBetween(*Frame.BEFORE.value)

    def merge_partials(name: str, spec: RunningAggregate) -> Column:
        preceding_agg = spec.aggregate(name).over(preceding)
        if spec.frame is Frame.WHOLE:
            return spec.combine(preceding_agg, spec.aggregate(name).over(following))
        return preceding_agg

    merged = [merge_partials(name, spec).alias(name) for name, spec in columns.items()]
    return (
        partial_aggs.select(
            _SLICE, *group_by, *merged, count("*").over(window).alias("_pieces")
        )
        .filter(col("_pieces") > 1)
        .select(struct(_SLICE, *group_by, *columns).alias("other"))
    )
