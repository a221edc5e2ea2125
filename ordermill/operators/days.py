"""Date filters and time series helpers.

The number of distinct days is bounded regardless of data volume, so they can safely be collected
to the driver and inlined in a filter for partition pruning. Days are ``yyyy-MM-dd`` strings, and
``None`` represents a null date.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lead,
    sequence,
    when,
)

from ordermill.functions.orders import purchase_day

Days = Collection[str | None]


def checked_day(day: str) -> str:
    """Return ``day`` if it is a valid ``yyyy-MM-dd`` date; otherwise raise ``ValueError``."""
    if datetime.date.fromisoformat(day).isoformat() != day:
        raise ValueError(f"expected a day as yyyy-MM-dd, got {day!r}")
    return day


def day_range(first_day: str, last_day: str) -> list[str]:
    """Return the days from ``first_day`` to ``last_day``, inclusive."""
    first, last = (
        datetime.date.fromisoformat(checked_day(day)) for day in (first_day, last_day)
    )
    if last < first:
        raise ValueError(f"{last_day} is before {first_day}")
    return [
        str(first + datetime.timedelta(offset))
        for offset in range((last - first).days + 1)
    ]


def collect_distinct_days(df: DataFrame, day: Column) -> set[str | None]:
    """Collect the distinct values of ``day`` to the driver as strings."""
    return {row[0] for row in df.select(day.cast("string")).distinct().collect()}


def _to_date_literals(days: Days) -> str:
    return ", ".join(f"DATE'{day}'" for day in sorted(set(days) - {None}))


def with_day_flag(df: DataFrame, name: str, day: Column, days: Days) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``day`` is in ``days``."""
    literals = _to_date_literals(days)
    predicates = [
        f"({name} IS NOT NULL AND {name} IN ({literals}))" if literals else "false"
    ]
    if None in days:
        predicates.append(f"{name} IS NULL")
    return df.withColumn(name, day).withColumn(name, expr(" OR ".join(predicates)))


def filter_to_days(df: DataFrame, day: Column, days: Days) -> DataFrame:
    """Return the rows whose ``day`` is in ``days``."""
    return with_day_flag(df, "_listed", day, days).filter("_listed").drop("_listed")


def exclude_days(df: DataFrame, day: Column, days: Days) -> DataFrame:
    """Return the rows whose ``day`` is not in ``days``."""
    return with_day_flag(df, "_listed", day, days).filter("NOT _listed").drop("_listed")


def stored_purchase_day(orders: DataFrame) -> Column:
    """Return the purchase day, using ``purchase_date`` if present to allow partition pruning."""
    return col("purchase_date") if "purchase_date" in orders.columns else purchase_day()


def filter_by_purchase_days(orders: DataFrame, days: Days) -> DataFrame:
    """Return the orders placed on any of ``days``."""
    return filter_to_days(orders, stored_purchase_day(orders), days)


def build_day_table(spark: SparkSession, days: Days, column: str) -> DataFrame:
    """Build a DataFrame with one row per distinct non-null day in ``days``."""
    return spark.sql(
        f"SELECT explode(CAST(array({_to_date_literals(days)}) AS ARRAY<DATE>)) AS {column}"
    )


def fill_series_gaps(
    df: DataFrame,
    period_col: str,
    series_keys: Sequence[str] = (),
    last: str | None = None,
) -> DataFrame:
    """Zero-fill the missing periods (days or month numbers) in each time series.

    Each series ends at its maximum ``period_col``, or at the value of column ``last`` if given.
    """
    next_period = lead(period_col).over(
        Window.partitionBy(*series_keys).orderBy(period_col)
    )
    filled = df.withColumn(
        "_until", coalesce(next_period - 1, col(last or period_col))
    ).withColumn("_step", explode(sequence(period_col, "_until")))
    measures = [
        name for name in df.columns if name not in (period_col, last, *series_keys)
    ]
    is_original = col("_step") == col(period_col)
    return filled.select(
        *series_keys,
        col("_step").alias(period_col),
        *(when(is_original, col(name)).otherwise(0).alias(name) for name in measures),
    )


def sort_by_day(df: DataFrame, column: str) -> DataFrame:
    """Sort by a date column in ascending order, with nulls last."""
    return df.orderBy(asc_nulls_last(column))
