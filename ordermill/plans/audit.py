"""Detect and repair drift between stored KPIs and their source data.

Tables that are rebuilt incrementally go stale when a correction affects a day that is not rebuilt.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.types import DoubleType, StructField

from ordermill.operators.days import collect_distinct_days
from ordermill.operators.joins import union_by_name
from ordermill.plans.kpi_tables import compute_all_kpis, rebuild_kpis_for_days
from ordermill.sources.tables import Table
from ordermill.sources.warehouse import Warehouse

# Relative tolerance for floating-point differences caused by summation order.
_FLOAT_TOLERANCE = 1e-9


def kpi_drift(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, reviews: DataFrame | None
) -> DataFrame:
    """Count the rows that differ between stored and recomputed KPIs, per table and day.

    ``missing_rows`` are expected but not stored, ``surplus_rows`` are stored but not expected,
    and ``changed_rows`` have mismatched values. Up-to-date tables produce no rows.
    """
    expected = compute_all_kpis(orders, items, reviews)
    return union_by_name(
        _detect_table_drift(warehouse.declare(spec), df)
        for spec, df in expected.items()
    )


def repair_kpis(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, reviews: DataFrame | None
) -> set[str]:
    """Rebuild KPIs for the days flagged by ``kpi_drift`` and return those days."""
    days = collect_distinct_days(
        kpi_drift(warehouse, orders, items, reviews), col("date_key")
    )
    if days:
        rebuild_kpis_for_days(
            warehouse, orders, items, reviews, days, keep_empty_days=False
        )
    return days


def _detect_table_drift(table: Table, expected: DataFrame) -> DataFrame:
    key = list(table.spec.primary_key)
    measures = [field for field in table.schema if field.name not in key]
    values = struct(*(field.name for field in measures))
    stored = table.read().select(*key, values.alias("stored"))
    joined = stored.join(expected.select(*key, values.alias("fresh")), key, "full")

    is_missing = col("stored").isNull()
    is_surplus = col("fresh").isNull()
    values_match = reduce(operator.and_, map(_measure_matches, measures))
    return (
        joined.filter(is_missing | is_surplus | ~values_match)
        .groupBy(lit(table.spec.name).alias("table_name"), "date_key")
        .agg(
            count_if(is_missing).alias("missing_rows"),
            count_if(is_surplus).alias("surplus_rows"),
            count_if(~is_missing & ~is_surplus).alias("changed_rows"),
        )
    )


def _measure_matches(measure: StructField) -> Column:
    stored, expected = (col(side)[measure.name] for side in ("stored", "fresh"))
    if measure.dataType != DoubleType():
        return stored.eqNullSafe(expected)
    is_close = F.abs(stored - expected) <= _FLOAT_TOLERANCE * F.abs(expected)
    return stored.eqNullSafe(expected) | is_close.eqNullSafe(True)
