"""Column profiling. Each table is scanned once, regardless of how many columns it has."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from ordermill.functions.numbers import divide_or_null
from ordermill.functions.times import parse_time
from ordermill.schemas import Entity


def measure_columns(
    df: DataFrame, aggs_by_column: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row of aggregates per ``column_name``. Aliases must match across columns."""
    column_structs = [
        struct(lit(name).alias("column_name"), *aggregates)
        for name, aggregates in aggs_by_column.items()
    ]
    return df.agg(array(*column_structs).alias("measured")).select(inline("measured"))


def _profile_columns(
    df: DataFrame, entity: Entity, extra_aggs: Mapping[str, Sequence[str]]
) -> DataFrame:
    aggs_by_column = {
        name: [
            expr(sql)
            for sql in (
                "count(*) AS row_count",
                f"count_if({name} IS NULL) AS null_count",
                *exprs,
            )
        ]
        for name, exprs in extra_aggs.items()
    }
    return measure_columns(df, aggs_by_column).select(
        lit(entity.name).alias("table_name"), "*"
    )


def stored_profile(table: DataFrame, entity: Entity) -> DataFrame:
    """Return each column's row count, null count and total string length, to detect data loss."""

    def total_chars_sql(name: str, dtype: str) -> str:
        total = (
            f"coalesce(sum(length({name})), 0)" if dtype == "string" else "bigint(null)"
        )
        return f"{total} AS total_chars"

    extra_aggs = {
        name: [total_chars_sql(name, dtype)] for name, dtype in entity.columns.items()
    }
    return _profile_columns(table, entity, extra_aggs)


def null_rates(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Count null, blank and unparseable values per export column. The counts do not overlap."""

    def missing_counts_sql(name: str, dtype: str) -> list[str]:
        is_blank = f"trim({name}) = ''" if dtype in ("string", "timestamp") else "false"
        is_unparseable = (
            f"NOT {is_blank} AND parsed_{name} IS NULL"
            if dtype == "timestamp"
            else "false"
        )
        return [
            f"count_if({is_blank}) AS blank_count",
            f"count_if({is_unparseable}) AS unreadable_count",
        ]

    parsed_df = raw_df.withColumns(
        {f"parsed_{name}": parse_time(name) for name in entity.time_columns}
    )
    extra_aggs = {
        name: missing_counts_sql(name, dtype) for name, dtype in entity.columns.items()
    }
    missing_count = expr("null_count + blank_count + unreadable_count")
    return _profile_columns(parsed_df, entity, extra_aggs).withColumn(
        "missing_rate", divide_or_null(missing_count, "row_count")
    )
