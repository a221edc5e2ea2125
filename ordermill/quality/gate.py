"""One verdict on the exports, so that a scheduler can hold back a load that is too dirty."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from ordermill.functions.numbers import zero_if_null, divide_or_zero
from ordermill.operators.joins import union_by_name
from ordermill.quality import checks
from ordermill.quality.profile import null_rates
from ordermill.schemas import ENTITIES
from ordermill.sources.scratch import materialize

OVERALL = "overall"

# Per kind of check, the share of the checked rows that may fail it.
TOLERANCES = {"required": 0.05, "range": 0.05, "key": 0.05, "link": 0.10}

# The columns without which a row drops out of the KPIs, by table.
REQUIRED_COLUMNS = {
    "orders": ("customer_id", "order_status", "order_purchase_timestamp"),
    "order_items": ("seller_id", "price"),
    "order_payments": ("payment_value",),
    "order_reviews": ("review_score", "review_creation_date"),
}


def run_quality_gate(
    tables: Mapping[str, DataFrame], tolerances: Mapping[str, float] | None = None
) -> DataFrame:
    """One row per check of the raw ``tables``: how many rows fail it, and whether it ``passed``.

    ``tolerances`` overrides some of ``TOLERANCES``. Checks of a whole table have no
    ``column_name``. No table may be empty, as that is what a lost export looks like. The row
    ``overall`` counts the checks and those that failed, and passes only if all of them do.
    """
    allowed = {**TOLERANCES, **(tolerances or {})}
    if unknown := allowed.keys() - TOLERANCES.keys():
        raise ValueError(f"unknown checks: {', '.join(sorted(unknown))}")
    counts = {
        "required": _check_required_columns,
        "range": _check_ranges,
        "key": _keys,
        "link": _check_foreign_keys,
    }
    counts, allowed = counts | {"not_empty": _count_table_rows}, allowed | {
        "not_empty": 0.0
    }
    is_lost = (col("check_name") == "not_empty") & (col("checked_rows") == 0)
    verdicts = (
        union_by_name(
            count(tables).withColumns(
                {"check_name": lit(name), "share": lit(allowed[name])}
            )
            for name, count in counts.items()
        )
        .groupBy("check_name", "table_name", "column_name")
        .agg(
            F.sum("checked_rows").alias("checked_rows"),
            zero_if_null(F.sum("failed_rows")).alias("failed_rows"),
            divide_or_zero(F.sum("failed_rows"), F.sum("checked_rows")).alias(
                "failure_rate"
            ),
            F.max("share").cast("double").alias("tolerance"),
        )
        .withColumn("passed", (col("failure_rate") <= col("tolerance")) & ~is_lost)
    )
    verdicts = materialize(verdicts, "verdicts")
    failed = count_if(~col("passed"))
    overall = verdicts.select(
        lit(OVERALL).alias("check_name"),
        F.count("*").alias("checked_rows"),
        failed.alias("failed_rows"),
        divide_or_zero(failed, F.count("*")).alias("failure_rate"),
        lit(0.0).alias("tolerance"),
        (failed == 0).alias("passed"),
    )
    return union_by_name([verdicts, overall])


def _count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        rows.select(lit(name).alias("table_name"), F.count("*").alias("checked_rows"))
        for name, rows in tables.items()
    )


def _check_required_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    narrowed = [
        replace(entity, columns={name: entity.columns[name] for name in required})
        for entity in ENTITIES
        if (required := REQUIRED_COLUMNS.get(entity.name))
    ]
    missing = expr("null_count + blank_count + unreadable_count")
    gaps = union_by_name(null_rates(tables[entity.name], entity) for entity in narrowed)
    return gaps.withColumns({"checked_rows": col("row_count"), "failed_rows": missing})


def _check_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_by_name(
        checks.value_ranges(tables[name], rules).withColumn("table_name", lit(name))
        for name, rules in checks.VALUE_RULES.items()
    )


def _keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    keyed = [(entity.name, None) for entity in ENTITIES if entity.key]
    return _union_with_row_counts(checks.key_problems(tables), tables, keyed)


def _check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    children = [
        child for children in checks.FOREIGN_KEYS.values() for child in children
    ]
    return _union_with_row_counts(checks.find_orphan_keys(tables), tables, children)


def _union_with_row_counts(
    findings: DataFrame,
    tables: Mapping[str, DataFrame],
    checked: Iterable[tuple[str, str | None]],
) -> DataFrame:
    """The ``findings`` as failed rows, and a row with the table's size for everything checked."""
    sizes = [
        tables[table].select(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            F.count("*").alias("checked_rows"),
        )
        for table, column in checked
    ]
    return union_by_name(
        [*sizes, findings.withColumnRenamed("row_count", "failed_rows")]
    )
