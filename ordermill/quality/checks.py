"""Primary key, value range and referential integrity checks for the exports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from ordermill.functions.numbers import divide_or_null
from ordermill.functions.orders import ORDER_STATUSES
from ordermill.functions.places import is_latitude, is_longitude
from ordermill.functions.scores import STAR_SCORES
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.quality.profile import measure_columns
from ordermill.schemas import ENTITIES, Entity
from ordermill.sources.scratch import materialize

Rule = Callable[[Column], Column]

# The allowed values, by table and column.
VALUE_RULES: dict[str, dict[str, Rule]] = {
    "orders": {"order_status": lambda status: status.isin(*ORDER_STATUSES)},
    "order_items": {
        "price": lambda price: price > 0,
        "freight_value": lambda cost: cost >= 0,
    },
    "order_payments": {
        "payment_value": lambda amount: amount >= 0,
        "payment_installments": lambda count: count >= 1,
    },
    "order_reviews": {"review_score": lambda score: score.isin(*STAR_SCORES)},
    "products": {
        "product_weight_g": lambda grams: (grams > 0) & (grams < float("inf"))
    },
    "geolocation": {"geolocation_lat": is_latitude, "geolocation_lng": is_longitude},
}


class ColumnRef(NamedTuple):
    """A reference to a table column."""

    table: str
    column: str


# Maps each parent key to the foreign keys that reference it.
FOREIGN_KEYS: dict[ColumnRef, list[ColumnRef]] = {
    ColumnRef("orders", "order_id"): [
        ColumnRef("order_items", "order_id"),
        ColumnRef("order_payments", "order_id"),
        ColumnRef("order_reviews", "order_id"),
    ],
    ColumnRef("customers", "customer_id"): [ColumnRef("orders", "customer_id")],
    ColumnRef("products", "product_id"): [ColumnRef("order_items", "product_id")],
    ColumnRef("sellers", "seller_id"): [ColumnRef("order_items", "seller_id")],
    ColumnRef("geolocation", "geolocation_zip_code_prefix"): [
        ColumnRef("customers", "customer_zip_code_prefix"),
        ColumnRef("sellers", "seller_zip_code_prefix"),
    ],
}


def key_problems(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return keys that contain a null or are shared by duplicate or conflicting rows.

    Most keys are valid, so the first pass shuffles only their 8-byte hashes. Full rows are then
    compared only for candidate hashes, which also removes false positives from hash collisions.
    """
    key_cols = ("table_name", "key_id", "key_seq")
    keyed_entities = [
        entity for entity in ENTITIES if entity.key and entity.name in tables
    ]
    keyed_df = union_by_name(
        _select_key_columns(tables[entity.name], entity) for entity in keyed_entities
    )
    hashed_df = keyed_df.withColumn("key_hash", xxhash64(*key_cols))
    candidate_hashes = (
        hashed_df.groupBy("key_hash")
        .agg(((F.count("*") > 1) | bool_or("is_null_key")).alias("is_suspect"))
        .filter("is_suspect")
    )
    violation_type = (
        when(col("is_null_key"), "null_key")
        .when(col("distinct_rows") > 1, "conflict")
        .when(col("row_count") > 1, "repeated_row")
    )
    return (
        lookup_join(
            hashed_df,
            materialize(candidate_hashes, "suspect-keys"),
            "key_hash",
            "left_semi",
        )
        .groupBy(*keyed_df.columns)
        .count()
        .groupBy(*key_cols, "is_null_key")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .select(
            *key_cols, "row_count", "distinct_rows", violation_type.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def _select_key_columns(df: DataFrame, entity: Entity) -> DataFrame:
    id_col, *seq_cols = entity.key
    return df.selectExpr(
        f"'{entity.name}' AS table_name",
        f"{id_col} AS key_id",
        f"{seq_cols[0] if seq_cols else 'int(null)'} AS key_seq",
        " OR ".join(f"{key_col} IS NULL" for key_col in entity.key) + " AS is_null_key",
        "*",
    )


def value_ranges(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Count the non-null values in each column that violate its rule."""
    aggs_by_column = {
        name: [
            F.count(name).alias("checked_rows"),
            count_if(~is_valid(col(name))).alias("failed_rows"),
        ]
        for name, is_valid in rules.items()
    }
    return measure_columns(df, aggs_by_column).withColumns(
        {
            "failure_rate": divide_or_null("failed_rows", "checked_rows"),
            "passed": col("failed_rows") == 0,
        }
    )


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``FOREIGN_KEYS`` values missing from their parent table, with their row counts."""
    return union_by_name(
        _find_orphans_for_parent(tables, parent, children)
        for parent, children in FOREIGN_KEYS.items()
    )


def _find_orphans_for_parent(
    tables: Mapping[str, DataFrame], parent: ColumnRef, children: list[ColumnRef]
) -> DataFrame:
    """Find orphan keys for all child columns in one shuffle, so the parent is read only once."""
    column_refs = [parent, *children]
    key_values = union_by_name(
        tables[table].select(
            col(column).alias("missing_value"), lit(index).alias("field")
        )
        for index, (table, column) in enumerate(column_refs)
    )
    child_counts = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            "missing_value",
            count_if(col("field") == index).alias("row_count"),
        )
        for index, (table, column) in enumerate(children, start=1)
    ]
    return (
        key_values.filter(col("missing_value").isNotNull())
        .groupBy("missing_value")
        .agg(
            bool_or(col("field") == 0).alias("known"),
            array(*child_counts).alias("counts"),
        )
        .filter(~col("known"))
        .select(inline("counts"))
        .filter(col("row_count") > 0)
    )
