"""Validate and parse landed CSV text that is already split into records, but not into fields.

Spark's CSV reader silently repairs stray quotes and pads short records. Each record is therefore
validated against a strict grammar first, and only well-formed records are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from ordermill.schemas import ITEMS, REVIEWS, Entity
from ordermill.sources.csv_files import cast_text_columns

HEADER = "header"
OK = "ok"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"
OUTCOMES = (HEADER, OK, MALFORMED, BAD_VALUE)
LANDED_ENTITIES = (ITEMS, REVIEWS)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:(?:"[^"]*+")++|[^",\r\n]*+)'
_POSITION = r"^[0-9]{1,9}\z"
_AMOUNT = r"^-?[0-9]{1,16}(?:\.[0-9]{1,2})?\z"


def _is_well_formed(entity: Entity) -> Column:
    record_pattern = ",".join([_FIELD] * len(entity.columns))
    return (col("entity") == entity.name) & col("csv_text").rlike(
        rf"^{record_pattern}\z"
    )


def _split_fields() -> Column:
    """Split a well-formed record into unquoted fields; empty fields become null."""

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(
            ~field.isin("", '""'), when(field.startswith('"'), inner).otherwise(field)
        )

    terminated = concat("csv_text", lit(","))
    return transform(regexp_extract_all(terminated, lit(f"({_FIELD}),")), unquote)


def _get_field(entity: Entity, name: str) -> Column:
    return get("fields", list(entity.columns).index(name))


def _is_valid_item() -> Column:
    def is_valid_amount(name: str) -> Column:
        return coalesce(_get_field(ITEMS, name).rlike(_AMOUNT), lit(True))

    has_item_id = coalesce(
        _get_field(ITEMS, "order_item_id").rlike(_POSITION), lit(False)
    )
    has_order_id = _get_field(ITEMS, "order_id").isNotNull()
    return (
        has_order_id
        & has_item_id
        & is_valid_amount("price")
        & is_valid_amount("freight_value")
    )


def classify_records(records_df: DataFrame) -> DataFrame:
    """Add each record's ``status``, one of ``OUTCOMES``, and its ``fields`` if it is well formed.

    A record of an unknown entity is malformed. An item is a ``bad_value`` if it lacks an order ID
    or a valid item ID, or if an amount is not a plain number with at most two decimal places.
    """
    is_well_formed = greatest(*(_is_well_formed(entity) for entity in LANDED_ENTITIES))
    status = (
        when(col("record_no") == 1, HEADER)
        .when(col("fields").isNull(), MALFORMED)
        .when((col("entity") == ITEMS.name) & ~_is_valid_item(), BAD_VALUE)
        .otherwise(OK)
    )
    parsed_df = records_df.withColumn("fields", when(is_well_formed, _split_fields()))
    return parsed_df.withColumn("status", status)


def get_accepted_rows(classified_df: DataFrame, entity: Entity) -> DataFrame:
    """Return an entity's valid records as typed rows, each with its ``record_id``."""
    valid_df = classified_df.filter(
        (col("entity") == entity.name) & (col("status") == OK)
    )
    raw_df = valid_df.select(
        "record_id", *(_get_field(entity, name).alias(name) for name in entity.columns)
    )
    return cast_text_columns(raw_df, entity)


def get_rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their source, original text and status."""
    return classified_df.filter(col("status").isin(MALFORMED, BAD_VALUE)).drop("fields")
