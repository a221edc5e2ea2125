"""Schemas and expected keys of the marketplace's exported tables.

Types are declared and never inferred. Inference costs a pass over the data, strips the leading
zeros of zip prefixes and lets one dirty value change the type of a whole column.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

MONEY = "decimal(18,2)"


@dataclass(frozen=True)
class Entity:
    """An exported table. ``key`` is its expected primary key, which the exports do not enforce."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()

    @property
    def time_columns(self) -> list[str]:
        """The columns that arrive as strings and are stored as timestamps."""
        return [name for name, dtype in self.columns.items() if dtype == "timestamp"]

    @property
    def schema(self) -> str:
        """The DDL schema of the typed table."""
        return _to_ddl(self.columns)

    @property
    def raw(self) -> Entity:
        """The entity as exported, with timestamp columns typed as strings."""
        return replace(
            self, columns={**self.columns, **dict.fromkeys(self.time_columns, "string")}
        )


def _to_ddl(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


ORDERS = Entity(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp",
        "order_approved_at": "timestamp",
        "order_delivered_carrier_date": "timestamp",
        "order_delivered_customer_date": "timestamp",
        "order_estimated_delivery_date": "timestamp",
    },
    key=("order_id",),
)

ITEMS = Entity(
    "order_items",
    {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp",
        "price": MONEY,
        "freight_value": MONEY,
    },
    key=("order_id", "order_item_id"),
)

PAYMENTS = Entity(
    "order_payments",
    {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": MONEY,
    },
    key=("order_id", "payment_sequential"),
)

REVIEWS = Entity(
    "order_reviews",
    {
        "review_id": "string",
        "order_id": "string",
        "review_score": "string",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp",
        "review_answer_timestamp": "timestamp",
    },
    key=("review_id",),
)

CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "string",
        "customer_city": "string",
        "customer_state": "string",
    },
    key=("customer_id",),
)

PRODUCTS = Entity(
    "products",
    {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    key=("product_id",),
)

SELLERS = Entity(
    "sellers",
    {
        "seller_id": "string",
        "seller_zip_code_prefix": "string",
        "seller_city": "string",
        "seller_state": "string",
    },
    key=("seller_id",),
)

GEOLOCATION = Entity(
    "geolocation",
    {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
)

ENTITIES = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, SELLERS, GEOLOCATION)
DETAILS = (ITEMS, PAYMENTS, REVIEWS)

# Update feed names by table. Each update is a complete new version of a row.
UPDATE_FEEDS = {
    ORDERS.name: "order_updates",
    ITEMS.name: "item_updates",
    PAYMENTS.name: "payment_updates",
    REVIEWS.name: "review_updates",
}

# Additional item and review files, split into records but not yet parsed.
CSV_RECORDS_SCHEMA = (
    "record_id bigint, entity string, file_name string, record_no int, csv_text string"
)


def updates_schema(entity: Entity) -> str:
    """Return an update feed's DDL. Orders are never deleted, so their feed has no change type."""
    change_type_ddl = "" if entity == ORDERS else "change_type string, "
    version_ddl = "update_id bigint, changed_at timestamp, landed_at timestamp"
    return f"{version_ddl}, {change_type_ddl}{entity.raw.schema}"
