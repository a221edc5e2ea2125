"""Conform the order fact table to a declared schema and primary key, for tools that need a key."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.operators.joins import lookup_join
from ordermill.schemas import MONEY
from ordermill.sources.scratch import cached
from ordermill.sources.tables import Table, TableSpec, conform_to_schema
from ordermill.sources.warehouse import Warehouse

KEYED_FACT_ORDERS = TableSpec(
    "fact_orders_keyed",
    "order_id string, customer_id string, purchase_date date, total_items int, seller_count int, "
    f"items_total {MONEY}, freight_total {MONEY}, payment_total {MONEY}, delivered_on_time int",
    primary_key=("order_id",),
)
REJECTED_FACT_ORDERS = replace(
    KEYED_FACT_ORDERS, name="fact_orders_rejects", primary_key=()
)


def conform_fact_orders(warehouse: Warehouse, fact_orders: DataFrame) -> Table:
    """Load one row per order into the keyed fact table and return that table.

    Exact duplicates are dropped. If an order still has multiple rows, the conflict is left
    unresolved and all of them are written to the rejects table.
    """
    target = warehouse.declare(KEYED_FACT_ORDERS)
    rejects = warehouse.declare(REJECTED_FACT_ORDERS)
    with cached(
        conform_to_schema(fact_orders, target.schema).distinct()
    ) as deduplicated:
        conflicts = deduplicated.groupBy("order_id").count().filter(col("count") > 1)
        rejects.overwrite(lookup_join(deduplicated, conflicts, "order_id", "left_semi"))
        rejected_ids = rejects.read().select("order_id").distinct()
        target.overwrite(
            lookup_join(deduplicated, rejected_ids, "order_id", "left_anti")
        )
    return target
