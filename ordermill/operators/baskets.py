"""Operators for baskets (the distinct products of an order) and product co-occurrence.

Pair generation is quadratic in basket size, so a single bulk order can fail a job. Each product's
largest basket is therefore excluded from pairing if it is a bulk basket. Callers add that basket's
contribution back with a lookup join, which keeps the results exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

# Baskets with more products than this count as bulk. The threshold does not affect results.
BULK_BASKET_SIZE = 256


def build_basket_members(
    items: DataFrame, bulk_size: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Return one row per order and product, with basket statistics.

    ``size`` counts the basket's products and ``orders`` the product's baskets. ``aside`` holds the
    ``size`` and ``order_id`` of the product's excluded bulk basket, or null if there is none.
    """
    members = (
        items.filter(col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    basket_sizes = members.groupBy("order_id").agg(count("*").alias("size"))
    baskets = materialize(
        lookup_join(members, basket_sizes, "order_id", "inner"), "baskets"
    )
    largest_bulk = F.max(when(col("size") > bulk_size, struct("size", "order_id")))
    product_stats = baskets.groupBy("product_id").agg(
        count("*").alias("orders"), largest_bulk.alias("aside")
    )
    return lookup_join(baskets, product_stats, "product_id", "inner")


def is_excluded_basket() -> Column:
    """Return whether a ``build_basket_members`` row belongs to its product's excluded basket."""
    return col("aside.order_id").eqNullSafe(col("order_id"))


def group_equivalent_products(members: DataFrame) -> DataFrame:
    """Map each product to its ``kind``: the minimum product id with an identical set of baskets.

    Basket sets are compared by size and a 128-bit digest to avoid collecting them.
    """
    digest = [bit_xor(xxhash64(lit(salt), "order_id")) for salt in range(2)]
    signatures = members.groupBy("product_id").agg(
        array(count("*"), *digest).alias("baskets")
    )
    canonical_ids = signatures.groupBy("baskets").agg(F.min("product_id").alias("kind"))
    return lookup_join(signatures, canonical_ids, "baskets", "inner").drop("baskets")


def join_basket_pairs(
    left: DataFrame, right: DataFrame, block_size: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Pair each product ``a`` in ``left`` with each other product ``b`` in ``right``, per basket.

    Baskets are split into blocks and joined by block pair, which distributes the work for a large
    basket across the cluster. A typical basket fits in a single block.
    """
    num_blocks = ceil(col("size") / block_size)

    def assign_blocks(members: DataFrame, side: str, other_side: str) -> DataFrame:
        return members.select(
            "order_id",
            pmod(xxhash64("product_id"), num_blocks).alias(f"block_{side}"),
            explode(sequence(lit(0), num_blocks - 1)).alias(f"block_{other_side}"),
            struct("product_id", "size", "orders", "aside").alias(side),
        )

    join_keys = ["order_id", "block_a", "block_b"]
    joined = (
        assign_blocks(left, "a", "b")
        .hint("merge")
        .join(assign_blocks(right, "b", "a"), join_keys)
    )
    return joined.filter(col("a.product_id") != col("b.product_id")).select("a", "b")
