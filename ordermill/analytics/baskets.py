"""Market basket analysis. All orders are counted in full, regardless of size."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    expr,
    lit,
    size,
    sort_array,
)

from ordermill.functions.numbers import zero_if_null, divide_or_null
from ordermill.operators.baskets import (
    BULK_BASKET_SIZE,
    build_basket_members,
    join_basket_pairs,
    is_excluded_basket,
    group_equivalent_products,
)
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.numbering import OrdinalEncoder
from ordermill.operators.rollups import build_label_lookup, filter_by_order_ids
from ordermill.operators.tiles import tiled_edges
from ordermill.sources.scratch import materialize

DAMPING = 0.85
ITERATIONS_PER_CHECKPOINT = 5


def compute_product_pairs(
    items: DataFrame, bulk_size: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with confidence and lift.

    Each product's largest bulk basket is excluded from the self-join. No qualifying pair is lost,
    because the smaller of two shared baskets is not the largest for either product. Only the
    smaller of a pair's excluded baskets can contain both products, so one lookup corrects the count.
    """
    members = build_basket_members(items, bulk_size)
    basket_count = members.select("order_id").distinct().count()
    eligible_members = members.filter(~is_excluded_basket() & (col("orders") > 1))
    candidate_pairs = (
        join_basket_pairs(eligible_members, eligible_members, bulk_size)
        .filter(col("a.product_id") < col("b.product_id"))
        .groupBy(
            col("a.product_id").alias("product_a"),
            col("b.product_id").alias("product_b"),
            col("a.orders").alias("orders_a"),
            col("b.orders").alias("orders_b"),
            expr(
                "CASE WHEN a.aside <= b.aside THEN struct(a.aside.order_id, b.product_id) "
                "WHEN a.aside > b.aside THEN struct(b.aside.order_id, a.product_id) END"
            ).alias("unseen"),
        )
        .agg(count("*").alias("met"))
        .filter((col("met") > 1) | col("unseen").isNotNull())
        .select("*", "unseen.*")
    )
    bulk_members = members.filter(col("size") > bulk_size).select(
        "order_id", "product_id", "size"
    )
    pair_orders = col("met") + col("size").isNotNull().cast("int")
    return (
        lookup_join(candidate_pairs, bulk_members, ["order_id", "product_id"])
        .withColumn("pair_orders", pair_orders)
        .filter(col("pair_orders") > 1)
        .select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            divide_or_null("pair_orders", "orders_a").alias("confidence_a_to_b"),
            divide_or_null("pair_orders", "orders_b").alias("confidence_b_to_a"),
            (
                divide_or_null("pair_orders", "orders_a")
                * divide_or_null(lit(basket_count), "orders_b")
            ).alias("lift"),
        )
    )


def compute_product_pagerank(
    items: DataFrame, iterations: int = 20, bulk_size: int = BULK_BASKET_SIZE
) -> DataFrame:
    """Compute product PageRank, with edges weighted by the number of shared orders.

    Only regular baskets are expanded into pairwise edges. Products in a bulk basket contribute to
    a pool node instead, and each receives the pool total minus its own contribution, which gives
    the same sum in linear time. Edges use integer-encoded ids and are shuffled once; only scores
    are shuffled between iterations.
    """
    order_products = items.select("order_id", "product_id").dropna()
    order_encoder = OrdinalEncoder(order_products, "order_id")
    product_encoder = OrdinalEncoder(order_products, "product_id")
    order_products = materialize(
        product_encoder.encode(order_encoder.encode(order_products)), "sold"
    )
    members = materialize(
        build_basket_members(order_products, bulk_size).filter(col("size") > 1),
        "members",
    )
    bulk_members = materialize(members.filter(col("size") > bulk_size), "bulk-members")
    regular_members = members.filter(col("size") <= bulk_size)
    cooccurrences = materialize(
        _count_cooccurrences(regular_members, regular_members, bulk_size), "links"
    )
    nodes = materialize(
        _build_nodes(
            members,
            _count_neighbours_in_other_baskets(cooccurrences, bulk_members, bulk_size),
        ),
        "nodes",
    )
    node_count = max(nodes.count(), 1)

    strengths = nodes.select(col("product_id").alias("source"), "strength")
    edges = materialize(
        lookup_join(
            _build_edges(cooccurrences, bulk_members), strengths, "source"
        ).select(
            "source",
            "is_pool",
            "target",
            divide_or_null("weight", "strength").alias("share"),
        ),
        "edges",
    )
    has_pools = not edges.filter("is_pool").isEmpty()

    scores = strengths.select("source", lit(1 / node_count).alias("score"))
    with tiled_edges(edges, node_count) as join_edges:
        for iteration in range(1, iterations + 1):
            contributions = join_edges(scores).withColumn("flow", expr("score * share"))
            if has_pools:
                contributions = _distribute_pool_contributions(
                    contributions, edges, nodes
                )
            score = (1 - DAMPING) / node_count + DAMPING * F.sum("flow")
            scores = contributions.groupBy(col("target").alias("source")).agg(
                score.alias("score")
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "scores")
    ranked = nodes.join(scores.withColumnRenamed("source", "product_id"), "product_id")
    return product_encoder.decode(ranked)


def _count_cooccurrences(
    left: DataFrame, right: DataFrame, bulk_size: int
) -> DataFrame:
    """Count baskets per ``source`` and product; ``order_id`` is the source's excluded basket."""
    return (
        join_basket_pairs(left, right, bulk_size)
        .groupBy(
            col("a.product_id").alias("source"), "a.aside.order_id", "b.product_id"
        )
        .agg(count("*").alias("weight"))
    )


def _count_neighbours_in_other_baskets(
    cooccurrences: DataFrame, bulk_members: DataFrame, bulk_size: int
) -> DataFrame:
    """Return partial counts of each product's neighbours outside its excluded basket.

    Equivalent products (same ``kind``) have the same neighbours in bulk baskets, so only one
    representative per group is paired.
    """
    if bulk_members.isEmpty():
        return cooccurrences.selectExpr("source AS product_id", "1 AS elsewhere")

    def drop_excluded_pairs(pairs: DataFrame) -> DataFrame:
        return lookup_join(pairs, bulk_members, ["order_id", "product_id"], "left_anti")

    product_groups = materialize(group_equivalent_products(bulk_members), "kinds")
    representatives = lookup_join(
        bulk_members,
        product_groups.filter("product_id = kind"),
        "product_id",
        "left_semi",
    )
    eligible_members = representatives.filter(~is_excluded_basket())
    group_pairs = drop_excluded_pairs(
        _count_cooccurrences(
            eligible_members,
            filter_by_order_ids(representatives, eligible_members),
            bulk_size,
        )
    )
    group_pairs = materialize(
        group_pairs.selectExpr("source AS own", "product_id AS kind"), "met"
    )

    group_sizes = product_groups.groupBy("kind").count()
    bulk_neighbour_counts = (
        lookup_join(group_pairs, group_sizes, "kind")
        .groupBy("own")
        .agg(F.sum("count").alias("elsewhere"))
    )
    source_groups = product_groups.selectExpr("product_id AS source", "kind AS own")
    labelled_pairs = lookup_join(
        lookup_join(drop_excluded_pairs(cooccurrences), product_groups, "product_id"),
        source_groups,
        "source",
    )
    regular_only_pairs = lookup_join(
        labelled_pairs, group_pairs, ["own", "kind"], "left_anti"
    )
    partial_counts = [
        lookup_join(source_groups, bulk_neighbour_counts, "own"),
        regular_only_pairs.withColumn("elsewhere", lit(1)),
    ]
    return union_by_name(partial_counts).selectExpr("source AS product_id", "elsewhere")


def _build_nodes(members: DataFrame, other_neighbour_counts: DataFrame) -> DataFrame:
    """Compute each product's degree (``neighbours``) and weighted degree (``strength``)."""
    neighbours = zero_if_null(F.max(col("aside.size") - 1)) + zero_if_null(
        F.sum("elsewhere")
    )
    strength = F.sum(col("size") - 1)
    by_product = union_by_name([members, other_neighbour_counts]).groupBy("product_id")
    return by_product.agg(neighbours.alias("neighbours"), strength.alias("strength"))


def _build_edges(cooccurrences: DataFrame, bulk_members: DataFrame) -> DataFrame:
    """Build product-to-product and product-to-pool edges.

    A negative self-loop cancels out each product's own contribution to a pool.
    """
    direct_edges = cooccurrences.selectExpr(
        "source", "false AS is_pool", "product_id AS target", "weight"
    )
    pool_edges = bulk_members.selectExpr(
        "product_id AS source",
        "stack(2, true, order_id, 1, false, product_id, -1) AS (is_pool, target, weight)",
    )
    return union_by_name([direct_edges, pool_edges])


def _distribute_pool_contributions(
    contributions: DataFrame, edges: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Send each pool's total to all of its products; direct contributions keep their target."""
    recipients = union_by_name(
        [
            edges.filter("is_pool").selectExpr(
                "is_pool", "target", "source AS product_id"
            ),
            nodes.selectExpr("false AS is_pool", "product_id AS target", "product_id"),
        ]
    )
    target_totals = contributions.groupBy("is_pool", "target").agg(
        F.sum("flow").alias("flow")
    )
    distributed = lookup_join(recipients, target_totals, ["is_pool", "target"], "inner")
    return distributed.selectExpr("product_id AS target", "flow")


def find_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 5,
    support_denominator: int = 1000,
) -> DataFrame:
    """Mine frequent category itemsets with FP-growth.

    An itemset needs at least ``min_orders`` baskets and ``1 / support_denominator`` support.
    """
    categories = build_label_lookup(
        products, "product_id", "product_category_name"
    ).dropna()
    baskets = materialize(
        lookup_join(items, categories, "product_id", "inner")
        .groupBy("order_id")
        .agg(collect_set("product_category_name").alias("items"))
        .select("items"),
        "category-baskets",
    )
    basket_count = baskets.count()
    min_count = max(min_orders, math.ceil(basket_count / support_denominator))
    if basket_count < min_count:
        itemsets = baskets.limit(0).withColumn("freq", lit(0).cast("bigint"))
    else:
        # FP-growth rounds minSupport up to a count; subtract 0.5 to guard against float error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
    return itemsets.select(
        array_join(sort_array("items"), "|").alias("categories"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        divide_or_null("freq", lit(basket_count)).alias("support"),
    )
