"""Recommend products to each customer based on what similar customers bought.

Customers are grouped by MinHash, as in Das et al., "Google News Personalization" (WWW 2007).
There are no pairwise comparisons of customers or products, so the cost is linear in the purchase
history even if a few resellers have bought most of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ordermill.functions.numbers import divide_or_null
from ordermill.functions.orders import PURCHASED_AT_COL
from ordermill.functions.times import utc_midnight
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.numbering import OrdinalEncoder
from ordermill.operators.rollups import deduplicate_orders
from ordermill.operators.running import Frame, running_count, with_running_aggregates
from ordermill.sources.scratch import materialize
from ordermill.sources.tables import TableSpec

OFFERS = TableSpec("offers", "customer_id string, offer_rank int, product_id string")

# The group containing every customer; its top products are the overall bestsellers.
GLOBAL_GROUP = 0

_NUM_MINHASHES = 24
# Added to the group size, so that a product bought by two of two members does not score 1.
_SCORE_SMOOTHING = 5
# A group's ranked products are fetched in pages of this size.
_PAGE_SIZE = 64
# Customers with more products than this have their candidates salted across several tasks.
_PRODUCTS_PER_BUCKET = 1024


def get_purchase_history(orders: DataFrame, items: DataFrame, cutoff: str) -> DataFrame:
    """Return the distinct (customer, product) pairs from orders placed before the cutoff."""
    prior_orders = deduplicate_orders(orders).filter(
        col(PURCHASED_AT_COL) < utc_midnight(cutoff)
    )
    purchases = lookup_join(items, prior_orders, "order_id", "inner").select(
        "customer_id", "product_id"
    )
    return purchases.dropna().distinct()


def assign_minhash_groups(history: DataFrame, numbered: bool = False) -> DataFrame:
    """Return each customer's number of ``products`` and MinHash ``groups``.

    Each hash function permutes the catalogue, and a customer's first product in that permutation
    identifies their group. The probability that two customers match is thus the Jaccard similarity
    of their purchases. If ``numbered`` is set, ``history`` is ordinal-encoded and must include the
    ``digest`` of each original product ID, which determines the permutations.
    """
    if not numbered:
        history = history.withColumn("digest", xxhash64("product_id"))
    group_id_col = "product_id" if numbered else "digest"
    minhash_exprs = [
        f"min_by({group_id_col}, xxhash64(digest, {seed}))"
        for seed in range(_NUM_MINHASHES)
    ]
    groups = expr(f"array_distinct(array({GLOBAL_GROUP}, {', '.join(minhash_exprs)}))")
    by_customer = history.groupBy("customer_id")
    return by_customer.agg(count("*").alias("products"), groups.alias("groups"))


def recommend_products(history: DataFrame, offers: int = 10) -> DataFrame:
    """Return the top ``offers`` products that each customer has not bought.

    A product's score is its highest share of buyers in any of the customer's groups. A customer
    with ``n`` products can have bought at most ``n`` of a group's ranked products, so reading the
    top ``offers + n`` gives the same result as reading all of them. IDs are ordinal-encoded until
    the offers are selected.
    """
    history = materialize(history, "purchase-history")
    customer_encoder = OrdinalEncoder(history, "customer_id")
    product_encoder = OrdinalEncoder(history, "product_id")
    hashed_history = history.withColumn("digest", xxhash64("product_id"))
    history = materialize(
        customer_encoder.encode(product_encoder.encode(hashed_history)),
        "numbered-history",
    )
    customer_groups = materialize(
        assign_minhash_groups(history, numbered=True), "tastes"
    )
    ranked_products = materialize(
        _rank_group_products(history, customer_groups), "favourites"
    )

    purchases = lookup_join(
        history, customer_groups, "customer_id", "inner"
    ).selectExpr("customer_id", "products", "product_id", "true AS bought")
    salt = pmod(F.hash("product_id"), ceil(col("products") / _PRODUCTS_PER_BUCKET))
    candidates = (
        union_by_name(
            [_generate_candidates(customer_groups, ranked_products, offers), purchases]
        )
        .withColumn("lane", salt)
        .repartition("customer_id", "lane")
        .groupBy("customer_id", "lane", "product_id")
        .agg(F.max("chance").alias("chance"), count("bought").alias("bought"))
        .filter(col("bought") == 0)
    )
    top_per_bucket = product_encoder.decode(
        _select_top_offers(candidates, offers, "customer_id", "lane")
    )
    top_offers = _select_top_offers(top_per_bucket, offers, "customer_id")
    return customer_encoder.decode(
        top_offers.select("customer_id", "offer_rank", "product_id"), skewed=False
    )


def _select_top_offers(
    candidates: DataFrame, offers: int, *partition_cols: str
) -> DataFrame:
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("chance"), "product_id"
    )
    ranked = candidates.withColumn("offer_rank", row_number().over(rank_window))
    return ranked.filter(col("offer_rank") <= offers)


def _generate_candidates(
    customer_groups: DataFrame, ranked_products: DataFrame, offers: int
) -> DataFrame:
    """Return the top ``offers + products`` products per customer and group, scored as ``chance``.

    Members are joined to whole pages of ranked products, which are exploded only after the shuffle.
    """
    members = customer_groups.select(
        "customer_id", "products", explode("groups").alias("group")
    )
    group_sizes = members.groupBy("group").agg(count("*").alias("members"))
    group_stats = group_sizes.join(
        ranked_products.filter(col("place") == 1).select("group", "places"), "group"
    )
    pages = ranked_products.groupBy(
        "group", ceil(col("place") / _PAGE_SIZE).alias("page")
    ).agg(collect_list(struct("place", "product_id", "buyers")).alias("entries"))
    max_rank = col("products") + offers
    required_pages = lookup_join(members, group_stats, "group", "inner").withColumn(
        "page", explode(sequence(lit(1), ceil(least(max_rank, "places") / _PAGE_SIZE)))
    )
    score = divide_or_null("buyers", col("members") + _SCORE_SMOOTHING)
    return (
        lookup_join(required_pages, pages, ["group", "page"], "inner")
        .select("customer_id", "products", "members", inline("entries"))
        .filter(col("place") <= max_rank)
        .select("customer_id", "products", "product_id", score.alias("chance"))
    )


def _rank_group_products(history: DataFrame, customer_groups: DataFrame) -> DataFrame:
    """Rank each group's products by their number of ``buyers`` in that group.

    A single buyer is no evidence of shared preference, so only the global group keeps such products.
    """
    buyer_counts = (
        lookup_join(history, customer_groups, "customer_id", "inner")
        .select(explode("groups").alias("group"), "product_id")
        .groupBy("group", "product_id")
        .agg(count("*").alias("buyers"))
        .filter((col("buyers") > 1) | (col("group") == GLOBAL_GROUP))
    )
    return with_running_aggregates(
        buyer_counts,
        group_by=["group"],
        order_by=[desc("buyers"), "product_id"],
        columns={"place": running_count(), "places": running_count(Frame.WHOLE)},
    )
