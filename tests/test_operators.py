"""Test the distributed operators against brute-force implementations on skewed inputs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile

from ordermill.analytics.baskets import compute_product_pagerank, compute_product_pairs
from ordermill.operators import days, running
from ordermill.operators.baskets import build_basket_members, is_excluded_basket
from ordermill.operators.components import find_component_roots
from ordermill.operators.joins import lookup_join, full_outer_join
from ordermill.operators.percentiles import compute_exact_percentiles
from ordermill.operators.skew import has_hot_key
from ordermill.schemas import ITEMS
from tests.support import assert_same_rows, values


@pytest.fixture
def skewed(spark, settings):
    """Rows in a hot group, a large null group and many small ones, kept in eight partitions."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(3000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 200 END AS group",
        "double(nullif(pmod(hash(id), 400), 0)) AS value",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_and_splits_skewed_partition(
    spark, settings, how
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 997) AS key"
    )
    lookup_df = spark.range(900).groupBy((col("id") % 800).alias("key")).count()
    joined = lookup_join(df, lookup_df, "key", how)
    assert_same_rows(joined, df.join(lookup_df, "key", how).select(*joined.columns))
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_full_outer_join_matches_null_keys(table_of):
    left = table_of("k int, a int", {"k": 1, "a": 10}, {"a": 11})
    right = table_of("k int, b int", {"k": 2, "b": 20}, {"b": 21})
    joined = full_outer_join([left, right], "k")
    assert values(joined) == [(1, 10, None), (2, None, 20), (None, 11, 21)]


@pytest.mark.parametrize(
    ("key", "is_hot"),
    [
        ("id div 3", False),
        ("if(id % 3 = 0, 7, id)", True),
        ("if(id % 3 = 0, null, id)", True),
    ],
)
def test_detects_hot_key_with_a_third_of_the_rows(spark, key, is_hot):
    df = spark.range(30_000).selectExpr(f"{key} AS key")
    assert has_hot_key(df, "key") is is_hot
    assert not has_hot_key(df.limit(0), "key")


@pytest.mark.parametrize("group_by", [[], ["group"]])
def test_running_aggregates_match_window_functions(skewed, group_by):
    order_by = [desc("value"), "id"]
    specs = {
        f"{make_spec.__name__}_{frame.name}": make_spec("value", frame)
        for make_spec in (running.running_sum, running.running_max, running.running_min)
        for frame in running.Frame
    } | {"rank": running.running_count()}
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    expected = {
        name: spec.aggregate(spec.value).over(window.rowsBetween(*spec.frame.value))
        for name, spec in specs.items()
    }
    actual = running.with_running_aggregates(skewed, group_by, order_by, specs)
    assert_same_rows(actual, skewed.withColumns(expected))


def test_exact_percentiles_match_builtin_percentile(skewed):
    fractions = {"lowest": 0.0, "median": 0.5, "p90": 0.9, "highest": 1.0}
    expected = (
        skewed.dropna(subset="value")
        .groupBy("group")
        .agg(
            F.count("*").alias("value_count"),
            *(
                percentile("value", fraction).alias(name)
                for name, fraction in fractions.items()
            ),
        )
    )
    assert_same_rows(
        compute_exact_percentiles(skewed, ["group"], "value", fractions), expected
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(500), 500)))
    edges += [(1400, leaf) for leaf in range(1000, 1400)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        values(find_component_roots(spark.createDataFrame(edges * 2, "a int, b int")))
        == expected
    )


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    products = [f"p{i:02}" for i in range(40)]
    sizes = [30, 30, 22, 12, 9] + [rng.randint(1, 5) for _ in range(25)]
    return {f"o{i}": sorted(rng.sample(products, size)) for i, size in enumerate(sizes)}


@pytest.fixture(scope="module")
def basket_items(table_of, baskets):
    rows = [
        {"order": order, "product": p}
        for order in baskets
        for p in [*baskets[order], None]
    ]
    return table_of(ITEMS, *rows, *rows[::3])


@pytest.mark.parametrize("bulk_size", [1, 4, 256])
def test_pair_counts_are_independent_of_bulk_threshold(
    baskets, basket_items, bulk_size
):
    pair_counts = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.combinations(basket, 2)
    )
    actual = values(
        compute_product_pairs(basket_items, bulk_size),
        "product_a",
        "product_b",
        "pair_orders",
    )
    assert actual == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count > 1
    )


@pytest.mark.parametrize("bulk_size", [1, 4, 256])
def test_pagerank_is_independent_of_bulk_threshold(baskets, basket_items, bulk_size):
    weights = Counter(
        pair
        for basket in baskets.values()
        for pair in itertools.permutations(basket, 2)
    )
    neighbours = Counter(source for source, _ in weights)
    strength = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(3):
        prev_scores, scores = scores, dict.fromkeys(strength, 0.15 / len(strength))
        for (source, target), weight in weights.items():
            scores[target] += 0.85 * prev_scores[source] * weight / strength[source]

    assert values(compute_product_pagerank(basket_items, 3, bulk_size)) == [
        (
            product,
            neighbours[product],
            strength[product],
            pytest.approx(scores[product]),
        )
        for product in sorted(scores)
    ]


def test_large_basket_is_excluded_from_pair_generation(spark):
    large_basket = spark.range(50_000).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    small_baskets = spark.range(100_000).selectExpr("string(id div 2)", "string(id)")
    items = large_basket.union(small_baskets)
    assert (
        build_basket_members(items)
        .filter("order_id = 'giant'")
        .filter(~is_excluded_basket())
        .isEmpty()
    )
    assert values(compute_product_pairs(items).groupBy("pair_orders").count()) == [
        (2, 25_000)
    ]


def test_pagerank_scales_linearly_for_large_basket(spark):
    size = 300_000
    large_basket = spark.range(size).selectExpr(
        "'giant' AS order_id", "string(id) AS product_id"
    )
    ranked = compute_product_pagerank(large_basket, iterations=1)
    summary = ranked.groupBy("neighbours", "strength").agg(F.count("*"), F.sum("score"))
    assert values(summary) == [(size - 1, size - 1, size, pytest.approx(1))]


def test_pagerank_scales_linearly_for_overlapping_large_baskets(spark):
    size = 100_000
    large_baskets = spark.range(1, 2 * size).selectExpr(
        "string(id % 2)", "string(id div 2)"
    )
    items = large_baskets.toDF("order_id", "product_id")
    summary = (
        compute_product_pagerank(items, iterations=1)
        .groupBy("neighbours", "strength")
        .count()
    )
    assert values(summary) == [
        (size - 1, size - 1, 1),
        (size - 1, 2 * size - 3, size - 1),
    ]


@pytest.mark.parametrize("listed", [[], [None], ["2018-01-01"], ["2018-01-02", None]])
def test_filter_to_days_and_exclude_days_are_complementary(table_of, listed):
    all_days = ["2018-01-01", "2018-01-02", None]
    df = table_of("day date", *({"day": day} for day in all_days))
    assert values(days.filter_to_days(df, col("day"), listed)) == [
        (day,) for day in listed
    ]
    assert days.collect_distinct_days(
        days.exclude_days(df, col("day"), listed), col("day")
    ) == (set(all_days) - set(listed))


@pytest.mark.parametrize("text", ["2018-02-30", "20180101", "2018-01-01' OR true"])
def test_malformed_day_raises(text):
    with pytest.raises(ValueError):
        days.checked_day(text)


def test_day_range_is_inclusive_and_rejects_reversed_bounds():
    assert days.day_range("2020-02-28", "2020-03-01") == [
        "2020-02-28",
        "2020-02-29",
        "2020-03-01",
    ]
    with pytest.raises(ValueError, match="is before"):
        days.day_range("2020-03-01", "2020-02-28")
