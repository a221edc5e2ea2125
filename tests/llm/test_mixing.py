"""Test source mixing against hand-computed targets and hash-ordered sampling."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import count, lit, shiftrightunsigned, xxhash64

from ordermill.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.support import table, normalize_rows

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(cyclic_weights(1, 2, 3))


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "", None], [60, 20, 12, 1, 4, 3], k=12_000
    )
    return [
        (doc_id, "w " * rng.randint(0, 30), source)
        for doc_id, source in enumerate(sources)
    ]


def test_caps_targets_and_redistributes_excess(spark):
    word_counts = {"B": 900, "a": 10, "～": 110, "🙂": 80, None: 100}
    docs = [
        (doc_id, "w " * num_words, source)
        for doc_id, (source, num_words) in enumerate(word_counts.items())
    ]
    plan_df = plan_mix(table(spark, SCHEMA, docs), RECIPE)
    expected = {"B": 300, "a": 30, "～": 330, "🙂": 240, None: 300}
    assert dict(normalize_rows(plan_df.select("source", "target"))) == pytest.approx(
        expected
    )
    assert dict(normalize_rows(plan_df.select("source", "copies"))) == dict.fromkeys(
        word_counts, 3
    ) | {"B": 0}


def test_threshold_sampling_matches_hash_ordered_sampling(spark, skewed):
    plan_df = plan_mix(table(spark, SCHEMA, skewed), RECIPE)
    sampling_hash = shiftrightunsigned(xxhash64(lit(RECIPE.seed), "doc_id"), 4)
    plan_rows = plan_df.orderBy("source", sampling_hash).collect()
    assert len(plan_rows) == len(skewed)
    for _, source_rows in groupby(plan_rows, lambda row: row.source):
        source_rows = list(source_rows)
        cumulative_words = accumulate([0, *[row.size for row in source_rows] * 3])
        min_error = min(
            abs(num_words - source_rows[0].target) for num_words in cumulative_words
        )
        assert abs(
            sum(row.taken for row in source_rows) - source_rows[0].target
        ) == pytest.approx(min_error)
        copies = [row.copies for row in source_rows]
        assert copies == sorted(copies, reverse=True) and copies[0] <= min(
            copies[-1] + 1, 3
        )


def test_smaller_budget_samples_are_subsets_of_larger_ones(spark, skewed):
    config = MixConfig(named_weights({"hot": 1, "b": 3}), budgets=(0.1, 0.5, 1.0))
    plan_rows = (
        plan_mix(table(spark, SCHEMA, skewed), config)
        .orderBy("doc_id", "budget")
        .collect()
    )
    for _, doc_rows in groupby(plan_rows, lambda row: row.doc_id):
        copies = [row.copies for row in doc_rows]
        assert len(copies) == 3 and copies == sorted(copies)
    assert {row.source for row in plan_rows if row.copies} == {"hot", "b"}
    min_budget_rows = [row for row in plan_rows if row.budget == 0.1]
    total_words = sum(row.size for row in min_budget_rows)
    assert sum(row.taken for row in min_budget_rows) == pytest.approx(
        0.1 * total_words, abs=30
    )


def test_copy_counts_match_plan_regardless_of_partitioning(spark, skewed):
    docs_df = table(spark, SCHEMA, skewed, parts=7)
    mixed_df = mix_documents(docs_df, RECIPE)
    plan_df = plan_mix(table(spark, SCHEMA, skewed[::-1], parts=2), RECIPE)
    assert mixed_df.columns == docs_df.columns
    copy_counts_df = mixed_df.groupBy("doc_id").agg(count("*"))
    assert normalize_rows(copy_counts_df) == normalize_rows(
        plan_df.filter("copies > 0").select("doc_id", "copies")
    )


def test_edge_case_documents(spark):
    docs = [(1, None, "a"), (2, " \n", "a"), (None, "x y", None), (3, "x\xa0y", "b")]
    docs += [(3, "x\xa0y", "b"), (4, "long " * 300_000, "c")]
    plan_df = plan_mix(table(spark, SCHEMA, docs), RECIPE).select(
        "doc_id", "size", "target", "taken"
    )
    assert normalize_rows(plan_df) == normalize_rows(
        [
            (1, 0, 0.0, 0),
            (2, 0, 0.0, 0),
            (None, 2, 6.0, 6),
            (3, 1, 6.0, 3),
            (3, 1, 6.0, 3),
        ]
        + [(4, 300_000, 299_992.0, 300_000)]
    )


def test_empty_table(spark):
    assert plan_mix(table(spark, SCHEMA, []), RECIPE).isEmpty()
