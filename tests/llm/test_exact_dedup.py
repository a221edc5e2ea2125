"""Test exact deduplication against a brute-force grouping by normalized text."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ordermill.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from ordermill.llm.queries import exact_copies
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    run_reference_sql,
    random_text,
    table,
    normalize_rows,
)
from tests.support import assert_same_rows

EDGE_CASE_DOCS = [
    (7, "a b"),
    (3, "a \t\r\n b"),
    (5, "a\x0bb"),
    (4, " a b"),
    (6, "a\xa0b"),
    (8, "A b"),
    (-2, None),
    (9, ""),
    (10, "\n"),
    (11, "twice"),
    (11, "twice"),
    (None, "a b"),
    (12, "long " * 400_000),
    (13, "long\n" * 400_000),
]


def brute_force(docs):
    normalized = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in docs
    ]
    groups = defaultdict(list)
    for doc_id, text in normalized:
        if doc_id is not None:
            groups[text].append(doc_id)
    for doc_id, text in normalized:
        group = groups[text] if doc_id is not None else [None]
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield doc_id, min(group), len(group), doc_id == min(group), digest


@pytest.mark.parametrize(
    ("parts", "fan_in", "run_length"), [(1, 8, 1024), (11, 2, 4), (20, 4, 16)]
)
def test_duplicate_groups_are_independent_of_merge_tree_shape(
    spark, parts, fan_in, run_length
):
    rng = random.Random(5)
    docs = EDGE_CASE_DOCS + [
        (doc_id, random_text(rng, 1, "ab") if doc_id % 3 else "hot")
        for doc_id in range(100, 1_000)
    ]
    result_df = find_duplicates(
        table(spark, DOCUMENTS_SCHEMA, docs, parts),
        fan_in=fan_in,
        run_length=run_length,
    )
    assert normalize_rows(result_df) == normalize_rows(brute_force(docs))


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert normalize_rows(deduped_df.select("doc_id")) == normalize_rows(
        zip([3, 4, 6, 8, -2, 10, 11, None, 12])
    )


def test_rows_with_duplicate_ids_are_deduplicated_by_text(spark):
    expected = [(1, "first"), (2, "own"), (3, "x y"), (None, "first"), (None, "other")]
    duplicates = [(2, "first"), (3, "x  y"), (None, "first")]
    deduped_df = drop_exact_duplicates(
        table(spark, DOCUMENTS_SCHEMA, expected + duplicates)
    )
    assert normalize_rows(
        deduped_df.selectExpr("doc_id", "replace(text, '  ', ' ')")
    ) == normalize_rows(expected)


def test_plan_has_no_aggregate_when_ids_are_unique(spark, corpus, capsys):
    drop_exact_duplicates(spark.read.parquet(f"{corpus}/documents.parquet")).explain()
    assert "Aggregate" not in capsys.readouterr().out


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_same_rows(
        exact_copies(spark, corpus), run_reference_sql("exact_copies", corpus)
    )


def test_empty_table(spark):
    assert find_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
    assert drop_exact_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
