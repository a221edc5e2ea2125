"""Test suffix-array deduplication against a brute-force index of all byte windows."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from ordermill.llm.suffix_dedup import compute_bucket_pointers, remove_seen_bytes
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_overlapping_docs,
    random_text,
    find_true_ranges,
    read_sample_rows,
    table,
    normalize_rows,
)


def brute_force(docs, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - width + 1):
            min_id_by_window.setdefault(text[start : start + width], doc_id)
    for doc_id, text in encoded_docs:
        removed_mask = [False] * len(text)
        for start in range(len(text) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + width]] < doc_id
            ):
                removed_mask[start : start + width] = [True] * width
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), find_true_ranges(
            removed_mask
        ), deduped_bytes


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=300), st.integers(1, 60)
)
def test_bucket_pointers_order_suffixes_by_prefix(byte_values, prefix_length):
    data = bytes(byte_values) * 3
    starts = np.arange(max(len(data) - prefix_length + 1, 0))
    prefixes = [data[start : start + prefix_length] for start in starts]
    ranks = {prefix: rank for rank, prefix in enumerate(sorted(set(prefixes)))}
    actual_ranks = np.unique(
        compute_bucket_pointers(data, starts, prefix_length), return_inverse=True
    )[1]
    assert actual_ranks.tolist() == [ranks[prefix] for prefix in prefixes]


def test_edge_case_documents(spark, sizes):
    docs = make_overlapping_docs(seed=1, passage_words=9)
    result_df = remove_seen_bytes(table(spark, DOCUMENTS_SCHEMA, docs), sizes=sizes)
    assert normalize_rows(result_df) == normalize_rows(brute_force(docs, 50))


def test_matches_require_min_length_and_respect_document_boundaries(spark):
    docs = [(1, "abcde"), (2, "fghij"), (3, "cdefg"), (4, "ybcdy"), (5, "xbcdefghix")]
    result_df = remove_seen_bytes(
        table(spark, DOCUMENTS_SCHEMA, docs, parts=1), match_bytes=4
    )
    assert normalize_rows(result_df.filter("n_removed > 0")) == [
        (5, 10, 8, [{"start": 1, "stop": 9}], b"xx")
    ]


def test_high_frequency_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 10)
    docs = [
        (doc_id, f"{random_text(rng, 1)} {passage} {random_text(rng, 1)}")
        for doc_id in range(3_000)
    ]
    result_df = remove_seen_bytes(table(spark, DOCUMENTS_SCHEMA, docs))
    assert normalize_rows(result_df) == normalize_rows(brute_force(docs, 50))


def test_sample_corpus(spark, corpus):
    result_df = remove_seen_bytes(spark.read.parquet(f"{corpus}/documents.parquet"))
    expected = brute_force(read_sample_rows(corpus, "documents", "doc_id", "text"), 50)
    assert normalize_rows(result_df) == normalize_rows(expected)


def test_empty_table(spark):
    assert remove_seen_bytes(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
