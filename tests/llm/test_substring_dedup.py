"""Test passage deduplication against a brute-force count of all word windows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from ordermill.llm import substring_dedup
from ordermill.llm.queries import unrepeated_words
from ordermill.llm.substring_dedup import remove_repeated_passages
from ordermill.llm.units import WordUnits
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    run_reference_sql,
    make_overlapping_docs,
    random_text,
    find_true_ranges,
    table,
    normalize_rows,
    split_words,
)
from tests.support import assert_same_rows


def brute_force(docs, width):
    def get_windows(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        return [tuple(words[start : start + width]) for start in starts]

    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in docs]
    counts = Counter(window for row in tokenized_docs for window in get_windows(*row))
    for doc_id, words in tokenized_docs:
        removed_mask = [False] * len(words)
        for start, window in enumerate(get_windows(doc_id, words)):
            if counts[window] > 1:
                removed_mask[start : start + width] = [True] * width
        deduped_bytes = b" ".join(
            word for word, is_removed in zip(words, removed_mask) if not is_removed
        )
        yield doc_id, len(words), sum(removed_mask), find_true_ranges(
            removed_mask
        ), deduped_bytes.decode()


def test_edge_case_documents(spark, sizes):
    docs = make_overlapping_docs(seed=3, passage_words=35)
    result_df = remove_repeated_passages(
        table(spark, DOCUMENTS_SCHEMA, docs), sizes=sizes
    )
    assert normalize_rows(result_df) == normalize_rows(brute_force(docs, 35))


def test_removes_all_occurrences_regardless_of_whitespace(spark):
    docs = [(1, "a b c d"), (2, "x a\tb\n c y"), (3, "p q r p q r s")]
    docs += [(4, "A b c"), (5, "b\xa0c d")]
    result_df = remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, docs), window=3)
    expected = [(1, "d"), (2, "x y"), (3, "s"), (4, "A b c"), (5, "b\xa0c d")]
    assert normalize_rows(result_df.select("doc_id", "kept")) == expected


def test_high_frequency_passage(spark):
    rng = random.Random(4)
    passage = random_text(rng, 7)
    docs = [
        (doc_id, f"{random_text(rng, 2)} {passage} {random_text(rng, 2)}")
        for doc_id in range(3_000)
    ]
    result_df = remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, docs), window=8)
    assert normalize_rows(result_df) == normalize_rows(brute_force(docs, 8))


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        substring_dedup, "rolling_hash", lambda words, _: np.zeros(len(words))
    )
    block = WordUnits(pa.array(["a b c a b d"]))
    is_duplicate, is_first = substring_dedup._find_duplicate_windows(
        block, np.arange(5), np.zeros(5), window=2
    )
    assert is_duplicate.tolist() == [True, False, False, True, False]
    assert is_first.sum() == 4


def test_sample_corpus_matches_reference_sql(spark, corpus):
    assert_same_rows(
        unrepeated_words(spark, corpus), run_reference_sql("unrepeated_words", corpus)
    )


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
