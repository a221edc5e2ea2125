"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from ordermill.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ordermill.llm.queries import near_copies
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    random_text,
    read_sample_rows,
    table,
    normalize_rows,
    split_words,
)


def shingles(text, width):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(docs, width):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(
        [
            doc_id
            for doc_id in shingle_sets
            if doc_id is not None and shingle_sets[doc_id]
        ],
        2,
    ):
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        if 100 * intersection_size >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        ):
            min_root, max_root = sorted((components[left], components[right]))
            components = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in components.items()
            }
    for doc_id, _ in docs:
        yield doc_id, len(shingle_sets[doc_id]), components[doc_id], components[
            doc_id
        ] == doc_id


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def families():
    """Build two clusters spanning the similarity threshold, a long edit chain, and edge cases."""
    rng = random.Random(7)
    base_a = random_text(rng, 100)
    chain = [random_text(rng, 120)]
    long_text = random_text(rng, 60_000)
    base_b = apply_random_edits(rng, base_a, 9)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 8))
        for base in (base_a, base_b)
        for _ in range(60)
    ]
    texts += [
        *chain,
        *(random_text(rng, 30, "ab") for _ in range(40)),
        long_text,
        apply_random_edits(rng, long_text, 500),
    ]
    texts += [None, "", " ", " ", "One", "oNE\n", "É", "é", "a b", "A\tB", "b a"]
    texts += ["x" * 99, "x" * 98]
    ids = rng.sample(range(-50, 5_000), len(texts))
    return [
        *zip(ids, texts),
        (None, base_a),
        (9_000, "said twice"),
        (9_000, "said twice"),
    ]


@pytest.mark.parametrize(("width", "chunk_rows"), [(2, 2048), (2, 8), (5, 128)])
def test_connected_components_match_brute_force(spark, families, width, chunk_rows):
    docs_df = table(spark, DOCUMENTS_SCHEMA, families)
    result_df = find_near_duplicates(
        docs_df, SimilarityConfig(width), chunk_rows=chunk_rows
    )
    assert normalize_rows(result_df) == normalize_rows(brute_force(families, width))


def test_similarity_threshold_is_inclusive(spark):
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "a b c d e f"), (2, "a b c d e"), (3, "b c d e x")],
    )
    deduped_df = drop_near_duplicates(docs_df, SimilarityConfig(shingle_words=2))
    assert deduped_df.columns == docs_df.columns
    assert normalize_rows(deduped_df.select("doc_id")) == [(1,), (3,)]


def test_sample_corpus(spark, corpus):
    expected = brute_force(read_sample_rows(corpus, "documents", "doc_id", "text"), 2)
    assert normalize_rows(near_copies(spark, corpus)) == normalize_rows(expected)


def test_min_collisions_depends_on_miss_rate():
    assert SimilarityConfig(percent=100).min_collisions == 64
    assert (
        SimilarityConfig(miss_rate=1e-9).min_collisions
        < SimilarityConfig().min_collisions
        < 0.8 * 64
    )
    with pytest.raises(ValueError):
        SimilarityConfig(percent=5, coordinates=16)


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, DOCUMENTS_SCHEMA, [])).isEmpty()
