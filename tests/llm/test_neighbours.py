"""Test multi-index hashing against a full scan, and its recall against exact search."""

import math

import numpy as np
import pytest

from ordermill.llm.neighbours import MultiIndex, build_index, nearest_neighbours
from ordermill.llm.queries import find_nearest_vectors
from tests.llm.support import read_sample_rows, table, normalize_rows
from tests.support import sample_dir

SCHEMA = "vec_id long, embedding array<double>"


def exact_search(rows, top_k=5):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbour_scores = {}
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query_idx]).sum(axis=1)
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if i != query_idx]
        neighbour_scores |= {
            (ids[query_idx], ids[i]): scores[i] for i in ranked_indices[:top_k]
        }
    return neighbour_scores


def assert_recall(result_df, expected):
    scores = {(row.query_id, row.vec_id): row.score for row in result_df.collect()}
    hits = scores.keys() & expected.keys()
    assert len(scores) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        math.isclose(scores[pair], expected[pair], abs_tol=1e-12) for pair in hits
    )


@pytest.mark.parametrize(
    ("rows", "words", "at_least"), [(1, 1, 5), (700, 1, 10), (3_000, 4, 100)]
)
def test_probing_finds_every_code_within_hamming_radius(rows, words, at_least):
    rng = np.random.default_rng(14)
    codes, queries = (
        rng.integers(2**64, size=(n, words), dtype=np.uint64) for n in (rows, 20)
    )
    codes[::3] = queries[0]
    for query, candidates in zip(queries, MultiIndex(codes).balls(queries, at_least)):
        distances = np.bitwise_count(codes ^ query).sum(axis=1)
        radius = np.sort(distances)[min(at_least, rows) - 1]
        assert candidates.tolist() == np.flatnonzero(distances <= radius).tolist()


def test_recall_on_sample_vectors(spark):
    corpus = sample_dir("sf0.1")
    expected = exact_search(
        read_sample_rows(corpus, "embeddings", "vec_id", "embedding")
    )
    assert_recall(find_nearest_vectors(spark, corpus), expected)


def test_recall_across_shards_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(15).normal(0.5, 1, (6_000, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = table(spark, SCHEMA, rows)
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    result_df = nearest_neighbours(
        build_index(vectors_df), queries_df, shard_rows=2_500, block_bytes=10_000
    )
    assert_recall(result_df, exact_search(rows))


def test_edge_case_vectors_and_ties(spark):
    valid_rows = [
        (0, [1, 0]),
        (9, [1e300, 0]),
        (4, [1e-300, 0]),
        (7, [-2, 0]),
        *[(5, [0, 3])] * 2,
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [-math.inf, 1],
        [1, 0, 0],
    ]
    vectors_df = table(
        spark, SCHEMA, [*valid_rows, *enumerate(invalid_vectors, 50), (None, [1, 0])]
    )
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id = 0 OR vec_id >= 50")
    )
    assert normalize_rows(result_df) == [
        (0, 1, 4, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 5, 0.0),
        (0, 4, 7, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, rows):
    vectors_df = table(spark, SCHEMA, rows)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).isEmpty()
