"""Cosine nearest neighbour search using multi-index hashing of learned binary codes.

Codes are the signs of rotated vectors, with rotations learned by iterative quantisation
(Gong and Lazebnik, 2011). Each code is split into substrings, each with its own hash table. Two codes
that differ in at most ``r`` bits differ in at most ``r / m`` bits of one of their ``m`` substrings,
so probing those neighbourhoods finds every code within the radius (Norouzi et al., 2012). The
candidate vectors are then reranked by exact cosine similarity.

The index is split into shards and the queries into blocks. Each task searches one shard for one block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ordermill.llm.arrays import (
    Batches,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from ordermill.llm.frames import materialise

_ENCODED_SCHEMA = "vec_id long, vector array<double>, code binary"
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_ITERATIONS = 20
_QUERY_BATCH_SIZE = 32
_UNSEEN = np.iinfo(np.int16).max


@dataclass(frozen=True)
class VectorIndex:
    """Indexed vectors with their binary codes, and the parameters needed to encode new vectors."""

    entries: DataFrame
    centre: np.ndarray
    projection: np.ndarray


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    sample_rows: int = 4_096,
    seed: int = 0,
) -> VectorIndex:
    """Encode all vectors using rotations learned from a sample of at most ``sample_rows``.

    Each rotation yields one bit per dimension, and enough are fitted to reach ``min_bits``. A row is
    skipped if its id is null, or if its vector is null, is zero, has a null or non-finite component,
    or does not have the most common length. For duplicate ids, a search returns the nearest row.
    Other columns are ignored, and empty input produces an empty index.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_col, vector_col)
    dimensions = valid_vectors.agg(mode(size("vector"), True)).first()[0] or 1
    hash_ordered = valid_vectors.filter(size("vector") == dimensions).orderBy(
        xxhash64(lit(seed), "vec_id")
    )
    sample = _to_scaled_matrix(
        hash_ordered.limit(sample_rows).toArrow()["vector"].combine_chunks(), dimensions
    )
    sample = np.unique(sample / _compute_norms(sample)[:, None], axis=0)
    centre = sample.sum(axis=0) / max(len(sample), 1)
    rng = np.random.default_rng(seed)
    num_rotations = math.ceil(min_bits / dimensions)
    projection = np.hstack(
        [_fit_rotation(sample - centre, rng) for _ in range(num_rotations)]
    )
    return VectorIndex(
        materialise(_encode_vectors(valid_vectors, centre, projection), "codes"),
        centre,
        projection,
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    count: int = 5,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shortlist_factor: int = 32,
    shard_rows: int = 8_192,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and cosine ``score`` for each query's top ``count`` hits.

    In each shard, the Hamming radius grows until it covers ``shortlist_factor * count`` codes or the
    whole shard, and every code within it is reranked. Rows with the query's own id are excluded, and
    ties are broken by the smaller id. Queries that are not valid for the index return no rows.
    """
    dimensions = len(index.centre)
    encoded_queries = _encode_vectors(
        _filter_valid_vectors(queries, id_col, vector_col),
        index.centre,
        index.projection,
    )
    encoded_queries = materialise(encoded_queries, "query-codes")
    num_shards = max(math.ceil(index.entries.count() / shard_rows), 1)
    num_blocks = max(
        math.ceil(encoded_queries.count() * index.centre.nbytes / block_bytes), 1
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), num_buckets).cast("int")
        )
        return bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(
            entries, query_block, dimensions, count, shortlist_factor * count
        )

    grouped_entries = bucket_and_replicate(
        index.entries, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    grouped_queries = bucket_and_replicate(
        encoded_queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    candidates = grouped_entries.cogroup(grouped_queries).applyInArrow(
        search, _SEARCH_RESULT_SCHEMA
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= count).select(
        "query_id", "rank", "vec_id", "score"
    )


class MultiIndex:
    """Substring hash tables for one shard's codes, which are given as rows of 64-bit words.

    Substrings have about log2(rows) bits, so each probe finds about one code.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._words = np.ascontiguousarray(codes.T)
        num_bits = 64 * codes.shape[1]
        num_tables = math.ceil(num_bits / min(max(len(codes).bit_length() - 1, 4), 16))
        self._positions = [
            np.arange(table_index, num_bits, num_tables)
            for table_index in range(num_tables)
        ]
        self._tables = []
        for keys, positions in zip(
            self._substrings(codes), self._positions, strict=True
        ):
            bucket_sizes = np.bincount(keys, minlength=1 << len(positions))
            popcounts = np.bitwise_count(np.arange(len(bucket_sizes)))
            self._tables.append(
                (
                    np.argsort(keys),
                    lengths_to_offsets(bucket_sizes),
                    bucket_sizes,
                    popcounts,
                )
            )

    def _substrings(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes.view(np.uint8), axis=1)
        return [
            bits[:, positions] @ (1 << np.arange(len(positions)))
            for positions in self._positions
        ]

    def balls(self, queries: np.ndarray, min_candidates: int) -> list[np.ndarray]:
        """For each query, return all rows in the smallest Hamming ball with at least ``min_candidates``.

        Step ``r`` probes table ``r % m`` at distance ``r // m``. By the pigeonhole principle, every
        code within radius ``r`` has then been seen.
        """
        num_codes = self._words.shape[1]
        num_bits = 64 * len(self._words)
        substrings = self._substrings(queries)
        distances = np.full(len(queries) * num_codes, _UNSEEN, np.int16)
        distance_counts = np.zeros((len(queries), num_bits + 1), np.int64)
        radii = np.zeros(len(queries), np.int16)
        active = np.arange(len(queries))
        for radius in range(num_bits + 1):
            probe_distance, table_index = divmod(radius, len(self._tables))
            sorted_rows, offsets, bucket_sizes, popcounts = self._tables[table_index]
            probes = substrings[table_index][active, None] ^ np.flatnonzero(
                popcounts == probe_distance
            )
            lengths = bucket_sizes[probes]
            rows = sorted_rows[concat_ranges(offsets[probes].ravel(), lengths.ravel())]
            query_indices = np.repeat(active, lengths.sum(axis=1))
            unseen = np.flatnonzero(
                distances[query_indices * num_codes + rows] == _UNSEEN
            )
            query_indices = query_indices[unseen]
            rows = rows[unseen]
            new_distances = np.zeros(len(unseen), np.int16)
            for query_words, index_words in zip(queries.T, self._words, strict=True):
                new_distances += np.bitwise_count(
                    query_words[query_indices] ^ index_words[rows]
                )
            distances[query_indices * num_codes + rows] = new_distances
            np.add.at(
                distance_counts.ravel(),
                query_indices * (num_bits + 1) + new_distances,
                1,
            )
            radii[active] = radius
            active = active[
                distance_counts[active, : radius + 1].sum(axis=1)
                < min(min_candidates, num_codes)
            ]
            if not len(active):
                break
        return list(
            map(np.flatnonzero, distances.reshape(-1, num_codes) <= radii[:, None])
        )


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return coalesce(F.abs(component) < math.inf, lit(False))

    typed_vectors = vectors.select(
        col(id_col).cast("long").alias("vec_id"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite_nonzero = forall("vector", is_finite) & exists("vector", lambda x: x != 0)
    return typed_vectors.filter(col("vec_id").isNotNull() & is_finite_nonzero)


def _to_scaled_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, each scaled by a power of two so that squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(-1, dimensions)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _fit_rotation(sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit a rotation that aligns the sample with the hypercube's vertices (iterative quantisation)."""
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS if len(sample) > sample.shape[1] else 0):
        u, _, vt = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
        rotation = u @ vt
    return rotation


def _encode_vectors(
    valid_vectors: DataFrame, centre: np.ndarray, projection: np.ndarray
) -> DataFrame:
    compatible_vectors = valid_vectors.filter(size("vector") == len(centre))
    return compatible_vectors.mapInArrow(
        partial(_add_binary_codes, centre=centre, projection=projection),
        _ENCODED_SCHEMA,
    )


def _add_binary_codes(
    batches: Batches, centre: np.ndarray, projection: np.ndarray
) -> Batches:
    for batch in batches:
        matrix = _to_scaled_matrix(batch["vector"], len(centre))
        signs = (matrix / _compute_norms(matrix)[:, None] - centre) @ projection > 0
        codes = np.packbits(np.pad(signs, ((0, 0), (0, -signs.shape[1] % 64))), axis=1)
        yield batch.append_column("code", pa.array(map(bytes, codes), pa.binary()))


def _to_numpy_arrays(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = np.frombuffer(flatten_bytes(table["code"].combine_chunks())[0], np.uint64)
    vectors = _to_scaled_matrix(table["vector"].combine_chunks(), dimensions)
    return table["vec_id"].to_numpy(), vectors, codes.reshape(len(vectors), -1)


def _search_shard(
    entries: pa.Table,
    query_block: pa.Table,
    dimensions: int,
    count: int,
    shortlist_size: int,
) -> pa.Table:
    """Search one shard for the ``count`` nearest neighbours of each query in a block."""
    best_scores: dict[tuple[int, int], float] = {}
    if entries.num_rows and query_block.num_rows:
        ids, vectors, codes = _to_numpy_arrays(entries, dimensions)
        query_ids, query_vectors, query_codes = _to_numpy_arrays(
            query_block, dimensions
        )
        norms = _compute_norms(vectors)
        query_norms = _compute_norms(query_vectors)
        multi_index = MultiIndex(codes)
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            candidates = multi_index.balls(
                query_codes[start : start + _QUERY_BATCH_SIZE], shortlist_size + 1
            )
            for query_index, rows in enumerate(candidates, start):
                rows = rows[ids[rows] != query_ids[query_index]]
                dot_products = (vectors[rows] * query_vectors[query_index]).sum(axis=1)
                scores = dot_products / (norms[rows] * query_norms[query_index])
                rank_order = np.lexsort((ids[rows], -scores))
                first_occurrences = np.unique(ids[rows[rank_order]], return_index=True)[
                    1
                ]
                for i in rank_order[np.sort(first_occurrences)[:count]]:
                    pair = query_ids[query_index], ids[rows[i]]
                    best_scores[pair] = max(scores[i], best_scores.get(pair, -math.inf))
    pairs = np.array(list(best_scores), np.int64).reshape(-1, 2)
    scores = np.fromiter(best_scores.values(), float)
    return pa.table({"query_id": pairs[:, 0], "vec_id": pairs[:, 1], "score": scores})
