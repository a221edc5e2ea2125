"""Find near-duplicates with an inverted index join on MinHash signature coordinates.

1. Index each document by every (coordinate, value) pair of its signature, and count the postings
   across the corpus.
2. Apply prefix filtering: two documents that collide in ``t`` of ``k`` coordinates share one of their
   ``k - t + 1`` rarest postings. Joining only this prefix skips the long lists of common shingles.
3. Within each posting list, count collisions on packed signatures, skipping pairs that are already
   connected. Pairs that meet the collision threshold form candidate clusters.
4. Within each cluster, verify candidates on their full shingle sets, again skipping connected pairs.

``linking`` runs the last two steps, and splits lists and clusters that are too large for a task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from ordermill.llm import arrays
from ordermill.llm.arrays import Batches
from ordermill.llm.frames import select_id_and_text, materialise, exclude_ids
from ordermill.llm.linking import PairPredicate, find_linked_components
from ordermill.llm.units import WordUnits
from ordermill.operators.joins import lookup_join

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, postings array<long>, packed binary"
_SIGNATURE_BATCH_BYTES = 1 << 18
# Minimum weight of a text in bytes, so that chunks are bounded in row count as well as size.
_MIN_TEXT_WEIGHT = 2048
# Verifying a pair costs more than counting collisions, so cluster chunks are smaller by this factor.
_CONFIRMATION_COST = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have a Jaccard index of at least ``percent``.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it drops sharply
    for more similar pairs. Increasing ``coordinates`` reduces false positive candidates.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")
        if self.coordinates % 16 or self.min_collisions < 1:
            raise ValueError(
                "coordinates must be a multiple of 16 and enough for the miss rate"
            )

    @property
    def min_collisions(self) -> int:
        """The highest collision cutoff that satisfies ``miss_rate`` for pairs at the threshold."""
        trials, p = self.coordinates, self.percent / 100
        binomial_pmf = (
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_rows: int = 2048,
) -> DataFrame:
    """Group documents into connected components of near-duplicates, as defined by ``similarity``.

    Texts are tokenised on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    is treated as a single shingle. Shingles are compared by 64-bit hash. Returns one row per input
    row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept``. ``chunk_rows`` controls task size and does not affect the result.

    Null or blank texts have no shingles and are never linked. Rows with a null id are never linked
    and are always kept. Rows with the same id are treated as one document and share its result. Other
    columns are ignored, texts may have any length, and empty input produces an empty result.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    signatures = materialise(
        texts.mapInArrow(
            partial(_compute_signatures, similarity=similarity), _SIGNATURE_SCHEMA
        ),
        "signatures",
    )
    clusters = find_linked_components(
        _select_prefix_postings(signatures, similarity.min_collisions),
        lambda batch: _make_collision_predicate(batch["payload"], similarity),
        chunk_weight=chunk_rows,
        max_chunk_weight=chunk_rows,
    )
    components = find_linked_components(
        materialise(_get_cluster_members(clusters, signatures, texts), "candidates"),
        partial(_make_jaccard_predicate, similarity=similarity),
        chunk_weight=chunk_rows * _MIN_TEXT_WEIGHT // _CONFIRMATION_COST,
        max_chunk_weight=chunk_rows * _MIN_TEXT_WEIGHT,
    )
    return signatures.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns."""
    dedup_results = find_near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    )
    duplicate_ids = materialise(
        dedup_results.filter("NOT kept").select("doc_id"), "dropped-near-copies"
    )
    return exclude_ids(docs, id_col, duplicate_ids)


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = WordUnits(texts, fold_case=True)
    word_hashes = words.values()
    shingles = arrays.rolling_hash(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in zip(
        words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
    ):
        if stop - start >= shingle_size:
            doc_shingles = np.sort(shingles[start : stop - shingle_size + 1])
            shingle_sets.append(doc_shingles[arrays.changes(doc_shingles)])
        else:
            shingle_sets.append(
                arrays.rolling_hash(word_hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def _compute_signatures(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Compute each text's postings and its MinHash signature, packed to four bits per coordinate."""
    permutations = arrays.splitmix64(np.arange(1, similarity.coordinates + 1)) | 1
    for batch in arrays.split_batches(batches, "text", _SIGNATURE_BATCH_BYTES):
        shingle_sets = _build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets], np.int64)
        has_shingles = sizes > 0
        shingles, starts = (
            np.concatenate(shingle_sets),
            arrays.lengths_to_offsets(sizes[has_shingles])[:-1],
        )
        min_hashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in permutations
        ]
        postings = arrays.splitmix64(np.stack(min_hashes, axis=1) ^ permutations)
        packed = np.zeros((len(shingle_sets), similarity.coordinates // 2), np.uint8)
        packed[has_shingles] = (postings[:, ::2] & 0x0F) | (postings[:, 1::2] & 0xF0)
        offsets = arrays.lengths_to_offsets(has_shingles * similarity.coordinates)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "postings": arrays.to_list_array(
                    postings.view(np.int64).ravel(), offsets
                ),
                "packed": pa.array(map(bytes, packed), pa.binary()),
            }
        )


def _select_prefix_postings(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Select each document's rarest postings, excluding those unique to the document.

    Unique postings would sort first in the prefix, so the remaining prefix consists of all shared
    postings except the ``min_collisions - 1`` most frequent.
    """
    postings = signatures.select("doc_id", explode("postings").alias("group")).dropna(
        subset="doc_id"
    )
    shared_postings = postings.groupBy("group").count().filter("count > 1")
    sorted_postings = sort_array(collect_list(struct("count", "group"))).alias("shared")
    doc_postings = (
        lookup_join(postings, shared_postings, "group", "inner")
        .groupBy("doc_id")
        .agg(sorted_postings)
    )
    prefix = F.slice("shared.group", 1, size("shared") - min_collisions + 1).alias(
        "prefix"
    )
    prefixes = doc_postings.filter(size("shared") >= min_collisions).select(
        "doc_id", prefix
    )
    prefixes = materialise(
        prefixes.join(signatures.select("doc_id", "packed"), "doc_id"), "prefixes"
    )
    return prefixes.select(
        explode("prefix").alias("group"),
        "doc_id",
        lit(1).alias("weight"),
        col("packed").alias("payload"),
    )


def _get_cluster_members(
    clusters: DataFrame, signatures: DataFrame, texts: DataFrame
) -> DataFrame:
    members = clusters.union(clusters.select("root", "root").distinct()).toDF(
        "doc_id", "group"
    )
    members = members.join(signatures.select("doc_id", "packed"), "doc_id").distinct()
    return members.join(texts, "doc_id").select(
        "group",
        "doc_id",
        "packed",
        greatest(octet_length("text"), lit(_MIN_TEXT_WEIGHT)).alias("weight"),
        col("text").cast("binary").alias("payload"),
    )


def _make_collision_predicate(
    packed: pa.Array, similarity: SimilarityConfig
) -> PairPredicate:
    """Build a predicate on collision count. Packing can only add collisions, so no candidate is lost."""
    signatures = np.frombuffer(arrays.flatten_bytes(packed)[0], np.uint64).reshape(
        len(packed), -1
    )
    max_mismatches = similarity.coordinates - similarity.min_collisions

    def has_enough_collisions(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = signatures[left] ^ signatures[right]
        diff_bits |= diff_bits >> 1
        diff_bits |= diff_bits >> 2
        return (
            np.bitwise_count(diff_bits & 0x1111111111111111).sum(axis=1)
            <= max_mismatches
        )

    return has_enough_collisions


def _make_jaccard_predicate(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> PairPredicate:
    """Build a predicate that checks the exact Jaccard index of pairs with enough collisions."""
    has_enough_collisions = _make_collision_predicate(batch["packed"], similarity)
    shingle_sets = _build_shingle_sets(batch["payload"], similarity.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    offsets = arrays.lengths_to_offsets(sizes)
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_ids = encoded.indices.to_numpy()
    shingle_mask = np.zeros(len(encoded.dictionary), bool)

    def count_shared_shingles(row: int, other_rows: np.ndarray) -> np.ndarray:
        row_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = True
        is_shared = shingle_mask[
            shingle_ids[arrays.concat_ranges(offsets[other_rows], sizes[other_rows])]
        ]
        shingle_mask[row_shingles] = False
        return np.add.reduceat(
            is_shared, arrays.lengths_to_offsets(sizes[other_rows])[:-1], dtype=np.int64
        )

    def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection_sizes = np.zeros(len(left), np.int64)
        candidates = np.flatnonzero(has_enough_collisions(left, right))
        for pairs in np.split(
            candidates, np.flatnonzero(arrays.changes(left[candidates]))
        )[1:]:
            intersection_sizes[pairs] = count_shared_shingles(
                left[pairs[0]], right[pairs]
            )
        return 100 * intersection_sizes >= similarity.percent * (
            sizes[left] + sizes[right] - intersection_sizes
        )

    return is_near_duplicate
