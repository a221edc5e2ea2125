"""Remove byte sequences that already occur in an earlier document, using suffix arrays.

Spark shuffles potentially matching suffixes into the same block (see ``windows``). Each block's suffix
array is then built by bucket-pointer refinement, up to the match length; see Schürmann and
Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ordermill.llm.arrays import changes, read_uint64_windows, has_equal_neighbour
from ordermill.llm.frames import select_id_and_text
from ordermill.llm.units import ByteUnits
from ordermill.llm.windows import (
    TaskSizes,
    WindowRule,
    remove_spans,
    find_spans_to_remove,
)
from ordermill.operators.joins import lookup_join

# With fewer than 2 ** 16 suffixes, a sort key holds three bucket pointers and a block fits in CPU cache.
_BLOCK_BYTES = (1 << 16) - 1


def remove_seen_bytes(
    docs: DataFrame,
    match_bytes: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every sequence of ``match_bytes`` bytes that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes. Matches are computed on the original input and never cross
    document boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the
    maximal removed ``spans`` (``start`` inclusive, ``stop`` exclusive), and the remaining bytes as
    ``kept``. A span may end inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and text shorter than ``match_bytes`` is unchanged. Repeats within
    a document are kept, as are repeats across rows with the same id, which count as copies of one
    row. Rows with a null id are excluded from matching and keep all their bytes. Other columns are
    ignored, texts may have any length, and empty input produces an empty result.
    """
    if match_bytes < 1:
        raise ValueError("match_bytes must be positive")
    rule = WindowRule(
        units=ByteUnits,
        window=match_bytes,
        minimisers=(max(1, match_bytes // 4), max(1, match_bytes * 3 // 5)),
        block_bytes=_BLOCK_BYTES,
        judge=partial(_find_seen_windows, match_bytes=match_bytes),
    )
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    deduplicated = remove_spans(
        texts,
        find_spans_to_remove(texts, rule, _find_seen_window_rows, sizes),
        _keep_bytes,
    )
    return deduplicated.withColumnRenamed("n_units", "n_bytes")


def compute_bucket_pointers(
    data: bytes, suffix_starts: np.ndarray, depth: int
) -> np.ndarray:
    """Return pointers that rank the suffixes at ``suffix_starts`` by their first ``depth`` bytes.

    Each requested suffix must have at least ``depth`` bytes. A suffix's pointer is the position of
    its bucket in the suffix array. Suffixes are initially bucketed by their leading q-gram. Buckets
    with multiple suffixes are then sorted by the already refined pointers at later offsets, so each
    pass at least doubles the sorted depth. Singleton buckets need no further refinement.
    """
    bits = len(data).bit_length()
    pointers_per_key = 64 // bits - 1
    if pointers_per_key < 2:
        raise ValueError("a block must be smaller than 2 MiB")
    is_requested = np.zeros(len(data), bool)
    is_requested[suffix_starts] = True
    pointers = np.zeros(len(data) + depth, np.uint64)
    suffixes = np.arange(len(data))
    positions = np.arange(1, len(data) + 1, dtype=np.uint32)
    sorted_depth = min(depth, (64 - bits) // 8)
    keys = read_uint64_windows(data) >> (64 - 8 * sorted_depth)
    while True:
        keys <<= bits
        keys |= suffixes.view(np.uint64)
        keys.sort()
        suffixes = (keys & ((1 << bits) - 1)).view(np.int64)
        is_bucket_start = changes(keys >> bits)
        pointers[suffixes] = np.maximum.accumulate(positions * is_bucket_start)
        if sorted_depth == depth:
            return pointers[suffix_starts].view(np.int64)
        next_depth = min(depth, sorted_depth * pointers_per_key)
        unresolved = has_equal_neighbour(is_bucket_start)
        if next_depth == depth:
            unresolved &= is_requested[suffixes]
        unresolved = np.flatnonzero(unresolved)
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        keys = pointers[suffixes]
        for offset in range(sorted_depth, next_depth, sorted_depth):
            keys <<= bits
            keys |= pointers[min(offset, next_depth - sorted_depth) :][suffixes]
        sorted_depth = next_depth


def _find_seen_windows(
    block: ByteUnits, windows: np.ndarray, doc_ids: np.ndarray, match_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    buckets = compute_bucket_pointers(block.data, windows, match_bytes)
    min_doc_ids = np.full(len(block.data) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, buckets, doc_ids)
    is_seen = min_doc_ids[buckets] < doc_ids
    return is_seen, ~is_seen


def _find_seen_window_rows(windows: DataFrame) -> DataFrame:
    min_doc_ids = windows.groupBy("text").agg(F.min("doc_id").alias("earliest"))
    return lookup_join(windows, min_doc_ids, "text", "inner").filter(
        "earliest < doc_id"
    )


def _keep_bytes(text: bytes, parts: list[slice]) -> tuple[int, bytes]:
    return len(text), b"".join(text[part] for part in parts)
