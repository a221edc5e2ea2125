"""Remove every passage that occurs more than once in the corpus.

Consecutive word windows that share a minimiser are shuffled to its bucket as one packed string, a
super-k-mer (see ``windows``). The windows in each bucket are then sorted to find exact duplicates.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermill.llm.arrays import changes, has_equal_neighbour, rolling_hash
from ordermill.llm.frames import select_id_and_text, normalise_whitespace
from ordermill.llm.units import WordUnits
from ordermill.llm.windows import (
    TaskSizes,
    WindowRule,
    remove_spans,
    find_spans_to_remove,
)
from ordermill.operators.joins import lookup_join

_BLOCK_BYTES = 1 << 19


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first and any within the same document. Matches are computed on the
    original input. Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the maximal
    removed word ``spans`` (``start`` inclusive, ``stop`` exclusive), and the ``kept`` words joined by
    single spaces.

    Null text has no words, and text shorter than a window keeps all its words. Duplicate rows count
    as repeats, so their windows are removed from every copy. Rows with a null id are excluded from
    matching and keep all their words. Other columns are ignored, texts may have any length, and
    empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    rule = WindowRule(
        units=WordUnits,
        window=window,
        minimisers=(max(1, window // 8), max(1, window // 2)),
        block_bytes=_BLOCK_BYTES,
        judge=partial(_find_duplicate_windows, window=window),
    )
    texts = select_id_and_text(docs, id_col, text_col).withColumn(
        "text", col("text").cast("binary")
    )
    deduplicated = remove_spans(
        texts,
        find_spans_to_remove(texts, rule, _find_duplicate_window_rows, sizes),
        _keep_words,
    )
    decoded = deduplicated.withColumn("kept", col("kept").cast("string"))
    return decoded.withColumnRenamed("n_units", "n_words")


def _find_duplicate_windows(
    block: WordUnits, windows: np.ndarray, _doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the duplicate windows and for one representative of each word sequence.

    Sorting by hash rules out windows with a unique hash. The remaining candidates are sorted by
    their words, so hash collisions cannot cause false matches.
    """
    word_ids = block.numbers()
    hashes = rolling_hash(word_ids, window)[windows]
    hash_order = np.argsort(hashes)
    candidates = hash_order[has_equal_neighbour(changes(hashes[hash_order]))]
    sequences = sliding_window_view(word_ids, window)[windows[candidates]]
    sequences = sequences.view(f"S{window * word_ids.itemsize}").ravel()
    sequence_order = np.argsort(sequences, kind="stable")
    is_group_start = changes(sequences[sequence_order])
    is_duplicate = np.zeros(len(windows), bool)
    is_representative = np.ones(len(windows), bool)
    is_duplicate[candidates[sequence_order]] = has_equal_neighbour(is_group_start)
    is_representative[candidates[sequence_order]] = is_group_start
    return is_duplicate, is_representative


def _find_duplicate_window_rows(windows: DataFrame) -> DataFrame:
    windows = windows.withColumn(
        "text", normalise_whitespace(col("text").cast("string"))
    )
    duplicates = windows.groupBy("text").count().filter("count > 1")
    return lookup_join(windows, duplicates, "text", "inner")


def _keep_words(text: bytes, parts: list[slice]) -> tuple[int, bytes]:
    words = text.split()
    return len(words), b" ".join(chain.from_iterable(words[part] for part in parts))
