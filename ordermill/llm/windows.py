"""Group identical windows across a corpus without shuffling one row per window.

A window's *minimiser* is the smallest hash among its m-grams, so identical windows share it.
Consecutive windows usually share it too, and are shuffled to its bucket as a single string, a
super-k-mer. A ``WindowRule`` then compares the windows exactly and selects those to remove. Hashes
are only used for bucketing, so collisions affect performance but never the result.

Hot or oversized buckets are split and evaluated in parts. Each part forwards only the windows that
other parts may still need, and those are rebucketed with a longer minimiser. Windows still
unresolved after the last pass are evaluated as ordinary rows, one per window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ordermill.llm import arrays
from ordermill.llm.arrays import Batches
from ordermill.llm.frames import materialise
from ordermill.llm.packs import (
    SLOTS_PER_SHARD,
    iter_shards,
    shard_count,
    shuffle_records,
)
from ordermill.llm.units import ByteUnits, WordUnits
from ordermill.operators.joins import union_by_name

Units = ByteUnits | WordUnits

_WINDOWS_PER_CHUNK = 1 << 16
_MAX_RUN_WINDOWS = 1 << 12
_OUTPUT_BATCH_BYTES = 4 << 20
# Sample one in this many texts to detect hot buckets. This only affects load balancing.
_PROBE_STEP = 64
_MIN_HOT_RECORDS = 16
_MAX_HOT_BUCKETS = 500_000

_RECORD_SCHEMA = "bucket long, doc_id long, start long, text binary"
_MATCH_RESULT_SCHEMA = "doc_id long, start long, stop long, text binary"
_TRIMMED_SCHEMA = (
    "doc_id long, n_units long, n_removed long,"
    " spans array<struct<start: long, stop: long>>, kept binary"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


@dataclass(frozen=True)
class WindowRule:
    """Defines how text is split into windows and which windows to remove.

    ``judge`` receives about ``block_bytes`` of units, each window's position in them, and each
    window's document ID. It returns two masks: the windows to remove, and the windows that must be
    compared with the rest of their bucket if the block holds only part of it.
    """

    units: Callable[[pa.Array], Units]
    window: int
    minimisers: tuple[int, ...]
    block_bytes: int
    judge: Callable[[Units, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TaskSizes:
    """Task sizing parameters. They do not affect results."""

    text_per_shard: int = 6 << 20
    largest_load: int = 64 << 20
    largest_bucket: int = 1 << 20
    fan_out: int = 1024


def find_spans_to_remove(
    texts: DataFrame,
    rule: WindowRule,
    evaluate_rows: Callable[[DataFrame], DataFrame],
    sizes: TaskSizes,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``stop`` of the unit ranges covering the windows to remove.

    ``texts`` has ``doc_id`` and binary ``text`` columns. Ranges within a document may overlap.
    ``evaluate_rows`` applies the rule to rows of ``doc_id``, ``start`` and a single window's
    ``text``, and returns the rows to remove.
    """
    segments = texts.filter("doc_id IS NOT NULL").withColumn(
        "start", lit(0).cast("long")
    )
    spans = []
    for minimiser in rule.minimisers:
        results = materialise(
            _evaluate_buckets(segments, rule, minimiser, sizes), "window-verdicts"
        )
        spans.append(results.filter("text IS NULL").drop("text"))
        segments = results.filter("text IS NOT NULL").drop("stop")
        if segments.isEmpty():
            return union_by_name(spans)
    window_rows = segments.mapInArrow(
        partial(_split_into_super_kmers, rule=rule, minimiser=rule.window, longest=1),
        _RECORD_SCHEMA,
    )
    stop = (col("start") + rule.window).alias("stop")
    return union_by_name(
        [*spans, evaluate_rows(window_rows).select("doc_id", "start", stop)]
    )


def remove_spans(
    texts: DataFrame,
    spans: DataFrame,
    slice_text: Callable[[bytes, list[slice]], tuple[int, bytes]],
) -> DataFrame:
    """Trim each text, returning ``doc_id``, ``n_units``, ``n_removed``, merged ``spans``, ``kept``.

    ``slice_text`` receives a text and the unit slices to retain, and returns the text's total unit
    count and the remaining text.
    """

    def trim_batches(batches: Batches) -> Batches:
        for batch in arrays.split_batches(batches, "text"):
            runs = [
                _merged(doc_spans.values) if doc_spans.is_valid else []
                for doc_spans in batch["found"]
            ]
            unit_counts, trimmed_texts = zip(
                *map(slice_text, batch["text"].to_pylist(), map(_get_gap_slices, runs)),
                strict=True,
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_units": unit_counts,
                    "n_removed": [
                        sum(stop - start for start, stop in doc_runs)
                        for doc_runs in runs
                    ],
                    "spans": pa.array(runs, _SPANS_TYPE),
                    "kept": pa.array(trimmed_texts, pa.binary()),
                }
            )

    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("found")
    )
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        trim_batches, _TRIMMED_SCHEMA
    )


def _merged(spans: pa.StructArray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    starts, stops = (np.sort(bound.to_numpy()) for bound in spans.flatten())
    has_gap = starts[1:] > stops[:-1]
    is_first = np.append(True, has_gap)
    is_last = np.append(has_gap, True)
    return list(zip(starts[is_first].tolist(), stops[is_last].tolist(), strict=True))


def _get_gap_slices(runs: list[tuple[int, int]]) -> list[slice]:
    bounds = [0, *(bound for run in runs for bound in run), None]
    return list(map(slice, bounds[::2], bounds[1::2]))


def _evaluate_buckets(
    segments: DataFrame, rule: WindowRule, minimiser: int, sizes: TaskSizes
) -> DataFrame:
    """Return the spans to remove (null ``text``) and the segments that need another pass."""
    split_segments = partial(
        _split_into_super_kmers, rule=rule, minimiser=min(minimiser, rule.window)
    )
    is_sampled = pmod(xxhash64("doc_id", "start"), _PROBE_STEP) == 0
    sample = segments.withColumns(
        {"bytes": length("text"), "text": when(is_sampled, col("text"))}
    )
    sample = materialise(sample, "window-probe")
    total_bytes = sample.agg(F.sum("bytes")).first()[0] or 0
    num_shards = shard_count(segments, math.ceil(total_bytes / sizes.text_per_shard))
    sample_records = sample.filter("text IS NOT NULL").mapInArrow(
        split_segments, _RECORD_SCHEMA
    )
    hot_buckets = segments.sparkSession.sparkContext.broadcast(
        _find_hot_buckets(sample_records, num_shards)
    )

    def route_batches(batches: Batches) -> Batches:
        return (
            _assign_slots(records, num_shards, *hot_buckets.value)
            for records in split_segments(batches)
        )

    def evaluate_partition(packs: Batches) -> Batches:
        results = (
            _evaluate_shard(records, rule, sizes) for records in iter_shards(packs)
        )
        return arrays.coalesce_batches(
            chain.from_iterable(results), _OUTPUT_BATCH_BYTES
        )

    return shuffle_records(
        segments, route_batches, num_shards, sizes.fan_out
    ).mapInArrow(evaluate_partition, _MATCH_RESULT_SCHEMA)


def _split_into_super_kmers(
    batches: Batches, rule: WindowRule, minimiser: int, longest: int = _MAX_RUN_WINDOWS
) -> Batches:
    """Split text segments into super-k-mers of at most ``longest`` windows."""
    for batch in arrays.split_batches(batches, "text"):
        units = rule.units(batch["text"])
        values = units.values()
        doc_ids = batch["doc_id"].to_numpy()
        doc_offsets = batch["start"].to_numpy() - units.bounds[:-1]
        window_stops = units.bounds[1:] - rule.window + 1
        boundaries = np.concatenate((units.bounds, window_stops))
        for chunk_start in range(0, len(values) - rule.window + 1, _WINDOWS_PER_CHUNK):
            chunk = values[
                chunk_start : chunk_start + _WINDOWS_PER_CHUNK + rule.window - 1
            ]
            gram_hashes = arrays.rolling_hash(chunk, minimiser)
            buckets = arrays.sliding_min(gram_hashes, rule.window - minimiser + 1).view(
                np.int64
            )
            chunk_stop = chunk_start + len(buckets)
            is_run_start = arrays.changes(buckets)
            is_run_start[::longest] = True
            is_run_start[
                boundaries[(chunk_start <= boundaries) & (boundaries < chunk_stop)]
                - chunk_start
            ] = True
            starts = np.flatnonzero(is_run_start) + chunk_start
            stops = np.append(starts[1:], chunk_stop)
            rows = np.searchsorted(units.bounds, starts, "right") - 1
            within_text = starts < window_stops[rows]
            starts = starts[within_text]
            stops = stops[within_text]
            rows = rows[within_text]
            yield pa.record_batch(
                {
                    "bucket": buckets[starts - chunk_start],
                    "doc_id": doc_ids[rows],
                    "start": starts + doc_offsets[rows],
                    "text": units.excerpts(starts, stops + rule.window - 1),
                }
            )


def _find_hot_buckets(
    records: DataFrame, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that would fill half a shard, and the number of salts for each."""
    buckets = materialise(records.select("bucket"), "window-buckets")
    records_per_shard = max(buckets.count(), 1) / num_shards
    counts = buckets.groupBy("bucket").count()
    hot_buckets = counts.filter(
        col("count") >= max(_MIN_HOT_RECORDS, records_per_shard / 2)
    )
    top_buckets = (
        hot_buckets.orderBy(desc("count"))
        .limit(_MAX_HOT_BUCKETS)
        .toArrow()
        .sort_by("bucket")
    )
    salt_counts = np.ceil(8 * top_buckets["count"].to_numpy() / records_per_shard)
    return top_buckets["bucket"].to_numpy(), salt_counts.astype(np.uint64)


def _assign_slots(
    records: pa.RecordBatch,
    num_shards: int,
    hot_buckets: np.ndarray,
    salt_counts: np.ndarray,
) -> pa.RecordBatch:
    """Replace each bucket with a slot: odd for salted hot buckets, even for all others."""
    buckets = records["bucket"].to_numpy()
    hashes = arrays.splitmix64(buckets)
    hot_indices = np.searchsorted(hot_buckets, buckets)
    is_hot = hot_indices < np.searchsorted(hot_buckets, buckets, "right")
    salts = (
        arrays.splitmix64(records["doc_id"].to_numpy()[is_hot])
        % salt_counts[hot_indices[is_hot]]
    )
    hashes[is_hot] = arrays.splitmix64(hashes[is_hot] + salts)
    slots = (hashes % (num_shards * SLOTS_PER_SHARD // 2)).astype(np.int64) * 2 + is_hot
    return records.set_column(0, "slot", pa.array(slots))


def _evaluate_shard(records: Batches, rule: WindowRule, sizes: TaskSizes) -> Batches:
    """Judge a shard's records in small blocks of whole buckets, as far as buckets fit."""
    overflowed = False

    def track_overflow() -> Batches:
        nonlocal overflowed
        bytes_read = 0
        for batch in records:
            bytes_read += batch.nbytes
            overflowed = bytes_read >= sizes.largest_load
            yield batch

    for chunk in arrays.coalesce_batches(track_overflow(), sizes.largest_load):
        order = np.argsort(chunk["slot"].to_numpy())
        slots = chunk["slot"].to_numpy()[order]
        offsets = arrays.lengths_to_offsets(
            pc.binary_length(chunk["text"]).to_numpy()[order]
        )
        is_slot_start = arrays.changes(slots)
        slot_bounds = np.append(np.flatnonzero(is_slot_start), len(slots))
        is_oversized = np.repeat(
            np.diff(offsets[slot_bounds]) > sizes.largest_bucket, np.diff(slot_bounds)
        )
        is_partial = is_oversized | (slots % 2 == 1) | overflowed
        split_points = np.append(
            np.flatnonzero(is_slot_start | is_oversized), len(slots)
        )
        for block in _blocks(
            split_points,
            offsets[split_points],
            min(rule.block_bytes, sizes.largest_bucket),
        ):
            yield from _evaluate_block(
                chunk.take(order[block]), is_partial[block], rule
            )


def _blocks(
    split_points: np.ndarray, offsets: np.ndarray, max_bytes: int
) -> Iterator[slice]:
    """Yield slices between split points, each at most ``max_bytes`` where the points allow it."""
    start = 0
    while start < len(split_points) - 1:
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield slice(split_points[start], split_points[stop])
        start = stop


def _evaluate_block(
    records: pa.RecordBatch, is_partial: np.ndarray, rule: WindowRule
) -> Batches:
    units = rule.units(records["text"])
    doc_ids = records["doc_id"].to_numpy()
    doc_offsets = records["start"].to_numpy() - units.bounds[:-1]
    window_counts = np.diff(units.bounds) - rule.window + 1
    windows = arrays.concat_ranges(units.bounds[:-1], window_counts)
    rows = np.repeat(np.arange(len(window_counts)), window_counts)
    remove_mask, forward_mask = rule.judge(units, windows, doc_ids[rows])
    for mask, with_text in (
        (remove_mask, False),
        (forward_mask & is_partial[rows], True),
    ):
        positions, source_rows = windows[mask], rows[mask]
        if not len(positions):
            continue
        run_ids = positions + source_rows - np.arange(len(positions))
        run_offsets = np.flatnonzero(arrays.changes(run_ids))
        starts = positions[run_offsets]
        source_rows = source_rows[run_offsets]
        stops = starts + np.diff(run_offsets, append=len(positions)) + rule.window - 1
        texts = (
            units.excerpts(starts, stops)
            if with_text
            else pa.nulls(len(run_offsets), pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[source_rows],
                "start": starts + doc_offsets[source_rows],
                "stop": stops + doc_offsets[source_rows],
                "text": texts,
            }
        )
