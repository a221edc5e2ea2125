"""Vectorised helpers for processing Arrow batches and NumPy arrays within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# SplitMix64 constants: the increment and the two multipliers.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window in about log2(window_size) passes."""
    if len(values) < window_size:
        return np.empty(0, np.uint64)
    uint_values = values.astype(np.uint64, copy=False)
    hashes, span = uint_values, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_GOLDEN_GAMMA, span, 1 << 64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_GOLDEN_GAMMA) + uint_values[span:]
            span += 1
    return splitmix64(hashes)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def has_equal_neighbour(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the values in runs of two or more, given the output of ``changes``."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode an array that has no nulls to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def read_uint64_windows(data: bytes) -> np.ndarray:
    """Read a big-endian uint64 at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), ">u8", data + bytes(8), strides=1)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def split_batches(batches: Batches, column: str, target_size: int = 1 << 20) -> Batches:
    """Split batches into slices with about ``target_size`` bytes or list items in ``column``.

    A single oversized value is never split. Workers are reused across tasks, so unused Arrow memory
    is released after each batch.
    """
    for batch in batches:
        is_list = isinstance(batch[column], pa.ListArray)
        lengths = (pc.list_value_length if is_list else pc.binary_length)(
            batch[column]
        ).to_numpy()
        slice_starts = np.flatnonzero(
            changes(lengths_to_offsets(lengths)[:-1] // target_size)
        )
        for start, stop in pairwise([*slice_starts, len(lengths)]):
            yield batch.slice(start, stop - start)
        pa.default_memory_pool().release_unused()


def coalesce_batches(batches: Iterable[pa.RecordBatch], min_bytes: int) -> Batches:
    """Concatenate batches until each reaches ``min_bytes``. Only the last may be smaller."""
    buffer: list[pa.RecordBatch] = []
    buffered_bytes = 0
    for batch in batches:
        if batch.num_rows:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            buffer = [pa.concat_batches(buffer)]
            buffered_bytes = 0
            yield buffer.pop()
    if buffer:
        buffer = [pa.concat_batches(buffer)]
        yield buffer.pop()


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of ``batches`` as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)
