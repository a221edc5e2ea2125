"""Represent a batch of texts as one flat sequence of units, either bytes or words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from ordermill.llm.arrays import (
    read_uint64_windows,
    flatten_bytes,
    splitmix64,
    lengths_to_offsets,
)

_LONG_WORD_BYTES = 32


class ByteUnits:
    """Texts as a byte sequence. Text ``i`` spans units ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = flatten_bytes(texts)

    def values(self) -> np.ndarray:
        """Return one integer per unit. Equal units have the same value across batches."""
        return np.frombuffer(self.data, np.uint8)

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text of each ``[start, stop)`` range of units."""
        return _slice_bytes(self.data, starts, stops)


class WordUnits:
    """Texts as a sequence of words split on ASCII whitespace, with the same interface as ``ByteUnits``."""

    def __init__(self, texts: pa.Array, fold_case: bool = False) -> None:
        data, offsets = flatten_bytes(texts)
        self.data = data.lower() if fold_case else data
        byte_values = np.frombuffer(self.data, np.uint8)
        self._inside = (byte_values != 0x20) & (
            (byte_values < 0x09) | (byte_values > 0x0D)
        )
        continues_word = np.zeros(len(byte_values) + 1, bool)
        np.logical_and(self._inside[:-1], self._inside[1:], out=continues_word[1:-1])
        continues_word[offsets] = False
        self._starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, offsets)

    def values(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self._ends - self._starts
        chunks = read_uint64_windows(self.data)

        def read_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            return chunks[starts] >> (8 * np.maximum(8 - remaining_bytes, 0)).astype(
                np.uint64
            )

        hashes = splitmix64(splitmix64(lengths) ^ read_chunks(self._starts, lengths))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            active = np.flatnonzero(lengths > offset)
            hashes[active] = splitmix64(
                hashes[active]
                ^ read_chunks(self._starts[active] + offset, lengths[active] - offset)
            )
        for i in np.flatnonzero(lengths > _LONG_WORD_BYTES):
            word_bytes = self.data[self._starts[i] : self._ends[i]]
            hashes[i] = xxhash.xxh3_64_intdigest(word_bytes)
        return hashes

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words. The ids are collision-free but only valid within this batch."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._ends - self._starts)),
            pa.py_buffer(word_bytes),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        return words.dictionary_encode().indices.to_numpy()

    def excerpts(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the text of each ``[start, stop)`` range of words."""
        return _slice_bytes(self.data, self._starts[starts], self._ends[stops - 1])


def _slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    ranges = zip(starts.tolist(), ends.tolist(), strict=True)
    return pa.array([data[start:end] for start, end in ranges], pa.binary())
