"""BPE encoding as a lazily determinised finite-state transducer from bytes to token ids.

A state represents the bytes read but not yet emitted. These have several candidate tokenisations,
one for each position where the current token may have started. At any BPE token boundary, the
preceding tokens equal the encoding of that prefix alone. Leading tokens shared by all candidates are
therefore final, and a transition emits them. The maximum token length limits how far back the current
token can start, which bounds the lookahead.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Mapping
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.arrays import (
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

Tokens = tuple[bytes, ...]

# The input alphabet is the 256 byte values plus an end-of-piece symbol.
BYTE_ALPHABET = [bytes([byte]) for byte in range(256)]
_END, _SYMBOLS = 256, 257

# A transition stores its next state and the range of its token ids in the output buffer.
_TRANSITION_DTYPE = np.dtype(
    [("state", np.int64), ("start", np.int32), ("count", np.int32)]
)

_MAX_TRANSITIONS = 1_000_000
_MERGE_CACHE_SIZE = 1 << 16
# Below this threshold, finishing pieces one by one is faster than a vectorised step.
_MIN_VECTORIZED_PIECES = 16


class Transducer:
    """Encoder for pre-tokenised text pieces. Transitions are computed and cached on first use."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = pa.array(ranks, pa.binary())
        self._prefixes = {
            token[: end + 1] for token in ranks for end in range(len(token))
        }
        self._merged = lru_cache(_MERGE_CACHE_SIZE)(partial(_apply_merges, ranks))
        self._start_afresh()

    def _start_afresh(self) -> None:
        """Reset the transition table, keeping only the initial state.

        The table holds a key and a transition for each known (state, symbol) pair, sorted by key,
        followed by a sentinel key larger than all others.
        """
        self._pending, self._states = [b""], {b"": 0}
        self._keys, self._moves = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, _TRANSITION_DTYPE
        )
        self._output = array("i", self._ranks.values())

    def advance(self, buffer: bytes) -> tuple[Tokens, bytes]:
        """Split ``buffer`` into tokens that later input cannot change and bytes still pending."""
        candidate_starts = [
            start for start in range(len(buffer)) if buffer[start:] in self._prefixes
        ]
        common_prefix = self._merged(buffer[: candidate_starts[0]])
        for start in candidate_starts[1:]:
            while (
                common_prefix
                and self._merged(buffer[:start])[: len(common_prefix)] != common_prefix
            ):
                common_prefix = common_prefix[:-1]
        return common_prefix, buffer[sum(map(len, common_prefix)) :]

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece.

        Pieces advance together in vectorised steps. Those that exactly match a vocabulary token are
        looked up directly.
        """
        if (
            max(len(self._keys), len(self._output) - len(self._ranks))
            > _MAX_TRANSITIONS
        ):
            self._start_afresh()
        data, offsets = flatten_bytes(pieces)
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int16), offsets[1:], _END
        )
        bounds = offsets + np.arange(len(offsets))
        transitions = np.zeros(len(symbols), _TRANSITION_DTYPE)

        token_indices = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens).fill_null(-1).to_numpy()
        )
        transitions["start"][bounds[:-1]], transitions["count"][bounds[:-1]] = (
            token_indices,
            token_indices >= 0,
        )
        positions = bounds[:-1][token_indices < 0]
        states = np.zeros(len(positions), np.int64)
        while len(positions) >= _MIN_VECTORIZED_PIECES:
            step_transitions = transitions[positions] = self._look_up(
                states * _SYMBOLS + symbols[positions]
            )
            is_active = symbols[positions] != _END
            positions = positions[is_active] + 1
            states = step_transitions["state"][is_active]
        for position, state in zip(positions, states, strict=True):
            piece_index = np.searchsorted(bounds, position, "right") - 1
            transitions[position] = self._finish(
                state, data[position - piece_index : offsets[piece_index + 1]]
            )

        ids = np.frombuffer(self._output, np.int32)[
            concat_ranges(transitions["start"], transitions["count"])
        ]
        return to_list_array(ids, lengths_to_offsets(transitions["count"])[bounds])

    def _look_up(self, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(self._keys, unique_keys)
        transitions = self._moves[positions]
        is_missing = self._keys[positions] != unique_keys
        if is_missing.any():
            transitions[is_missing] = list(
                map(self._determinise, unique_keys[is_missing].tolist())
            )
            self._keys = np.insert(
                self._keys, positions[is_missing], unique_keys[is_missing]
            )
            self._moves = np.insert(
                self._moves, positions[is_missing], transitions[is_missing]
            )
        return transitions.take(inverse)

    def _determinise(self, key: int) -> tuple[int, int, int]:
        state, symbol = divmod(key, _SYMBOLS)
        if symbol == _END:
            return 0, *self._emit(self._merged(self._pending[state]))
        tokens, pending = self.advance(self._pending[state] + BYTE_ALPHABET[symbol])
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending], *self._emit(tokens)

    def _finish(self, state: int, remaining: bytes) -> tuple[int, int, int]:
        """Encode the rest of a piece as a single transition that is not stored in the table."""
        cached_advance = lru_cache(_MERGE_CACHE_SIZE)(self.advance)
        pending = self._pending[state]
        start = len(self._output)
        for byte in remaining:
            tokens, pending = cached_advance(pending + BYTE_ALPHABET[byte])
            self._emit(tokens)
        self._emit(self._merged(pending))
        return 0, start, len(self._output) - start

    def _emit(self, tokens: Iterable[bytes]) -> tuple[int, int]:
        start = len(self._output)
        self._output.extend(map(self._ranks.__getitem__, tokens))
        return start, len(self._output) - start


def _apply_merges(ranks: Mapping[bytes, int], text: bytes) -> Tokens:
    """Apply BPE merges to a short byte string, lowest rank first and leftmost on ties."""
    get_rank, no_merge_rank = ranks.get, 1 << 32
    tokens = [BYTE_ALPHABET[byte] for byte in text]
    pair_ranks = [
        get_rank(text[i : i + 2], no_merge_rank) for i in range(len(text) - 1)
    ]
    while pair_ranks and (min_rank := min(pair_ranks)) < no_merge_rank:
        i = pair_ranks.index(min_rank)
        tokens[i] += tokens.pop(i + 1)
        del pair_ranks[i]
        if i < len(pair_ranks):
            pair_ranks[i] = get_rank(tokens[i] + tokens[i + 1], no_merge_rank)
        if i:
            pair_ranks[i - 1] = get_rank(tokens[i - 1] + tokens[i], no_merge_rank)
    return tuple(tokens)
