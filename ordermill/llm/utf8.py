"""Decode a stream of token ids to text, handling UTF-8 characters split across tokens."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import suppress

_REPLACEMENT_CHAR = "\ufffd"
# Well-formed UTF-8 sequences per the Unicode standard, as (lead byte range, sequence length,
# second byte range). All subsequent bytes are ordinary continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_VALID_SEQUENCES = (
    (range(0xC2, 0xE0), 2, _CONTINUATION_BYTES),
    (range(0xE0, 0xE1), 3, range(0xA0, 0xC0)),
    (range(0xE1, 0xED), 3, _CONTINUATION_BYTES),
    (range(0xED, 0xEE), 3, range(0x80, 0xA0)),
    (range(0xEE, 0xF0), 3, _CONTINUATION_BYTES),
    (range(0xF0, 0xF1), 4, range(0x90, 0xC0)),
    (range(0xF1, 0xF4), 4, _CONTINUATION_BYTES),
    (range(0xF4, 0xF5), 4, range(0x80, 0x90)),
)
_LEAD_BYTES = {
    lead: (length, second_range)
    for lead_range, length, second_range in _VALID_SEQUENCES
    for lead in lead_range
}
_MAX_TRANSITIONS = 200_000


class Utf8Decoder:
    """An incremental decoder whose state is the buffered bytes of an incomplete character.

    The byte-level state machine runs once per (state, token) pair and the result is cached.
    Most tokens contain only complete characters, so they start and end in the initial state.
    """

    def __init__(self, tokens: Mapping[int, bytes]) -> None:
        self._tokens = tokens
        self._state = b""
        self._whole: dict[int, str] = {}
        self._transitions: dict[tuple[bytes, int], tuple[str, bytes]] = {}

    def feed(self, token_ids: Sequence[int]) -> str:
        """Decode ``token_ids``, buffering any trailing incomplete character for the next call."""
        state = self._state
        text_cache = self._whole
        parts = []
        if not state:
            with suppress(KeyError):
                return "".join(map(text_cache.__getitem__, token_ids))
        for token_id in token_ids:
            if state or (text := text_cache.get(token_id)) is None:
                text, state = self._transitions.get((state, token_id)) or self._learn(
                    state, token_id
                )
            parts.append(text)
        self._state = state
        return "".join(parts)

    def finish(self) -> str:
        """End the stream, returning U+FFFD if an incomplete character is still buffered."""
        pending, self._state = self._state, b""
        return _REPLACEMENT_CHAR if pending else ""

    def _learn(self, prev_state: bytes, token_id: int) -> tuple[str, bytes]:
        text, state = "", prev_state
        for byte in self._tokens.get(token_id, _REPLACEMENT_CHAR.encode()):
            emitted, state = _decode_byte(state, byte)
            text += emitted
        if not prev_state and not state:
            self._whole[token_id] = text
        elif len(self._transitions) < _MAX_TRANSITIONS:
            self._transitions[prev_state, token_id] = text, state
        return text, state


def _decode_byte(state: bytes, byte: int) -> tuple[str, bytes]:
    """Consume one byte and return any decoded text along with the next state."""
    if not state:
        if byte in _LEAD_BYTES:
            return "", bytes([byte])
        return chr(byte) if byte < 0x80 else _REPLACEMENT_CHAR, b""
    length, second_range = _LEAD_BYTES[state[0]]
    if byte not in (second_range if len(state) == 1 else _CONTINUATION_BYTES):
        emitted, state = _decode_byte(b"", byte)
        return _REPLACEMENT_CHAR + emitted, state
    state += bytes([byte])
    return (state.decode(), b"") if len(state) == length else ("", state)
