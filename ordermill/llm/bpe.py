"""Byte-level BPE: encode with a lazily determinised transducer, decode with a UTF-8 state machine.

Both are narrow transformations: texts are not shuffled, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from ordermill.llm.arrays import (
    Batches,
    lengths_to_offsets,
    split_batches,
    to_python_strings,
)
from ordermill.llm.frames import select_id_and_text
from ordermill.llm.transducer import BYTE_ALPHABET, Transducer
from ordermill.llm.utf8 import Utf8Decoder

# Pre-tokenises into contractions, words, numbers, symbols and whitespace; merges never cross these.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
# Encoding needs dozens of bytes of working memory per input byte.
_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary whose ``ranks`` serve as both token IDs and merge order."""

    ranks: Mapping[bytes, int]
    split_pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(byte not in self.ranks for byte in BYTE_ALPHABET):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(cls, filename: str, folder: str | None = None) -> Vocabulary:
        """Load one base64 token and rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
        with open(
            os.path.join(folder or os.environ["TOKENIZER_DIR"], filename), "rb"
        ) as file:
            entries = filter(None, map(bytes.split, file))
            return cls({base64.b64decode(token): int(rank) for token, rank in entries})


class _Codec:
    """Encodes and decodes Arrow columns using lazily populated lookup tables."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str) -> None:
        self._split = partial(regex.compile(split_pattern).findall, concurrent=False)
        self._transducer = Transducer(ranks)
        self._ranks = ranks

    @cached_property
    def _decoder(self) -> Utf8Decoder:
        return Utf8Decoder({rank: token for token, rank in self._ranks.items()})

    @classmethod
    def of(cls, broadcast_vocab: Broadcast) -> _Codec:
        """Return the codec for a broadcast vocabulary, cached on the worker for later tasks."""
        if "codec" not in broadcast_vocab.value:
            broadcast_vocab.value["codec"] = cls(**broadcast_vocab.value)
        return broadcast_vocab.value["codec"]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pretoken_lists = list(map(self._split, to_python_strings(texts)))
        pretokens = pa.array(
            list(chain.from_iterable(pretoken_lists)), pa.string()
        ).dictionary_encode()
        ids = self._transducer.encode(pretokens.dictionary).take(pretokens.indices)
        pretoken_offsets = lengths_to_offsets(np.array(list(map(len, pretoken_lists))))
        return pa.ListArray.from_arrays(ids.offsets.take(pretoken_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        decoder = self._decoder
        rows = np.split(ids, np.cumsum(id_lists.value_lengths().to_numpy())[:-1])
        return pa.array([decoder.feed(row.tolist()) + decoder.finish() for row in rows])


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Tokenise the full text of each row, returning ``doc_id`` and token ``ids``.

    With ``round_trip``, the same pass adds the ``text`` column that ``decode_ids`` would produce.

    There are no special tokens. Null or empty text yields no tokens, and invalid UTF-8 is replaced
    with U+FFFD. Null and duplicate document IDs are preserved, other columns are ignored, texts may
    be any length, and an empty input produces an empty result.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_partition(batches: Batches) -> Batches:
        codec = _Codec.of(broadcast_vocab)
        for batch in split_batches(batches, "text", _BATCH_BYTES):
            encoded = pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            )
            yield (
                encoded.append_column("text", codec.decode(encoded["ids"]))
                if round_trip
                else encoded
            )

    texts = select_id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(
        encode_partition, _DECODED_SCHEMA if round_trip else _ENCODED_SCHEMA
    )


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the token IDs of each row, returning ``doc_id``, ``ids`` and ``text``.

    A null ``ids`` array decodes to an empty string. Each null or out-of-vocabulary ID and each
    malformed byte sequence decodes to U+FFFD.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def decode_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            yield batch.append_column(
                "text", _Codec.of(broadcast_vocab).decode(batch["ids"])
            )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_partition, _DECODED_SCHEMA
    )
