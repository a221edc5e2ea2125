"""Test the BPE transducer against tiktoken and the UTF-8 decoder against ``bytes.decode``."""

import hashlib
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_ids, encode_texts
from ordermill.llm.queries import VOCABULARY_FILE, token_round_trip
from ordermill.llm.transducer import Transducer
from ordermill.llm.utf8 import Utf8Decoder
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    random_text,
    read_sample_rows,
    table,
    normalize_rows,
)

# Boundary values of the valid UTF-8 byte ranges.
EDGE_BYTES = bytes.fromhex(
    "00 41 7f 80 8f 90 9f a0 bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
)


def make_tiktoken_encoder(ranks):
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("same ranks", **options).encode_ordinary


def encode_with_transducer(transducer, text):
    """Return the token IDs for ``text``, asserting that per-piece and batched encoding agree."""
    pieces = regex.findall(SPLIT_PATTERN, text)
    single, batched = (
        transducer.encode(pa.array(pieces * n, pa.string())) for n in (1, 16)
    )
    assert single.to_pylist() * 16 == batched.to_pylist()
    return single.flatten().to_pylist()


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(VOCABULARY_FILE)


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"])
def encoders(request):
    ranks = Vocabulary.from_file(request.param).ranks
    return Transducer(ranks), make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(max_codepoint=0x7FF)) | st.text("ab e\n'st=-0é漢🙂\x1c\x85 ")
)
def test_encoding_matches_tiktoken_for_any_text(encoders, text):
    transducer, reference_encode = encoders
    assert encode_with_transducer(transducer, text) == reference_encode(text)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=60),
)
def test_encoding_matches_tiktoken_for_any_merge_order(tokens, text):
    entries = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(entries)}
    assert encode_with_transducer(Transducer(ranks), text) == make_tiktoken_encoder(
        ranks
    )(text)


def test_lookahead_stays_bounded_in_very_long_pieces(vocabulary):
    transducer = Transducer(vocabulary.ranks)
    for text in (
        "a" * 5_001,
        "=" * 5_000,
        random_text(random.Random(8), 2_000).replace(" ", ""),
    ):
        assert encode_with_transducer(transducer, text) == make_tiktoken_encoder(
            vocabulary.ranks
        )(text)
        pending, max_lookahead = b"", 0
        for byte in text.encode():
            _, pending = transducer.advance(pending + bytes([byte]))
            max_lookahead = max(max_lookahead, len(pending))
        assert max_lookahead <= 2 * max(map(len, vocabulary.ranks))


def test_transition_tables_reset_when_full(vocabulary, monkeypatch):
    monkeypatch.setattr("ordermill.llm.transducer._MAX_TRANSITIONS", 7)
    transducer = Transducer(vocabulary.ranks)
    text = random_text(random.Random(8), 300, "aeiousté")
    assert encode_with_transducer(transducer, text) == make_tiktoken_encoder(
        vocabulary.ranks
    )(text)


@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES), max_size=4).map(bytes)))
def test_streaming_decoder_matches_builtin_decode(tokens):
    decoder = Utf8Decoder(dict(enumerate(tokens)))
    streamed = (
        "".join(decoder.feed([token_id]) for token_id in range(len(tokens)))
        + decoder.finish()
    )
    assert streamed == b"".join(tokens).decode(errors="replace")


def test_decoder_buffers_multibyte_character_until_complete():
    decoder = Utf8Decoder({0: b"a\xf0\x9f", 1: b"\x99", 2: b"\x82"})
    assert [decoder.feed([token_id]) for token_id in range(3)] == ["a", "", "🙂"]


def test_edge_case_documents_round_trip(spark, vocabulary):
    docs = [(1, None), (2, ""), (3, " \n\n "), (None, "<|endoftext|> I'll")]
    docs += [
        (4, "🙂漢"),
        (4, "🙂漢"),
        (5, random_text(random.Random(9), 20_000, "aeiousté") * 10),
    ]
    encode = make_tiktoken_encoder(vocabulary.ranks)
    expected = [(doc_id, encode(text or ""), text or "") for doc_id, text in docs]
    result_df = decode_ids(
        encode_texts(table(spark, DOCUMENTS_SCHEMA, docs), vocabulary), vocabulary
    )
    assert normalize_rows(result_df) == normalize_rows(expected)


def test_decodes_null_and_invalid_token_ids(spark, vocabulary):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    encoded_df = table(
        spark,
        "doc_id long, ids array<int>",
        [(1, None), (2, [None, 10**6]), (3, [lead_byte_id])],
    )
    result_df = decode_ids(encoded_df, vocabulary).select("doc_id", "text")
    assert normalize_rows(result_df) == [(1, ""), (2, "��"), (3, "�")]


def test_sample_corpus(spark, corpus, vocabulary):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_tiktoken_encoder(vocabulary.ranks)
    expected = []
    for doc_id, text in read_sample_rows(corpus, "documents", "doc_id", "text"):
        ids = encode(text)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        )
    assert normalize_rows(token_round_trip(spark, corpus)) == normalize_rows(expected)


def test_empty_table(spark, vocabulary):
    assert decode_ids(
        encode_texts(table(spark, DOCUMENTS_SCHEMA, []), vocabulary), vocabulary
    ).isEmpty()
