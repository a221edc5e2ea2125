"""Test the corpus pipeline end to end."""

import random
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from ordermill.llm.bpe import Vocabulary, decode_ids
from ordermill.llm.queries import VOCABULARY_FILE
from tests.llm.support import random_text, table, normalize_rows

SCHEMA = "doc_id long, text string, lang string, source string"


def run_pipeline(spark, folder, rows):
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(17)
    alphabets = {"aa": "abcdefgh", "bb": "stuvwxyz"}
    clean_rows = [
        (
            doc_id,
            random_text(rng, 100, alphabets[lang]),
            lang,
            "large" if doc_id < 45 else None,
        )
        for doc_id, lang in enumerate(list(alphabets) * 30)
    ]
    last_text = clean_rows[-1][1]
    rejected_texts = [
        None,
        "",
        "12 34 !!",
        last_text.replace(" ", "\n"),
        f"{last_text} sut",
    ]
    rows = (
        clean_rows
        + [clean_rows[-2]]
        + [
            (doc_id, text, None, None)
            for doc_id, text in enumerate(rejected_texts, 100)
        ]
    )

    encoded_df = run_pipeline(spark, tmp_path, rows)
    decoded_df = decode_ids(encoded_df, Vocabulary.from_file(VOCABULARY_FILE)).select(
        "doc_id", "text"
    )
    copy_counts = Counter(normalize_rows(decoded_df))
    assert copy_counts.keys() <= {row[:2] for row in clean_rows}
    assert sum(count for (doc_id, _), count in copy_counts.items() if doc_id < 45) == 20
    assert (
        sorted(count for (doc_id, _), count in copy_counts.items() if doc_id >= 45)
        == [2] * 5 + [3] * 10
    )


def test_tokenize_stage_round_trips_text(spark, tmp_path):
    rows = [
        (1, "plain words"),
        (1, "plain words"),
        (2, "🙂 é\n日本語"),
        (3, ""),
        (4, None),
    ]
    docs_df = table(spark, "doc_id long, text string", rows)
    result_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    assert result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
    digests = (
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    )
    assert normalize_rows(
        result_df.select("doc_id", "decoded_sha256")
    ) == normalize_rows(digests)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)]], ids=["empty", "nulls"]
)
def test_returns_empty_result_without_valid_documents(spark, tmp_path, rows):
    assert run_pipeline(spark, tmp_path, rows).isEmpty()
