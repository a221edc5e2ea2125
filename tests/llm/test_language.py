"""Test language identification accuracy on held-out data."""

import random
import zlib

import numpy as np
import pytest

from ordermill.llm.language import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from ordermill.llm.queries import detect_document_languages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    random_text,
    read_sample_rows,
    table,
    normalize_rows,
)
from tests.support import sample_dir

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; the first two share most of their letters.
ALPHABETS = {"aa": "aeinrst", "bb": "aeinrsk", "cc": "абвгдеж"}


def make_labelled_docs(seed, num_docs, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(ALPHABETS), [20, 10, 1], k=num_docs)
    return [
        (doc_id, random_text(rng, num_words, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "aa"), (1, "123", "dd"), (2, "without a label", None)]
    training_df = table(spark, SCHEMA, make_labelled_docs(10, 900, 80) + edge_cases)
    return train_language_model(training_df, TrainingConfig(max_rows=400))


def test_model_only_includes_languages_with_labelled_alphabetic_text(model):
    assert model.languages == ("aa", "bb", "cc")


def test_single_word_scores_are_calibrated(spark, model):
    docs = make_labelled_docs(11, 2_000, 1)
    predictions = (
        identify_languages(table(spark, SCHEMA, docs), model)
        .orderBy("doc_id")
        .collect()
    )
    is_correct = np.array(
        [row.lang_pred == lang for row, (_, _, lang) in zip(predictions, docs)]
    )
    scores = np.array([row.score for row in predictions])
    assert 0.6 < is_correct.mean() < 0.95
    assert is_correct[scores > 0.9].mean() > 0.9 > is_correct[scores < 0.7].mean()


def test_edge_case_documents(spark, model):
    rng = random.Random(12)
    mixed_language_text = f"{random_text(rng, 5_000, ALPHABETS['aa'])} {random_text(rng, 60_000, ALPHABETS['cc'])}"
    docs = [
        (1, None),
        (2, ""),
        (3, "12 + 3 ́!"),
        (4, "漢字" * 50),
        (5, mixed_language_text),
    ]
    docs += [(None, "ЖАБА ДЕВА ЕДА"), (6, "kek skak kirk"), (6, "kek skak kirk")]
    docs_df = table(spark, DOCUMENTS_SCHEMA, docs)
    result_df = identify_languages(docs_df, model)
    assert normalize_rows(result_df.filter("doc_id < 4")) == [
        (doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)
    ]
    accepted_df = result_df.filter("NOT rejected").select("doc_id", "lang_pred")
    assert normalize_rows(accepted_df) == normalize_rows(
        [(5, "cc"), (None, "cc"), (6, "bb"), (6, "bb")]
    )
    assert result_df.filter("doc_id = 4").first().lang_pred in model.languages
    identified_df = drop_unidentified(docs_df, model)
    assert normalize_rows(identified_df) == normalize_rows(
        docs_df.filter("doc_id IS NULL OR doc_id > 4")
    )


def test_evidence_is_independent_of_batching(model):
    texts = [text for _, text, _ in make_labelled_docs(13, 40, 900)] + ["", "a"]
    sums, counts = model.evidence(texts)
    for i, text in enumerate(texts):
        unbatched = model.evidence([text])
        assert unbatched[1] == counts[i] and np.allclose(unbatched[0], sums[i])


def test_held_out_accuracy_on_sample_corpus(spark):
    corpus = sample_dir("sf0.01")
    labels = dict(read_sample_rows(corpus, "documents", "doc_id", "lang"))
    predictions = detect_document_languages(spark, corpus).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.005


def test_predicts_undetermined_without_training_data(spark):
    empty_df = table(spark, SCHEMA, [])
    empty_model = train_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).isEmpty()
    result_df = identify_languages(
        table(spark, DOCUMENTS_SCHEMA, [(1, "text")]), empty_model
    )
    assert normalize_rows(result_df) == [(1, "und", 0.0, True)]
