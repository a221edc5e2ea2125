"""Corpus pipeline: filter by language, deduplicate, mix sources and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from ordermill.llm.bpe import Vocabulary, encode_texts
from ordermill.llm.exact_dedup import drop_exact_duplicates
from ordermill.llm.frames import materialise
from ordermill.llm.language import drop_unidentified, train_language_model
from ordermill.llm.minhash import SimilarityConfig, drop_near_duplicates
from ordermill.llm.mixing import mix_documents
from ordermill.llm.queries import RECIPE, VOCABULARY_FILE, read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the documents' labels and drop unidentified documents."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the first document."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return mix_documents(docs, RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids``, ``n_tokens`` and the decoded text's hash for each row."""
    encoded = encode_texts(docs, Vocabulary.from_file(VOCABULARY_FILE), round_trip=True)
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = materialise(stage_fn(spark, docs, sf_dir), name)
    return docs
