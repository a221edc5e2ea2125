"""Queries that run each operator on a full corpus table, returning digests in place of long texts.

The corpus directory contains ``documents.parquet``, ``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from ordermill.llm.bpe import Vocabulary, encode_texts
from ordermill.llm.exact_dedup import find_duplicates
from ordermill.llm.extraction import extract_main_text
from ordermill.llm.language import identify_languages, train_language_model
from ordermill.llm.minhash import SimilarityConfig, find_near_duplicates
from ordermill.llm.mixing import MixConfig, cyclic_weights, plan_mix
from ordermill.llm.neighbours import build_index, nearest_neighbours
from ordermill.llm.substring_dedup import remove_repeated_passages
from ordermill.llm.suffix_dedup import remove_seen_bytes
from ordermill.llm.warc import fetch_pages, write_archive
from ordermill.sources.scratch import new_scratch_path

RECIPE = MixConfig(cyclic_weights(1, 2, 3), max_passes=3)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling through 1, 2, 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), RECIPE).drop("budget")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text."""
    return find_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(VOCABULARY_FILE)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def deduplicate_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents and summarise the result per document."""
    return remove_seen_bytes(
        read_table(spark, data_dir, "documents"), match_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word passages that occur more than once and summarise the result per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    digest = sha2("kept", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using two-word shingles."""
    config = SimilarityConfig(shingle_words=2, percent=80)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), config)


def find_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), count=5
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the third marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then fetch their records back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = new_scratch_path(spark, "archive")
    write_archive(pages, archive_dir)
    return fetch_pages(pages, archive_dir).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
