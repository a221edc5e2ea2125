"""Identify languages using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). It is
trained with stochastic gradient descent on a bounded sample, and its scores are calibrated on a
held-out split of that sample. Prediction uses the full text and requires no shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    Batches,
    changes,
    lengths_to_offsets,
    split_batches,
    to_python_strings,
)
from ordermill.llm.frames import select_id_and_text, materialise, get_unique_column_name

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_CHUNK_CHARS = 1 << 16
# Knuth's multiplier for 32-bit hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Maximum words per training example. Lengths vary so that the model also learns short texts.
_MAX_EXAMPLE_LENGTH = 100
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.1, 10, 21)
_PRIOR_SUBWORDS = (0, 4, 16, 64, 256)


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    The sample contains at most ``max_rows`` untruncated texts, split evenly across languages.
    Sampling stops for a language once it reaches its share of ``max_chars``.
    """

    max_rows: int = 4_000
    max_chars: int = 2_000_000
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. The output layer is linear, so it is folded into per-bucket ``logits``.

    Logits are averaged with a pseudocount of ``prior_subwords`` uninformative subwords, then
    divided by ``temperature``. This keeps scores calibrated for both short and long texts.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    temperature: float = 1.0
    prior_subwords: int = 0

    def evidence(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the summed logits and subword count for each text."""
        logit_sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        for rows, offsets, buckets in _hash_subwords(texts):
            counts[rows] += np.diff(offsets, append=len(buckets))
            for column, logits in enumerate(self.logits):
                logit_sums[rows, column] += np.add.reduceat(
                    logits.take(buckets), offsets, dtype=float
                )
        return logit_sums, counts

    def probabilities(self, logit_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute calibrated language probabilities from the output of ``evidence``."""
        scale = self.temperature * np.maximum(counts + self.prior_subwords, 1)
        return _softmax(logit_sums / scale[:, None])


def train_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of the labelled rows that contain at least one letter.

    Rows are sampled by text hash, so reruns are deterministic and duplicate texts count once.
    If no rows qualify, the model has no languages and rejects every text as ``und``.
    """
    sample = _sample_training_texts(docs, config, text_col, label_col)
    languages = tuple(sorted({label for label, _, _ in sample}))
    rng = np.random.default_rng(config.seed)
    train_examples, holdout_examples = [], []
    for label, rank, text in sample:
        split = train_examples if rank % _CALIBRATION_STEP else holdout_examples
        split.extend(
            (example, languages.index(label))
            for example in _generate_examples(text, rng)
        )
    model = LanguageModel(
        languages, _train_sgd(train_examples, len(languages), config, rng)
    )
    return (
        _calibrate_model(model, holdout_examples or train_examples)
        if languages
        else model
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected`` for each row.

    Predictions use only the text and are rejected if they score below ``min_score``. Text that is
    null or has no letters is labelled ``und`` with score 0 and always rejected. Ties go to the first
    language alphabetically. Null and duplicate ids pass through, other columns are ignored, text
    length is unlimited, and empty input gives empty output.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    return _with_predictions(texts, "text", model, min_score).select("doc_id", "text.*")


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, preserving all columns."""
    temp_col = get_unique_column_name(docs, "language")
    texts = docs.withColumn(temp_col, coalesce(col(text_col).cast("string"), lit("")))
    return (
        _with_predictions(texts, temp_col, model, min_score)
        .filter(~col(temp_col).rejected)
        .drop(temp_col)
    )


def _with_predictions(
    df: DataFrame, text_col: str, model: LanguageModel, min_score: float
) -> DataFrame:
    """Replace ``text_col``, which must be the last column, with a prediction struct."""
    broadcast_params = df.sparkSession.sparkContext.broadcast(vars(model))

    def predict_partition(batches: Batches) -> Batches:
        local_model = LanguageModel(**broadcast_params.value)
        for batch in split_batches(batches, text_col):
            predictions = _predict_batch(
                to_python_strings(batch[text_col]), local_model, min_score
            )
            yield batch.set_column(batch.num_columns - 1, text_col, predictions)

    schema = StructType(df.schema.fields[:-1]).add(
        text_col, StructType.fromDDL(_PREDICTION_SCHEMA)
    )
    return df.mapInArrow(predict_partition, schema)


def _predict_batch(
    texts: Sequence[str], model: LanguageModel, min_score: float
) -> pa.StructArray:
    labels = np.array([*model.languages, UNDETERMINED])
    label_ids = np.full(len(texts), -1)
    scores = np.zeros(len(texts))
    if model.languages:
        has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
        probabilities = model.probabilities(*model.evidence(texts))[has_letters]
        label_ids[has_letters], scores[has_letters] = probabilities.argmax(
            axis=1
        ), probabilities.max(axis=1)
    columns = [labels[label_ids], scores, (label_ids < 0) | (scores < min_score)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def _hash_subwords(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hash the character n-grams of all words, including word boundaries, in chunks.

    Yields tuples of text indices, each text's start offset in the bucket array, and that array.
    """
    joined = " ".join(["", *texts, " " * _MAX_SUBWORD_LENGTH])
    text_starts = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    for chunk_start in range(0, text_starts[-1], _CHUNK_CHARS):
        codes = _normalise_code_points(
            joined[chunk_start : chunk_start + _CHUNK_CHARS + _MAX_SUBWORD_LENGTH]
        )
        chunk_size = min(_CHUNK_CHARS, text_starts[-1] - chunk_start)
        start, stop = np.searchsorted(
            text_starts, [chunk_start + 1, chunk_start + chunk_size]
        )
        rows = np.arange(start - 1, stop)
        hashes = np.zeros(chunk_size, np.uint32)
        is_valid = np.ones(chunk_size, bool)
        for lookahead in range(_MAX_SUBWORD_LENGTH):
            last_codes = codes[lookahead : lookahead + chunk_size]
            hashes = (hashes ^ last_codes ^ (lookahead + 1 << 24)) * _HASH_MULTIPLIER
            # An n-gram may have word boundaries only at its ends, and cannot be all boundaries.
            positions = np.flatnonzero(
                (codes[:chunk_size] | last_codes) > 0 if lookahead < 2 else is_valid
            )
            if lookahead:
                is_valid &= last_codes > 0
            offsets = np.searchsorted(positions, text_starts[rows] - chunk_start)
            has_subwords = np.diff(offsets, append=len(positions)) > 0
            buckets = (hashes.take(positions) >> 32 - _BUCKET_BITS).astype(np.intp)
            yield rows[has_subwords], offsets[has_subwords], buckets


def _normalise_code_points(text: str) -> np.ndarray:
    """Map letters and combining marks to lowercase code points, and all other characters to 0."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    lookup = np.zeros(codes.max() + 1, np.uint32)
    lookup[codes] = 1
    for code in np.flatnonzero(lookup).tolist():
        character = chr(code)
        lookup[code] = (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else 0
        )
    return lookup.take(codes)


def _sample_training_texts(
    docs: DataFrame, config: TrainingConfig, text_col: str, label_col: str
) -> list[tuple[str, int, str]]:
    """Collect a stratified sample as (label, rank within language, text) tuples."""
    labelled = docs.select(
        col(label_col).cast("string").alias("label"),
        col(text_col).cast("string").alias("text"),
    ).filter("label IS NOT NULL")
    label_counts = labelled.groupBy("label").count().orderBy(desc("count"), "label")
    label_counts = materialise(label_counts.limit(config.max_rows), "languages")
    num_languages = max(label_counts.count(), 1)
    rows_per_label = config.max_rows // num_languages
    chars_per_label = config.max_chars / num_languages
    sample_key = shiftrightunsigned(xxhash64(lit(config.seed), "text"), 11) / 2.0**53
    with_sample_key = labelled.join(broadcast(label_counts), "label").withColumn(
        "draw", sample_key
    )
    candidates = with_sample_key.filter(
        col("draw") * col("count") < 2 * rows_per_label + 20
    ).distinct()
    label_window = Window.partitionBy("label").orderBy("draw", "text")
    ranked = candidates.filter(col("text").rlike(r"\p{L}")).select(
        "label",
        row_number().over(label_window).alias("rank"),
        "text",
        (F.sum(F.length("text")).over(label_window) - F.length("text")).alias(
            "chars_before"
        ),
    )
    sample = ranked.filter(
        (col("rank") <= rows_per_label) & (col("chars_before") < chars_per_label)
    )
    return sorted(map(tuple, sample.drop("chars_before").collect()))


def _generate_examples(text: str, rng: np.random.Generator) -> Iterator[str]:
    """Split the full text into consecutive word spans of random length."""
    words, start = text.split(), 0
    while start < len(words):
        length = round(_MAX_EXAMPLE_LENGTH ** rng.random())
        yield " ".join(words[start : start + length])
        start += length


def _build_subword_bags(
    texts: Sequence[str],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (text index, distinct buckets, relative frequencies) for each text with subwords."""
    batch_size = 1024
    for batch_start in range(0, len(texts), batch_size):
        key_chunks = [
            np.repeat(rows, np.diff(offsets, append=len(buckets))) << _BUCKET_BITS
            | buckets
            for rows, offsets, buckets in _hash_subwords(
                texts[batch_start : batch_start + batch_size]
            )
        ]
        keys, counts = np.unique(np.concatenate(key_chunks), return_counts=True)
        rows, buckets = np.divmod(keys, 1 << _BUCKET_BITS)
        row_starts = np.flatnonzero(changes(rows))
        for start, stop in zip(row_starts, [*row_starts[1:], len(keys)], strict=False):
            frequencies = (counts[start:stop] / counts[start:stop].sum()).astype(
                np.float32
            )
            yield batch_start + rows[start], buckets[start:stop].astype(
                np.int32
            ), frequencies


def _train_sgd(
    examples: Sequence[tuple[str, int]],
    num_languages: int,
    config: TrainingConfig,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train the embeddings and output weights with per-example SGD, and return their product.

    Embeddings are zero-initialised, so subwords unseen in training do not favour any language.
    """
    bags = list(_build_subword_bags([text for text, _ in examples]))
    embeddings = np.zeros((1 << _BUCKET_BITS, config.dimensions), np.float32)
    output_weights = rng.standard_normal((num_languages, config.dimensions), np.float32)
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(config.epochs)])
    for step, bag_index in enumerate(order):
        example_index, buckets, frequencies = bags[bag_index]
        learning_rate = config.learning_rate * (1 - step / len(order))
        bag_embeddings = embeddings.take(buckets, axis=0)
        hidden = frequencies @ bag_embeddings
        error = _softmax(output_weights @ hidden)
        error[examples[example_index][1]] -= 1
        embeddings[buckets] = bag_embeddings - np.outer(
            frequencies, learning_rate * error @ output_weights
        )
        output_weights -= np.outer(learning_rate * error, hidden)
    return output_weights @ embeddings.T


def _calibrate_model(
    model: LanguageModel, examples: Sequence[tuple[str, int]]
) -> LanguageModel:
    """Return the model with the temperature and prior that minimise log loss on ``examples``."""
    texts, labels = zip(*examples, strict=True)
    evidence = model.evidence(texts)

    def compute_log_loss(candidate: LanguageModel) -> float:
        label_probs = candidate.probabilities(*evidence)[np.arange(len(labels)), labels]
        return -np.log(np.maximum(label_probs, 1e-12)).mean()

    param_grid = product(_TEMPERATURES.tolist(), _PRIOR_SUBWORDS)
    candidates = (
        replace(model, temperature=temperature, prior_subwords=prior)
        for temperature, prior in param_grid
    )
    return min(candidates, key=compute_log_loss)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)
