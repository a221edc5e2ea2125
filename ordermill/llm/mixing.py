"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each source's target consists of full passes over its documents plus a remainder. The remainder is
filled by documents whose hash is below a threshold. A histogram of word counts by source and hash
bucket locates the bucket containing that threshold, and only that bucket is refined further.
Documents are never sorted: sampling one takes a single comparison with its source's threshold.

All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    floor,
    get,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from ordermill.llm.frames import materialise, get_unique_column_name, word_count
from ordermill.operators.joins import lookup_join, union_by_name
from ordermill.operators.running import running_count, with_running_aggregates

# Adds a ``weight`` column to a DataFrame with one (``source``, ``source_size``) row per source.
Weights = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_aggregates(
            sources, [], [asc_nulls_last("source")], {"rank": running_count()}
        )
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.withColumn(
            "weight", get(lit(list(map(float, weights))), weight_index)
        )

    return assign_weights


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. Unlisted sources, including null, get ``default``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    weight = coalesce(try_element_at(weight_map, col("source")), lit(default))
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    Each value in ``budgets`` is the size of one mix, as a multiple of the corpus word count. It is
    allocated to sources by weight, with each source capped at ``max_passes`` times its own size. Any
    excess is redistributed to the other sources by weight.
    """

    weights: Weights
    budgets: Sequence[float] = (1.0,)
    max_passes: int = 3
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Returns one row per input row and budget with ``doc_id``, ``size`` in words, the source's
    ``source_size`` and ``target``, ``taken`` (words sampled), ``copies``, ``source`` and ``budget``.
    Documents are never split, so a source deviates from its target by at most half a document.
    Results are deterministic regardless of partitioning.

    Null texts have size 0, and null is treated as a separate source. Sources with no words or no
    weight are not sampled. Rows with the same id, including null, share a hash and therefore a copy
    count. Other columns are ignored, texts may have any length, and empty input produces an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, config, id_col, text_col, source_col)
    with_thresholds = lookup_join(
        doc_sizes, _compute_sampling_thresholds(doc_sizes, config), "key", "inner"
    )
    copies = _count_copies(col("hash"), col("passes"), col("threshold"))
    return with_thresholds.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        col("key.source").alias("source"),
        "budget",
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Repeat each row of ``docs`` according to its ``plan_mix`` copy count, keeping all columns."""
    if len(config.budgets) != 1:
        raise ValueError("documents are mixed for one budget at a time")
    thresholds = _compute_sampling_thresholds(
        _compute_doc_sizes(docs, config, id_col, text_col, source_col), config
    )
    rule_col = get_unique_column_name(docs, "rule")
    rule = col(rule_col)
    rules = thresholds.select(struct("key", "passes", "threshold").alias(rule_col))
    copies = _count_copies(_hash_doc_id(id_col, config), rule.passes, rule.threshold)
    with_rules = docs.join(rules, _null_safe_join_key(source_col) == rule.key)
    return with_rules.withColumn(rule_col, explode(array_repeat(lit(0), copies))).drop(
        rule_col
    )


def _null_safe_join_key(source_col: str) -> Column:
    """Wrap the source in a struct so that nulls compare equal in joins."""
    return struct(col(source_col).cast("string").alias("source"))


def _hash_doc_id(id_col: str, config: MixConfig) -> Column:
    doc_hash = xxhash64(lit(config.seed), col(id_col).cast("long"))
    return shiftrightunsigned(doc_hash, 64 - _HASH_BITS)


def _count_copies(doc_hash: Column, passes: Column, threshold: Column) -> Column:
    return passes + (doc_hash < threshold).cast("int")


def _compute_doc_sizes(
    docs: DataFrame, config: MixConfig, id_col: str, text_col: str, source_col: str
) -> DataFrame:
    doc_sizes = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        _null_safe_join_key(source_col).alias("key"),
        _hash_doc_id(id_col, config).alias("hash"),
        word_count(col(text_col)).alias("size"),
    )
    return materialise(doc_sizes, "sizes")


def _compute_source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return the ``target`` word count for each source and budget."""
    sources = doc_sizes.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    sources = materialise(config.weights(sources), "sources").withColumns(
        {
            "weight": greatest(col("weight").cast("double"), lit(0.0)),
            "cap": col("source_size") * config.max_passes,
        }
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0

    def allocate_budget(budget: float) -> DataFrame:
        words_per_weight = _solve_words_per_weight(sources, budget * corpus_size)
        return sources.select(
            _null_safe_join_key("source").alias("key"),
            lit(float(budget)).alias("budget"),
            "source_size",
            least(col("weight") * words_per_weight, col("cap").cast("double")).alias(
                "target"
            ),
        )

    return union_by_name(map(allocate_budget, sorted(set(config.budgets))))


def _solve_words_per_weight(sources: DataFrame, target_words: float) -> float:
    """Find the words per unit of weight at which the capped allocations sum to ``target_words``."""
    words_per_weight = 0.0
    while True:
        is_capped = col("cap") <= col("weight") * words_per_weight
        totals = F.sum(when(is_capped, col("cap"))), F.sum(
            when(~is_capped, col("weight"))
        )
        capped_words, uncapped_weight = sources.agg(*totals).first()
        next_estimate = (
            (target_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_estimate <= words_per_weight:
            return words_per_weight
        words_per_weight = next_estimate


def _compute_sampling_thresholds(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return source targets with their full ``passes`` and the hash ``threshold`` of the partial pass."""
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0)).cast("int")
    searches = _compute_source_targets(doc_sizes, config).withColumns(
        {
            "passes": passes,
            "need": col("target") - passes * col("source_size"),
            "prefix": lit(0).cast("long"),
        }
    )
    resolved = []
    for shift in range(_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        boundaries = materialise(
            _find_boundary_buckets(doc_sizes, searches, shift), "boundaries"
        )
        is_resolved = (col("lowest") == col("highest")) | (col("need") <= 0)
        resolved.append(boundaries.filter(is_resolved))
        searches = boundaries.filter(~is_resolved).select(searches.columns)
        if searches.isEmpty():
            break
    threshold = col("lowest") + (2 * col("need") > col("words")).cast("long")
    thresholds = union_by_name(resolved).withColumn("threshold", threshold)
    columns = ["key", "budget", "source_size", "target", "passes", "threshold"]
    return materialise(thresholds.select(columns).hint("rebalance"), "thresholds")


def _find_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each search's hash ``prefix`` to the bucket where the running word count reaches ``need``."""
    bucketed = doc_sizes.withColumns(
        {
            "prefix": shiftright("hash", shift + _BITS_PER_LEVEL),
            "bucket": shiftright("hash", shift),
        }
    )
    if shift + _BITS_PER_LEVEL < _HASH_BITS:
        bucketed = bucketed.join(searches, ["key", "prefix"], "left_semi")
    histogram = bucketed.groupBy("key", "prefix", "bucket").agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    bucket_window = Window.partitionBy("key", "prefix", "budget").orderBy("bucket")
    running_totals = histogram.join(searches, ["key", "prefix"]).withColumns(
        {
            "before": F.sum("words").over(bucket_window) - col("words"),
            "is_first": row_number().over(bucket_window) == 1,
            "is_last": lead("bucket").over(bucket_window).isNull(),
        }
    )
    boundaries = running_totals.filter(
        "(is_first OR before < need) AND (is_last OR need <= before + words)"
    )
    narrowed = boundaries.withColumns(
        {"prefix": col("bucket"), "need": expr("need - before")}
    )
    return narrowed.select(*searches.columns, "words", "lowest", "highest")
