"""Find exact duplicates with a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition (a *lane*) sorts its digests into one run per digest range. The lanes then
exchange runs along a binomial tree of radix ``fan_in``. Each level merges ``fan_in`` lanes into one
and splits each range into ``fan_in`` subranges, so run length is independent of corpus size. Each
merge keeps one entry per distinct text, with its smallest id, which avoids skew: a text that makes
up a third of the corpus is still one entry per run. The texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    flatten,
    get,
    inline_outer,
    lit,
    lower,
    octet_length,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from ordermill.llm.frames import (
    select_id_and_text,
    normalise_whitespace,
    materialise,
    get_unique_column_name,
    exclude_ids,
)
from ordermill.operators.joins import lookup_join

_PREFIX_BYTES = 7


def find_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    fan_in: int = 8,
    run_length: int = 1024,
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id),
    ``group_size``, ``kept``, and ``text_sha256`` of the normalised text. Entries with equal digests
    are merged only if their length and a second, independent checksum also match. ``fan_in`` (a
    power of two) and ``run_length`` tune the merge tree and do not affect the result.

    Null text is treated as empty, and leading and trailing whitespace is not trimmed. Duplicate
    rows are each counted and get the same result. A row with a null id forms its own group and is
    kept. Other columns are ignored, text length is unlimited, and empty input gives empty output.
    """
    if fan_in < 2 or fan_in.bit_count() != 1:
        raise ValueError("fan_in must be a power of two")
    fingerprints = materialise(
        _compute_fingerprints(select_id_and_text(docs, id_col, text_col)), "digests"
    )
    runs = _tree_merge_fingerprints(
        fingerprints.filter("doc_id IS NOT NULL"), fan_in, run_length
    )
    duplicate_groups = materialise(
        runs.select(inline_outer("run")).filter("group_size > 1"), "copies"
    )
    has_duplicates = col("doc_id").isNotNull() & col("keep_id").isNotNull()
    keep_id = when(has_duplicates, col("keep_id")).otherwise(col("doc_id"))
    return lookup_join(fingerprints, duplicate_groups, "fingerprint").select(
        "doc_id",
        keep_id.alias("keep_id"),
        when(has_duplicates, col("group_size")).otherwise(1).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex("fingerprint.digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``find_duplicates`` marks as kept, preserving all columns.

    Rows with a duplicate or null id are distinguished by their text, and one row per kept text is
    retained. Only those rows need grouping; the rest are simply filtered by id.
    """
    dedup_results = find_duplicates(docs, id_col=id_col, text_col=text_col)
    is_shared = (count("*") > 1) | col("doc_id").isNull()
    id_flags = dedup_results.groupBy("doc_id").agg(
        is_shared.alias("shared"), F.min("kept").alias("kept")
    )
    excluded_ids = materialise(id_flags.filter("shared OR NOT kept"), "dropped-copies")
    unique_id_docs = exclude_ids(
        docs.filter(col(id_col).isNotNull()), id_col, excluded_ids
    )
    shared_ids = excluded_ids.filter("shared")
    if shared_ids.isEmpty():
        return unique_id_docs

    join_key = get_unique_column_name(docs, "key")
    doc_id = col(id_col).cast("long").alias("doc_id")
    text = col(text_col).cast("string")
    digest = sha2(normalise_whitespace(coalesce(text, lit(""))), 256).alias(
        "text_sha256"
    )
    shared_id_keys = shared_ids.select(struct("doc_id").alias(join_key))
    dropped_keys = dedup_results.filter("NOT kept").select(
        struct("doc_id", "text_sha256").alias(join_key)
    )
    shared_id_docs = docs.withColumn(join_key, struct(doc_id)).join(
        shared_id_keys, join_key, "left_semi"
    )
    deduplicated = shared_id_docs.withColumn(
        join_key, struct(doc_id, digest)
    ).dropDuplicates([join_key])
    return unique_id_docs.unionByName(
        deduplicated.join(dropped_keys, join_key, "left_anti").drop(join_key)
    )


def _compute_fingerprints(texts: DataFrame) -> DataFrame:
    normalised = texts.withColumn("text", normalise_whitespace(col("text")))
    fingerprint = struct(
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("bytes"),
        xxhash64("text").alias("checksum"),
    )
    return normalised.select(
        "doc_id", fingerprint.alias("fingerprint"), spark_partition_id().alias("lane")
    )


def _tree_merge_fingerprints(
    fingerprints: DataFrame, fan_in: int, run_length: int
) -> DataFrame:
    """Merge fingerprints into sorted runs over disjoint digest ranges, one entry per distinct text."""
    lane_counts = fingerprints.groupBy("lane").count()
    max_lane, max_lane_rows = (
        lane_counts.agg(F.max("lane"), F.max("count")).fillna(0).first()
    )
    bits_per_level = fan_in.bit_length() - 1
    prefix_bits = (max_lane_rows // run_length).bit_length()
    runs = _build_leaf_runs(fingerprints, prefix_bits)
    for _ in range(0, max_lane.bit_length(), bits_per_level):
        prefix_bits += bits_per_level
        runs = _merge_runs(_partition_runs(runs, bits_per_level, prefix_bits))
    return runs


def _get_digest_prefix(digest: Column, prefix_bits: int) -> Column:
    """Return the leading ``prefix_bits`` bits of a digest as a long."""
    prefix = conv(F.hex(substring(digest, 1, _PREFIX_BYTES)), 16, 10).cast("long")
    return shiftright(prefix, 8 * _PREFIX_BYTES - prefix_bits)


def _build_leaf_runs(fingerprints: DataFrame, prefix_bits: int) -> DataFrame:
    entries = fingerprints.groupBy("lane", "fingerprint").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    run = sort_array(collect_list(struct("fingerprint", "keep_id", "group_size")))
    digest_range = _get_digest_prefix(col("fingerprint.digest"), prefix_bits).alias(
        "range"
    )
    return entries.groupBy("lane", digest_range).agg(run.alias("run"))


def _partition_runs(
    runs: DataFrame, bits_per_level: int, prefix_bits: int
) -> DataFrame:
    """Split runs on the next ``bits_per_level`` digest bits and assign them to the parent lane."""
    first_subrange = shiftleft("range", bits_per_level)

    def build_subrun(subrange: Column) -> Column:
        entries = F.filter(
            "run",
            lambda entry: _get_digest_prefix(entry.fingerprint.digest, prefix_bits)
            == subrange,
        )
        return struct(subrange.alias("range"), entries.alias("run"))

    subruns = transform(
        sequence(first_subrange, first_subrange + (1 << bits_per_level) - 1),
        build_subrun,
    )
    exploded = runs.select(
        shiftright("lane", bits_per_level).alias("lane"), inline_outer(subruns)
    )
    return exploded.filter(size("run") > 0)


def _merge_runs(subruns: DataFrame) -> DataFrame:
    """Merge runs by lane and range, aggregating equal fingerprints into their first entry.

    Spark sorts struct arrays with a natural merge sort, so sorting concatenated runs is a k-way
    merge. Entries with equal fingerprints end up ordered by id.
    """
    entries = col("entries")
    num_entries = size(entries)

    def is_group_boundary(index: Column) -> Column:
        return ~get(entries, index).fingerprint.eqNullSafe(
            get(entries, index - 1).fingerprint
        )

    def aggregate_group(start: Column, stop: Column) -> Column:
        group = F.slice(entries, start + 1, stop - start)
        total = aggregate(
            group, lit(0).cast("long"), lambda acc, entry: acc + entry.group_size
        )
        return get(entries, start).withField("group_size", total)

    merged = subruns.groupBy("lane", "range").agg(
        sort_array(flatten(collect_list("run"))).alias("entries")
    )
    with_boundaries = merged.withColumn(
        "edges", F.filter(sequence(lit(0), num_entries), is_group_boundary)
    )
    num_groups = size("edges") - 1
    run = zip_with(
        F.slice("edges", 1, num_groups),
        F.slice("edges", 2, num_groups),
        aggregate_group,
    )
    return with_boundaries.select("lane", "range", run.alias("run"))
