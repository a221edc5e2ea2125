"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_replace

from ordermill.session import session_defaults
from ordermill.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Keep Arrow batches small: both the JVM and Python hold them off-heap and retain their buffers.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"),
        coalesce(col(text_col).cast("string"), lit("")).alias("text"),
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("long")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def exclude_ids(docs: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded_ids.doc_id``, preserving all columns."""
    join_key = get_unique_column_name(docs, "dropped_id")
    ids = excluded_ids.select(col("doc_id").alias(join_key))
    return docs.join(ids, col(id_col) == col(join_key), "left_anti")


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch directory and clean up its upstream shuffle files.

    Later steps recover from the stored table, so a job's peak disk usage is that of its largest
    step rather than the sum of all steps.
    """
    with session_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _ARROW_BATCH_CONF):
        return materialize(df, label)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
