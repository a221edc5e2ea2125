"""2D edge partitioning for iterative message passing without reshuffling the edges.

Nodes are hashed into buckets, and the edges from one bucket to another form a tile. A node's value
is replicated only to its bucket's tiles, and a sum by target emits one row per target from each
tile. Each iteration therefore shuffles at most two rows per node and bucket, regardless of the
edge count. The edges of a high-degree node are spread across all tiles of its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from ordermill.session import session_defaults
from ordermill.sources.scratch import measured

# Nodes per hash bucket. A tile holds its source bucket's values and target bucket's sums in memory.
_NODES_PER_BAND = 1_000_000

# Allow a join on tile and source to reuse inputs that are partitioned by tile alone.
_TILE_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@contextmanager
def tiled_edges(
    edges: DataFrame, node_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node values, one row per ``source``, to their outgoing edges.

    ``edges`` has ``source`` and ``target`` columns and is cached for the duration of the context.
    """
    spark = edges.sparkSession
    min_buckets = math.sqrt(2 * spark.sparkContext.defaultParallelism)
    num_buckets = math.ceil(max(min_buckets, node_count / _NODES_PER_BAND))

    def hash_bucket(node_col: str) -> Column:
        return pmod(F.hash(node_col), lit(num_buckets))

    def partition_by_tile(df: DataFrame, target_bucket: Column) -> DataFrame:
        tile_id = hash_bucket("source") * num_buckets + col("_tile")
        tiled = df.withColumn("_tile", target_bucket).withColumn("_tile", tile_id)
        return tiled.repartition(2 * num_buckets * num_buckets, "_tile")

    def join_to_edges(values: DataFrame) -> DataFrame:
        replicated = partition_by_tile(
            values, explode(sequence(lit(0), lit(num_buckets - 1)))
        )
        return edge_tiles.join(
            replicated.hint("shuffle_hash"), ["_tile", "source"]
        ).drop("_tile")

    edge_tiles = partition_by_tile(edges, hash_bucket("target"))
    with session_defaults(spark, _TILE_JOIN_CONF), measured(edge_tiles):
        yield join_to_edges
