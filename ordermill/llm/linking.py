"""Find connected components within groups without enumerating all member pairs.

Only the components are needed, so members that are already connected are not compared. A group of
mutual near-duplicates costs one comparison per member, and a task emits at most one edge per member.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from ordermill.llm.arrays import Batches, changes, split_batches
from ordermill.llm.frames import materialise
from ordermill.operators.components import find_component_roots
from ordermill.operators.joins import lookup_join

# Takes row indices into a batch and returns a mask of the linked pairs ``left[i], right[i]``.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


def find_linked_components(
    members: DataFrame,
    pair_test: Callable[[pa.RecordBatch], PairPredicate],
    chunk_weight: int,
    max_chunk_weight: int,
) -> DataFrame:
    """Return each linked ``node`` with the ``root`` of its component. Roots have no row of their own.

    ``members`` must contain ``group``, ``doc_id``, ``weight``, a binary ``payload``, and any other
    columns ``pair_test`` reads. Every pair in a group is either compared or known to be connected.

    Groups that weigh more than twice ``chunk_weight`` are split into chunks twice, with different
    hash salts, so that large components connect across chunks. Unmatched members (those outside the
    heaviest component) are then compared with all others, two chunks at a time. These chunks grow with
    the unmatched weight, up to ``max_chunk_weight``, to minimise replication within memory limits.
    """
    find_edges = partial(_find_spanning_edges, pair_test=pair_test)
    num_chunks = ceil(F.sum("weight") / chunk_weight).alias("chunks")
    large_groups = materialise(
        members.groupBy("group").agg(num_chunks).filter("chunks > 2"), "heavy-groups"
    )
    singletons = members.withColumn("label", col("doc_id"))
    if large_groups.isEmpty():
        return find_component_roots(
            find_edges(singletons.withColumn("tile", col("group")))
        )

    salted_keys = [
        xxhash64("group", lit(salt), _assign_chunk(col("chunks"), salt))
        for salt in (0, 1)
    ]
    tiles = when(col("chunks").isNull(), array("group")).otherwise(array(*salted_keys))
    tiled = lookup_join(singletons, large_groups, "group").withColumn(
        "tile", explode(tiles)
    )
    roots = find_component_roots(find_edges(tiled))

    labelled = lookup_join(members, large_groups.select("group"), "group", "inner")
    labelled = labelled.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = materialise(
        labelled.withColumn("label", coalesce("root", "doc_id")), "heavy-members"
    )
    new_edges = materialise(
        find_edges(_build_unmatched_tiles(labelled, chunk_weight, max_chunk_weight)),
        "stray-links",
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_component_roots(roots.unionByName(new_edges))
    )


def _assign_chunk(num_chunks: Column, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), "doc_id"), num_chunks)


def _build_unmatched_tiles(
    labelled: DataFrame, min_chunk_weight: int, max_chunk_weight: int
) -> DataFrame:
    """Pair chunks into tiles to compare members outside the heaviest component with their whole group."""
    components = labelled.groupBy("group", "label").agg(F.sum("weight").alias("weight"))
    unmatched_weight = F.sum("weight") - F.max("weight")
    chunk_weight = least(
        greatest(unmatched_weight, lit(min_chunk_weight)), lit(max_chunk_weight)
    )
    chunk_plans = components.groupBy("group").agg(
        F.max(struct("weight", "label")).label.alias("main"),
        ceil(F.max("weight") / chunk_weight).alias("main_chunks"),
        ceil(unmatched_weight / chunk_weight).alias("stray_chunks"),
    )
    unmatched_chunks = col("stray_chunks")
    main_chunks = col("main_chunks")
    chunk = col("chunk")
    is_unmatched = col("label") != col("main")
    chunked = lookup_join(
        labelled, chunk_plans.filter(unmatched_chunks > 0), "group", "inner"
    ).withColumn(
        "chunk",
        when(is_unmatched, _assign_chunk(unmatched_chunks, 2)).otherwise(
            unmatched_chunks + _assign_chunk(main_chunks, 2)
        ),
    )
    partner_chunks = sequence(
        lit(0),
        when(is_unmatched, unmatched_chunks + main_chunks).otherwise(unmatched_chunks)
        - 1,
    )
    paired = chunked.withColumn("partner", explode(partner_chunks)).filter(
        "partner != chunk"
    )
    tile = xxhash64("group", least(chunk, "partner"), greatest(chunk, "partner"))
    return paired.withColumn("tile", tile).drop(
        "main", "main_chunks", "stray_chunks", "partner"
    )


def _find_spanning_edges(
    tiled: DataFrame, pair_test: Callable[[pa.RecordBatch], PairPredicate]
) -> DataFrame:
    """Return edges between labels that span the connected components of each tile."""

    def emit_edges(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(split_batches(batches, "payload")):
            labels = batch["label"].to_numpy()
            roots = labels[
                _flood_fill_components(
                    batch["tile"].to_numpy(), labels, pair_test(batch)
                )
            ]
            is_relabelled = roots != labels
            yield pa.record_batch(
                {"node": labels[is_relabelled], "root": roots[is_relabelled]}
            )

    partitioned = tiled.drop(
        "group", "doc_id", "weight", "chunks", "chunk", "root"
    ).repartition("tile")
    return partitioned.sortWithinPartitions("tile", "label").mapInArrow(
        emit_edges, "node long, root long"
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Rebatch input sorted by tile so that no tile spans multiple batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        tiles = batch["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        if last_tile_start or (buffered and buffered[0]["tile"][0].as_py() != tiles[0]):
            yield pa.concat_batches([*buffered, batch.slice(0, last_tile_start)])
            buffered = []
        buffered.append(batch.slice(last_tile_start))
    if buffered:
        yield pa.concat_batches(buffered)


def _flood_fill_components(
    tiles: np.ndarray, labels: np.ndarray, is_linked: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row of its component within its tile.

    All tiles are processed together. Each iteration compares one pivot per tile with the tile's
    unassigned rows. The pivot is an already assigned row if one remains; otherwise it starts a new
    component. Rows with equal labels are connected without a comparison.
    """
    roots = np.full(len(tiles), -1)
    rows = np.arange(len(tiles))
    while len(rows):
        tile_starts = np.flatnonzero(changes(tiles[rows]))
        tile_sizes = np.diff(tile_starts, append=len(rows))
        pivot_ranks = np.arange(len(rows)) + len(rows) * (roots[rows] < 0)
        pivots = rows[np.minimum.reduceat(pivot_ranks, tile_starts) % len(rows)]
        roots[pivots] = np.where(roots[pivots] < 0, pivots, roots[pivots])
        row_pivots = np.repeat(pivots, tile_sizes)
        is_unassigned = roots[rows] < 0
        left = row_pivots[is_unassigned]
        right = rows[is_unassigned]
        is_connected = labels[left] == labels[right]
        untested = np.flatnonzero(~is_connected)
        is_connected[untested] = is_linked(left[untested], right[untested])
        roots[right[is_connected]] = roots[left[is_connected]]
        has_unassigned = np.logical_or.reduceat(roots[rows] < 0, tile_starts)
        rows = rows[(rows != row_pivots) & np.repeat(has_unassigned, tile_sizes)]
    return roots
