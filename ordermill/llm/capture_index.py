"""A two-level index from URL keys to captures: a sparse block index over compressed blocks.

Lines containing a key and a JSON value are globally sorted and packed into gzip blocks. Each file
ends with a block index that stores the first key, last key and byte range of every block. A lookup
binary-searches the block index, reads only the matching byte ranges, and then binary-searches the
lines within each block.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from ordermill.llm.arrays import Batches, iter_rows
from ordermill.llm.members import MemberReader, MemberWriter
from ordermill.sources.folders import resolve_uri

# A key range and the location of the corresponding block or file-level block index.
_Extent = tuple[str, str, str, int, int]

_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)
_BATCH_ROWS = 4096


def write_index(captures: DataFrame, folder: str, lines_per_block: int = 512) -> None:
    """Write an index to a new folder. Keys must have no whitespace and values no newlines."""
    sorted_captures = captures.select("key", "value").orderBy("key", "value")
    write_partition = partial(
        _write_file,
        folder=resolve_uri(captures.sparkSession, folder),
        lines=lines_per_block,
    )
    sorted_captures.mapInArrow(write_partition, _EXTENT_SCHEMA).hint(
        "rebalance"
    ).write.parquet(f"{folder}/files")


def look_up(keys: DataFrame, folder: str) -> DataFrame:
    """Return the ``key`` and ``value`` of all index entries for each distinct key in ``keys``.

    Only the list of index files is broadcast, one row for each partition that wrote the index.
    Reads are repartitioned by block, so a hot key is spread across many tasks.
    """
    spark = keys.sparkSession
    uri = resolve_uri(spark, folder)
    file_extents = (
        spark.read.schema(_EXTENT_SCHEMA).parquet(f"{folder}/files").collect()
    )
    broadcast_extents = spark.sparkContext.broadcast(sorted(map(tuple, file_extents)))

    def find_blocks(batches: Batches) -> Batches:
        locations = _locate_blocks(
            (key for (key,) in iter_rows(batches)), broadcast_extents.value, uri
        )
        return _rows_to_batches(locations, ["key", "file", "offset", "length"])

    def read_blocks(batches: Batches) -> Batches:
        return _rows_to_batches(
            _read_matching_lines(iter_rows(batches), uri), ["key", "value"]
        )

    lookup_keys = keys.select("key").distinct().orderBy("key")
    blocks = lookup_keys.mapInArrow(
        find_blocks, "key string, file string, offset long, length long"
    )
    partitioned_blocks = blocks.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return partitioned_blocks.mapInArrow(read_blocks, "key string, value string")


def _write_file(batches: Batches, folder: str, lines: int) -> Batches:
    with MemberWriter(folder) as writer:
        block_index = []
        for block in batched(iter_rows(batches), lines):
            byte_range = writer.append(
                "".join(f"{key} {value}\n" for key, value in block).encode()
            )
            block_index.append((block[0][0], block[-1][0], *byte_range))
        if block_index:
            byte_range = writer.append(json.dumps(block_index).encode())
            extent = (
                block_index[0][0],
                block_index[-1][1],
                writer.publish(".cdx.gz"),
                *byte_range,
            )
            yield from _rows_to_batches(
                [extent], ["first_key", "last_key", "file", "offset", "length"]
            )


def _find_covering_extents(extents: Sequence[Sequence], key: str) -> Sequence[Sequence]:
    """Binary-search sorted ``extents`` for those whose key range contains ``key``."""
    start = bisect_left(extents, key, key=itemgetter(1))
    return extents[start : bisect_right(extents, key, start, key=itemgetter(0))]


def _locate_blocks(
    keys: Iterator[str], file_extents: Sequence[_Extent], folder: str
) -> Iterator[tuple]:
    cached_filename, block_index = None, []
    with MemberReader(folder) as reader:
        for key in keys:
            for _, _, filename, *byte_range in _find_covering_extents(
                file_extents, key
            ):
                if filename != cached_filename:
                    cached_filename, block_index = filename, json.loads(
                        reader.read(filename, *byte_range)
                    )
                for _, _, offset, length in _find_covering_extents(block_index, key):
                    yield key, filename, offset, length


def _read_matching_lines(
    requests: Iterator[tuple], folder: str
) -> Iterator[tuple[str, str]]:
    with MemberReader(folder) as reader:
        for location, block_requests in groupby(requests, itemgetter(1, 2, 3)):
            lines = reader.read(*location).decode().split("\n")[:-1]
            keys, values = zip(*(line.split(" ", 1) for line in lines), strict=True)
            for key, *_ in block_requests:
                for value in values[bisect_left(keys, key) : bisect_right(keys, key)]:
                    yield key, value


def _rows_to_batches(
    rows: Iterator[tuple] | list[tuple], column_names: list[str]
) -> Batches:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk, strict=True))), column_names
        )
