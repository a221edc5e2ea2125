"""Shuffle large numbers of small records as a few compressed rows.

Each shuffled row costs about 40 bytes and a microsecond, which is too much overhead for a short text
excerpt. Each task therefore batches the records for one shard into a *pack*: a small Parquet file
stored in a binary column. Spark shuffles the packs instead of the individual records.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, spark_partition_id

from ordermill.llm.arrays import Batches, changes, coalesce_batches
from ordermill.llm.frames import get_shuffle_partitions

SLOTS_PER_SHARD = 1 << 16

_BUFFER_BYTES = 32 << 20
_MAX_SHARDS_PER_PARTITION = 64


def shard_count(df: DataFrame, min_shards: int) -> int:
    """Round ``min_shards`` up to a positive multiple of the shuffle partition count for ``df``."""
    num_partitions = _partition_count(df, min_shards)
    return num_partitions * max(math.ceil(min_shards / num_partitions), 1)


def _partition_count(df: DataFrame, num_shards: int) -> int:
    return max(
        get_shuffle_partitions(df), math.ceil(num_shards / _MAX_SHARDS_PER_PARTITION)
    )


def shuffle_records(
    df: DataFrame,
    records_of: Callable[[Batches], Batches],
    num_shards: int,
    fan_out: int,
) -> DataFrame:
    """Convert ``df`` to records with ``records_of``, then pack and shuffle them for ``iter_shards``.

    Records must contain only long and binary columns. A record's shard is ``slot // SLOTS_PER_SHARD``.
    To keep packs large, a task builds at most ``fan_out`` of them at a time; higher shard counts
    take multiple shuffle rounds. Routing depends only on a record's slot and partition, never on
    row order, so task retries are safe.
    """
    num_partitions = _partition_count(df, num_shards)
    strides = [1]
    while strides[-1] * fan_out < num_shards:
        strides.append(strides[-1] * fan_out)
    for stride in reversed(strides):
        pack_fn = partial(_pack_records, records_of=records_of, stride=stride)
        packs = df.mapInArrow(pack_fn, "first_shard int, pack binary")
        shards_in_range = least(lit(stride), num_shards - col("first_shard"))
        routed = packs.withColumn(
            "shard", col("first_shard") + spark_partition_id() % shards_in_range
        )
        df = routed.repartitionById(num_partitions, "shard").sortWithinPartitions(
            "shard"
        )
        records_of = _unpack_records
    return df


def iter_shards(packs: Batches) -> Iterator[Batches]:
    """Unpack a partition and return one iterator of record batches per shard."""
    shards = groupby(
        _unpack_records(packs),
        lambda batch: batch["slot"][0].as_py() // SLOTS_PER_SHARD,
    )
    return (batches for _, batches in shards)


def _unpack_records(batches: Batches) -> Batches:
    for batch in batches:
        for pack in batch["pack"]:
            parquet_file = pq.ParquetFile(pa.BufferReader(pack.as_buffer()))
            yield from parquet_file.read(use_threads=False).to_batches()


def _pack_records(
    batches: Batches, records_of: Callable[[Batches], Batches], stride: int
) -> Batches:
    """Buffer records and emit one pack per range of ``stride`` shards on each flush."""
    for records in coalesce_batches(records_of(batches), _BUFFER_BYTES):
        slots = records["slot"].to_numpy()
        order = np.argsort(slots)
        first_shards = slots[order] // (SLOTS_PER_SHARD * stride) * stride
        group_starts = np.flatnonzero(changes(first_shards))
        groups = (
            order[start:stop] for start, stop in pairwise([*group_starts, len(order)])
        )
        packs = pa.array(
            [_to_parquet_bytes(records.take(indices)) for indices in groups],
            pa.binary(),
        )
        yield pa.record_batch(
            {"first_shard": first_shards[group_starts].astype(np.int32), "pack": packs}
        )


def _to_parquet_bytes(records: pa.RecordBatch) -> bytes:
    encoding_by_type = {
        pa.int64(): "DELTA_BINARY_PACKED",
        pa.binary(): "DELTA_LENGTH_BYTE_ARRAY",
    }
    encodings = {field.name: encoding_by_type[field.type] for field in records.schema}
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(records),
        sink,
        compression="zstd",
        column_encoding=encodings,
        use_dictionary=False,
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
