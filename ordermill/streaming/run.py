"""Checkpoint, trigger and state store configuration for starting streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import session_defaults

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available data and stops.
    Restarting with the same ``checkpoint_dir`` resumes from the checkpoint. The checkpoint and the
    job's tables must stay in sync: to start over, use both a new checkpoint and new tables.
    """

    checkpoint_dir: str
    interval: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query that calls ``process_batch``, which must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with session_defaults(stream.sparkSession, _ROCKSDB_STATE_CONFIG):
            return writer.start(checkpointLocation=self.checkpoint_dir)
