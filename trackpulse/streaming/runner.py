"""Start streaming queries that write each micro-batch to their sinks exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from trackpulse.session import computed, default_settings, forced_settings, is_local

CLUSTER_STATE_PARTITIONS = 1024

_STATE_TASKS_PER_CORE = 2
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming query.

    By default the query runs indefinitely and triggers once a minute. With ``until_caught_up``
    it processes all available data and then stops.

    ``state_partitions`` cannot be changed after the query first starts. It defaults to the
    session's shuffle partition count, if set. Otherwise it is ``CLUSTER_STATE_PARTITIONS``,
    regardless of how many executors have started, or the number of cores in local mode.
    """

    checkpoint: str
    every: str = "60 seconds"
    until_caught_up: bool = False
    state_partitions: int | None = None

    @classmethod
    def once(cls, folder: str, state_partitions: int | None = None) -> Schedule:
        """Return an ``availableNow`` schedule that checkpoints under ``folder``."""
        return cls(
            f"{folder}/checkpoint",
            until_caught_up=True,
            state_partitions=state_partitions,
        )


def start(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], None],
    schedule: Schedule,
    output_mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write_fn`` with each non-empty micro-batch and its load ID.

    Each batch is materialized once and cached. A batch replayed after a restart gets the same
    load ID, so sinks that already committed it skip it.

    ``large_state`` stores state in RocksDB instead of on the executor heap. For these queries,
    and those that update aggregates, state partitions are coalesced to a few tasks per core.
    """
    spark = stream_df.sparkSession
    is_stateful = large_state or output_mode != "append"
    if is_stateful:
        # A batch known to be partitioned by key misses the cache in a self-join and reruns the
        # stateful operator. Wrapping rows in a struct hides the partitioning from the planner.
        stream_df = stream_df.select(struct("*").alias("row"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint cannot reuse old load IDs.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if is_stateful:
            batch_df = _coalesce_state_partitions(batch_df.select("row.*"))
        # Materializing the whole batch commits the query's state even if every sink skips it.
        with computed(batch_df) as row_count:
            if row_count:
                write_fn(batch_df, f"{query_id}-{batch_id:010d}")

    partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else CLUSTER_STATE_PARTITIONS
    )
    defaults = {_SHUFFLE_PARTITIONS_KEY: str(partitions)}
    overrides = (
        {_SHUFFLE_PARTITIONS_KEY: str(schedule.state_partitions)}
        if schedule.state_partitions
        else {}
    )
    if large_state:
        defaults.update(_ROCKSDB_STATE_SETTINGS)
    trigger = (
        {"availableNow": True}
        if schedule.until_caught_up
        else {"processingTime": schedule.every}
    )
    with default_settings(spark, defaults), forced_settings(spark, overrides):
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", schedule.checkpoint)
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )


def first_seen(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``key``, keeping the first row for each key.

    State never expires, since a duplicate may arrive at any time.

    Spark shuffles every row to its key's state partition, so each Arrow batch is deduplicated
    before the shuffle. This prevents a heavily duplicated key from causing data skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = keys.group_by(list(key), use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key)
    )


def _coalesce_state_partitions(batch_df: DataFrame) -> DataFrame:
    """Coalesce the batch's state partitions to a few tasks per currently available core.

    Every task that reads the batch, even from the cache, reports a metric for every state
    partition. With one task per partition, metric updates grow quadratically with partition count.
    """
    max_tasks = (
        _STATE_TASKS_PER_CORE * batch_df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        batch_df.coalesce(max_tasks)
        if batch_df.rdd.getNumPartitions() > max_tasks
        else batch_df
    )
