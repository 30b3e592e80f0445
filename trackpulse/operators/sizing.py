"""Broadcast and repartitioning decisions based on the optimizer's size estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame

_ROW_GROUP_BYTES = 96 << 20
_BYTES_PER_PARSING_TASK = 256 << 10


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        _estimate_size_in_bytes(df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_for_parallelism(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small table across cores before expensive per-row work, such as parsing.

    A small table may be a single Parquet row group, which would be processed by one task. A large
    table already has enough file splits and is not shuffled. Streams are also returned unchanged,
    unless ``sized_like`` provides a batch DataFrame to estimate the size from.
    """
    reference_df = df if sized_like is None else sized_like
    if reference_df.isStreaming:
        return df
    size_bytes = _estimate_size_in_bytes(reference_df)
    num_partitions = min(
        size_bytes // _BYTES_PER_PARSING_TASK,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes <= _ROW_GROUP_BYTES
        else df
    )


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Co-locate rows by output partition before a ``partitionBy(partition_col)`` write.

    Large output partitions are split into files of the advisory size. Small tables are explicitly
    repartitioned across cores, as Spark would otherwise write every partition from a single task.
    """
    if is_broadcastable(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_col
        )
    return df.hint("rebalance", partition_col)


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
