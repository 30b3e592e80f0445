"""Schema-agnostic helpers for keying and numbering rows.

Operators pack the caller's columns into a single ``row`` struct to avoid name collisions with
their own intermediate columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from trackpulse.session import materialize
from trackpulse.sources.inputs import create_small_dataframe

DOCUMENT_KEY = ["rank", "text_hash"]

_NULL_ID_RANK = 2**63 - 1
_ROW_BITS = 33


def with_document_key(docs: DataFrame) -> DataFrame:
    """Pack each document into ``row`` and add the ``DOCUMENT_KEY`` that orders and identifies it.

    Documents are ranked by ``doc_id``, nulls last. Rows with the same id and text share a key.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_RANK)).alias("rank"),
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )


def unpack_row(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Flatten ``row`` and append ``extra_columns``, replacing any columns with the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *[col("row")[name].alias(name) for name in names],
        *[column.alias(name) for name, column in extra_columns.items()],
    )


def assign_row_numbers(
    rows: DataFrame, order_by: Sequence[Column]
) -> tuple[DataFrame, int]:
    """Return each ``row`` with a consecutive zero-based ``number``, and the total row count.

    Rows are range-partitioned by ``order_by``, sorted in parallel and materialized; only partition
    sizes are collected. Ties are broken by source partition id, so heavily duplicated keys can
    spread across partitions.
    """
    sort_keys = [
        key.alias(f"key_{i}") for i, key in enumerate([*order_by, spark_partition_id()])
    ]
    unsorted_df = rows.select(struct("*").alias("row"), *sort_keys)
    sorted_df = materialize(
        unsorted_df.orderBy(*unsorted_df.columns[1:]).select(
            "row", monotonically_increasing_id().alias("place")
        )
    ).withColumn("range", shiftright("place", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("range").count().collect()))
    offsets_df = create_small_dataframe(
        rows.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        "range bigint, start bigint",
    )
    row_number = col("start") + col("place") % (1 << _ROW_BITS)
    joined_df = sorted_df.join(broadcast(offsets_df), "range")
    return joined_df.select("row", row_number.alias("number")), sum(
        partition_sizes.values()
    )


def compute_shard_count(rows: DataFrame, total_size: int, size_per_shard: int) -> int:
    """Return the shard count for a target ``size_per_shard``, at least the default parallelism."""
    return max(
        -(-total_size // size_per_shard),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def with_shard_placeholders(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add a placeholder row per shard, so every file is written and a missing one is an error."""
    shard_ids_df = rows.sparkSession.range(num_shards, numPartitions=1)
    return rows.unionByName(
        shard_ids_df.select(col("id").cast("int").alias("shard")),
        allowMissingColumns=True,
    )
