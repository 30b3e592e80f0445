"""Nearest-neighbour search by Euclidean distance, using one vantage-point tree per shard.

Vectors are partitioned into shards of bounded size, and each tree is saved to shared storage. A task
searches a stripe (a subset of the shards) for a block of queries, using the results from one tree
to prune the next. Only the queries and each stripe's top candidates are shuffled.

Input rows have a ``vec_id`` and an ``embedding``. A row is dropped if the id is null or the vector
is null, empty, all zeros, or has a null or non-finite component. Rows are deduplicated, and other
columns are ignored. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from trackpulse.llm.mapped import resolve_array_folder
from trackpulse.llm.rows import compute_shard_count
from trackpulse.llm.vantage_tree import TopKNeighbours, VantagePointTree
from trackpulse.operators.ranking import top_n_per_group
from trackpulse.session import materialize


def build_index(
    embeddings: DataFrame,
    folder: str | None = None,
    shard_components: int = 4_000_000,
    leaf_size: int = 128,
) -> DataFrame:
    """Write the trees to a new ``folder`` and return a manifest of ``shard``, ``length``, ``path``.

    The manifest is also saved in that folder as the Parquet table ``trees``.
    """
    spark = embeddings.sparkSession
    folder = resolve_array_folder(spark, folder, "vantage-trees")
    num_components = embeddings.agg(F.sum(array_size("embedding"))).first()[0] or 0
    num_shards = compute_shard_count(embeddings, num_components, shard_components)

    def build_tree(rows: pa.Table) -> pa.Table:
        entry = rows.select(["shard", "length"])[:1]
        path = "{}/tree-{shard:06d}-{length}.arrow".format(
            folder, **entry.to_pylist()[0]
        )
        VantagePointTree.of(*_to_numpy_arrays(rows), leaf_size).save(path)
        return entry.append_column("path", [[path]])

    sharded_df = _filter_valid_embeddings(embeddings).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    trees = sharded_df.groupBy("shard", "length").applyInArrow(
        build_tree, "shard int, length int, path string"
    )
    trees.write.parquet(f"{folder}/trees")
    return spark.read.schema(trees.schema).parquet(f"{folder}/trees")


def search(
    trees: DataFrame,
    queries: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    skip_own: bool = True,
    block_size: int = 2048,
) -> DataFrame:
    """Return the ``k`` nearest neighbours as ``query_id``, 1-based ``rank``, ``vec_id``, ``distance``.

    A branch is pruned if all its vectors are further away than the current worst candidate's distance
    divided by ``relaxation``. A value of 1 is exact; otherwise each result is at most ``relaxation``
    times as far as the true neighbour of the same rank. Distances are always exact, in double
    precision, and ties are broken by the smaller id. ``skip_own`` excludes a query's own id from its
    results. Queries with the same id share one result list.
    """
    if not 1 <= relaxation < math.inf or k < 1:
        raise ValueError(
            "The relaxation must be finite, and it and the count at least 1."
        )
    queries = materialize(_filter_valid_embeddings(queries))
    num_blocks = queries.count() // block_size + 1
    num_stripes = -(-queries.sparkSession.sparkContext.defaultParallelism // num_blocks)

    def search_stripe(query_block: pa.Table, stripe: pa.Table) -> pa.Table:
        top_k = TopKNeighbours(*_to_numpy_arrays(query_block, np.float64), k, skip_own)
        for path in sorted(stripe["path"].to_pylist()) if len(query_block) else ():
            VantagePointTree.mapped(path).search(top_k, relaxation)
        query_indices, neighbour_indices = np.nonzero(np.isfinite(top_k.distances))
        return pa.table(
            {
                "query_id": top_k.query_ids[query_indices],
                "vec_id": top_k.ids[query_indices, neighbour_indices],
                "distance": top_k.distances[query_indices, neighbour_indices],
            }
        )

    group_keys = ["block", "stripe", "length"]
    replicated_queries = queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("stripe", _explode_partition_ids(num_stripes))
    replicated_trees = trees.withColumn(
        "stripe", col("shard") % num_stripes
    ).withColumn("block", _explode_partition_ids(num_blocks))
    candidates = (
        replicated_queries.groupBy(*group_keys)
        .cogroup(replicated_trees.groupBy(*group_keys))
        .applyInArrow(search_stripe, "query_id long, vec_id long, distance double")
    )
    neighbours = top_n_per_group(candidates, ["query_id"], ["distance", "vec_id"], k)
    return neighbours.select(
        "query_id", col("place").alias("rank"), "vec_id", "distance"
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours in ``results``, or 1 if none are expected."""
    hits = results.select("query_id", "vec_id", lit(True).alias("hit")).distinct()
    joined_df = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    num_matched, num_expected = joined_df.agg(count("hit"), count("*")).first()
    return num_matched / num_expected if num_expected else 1.0


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
    deduplicated_df = valid_df.select(
        col("vec_id").cast("long"), "embedding"
    ).distinct()
    return deduplicated_df.withColumn("length", size("embedding"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "embedding"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _to_numpy_arrays(
    rows: pa.Table, dtype: type | None = None
) -> tuple[np.ndarray, np.ndarray]:
    components = np.asarray(rows["embedding"].combine_chunks().flatten(), dtype)
    dimension = len(components) // max(len(rows), 1)
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), dimension)
