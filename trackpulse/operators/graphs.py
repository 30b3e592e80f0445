"""PageRank and connected components on the member co-occurrence graph.

Both take the output of ``cooccurrence.deduplicate_lists`` and never enumerate all pairs in a list.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    stack,
    when,
)

from trackpulse.operators.cooccurrence import explode_members
from trackpulse.operators.joins import (
    explode_salts,
    find_hot_keys,
    assign_salt,
    salted_join,
    with_salt_counts,
)
from trackpulse.session import computed, materialize

_CHECKPOINT_INTERVAL = 5
_EDGES_PER_TASK = 1_000_000


def compute_page_rank(
    lists: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``member`` that has a partner.

    An edge's weight is the total weight of the lists containing both endpoints. A member receives
    the sum of each list's contributions minus its own, so an iteration is linear in the number of
    memberships. Memberships are partitioned up front, once by member and once by list, so only
    partial sums are shuffled.
    """
    edges = explode_members(lists).filter("size > 1")
    weighted_degrees = edges.groupBy("member").agg(
        F.sum(col("weight") * (col("size") - 1)).alias("strength")
    )
    hot_keys = materialize(find_hot_keys(edges, ["member"]))
    # Use numeric node IDs to avoid shuffling member names in every iteration.
    indexed = weighted_degrees.withColumn("node", monotonically_increasing_id())
    nodes = materialize(with_salt_counts(indexed, hot_keys, ["member"]))
    edges = assign_salt(
        with_salt_counts(edges.drop("size"), hot_keys, ["member"])
    ).drop("salts")
    edges = materialize(
        edges.join(explode_salts(nodes), ["member", "salt"]).drop("member")
    )
    node_count = max(nodes.count(), 1)

    # Add a negative-weight singleton list per member to cancel out its own contribution.
    self_loops = edges.groupBy("node", "salts", "strength").agg(
        (-F.sum("weight")).alias("weight")
    )
    edges = edges.unionByName(
        self_loops.withColumns({"salt": lit(0), "list_id": -1 - col("node")})
    )
    num_partitions = math.ceil(edges.count() / _EDGES_PER_TASK) or 1

    def repartition_and_sort(df: DataFrame, *key: str) -> DataFrame:
        return df.repartition(num_partitions, *key).sortWithinPartitions(*key)

    list_contribution = F.sum(col("score") / col("strength")).alias("put_in")
    incoming_score = F.sum(col("weight") * col("put_in"))
    new_score = ((1 - damping) / node_count + damping * incoming_score).alias("score")
    scores = nodes.select("node", "salts", lit(1 / node_count).alias("score"))
    by_node = repartition_and_sort(edges.drop("weight", "salts"), "node", "salt")
    by_list = repartition_and_sort(edges.drop("salt"), "list_id")
    with computed(by_node), computed(by_list):
        for iteration in range(1, iterations + 1):
            scored = by_node.join(explode_salts(scores), ["node", "salt"])
            contributions = by_list.join(
                scored.groupBy("list_id").agg(list_contribution), "list_id"
            )
            scores = contributions.groupBy("node", "salts").agg(new_score)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    return nodes.join(scores, "node").select("member", "score")


def find_connected_components(lists: DataFrame) -> DataFrame:
    """Label each ``member`` with ``group_id``, the smallest member of its connected component.

    Each list connects its members to its smallest one. The edges are then reduced to stars by the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    whose iteration count grows with the logarithm of a component's size, not with its diameter.
    """
    with_min_member = lists.withColumn("low", get("members", 0))
    initial_edges = with_min_member.select(explode("members").alias("high"), "low")
    edges = materialize(initial_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    members = initial_edges.select("high").distinct()
    return members.join(edges, "high", "left").select(
        col("high").alias("member"), coalesce("low", "high").alias("group_id")
    )


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = salted_join(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        stack(lit(2), "high", lit(True), "low", lit(False)).alias("node", "is_high")
    )
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_high") & (count("*") > 1)).alias("unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
