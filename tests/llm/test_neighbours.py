"""Compare neighbour search with brute force: exact at relaxation 1, within that factor above 1."""

import math

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import fetch_sql_rows
from trackpulse.llm import neighbours, queries
from trackpulse.llm.vantage_tree import TopKNeighbours, VantagePointTree
from trackpulse.sources.inputs import create_small_dataframe


class CountingTopKNeighbours(TopKNeighbours):
    compared = 0

    def offer(self, query_indices, ids, vectors):
        self.compared += len(query_indices) * len(ids)
        super().offer(query_indices, ids, vectors)


def make_embeddings_df(spark, rows):
    return create_small_dataframe(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_neighbours(vectors, query_ids, k=10):
    expected = []
    for query_id in query_ids:
        candidates = sorted(
            (round(math.dist(vectors[query_id], vector), 12), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, pytest.approx(distance, abs=1e-11))
            for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
        ]
    return expected


def test_higher_relaxation_prunes_more_within_approximation_bound():
    vectors = np.random.default_rng(0).random((5_000, 6))
    ids = np.arange(5_000)
    exact_distances = np.sort(np.linalg.norm(vectors[:100, None] - vectors, axis=2))[
        :, 1:6
    ]
    tree = VantagePointTree.of(ids, vectors, leaf_size=16)
    comparisons = []
    for relaxation in (1, 1.5, 4):
        top_k = CountingTopKNeighbours(ids[:100], vectors[:100], 5, skip_own=True)
        tree.search(top_k, relaxation)
        assert (top_k.distances <= relaxation * exact_distances + 1e-12).all()
        comparisons.append(top_k.compared)
    num_pruned = 100 * 5_000 - comparisons[0]
    assert num_pruned > comparisons[0] > comparisons[1] > comparisons[2]


@pytest.mark.parametrize("leaf_size", [1, 7])
def test_exact_search_across_shards_with_ties_and_many_duplicates(spark, leaf_size):
    points = (
        np.random.default_rng(1).integers(1, 6, (400, 3)).tolist() + [[2, 2, 2]] * 200
    )
    vectors = dict(enumerate(points))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    index = neighbours.build_index(
        embeddings_df, shard_components=150, leaf_size=leaf_size
    )
    result_df = neighbours.search(
        index, embeddings_df.filter("vec_id % 20 = 0"), block_size=11
    )
    assert sorted(result_df.collect()) == brute_force_neighbours(
        vectors, range(0, 600, 20)
    )


def test_search_skips_invalid_vectors_and_mismatched_dimensions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    embeddings = [
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, embeddings + [(1, [4.0, 4.0])] * 2), "shard"
    )
    index = neighbours.build_index(embeddings)
    result_df = neighbours.search(index, embeddings)
    assert sorted(result_df.collect()) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert (
        neighbours.recall(
            result_df, neighbours.search(index, embeddings, skip_own=False)
        )
        == 2 / 5
    )

    empty_df = make_embeddings_df(spark, [])
    assert neighbours.search(index, empty_df).collect() == []
    assert (
        neighbours.search(neighbours.build_index(empty_df), embeddings).collect() == []
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = fetch_sql_rows(sample_dir, "SELECT vec_id, embedding FROM embeddings")
    vectors = dict(map(dict.values, rows))
    expected = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
    )
    actual = queries.nearest_neighbours(spark, sample_dir).collect()
    scores = {(row.query_id, row.vec_id): row.score for row in actual}
    hits = sum(
        scores.get((query_id, vec_id)) == distance
        for query_id, _, vec_id, distance in expected
    )
    assert len(actual) == len(expected) and hits >= 0.9 * len(expected)
