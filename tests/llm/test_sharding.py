"""Tests that the permutation is bijective and shards are balanced, gapless and deterministic."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_matches_sql
from trackpulse.llm import queries
from trackpulse.llm.sharding import NumberedCorpus, Permutation, write_shards
from trackpulse.session import default_settings


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 65_537])
def test_permutation_is_bijective_and_round_trips(count):
    permutation = Permutation(count, seed=-7)
    row_numbers = np.arange(count)
    positions = permutation.positions(row_numbers)
    assert np.array_equal(np.sort(positions), row_numbers)
    assert np.array_equal(permutation.numbers(positions), row_numbers)
    with pytest.raises(ValueError):
        permutation.positions([count])


def test_positions_are_uncorrelated_and_need_no_lookup_table():
    row_numbers = np.arange(20_000)
    first, second = (
        Permutation(20_000, seed).positions(row_numbers) for seed in (0, 1)
    )
    for x, y in ((row_numbers, first), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    large_permutation = Permutation(10**18)
    assert np.array_equal(
        large_permutation.numbers(large_permutation.positions(row_numbers)), row_numbers
    )


def test_edge_case_shard_assignment_is_independent_of_partitioning(spark):
    texts = [*EDGE_CASE_TEXTS, "x" * 2_000_000] * 3
    docs_df = documents(spark, texts, [None, 1, 2] * (len(texts) // 3))
    docs_df = with_conflicting_columns(docs_df, "shard", "slot")
    assignments = [
        NumberedCorpus.of(partitioned_df)
        .deal(4, seed=3)
        .select(col("slot") * 4 + col("shard"), "doc_id", "n_chars", "number")
        .collect()
        for partitioned_df in (
            docs_df.coalesce(1),
            docs_df.orderBy(desc("text")).repartition(5, "text"),
        )
    ]
    assert sorted(assignments[0]) == sorted(assignments[1])
    assert sorted(row[0] for row in assignments[0]) == list(range(len(texts)))
    input_rows = docs_df.select("doc_id", "n_chars", "number").collect()
    assert Counter(row[1:] for row in assignments[0]) == Counter(input_rows)
    assert NumberedCorpus.of(documents(spark, [])).deal(4).collect() == []


def test_numbering_spreads_identical_rows_across_tasks(spark):
    duplicates_df = spark.range(0, 9_000, numPartitions=6).selectExpr(
        "1 AS doc_id", "'same' AS text"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        corpus = NumberedCorpus.of(duplicates_df)
    assert len(corpus.rows.inputFiles()) > 2
    assert sorted(row.number for row in corpus.rows.collect()) == list(range(9_000))


def test_shard_files_follow_permutation_order(spark, tmp_path):
    write_shards(
        NumberedCorpus.of(documents(spark, ["a"] * 50)).deal(3, 9), f"{tmp_path}/out"
    )
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/part-*"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert (
            written_ids == Permutation(50, 9).numbers(np.arange(shard, 50, 3)).tolist()
        )


def test_sample_documents_are_sharded_evenly_without_gaps(spark, sample_dir):
    sharded_df = queries.shuffle_into_shards(spark, sample_dir)
    sizes_sql = "SELECT doc_id, strlen(text) + 1 AS size FROM documents"
    assert_matches_sql(sharded_df.select("doc_id", "size"), sample_dir, sizes_sql)
    assignments = sorted(sharded_df.select("slot", "shard").collect())
    assert assignments == [divmod(position, 8) for position in range(len(assignments))]
