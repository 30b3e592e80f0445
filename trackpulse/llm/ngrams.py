"""Count a corpus's words and n-grams for Kneser-Ney smoothing, stored as sorted hash arrays.

Only the highest-order n-grams are counted from the text. Each shard then emits distinct predecessor
and successor counts for the next lower order, and so on down to unigrams. Counts are partitioned by
the hash of the full n-gram and pre-aggregated before the shuffle, so frequent words, frequent
contexts and duplicate texts do not cause skew. No n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, shiftrightunsigned

from trackpulse.llm.batches import WordBatch, regrouped
from trackpulse.llm.hash_arrays import ShardedHashTable
from trackpulse.llm.mapped import ShardFiles
from trackpulse.llm.rows import compute_shard_count, with_shard_placeholders
from trackpulse.llm.tallies import (
    BLOCKS_SCHEMA,
    PartialCounts,
    from_blocks,
    aggregate_counts,
    to_blocks,
)
from trackpulse.session import default_settings, materialize

# Counters stored per n-gram. COUNT is the occurrence count at the highest order, and otherwise the
# continuation count (distinct predecessors). The next three are the numbers of distinct successors
# with a count of 1, 2 and 3+. EXCESS is the sum of (count - 3) over the 3+ successors.
NUM_COUNTERS = 5
COUNT, ONCE, TWICE, OFTEN, EXCESS = range(NUM_COUNTERS)

UNKNOWN_ID, START_ID, FIRST_WORD_ID = range(3)

_START_HASH, _END_HASH = 0, 1
_VOCABULARY_BATCH_BYTES = 8 << 20
_COUNTING_BATCH_BYTES = 6 << 20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class CountOfCounts(NamedTuple):
    """The number of n-grams of one order with counts 1 to 4, plus the distinct and total counts."""

    once: int
    twice: int
    thrice: int
    four_times: int
    different: int
    total: int


@dataclass(frozen=True)
class TokenBatch:
    """Concatenated texts, each tokenised as start markers, ASCII-lowercased words and an end marker.

    ``stream`` holds indices into ``hashes``, whose first entry is the start marker. Text ``t``
    begins at ``starts[t]``.
    """

    hashes: np.ndarray
    stream: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, padding: int) -> TokenBatch:
        """Tokenise ``texts``, prepending ``padding`` start markers to each."""
        words = WordBatch.of(texts)
        hashes, word_indices = words.hashed(pc.ascii_lower)
        marker_positions = np.column_stack(
            [*[words.bounds[:-1]] * padding, words.bounds[1:]]
        )
        markers = np.tile([0] * padding + [1], len(texts))
        return cls(
            np.concatenate([np.array([_START_HASH, _END_HASH], np.uint64), hashes]),
            np.insert(word_indices + 2, marker_positions.ravel(), markers),
            words.bounds[:-1] + np.arange(len(texts)) * (padding + 1),
        )

    def identified(self, vocabulary: ShardedHashTable) -> tuple[np.ndarray, np.ndarray]:
        """Look up the word id and training occurrence count for each entry of ``hashes``."""
        ids, occurrences = vocabulary.look_up(self.hashes).T.copy()
        ids[0] = START_ID
        return ids, occurrences


def word_table(folder: str, shards: int) -> ShardedHashTable:
    """Return the table that maps a word's full 64-bit hash to its id and occurrence count."""
    return ShardedHashTable(ShardFiles(f"{folder}/words"), shards, width=2, key_bytes=8)


def ngram_table(folder: str, shards: int, length: int) -> ShardedHashTable:
    """Return the table that maps the hash of an n-gram of ``length`` word ids to its counters."""
    return ShardedHashTable(
        ShardFiles(f"{folder}/{length}-grams"), shards, width=NUM_COUNTERS
    )


def count_words(
    texts: DataFrame, folder: str, shard_size: int
) -> tuple[ShardedHashTable, int]:
    """Write the ``word_table`` for ``texts`` and return it with the total token count."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(batches, "text", _VOCABULARY_BATCH_BYTES):
            tokens = TokenBatch.of(batch["text"], padding=0)
            hashes = tokens.hashes.view(np.int64)
            occurrences = np.bincount(tokens.stream)
            yield pa.record_batch({"hash": hashes[1:], "occurrences": occurrences[1:]})

    partial_counts = texts.mapInArrow(count_batches, "hash long, occurrences long")
    word_counts = _materialize_with_shuffle_cleanup(
        partial_counts.groupBy("hash").agg(F.sum("occurrences").alias("occurrences"))
    )
    vocabulary_size, num_tokens = word_counts.agg(
        F.count("*"), F.sum("occurrences")
    ).first()
    table = word_table(folder, compute_shard_count(texts, vocabulary_size, shard_size))

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        rows = rows.drop_null().sort_by(
            [("occurrences", "descending"), ("hash", "ascending")]
        )
        ids = FIRST_WORD_ID + shard + np.arange(len(rows)) * table.shards
        counts = np.array([ids, rows["occurrences"].to_numpy()])
        table.write(shard, rows["hash"].to_numpy().view(np.uint64), counts)
        return pa.table({"shard": [shard]})

    shard = shiftright(shiftrightunsigned("hash", 32) * table.shards, 32).cast("int")
    sharded_df = with_shard_placeholders(
        word_counts.withColumn("shard", shard), table.shards
    )
    _materialize_with_shuffle_cleanup(
        sharded_df.groupBy("shard").applyInArrow(write_shard, "shard long")
    )
    return table, num_tokens or 0


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, folder: str, shards: int, order: int
) -> list[CountOfCounts]:
    """Write an ``ngram_table`` for each length up to ``order`` and return their count-of-counts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(batches, "text", _COUNTING_BATCH_BYTES):
            tokens = TokenBatch.of(batch["text"], padding=order - 1)
            ids = tokens.identified(vocabulary)[0][tokens.stream]
            shifted_ids = sliding_window_view(ids, len(ids) - order + 1)
            ngrams = shifted_ids.compress(shifted_ids[-1] != START_ID, axis=1)
            yield to_blocks(_to_occurrence_counts(ngrams), shards)

    blocks = texts.mapInArrow(count_batches, BLOCKS_SCHEMA)
    stats_by_order = []
    for length in range(order, 0, -1):
        blocks, stats = _write_ngram_order(
            blocks, ngram_table(folder, shards, length), length
        )
        stats_by_order.insert(0, stats)
    return stats_by_order


def _write_ngram_order(
    blocks: DataFrame, table: ShardedHashTable, length: int
) -> tuple[DataFrame, CountOfCounts]:
    """Aggregate ``blocks`` into ``table``; return lower-order blocks and this order's statistics."""

    def write_shard(rows: pa.Table) -> pa.Table:
        ngrams, hashes, counters = aggregate_counts(
            from_blocks(rows, length), NUM_COUNTERS
        )
        table.write(rows["shard"][0].as_py(), hashes, counters)
        nonzero_indices = np.flatnonzero(counters[COUNT])
        ngrams, counts = (
            ngrams.take(nonzero_indices, axis=1),
            counters[COUNT][nonzero_indices],
        )
        del hashes, counters
        stats = [
            *((counts == count).sum() for count in (1, 2, 3, 4)),
            len(counts),
            counts.sum(),
        ]
        outputs = [
            rows[:0],
            pa.table({"spectrum": pa.array([stats], pa.list_(pa.int64()))}),
        ]
        if length > 1:
            outputs += [
                pa.table(to_blocks(partial_counts, table.shards))
                for partial_counts in _derive_lower_order_counts(ngrams, counts)
            ]
        return pa.concat_tables(outputs, promote_options="default")

    by_shard = with_shard_placeholders(blocks, table.shards).groupBy("shard")
    shard_results = _materialize_with_shuffle_cleanup(
        by_shard.applyInArrow(write_shard, f"{BLOCKS_SCHEMA}, spectrum array<long>")
    )
    sum_exprs = [F.sum(col("spectrum")[i]) for i in range(len(CountOfCounts._fields))]
    lower_order_blocks = shard_results.filter("shard is not null").drop("spectrum")
    return lower_order_blocks, CountOfCounts(*shard_results.agg(*sum_exprs).first())


def _to_occurrence_counts(ngrams: np.ndarray) -> PartialCounts:
    num_ngrams = ngrams.shape[1]
    return PartialCounts(
        ngrams, np.full(num_ngrams, COUNT, np.uint8), np.ones(num_ngrams, np.int64)
    )


def _derive_lower_order_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[PartialCounts]:
    """Yield the partial counts that distinct n-grams contribute to their suffixes and contexts."""
    yield _to_occurrence_counts(ngrams[1:])
    yield PartialCounts(ngrams[:-1], np.minimum(counts, OFTEN), np.ones_like(counts))
    excess_indices = np.flatnonzero(counts > OFTEN)
    yield PartialCounts(
        ngrams[:-1, excess_indices],
        np.full(len(excess_indices), EXCESS),
        counts[excess_indices] - OFTEN,
    )


def _materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Run ``materialize`` and have Spark delete its shuffle files before the next pass adds more."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)
