"""Shuffle documents into shards reproducibly, using a Feistel permutation of their row numbers.

A Feistel network permutes the integers below a power of four. Cycle walking (Black and Rogaway,
2002) extends this to any count by reapplying the network until the result is in range. Row numbers
therefore map to and from shard and slot without a lookup table, and the same numbering can be
reused for any seed and shard count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, xxhash64

from trackpulse.llm.batches import mixed
from trackpulse.llm.rows import assign_row_numbers, unpack_row

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of the integers in ``[0, count)``.

    The row at a given shard and slot has the position ``slot * num_shards + shard``.
    """

    count: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(row_numbers, self._round_keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(positions, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return mixed(mixed(np.array([self.seed])) + np.arange(_ROUNDS, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: Sequence[np.uint64]) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.count).any():
            raise ValueError(
                f"Only the numbers from 0 up to {self.count} are permuted."
            )
        half_bits = ((self.count - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ mixed(right ^ key) & mask
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.count]
        return values.astype(np.int64)


@dataclass(frozen=True)
class NumberedCorpus:
    """Documents materialized with global row numbers, reusable across shard assignments."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame) -> NumberedCorpus:
        """Number ``docs`` by ``doc_id``, nulls first, and then by a hash of ``text``.

        Numbering is independent of file layout, partitioning and input order. Every row gets a
        unique number, even if its text is null; rows with the same id and text are in any order.
        """
        return cls(*assign_row_numbers(docs, [col("doc_id"), xxhash64("text")]))

    def deal(self, num_shards: int, seed: int = 0) -> DataFrame:
        """Assign each row a ``shard`` and a consecutive zero-based ``slot`` within it.

        Existing columns with those names are replaced. Shard sizes differ by at most one row. The
        data is not repartitioned.
        """
        if num_shards < 1:
            raise ValueError("There must be at least one shard.")
        permutation = Permutation(self.count, seed)

        @arrow_udf("long")
        def permute_udf(row_numbers: pa.Array) -> pa.Array:
            return pa.array(permutation.positions(row_numbers.to_numpy()))

        return unpack_row(
            self.rows.withColumn("position", permute_udf("number")),
            shard=(col("position") % num_shards).cast("int"),
            slot=expr(f"position div {num_shards:d}"),
        )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order.

    Each file holds a range of slots, so multiple tasks can write the same shard.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
