"""Harmonic bin packing of tokenised documents into sequences of bounded length.

Based on Lee and Lee, "A simple on-line bin-packing algorithm" (1985). A piece is in size class ``k``
if ``k`` pieces of its length fit in a sequence but ``k + 1`` do not, and a sequence of that class
holds exactly ``k`` pieces. The shortest pieces form the last class, which is packed using next-fit.
Placement never depends on other sequences, so each task packs its own partition with one open
sequence per class, and no shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    rpad,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackpulse.llm.batches import regrouped
from trackpulse.llm.bpe import ID_TYPE, encode_batches, select_text_columns
from trackpulse.llm.vocabulary import Vocabulary

SEQUENCES_SCHEMA = (
    "size_class int, ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)

_ID_BYTES = ID_TYPE.itemsize
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class HarmonicPackingPolicy:
    """Size classes and the rules for splitting documents to fit them.

    A piece that would leave more than ``max_slack`` of its slot in a sequence unused is split to
    fill a slot of the next class exactly. With ``max_slack=1``, only documents longer than
    ``capacity`` are split, at the cost of more padding.
    """

    capacity: int = 2048
    classes: int = 32
    max_slack: float = 0.04

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1:
            raise ValueError(
                "Packing needs a capacity and a number of classes of at least 1."
            )

    def size_class(self, length: int) -> int:
        """Return the size class of a piece. ``length`` must not exceed ``capacity``."""
        return min(self.capacity // length, self.classes)

    def cuts(self, tokens: int) -> Iterator[tuple[int, int]]:
        """Yield the start offset and length of each piece of a document."""
        start = 0
        while start < tokens:
            length = min(tokens - start, self.capacity)
            size_class = self.size_class(length)
            if (
                size_class < self.classes
                and size_class * length < (1 - self.max_slack) * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length


def pack(
    encoded_df: DataFrame,
    eos_id: int,
    rule: HarmonicPackingPolicy = HarmonicPackingPolicy(),
) -> DataFrame:
    """Pack each document's ``ids``, followed by ``eos_id``, into sequences exactly once.

    Returns ``sequence_id``, ``size_class``, the unpadded ``ids`` and the ``pieces`` they consist of.
    Sequences still open at the end of a partition are repacked together with a null ``size_class``.

    Every row is packed, including duplicates and rows with a null ``doc_id``. Null or empty ids
    produce only ``eos_id``. Other columns are ignored. Which pieces share a sequence depends on the
    input partitioning, so save the result before reading it more than once.
    """
    return _pack_rows(encoded_df.select("doc_id", "ids"), iter, eos_id, rule)


def pack_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    rule: HarmonicPackingPolicy = HarmonicPackingPolicy(),
) -> DataFrame:
    """Run ``bpe.encode`` and ``pack`` in one step, so the ids pass through the JVM only once."""
    return _pack_rows(
        select_text_columns(docs), partial(encode_batches, vocabulary), eos_id, rule
    )


def pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its slice of the sequence's ``ids``."""
    ids = substring("ids", col("offset") * _ID_BYTES + 1, col("length") * _ID_BYTES)
    return sequences.select(
        inline("pieces"), "sequence_id", "size_class", "ids"
    ).withColumn("ids", ids)


def padded_ids(pad_id: int, capacity: int = HarmonicPackingPolicy.capacity) -> Column:
    """Return the ``ids`` column right-padded with ``pad_id`` to ``capacity`` tokens."""
    return rpad("ids", capacity * _ID_BYTES, lit(np.array([pad_id], ID_TYPE).tobytes()))


def _pack_rows(
    rows: DataFrame, encode: Callable, eos_id: int, rule: HarmonicPackingPolicy
) -> DataFrame:
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    schema = to_arrow_schema(StructType.fromDDL(SEQUENCES_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = _OpenBins(rule)
        for batch in regrouped(encode(batches), "ids", _BATCH_BYTES):
            docs = zip(
                batch["doc_id"].to_pylist(), batch["ids"].fill_null(b"").to_pylist()
            )
            completed = [
                sequence
                for doc_id, ids in docs
                for sequence in bins.add(doc_id, ids + eos_bytes)
            ]
            yield pa.RecordBatch.from_pylist(completed, schema)
        yield pa.RecordBatch.from_pylist(bins.poured_together(), schema)

    sequences = rows.mapInArrow(pack_partition, SEQUENCES_SCHEMA)
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


class _OpenBins:
    """A task's partially filled sequences, one per size class."""

    def __init__(self, rule: HarmonicPackingPolicy):
        self.rule = rule
        self.bins: dict[int, list[_Piece]] = defaultdict(list)
        self.room_in_last = rule.capacity

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[dict]:
        """Assign a document's pieces to bins and yield any completed sequences."""
        num_tokens = len(ids) // _ID_BYTES
        for start, length in self.rule.cuts(num_tokens):
            piece_ids = ids[start * _ID_BYTES : (start + length) * _ID_BYTES]
            size_class = self.rule.size_class(length)
            is_last_class = size_class == self.rule.classes
            if is_last_class:
                if length > self.room_in_last:
                    yield _build_sequence(size_class, self.bins.pop(size_class))
                    self.room_in_last = self.rule.capacity
                self.room_in_last -= length
            self.bins[size_class].append(
                _Piece(doc_id, start, length, num_tokens, piece_ids)
            )
            if not is_last_class and len(self.bins[size_class]) == size_class:
                yield _build_sequence(size_class, self.bins.pop(size_class))

    def poured_together(self) -> list[dict]:
        """Repack the pieces left in open bins using first-fit decreasing."""
        pending = [piece for bin_pieces in self.bins.values() for piece in bin_pieces]
        packed_bins = defaultdict(list)
        free_space = [self.rule.capacity] * len(pending)
        for piece in sorted(pending, key=lambda piece: -piece.length):
            bin_index = next(
                i for i, available in enumerate(free_space) if available >= piece.length
            )
            packed_bins[bin_index].append(piece)
            free_space[bin_index] -= piece.length
        return [
            _build_sequence(None, bin_pieces) for bin_pieces in packed_bins.values()
        ]


def _build_sequence(size_class: int | None, bin_pieces: list[_Piece]) -> dict:
    offsets = accumulate((piece.length for piece in bin_pieces), initial=0)
    return {
        "size_class": size_class,
        "ids": b"".join(piece.ids for piece in bin_pieces),
        "pieces": [(*piece[:-1], offset) for piece, offset in zip(bin_pieces, offsets)],
    }
