"""Byte-level BPE encoding and decoding, using a hierarchical-bitmap priority queue of merge ranks.

Each task stores a batch's distinct pre-tokens in a single linked list and enqueues every adjacent
pair by rank. All pairs with the lowest rank are then merged in one vectorised step. The number of
steps depends on the vocabulary rather than the text, so a million-byte pre-token costs no more than
a million bytes of short pre-tokens.

Token ids are stored as binary, in little-endian unsigned 32-bit integers, so training code can
read them without copying: ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from trackpulse.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    lengths_to_offsets,
    regrouped,
)
from trackpulse.llm.rank_queue import RankQueue
from trackpulse.llm.vocabulary import Vocabulary

ID_TYPE = np.dtype("<u4")

# Byte-level BPE pre-tokenisation: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Character class of each UTF-8 byte. Every whitespace character starts with a _MAYBE_SPACE byte.
_MAYBE_SPACE, _LETTER, _SIGN = 1, 2, 3
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[[*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(string.punctuation.encode())] = _SIGN

_ENCODED_SCHEMA = "doc_id long, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded binary"
_ENCODING_BATCH_BYTES = 16 << 20
_SUB_BATCH_BYTES = 512 << 10
_UNLINKED = -1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise each ``text`` in full, returning ``doc_id`` and ``ids`` for every row of ``docs``.

    Null or empty text produces no ids. Special-token strings are encoded as ordinary text, and
    invalid UTF-8 is replaced with U+FFFD. Other columns are ignored. No shuffle is required.
    """
    return select_text_columns(docs).mapInArrow(
        lambda batches: encode_batches(vocabulary, batches), _ENCODED_SCHEMA
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and ``decoded``. Other columns are ignored.

    ``decoded`` is binary because a slice of ids may end in the middle of a character. Null ids
    decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    return encoded_df.select(col("doc_id").cast("long"), "ids").mapInArrow(
        lambda batches: _decode_batches(vocabulary, batches), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in one step, so each task needs only one Python worker."""
    return select_text_columns(docs).mapInArrow(
        lambda batches: _decode_batches(
            vocabulary, encode_batches(vocabulary, batches)
        ),
        _DECODED_SCHEMA,
    )


def select_text_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` in the form that ``encode_batches`` expects."""
    return docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )


def encode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one partition, applying merges to large batches and yielding small ones."""
    for group in _group_batches(regrouped(batches, "text", _SUB_BATCH_BYTES)):
        for batch, ids in zip(
            group, _encode_batch_group(vocabulary, [batch["text"] for batch in group])
        ):
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def encode_texts(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Return the token ids of each text."""
    return next(_encode_batch_group(vocabulary, [texts]))


def decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    """Decode each value of ``ids`` to bytes."""
    data, offsets = flatten_bytes(ids)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("Ids must be whole 32-bit integers.")
    token_ids = data.view(ID_TYPE)
    tokens = vocabulary.tokens.take(
        pa.array(token_ids, mask=token_ids >= vocabulary.size)
    )
    if tokens.null_count:
        raise ValueError("An id is not in the vocabulary.")
    return _concat_parts(tokens, offsets // ID_TYPE.itemsize).cast(pa.binary())


def _decode_batches(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in regrouped(batches, "ids", _SUB_BATCH_BYTES):
        yield batch.append_column("decoded", decode_ids(vocabulary, batch["ids"]))


def _group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    group = []
    for batch in batches:
        group.append(batch)
        if sum(buffered.nbytes for buffered in group) >= _ENCODING_BATCH_BYTES:
            yield group
            group = []
    if group:
        yield group


def _encode_batch_group(
    vocabulary: Vocabulary, text_batches: Sequence[pa.Array]
) -> Iterator[pa.Array]:
    """Yield each batch's token ids. Chunks are deduplicated, so each is split and merged once."""
    chunks, text_offsets = zip(*map(_split_into_chunks, text_batches))
    batch_offsets = lengths_to_offsets([len(batch_chunks) for batch_chunks in chunks])
    # Arrow builds no dictionary for empty input, so always append a placeholder chunk.
    chunks = pa.chunked_array([*chunks, [b" "]], pa.large_binary()).dictionary_encode()
    chunks = chunks.combine_chunks()
    chunk_token_ids = _encode_chunks(
        vocabulary, chunks.dictionary.view(pa.large_string())
    )
    for (start, stop), offsets in zip(pairwise(batch_offsets), text_offsets):
        yield _concat_parts(
            chunk_token_ids.take(chunks.indices[start:stop]), offsets
        ).cast(pa.binary())


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed pre-token boundaries, returning chunks and per-text chunk offsets.

    Splits occur at a space before a visible character, and at ASCII punctuation after an ASCII letter.
    """
    data, offsets = flatten_bytes(texts)
    left_kinds = _BYTE_KINDS[data[:-1]]
    right_kinds = _BYTE_KINDS[data[1:]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & (right_kinds != _MAYBE_SPACE)
    is_boundary[offsets - 1] = False
    is_boundary[1:-1] |= (left_kinds == _LETTER) & (right_kinds == _SIGN)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return unflatten_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_chunks(vocabulary: Vocabulary, chunks: pa.Array) -> pa.Array:
    """Return each chunk's token ids. Most chunks are single words and skip ``SPLIT_PATTERN``."""
    is_word = pc.match_substring_regex(chunks, r"\A ?\pL+\z").to_numpy(
        zero_copy_only=False
    )
    words = chunks.filter(is_word)
    other_chunks = chunks.filter(~is_word).to_pylist()
    split_chunks = pa.array(
        map(regex.compile(SPLIT_PATTERN).findall, other_chunks),
        pa.list_(pa.large_string()),
    )
    pre_tokens = pa.concat_arrays([words, split_chunks.values]).dictionary_encode()
    chunk_offsets = np.append(
        np.arange(len(words)), len(words) + split_chunks.offsets.to_numpy()
    )
    ids = _apply_merges(vocabulary, pre_tokens.dictionary.view(pa.large_binary()))
    inverse_order = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return _concat_parts(ids.take(pre_tokens.indices), chunk_offsets).take(
        inverse_order
    )


def _concat_parts(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = flatten_bytes(parts)
    return unflatten_bytes(data, offsets[group_offsets])


def _apply_merges(vocabulary: Vocabulary, pre_tokens: pa.Array) -> pa.Array:
    """Return each pre-token's ids. An exact vocabulary match takes precedence over the merges."""
    symbols = _LinkedSymbols(vocabulary, *flatten_bytes(pre_tokens)).merged()
    sentinel_indices = np.flatnonzero(symbols == vocabulary.size)
    ids = np.delete(symbols, sentinel_indices).astype(ID_TYPE)
    merged_ids = unflatten_bytes(
        ids, (sentinel_indices - np.arange(len(sentinel_indices))) * ID_TYPE.itemsize
    )
    all_ids = np.arange(vocabulary.size + 1, dtype=ID_TYPE)
    single_token_ids = unflatten_bytes(all_ids, all_ids * ID_TYPE.itemsize)
    return pc.coalesce(
        single_token_ids.take(pc.index_in(pre_tokens, vocabulary.tokens)), merged_ids
    )


class _LinkedSymbols:
    """A doubly linked list of symbols, with pre-tokens delimited by sentinels that never merge.

    ``ranks[i]`` is the current rank of the pair starting at ``i``. The queue uses lazy deletion:
    an entry that no longer matches ``ranks`` is stale and is skipped.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray):
        self.vocabulary = vocabulary
        sentinel = vocabulary.size
        id_dtype = vocabulary.byte_ids.dtype
        ranks = vocabulary.byte_pair_ranks[data, np.roll(data, -1)]
        ranks[offsets[1:] - 1] = sentinel
        ranks = np.insert(ranks, offsets, sentinel)
        positions = np.arange(len(ranks), dtype=np.int32)
        self.queue = RankQueue(vocabulary.size)
        for start in range(0, len(ranks), _SUB_BATCH_BYTES):
            self.queue.push(
                ranks[start : start + _SUB_BATCH_BYTES],
                positions[start : start + _SUB_BATCH_BYTES],
            )

        # Store each node's fields contiguously so that a merge touches few cache lines.
        fields = {
            "symbol": id_dtype,
            "rank": id_dtype,
            "previous": np.int32,
            "next": np.int32,
        }
        nodes = np.empty(len(ranks), np.dtype(list(fields.items()), align=True))
        self.symbols, self.ranks, self.previous, self.next = (
            nodes[name] for name in fields
        )
        self.symbols[:], self.ranks[:] = (
            np.insert(vocabulary.byte_ids[data], offsets, sentinel),
            ranks,
        )
        self.previous[:], self.next[:] = positions - 1, positions + 1
        self.blank = np.full(sentinel + 1, sentinel, id_dtype)

    def merged(self) -> np.ndarray:
        """Apply merges until no mergeable pair is left, and return the remaining symbols."""
        while self.queue:
            rank, positions = self.queue.pop()
            valid_positions = positions[self.ranks[positions] == rank]
            if len(valid_positions):
                self._merge(rank, np.sort(valid_positions).astype(np.intp))
        return self.symbols[self.next != _UNLINKED]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        """Merge the pairs at ``positions``, matching a sequential left-to-right merge."""
        left = self._without_overlaps(positions)
        right = self.next[left].astype(np.intp)
        before = self.previous[left].astype(np.intp)
        after = self.next[right].astype(np.intp)
        symbols_before = self.symbols[before]
        adjacent_merges = np.flatnonzero(before[1:] == right[:-1]) + 1
        before[adjacent_merges], symbols_before[adjacent_merges] = (
            left[adjacent_merges - 1],
            rank,
        )
        ranks_before = self.vocabulary.before.ranks_with(
            rank, symbols_before, self.blank
        )
        ranks_after = self.vocabulary.after.ranks_with(
            rank, self.symbols[after], self.blank
        )

        # If a merge creates a lower-ranked pair, that pair has priority: defer merges to its right.
        lower_rank_indices = np.flatnonzero(
            np.minimum(ranks_before, ranks_after) < rank
        )
        to_merge = slice(lower_rank_indices[0] + 1 if len(lower_rank_indices) else None)
        left = left[to_merge]
        right = right[to_merge]
        before = before[to_merge]
        after = after[to_merge]
        self.symbols[left], self.next[left], self.previous[after] = rank, after, left
        self.next[right], self.ranks[right] = _UNLINKED, self.vocabulary.size
        self.ranks[left] = ranks_after[to_merge]
        self.ranks[before] = ranks_before[to_merge]

        deferred = positions[positions.searchsorted(after[-1]) :]
        to_enqueue = np.concatenate(
            [before[:1], before[1:][before[1:] != left[:-1]], left, deferred]
        )
        self.queue.push(self.ranks[to_enqueue], to_enqueue.astype(np.int32))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs, keeping every other pair in a run of identical symbols."""
        overlaps = self.next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]
