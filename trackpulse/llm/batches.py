"""NumPy views of the Arrow batches of text that tasks receive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CACHE_BLOCK_SIZE = 1 << 15


def regrouped(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of ``column``. No value is cut."""
    held, held_bytes = [], 0
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        ends = held_bytes + np.cumsum(lengths + 8)
        start = 0
        while (stop := np.searchsorted(ends, size) + 1) <= len(batch):
            yield pa.concat_batches([*held, batch[start:stop]])
            held, start = [], stop
            ends -= ends[stop - 1]
        held.append(batch[start:])
        held_bytes = ends[-1]
    if held_bytes:
        yield pa.concat_batches(held)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings end to end, and the offsets that bound each. A null is empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``; it copies nothing."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits scrambled one to one, by the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    for start in range(0, len(values), _CACHE_BLOCK_SIZE):
        part = values[start : start + _CACHE_BLOCK_SIZE]
        part += 0x9E3779B97F4A7C15
        part ^= part >> 30
        part *= 0xBF58476D1CE4E5B9
        part ^= part >> 27
        part *= 0x94D049BB133111EB
        part ^= part >> 31
    return values


@dataclass(frozen=True)
class WordBatch:
    """The words of some texts, end to end. Words are separated by ASCII white space.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and has the
    words from ``bounds[t]`` up to ``bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split ``texts``; a null has no words."""
        data, offsets = flatten_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues = np.zeros(len(data) + 1, bool)
        continues[1:-1] = in_word[:-1] & in_word[1:]
        continues[offsets] = False
        starts = np.flatnonzero(in_word & ~continues[:-1])
        ends = np.flatnonzero(in_word & ~continues[1:]) + 1
        return cls(
            data, offsets, in_word, starts, ends, np.searchsorted(starts, offsets)
        )

    def hashed(
        self, normalise: Callable[[pa.Array], pa.Array]
    ) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each different spelling once normalised, and which spelling each word has."""
        words = unflatten_bytes(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = words.dictionary_encode()
        spellings = normalise(encoded.dictionary.view(pa.large_string())).view(
            pa.large_binary()
        )
        hashes = map(xxhash.xxh3_64_intdigest, spellings.to_numpy(zero_copy_only=False))
        return (
            np.fromiter(hashes, np.uint64, len(spellings)),
            encoded.indices.to_numpy(),
        )
