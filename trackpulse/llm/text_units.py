"""Split a batch of texts into the units ``repeats`` deduplicates: lines, windows and stretches.

A *window* is a fixed number of consecutive words, so one starts at nearly every word. Its *anchor*
is the shorter n-gram within it that has the minimum hash, as in winnowing (Schleimer, Wilkerson and
Aiken, 2003). Adjacent windows usually share an anchor, and together form a *stretch*. Identical
windows have identical anchors, so grouping stretches by anchor brings all duplicates together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from trackpulse.llm.batches import WordBatch, mixed, lengths_to_offsets, find_run_starts

_ROLLING_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 32


class UnitSpans(NamedTuple):
    """Units as half-open ranges of word indices, in text order.

    Units are equal if both digest and variant match. Stretches with the same digest but different
    variants share an anchor, and possibly some windows. All other units have variant zero. Only
    lines and paragraphs can be ``short``, meaning they may recur by chance.
    """

    firsts: np.ndarray
    stops: np.ndarray
    digests: np.ndarray
    variants: np.ndarray
    short: np.ndarray


def lines(
    words: WordBatch, hashes: np.ndarray, paragraphs: bool, min_bytes: int
) -> UnitSpans:
    """Split texts into lines, or into paragraphs if ``paragraphs`` is set.

    Units under ``min_bytes`` after whitespace normalization are flagged as short.
    """
    break_indices = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    if paragraphs:
        break_indices = break_indices[1:][break_indices[1:] == break_indices[:-1]]
    bounds = np.union1d(break_indices, words.bounds)
    starts, stops = bounds[:-1], bounds[1:]
    # Positions are 1-based so that a one-word line's digest does not collide with a one-word anchor.
    positions = np.arange(1, len(hashes) + 1) - np.repeat(starts, stops - starts)
    digests = np.add.reduceat(mixed(hashes + positions.view(np.uint64)), starts)
    sizes = np.diff(lengths_to_offsets(words.ends - words.starts + 1)[bounds]) - 1
    return UnitSpans(starts, stops, digests, np.zeros_like(digests), sizes < min_bytes)


def windows(words: WordBatch, hashes: np.ndarray, length: int) -> UnitSpans:
    """Return every sliding window of ``length`` words that lies within a single text."""
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    starts = np.flatnonzero(np.arange(len(hashes)) + length <= text_ends)
    digests = _rolling_digests(hashes, length)[starts]
    is_short = np.zeros(len(starts), bool)
    return UnitSpans(starts, starts + length, digests, np.zeros_like(digests), is_short)


def stretches(words: WordBatch, hashes: np.ndarray, length: int) -> UnitSpans:
    """Assign each window to exactly one stretch, whose variant is a digest of all its windows."""
    window_spans = windows(words, hashes, length)
    anchor_length = max(length // 3, 1)
    ngram_digests = _rolling_digests(hashes, anchor_length)
    anchors = _sliding_argmin(ngram_digests, length - anchor_length + 1)[
        window_spans.firsts
    ]
    first_windows = find_run_starts(anchors)
    last_windows = np.append(first_windows, len(anchors))[1:] - 1
    variants = np.add.reduceat(window_spans.digests, first_windows)
    digests = ngram_digests[anchors[first_windows]]
    return UnitSpans(
        window_spans.firsts[first_windows],
        window_spans.stops[last_windows],
        digests,
        variants,
        window_spans.short[first_windows],
    )


def _rolling_digests(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a bit-mixed polynomial rolling hash over each window of ``length`` hashes."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(hashes), base, np.uint64))

    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * compute_powers(_ROLLING_BASE), out=prefix_sums[1:])
    window_sums = prefix_sums[length:] - prefix_sums[:-length]
    return mixed(
        window_sums
        * compute_powers(pow(_ROLLING_BASE, -1, 1 << 64))[: len(window_sums)]
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return each sliding window's argmin, comparing high bits only; ties take the first index."""
    minima = values >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(values), dtype=np.uint64
    )
    covered = 1
    while step := min(covered, width - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & (1 << _POSITION_BITS) - 1).astype(np.intp)
