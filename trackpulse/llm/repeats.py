"""Deduplicate lines, paragraphs and passages across a corpus, keeping the first occurrence.

Texts are split into units, which are hashed ignoring case and whitespace. Units are grouped by
digest across the whole corpus. The lowest-ranked occurrence is kept, and the others are removed
using their offsets in the original text.

A passage pasted into the middle of a line changes that line's digest. To detect it anyway, every
fixed-length sliding window of words is also a unit. A coarse pass groups windows by stretch (see
``text_units``), which resolves unique text and the interior of duplicated passages. Only partially
matching stretches, such as at the ends of a pasted passage, are then regrouped window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    dense_rank,
    first,
    get,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trackpulse.llm import text_units
from trackpulse.llm.batches import WordBatch, regrouped, find_run_starts
from trackpulse.llm.hash_arrays import row_hashes
from trackpulse.llm.rows import DOCUMENT_KEY, with_document_key, unpack_row
from trackpulse.session import materialize

UnitSplitter = Callable[[WordBatch, np.ndarray], text_units.UnitSpans]

_UNITS_SCHEMA = (
    "rank long, text_hash long, digest long, variant long, start int, end int, "
    "is_repeat boolean, is_contested boolean, may_be_chance boolean"
)
_EDITED_SCHEMA = "text string, removed array<struct<start: int, end: int>>"
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class DedupConfig:
    """Settings that define what counts as a duplicate.

    Units are lines, or blocks separated by blank lines if ``paragraphs`` is set. Units shorter than
    ``min_bytes`` after whitespace normalization, like "Yes.", can recur by chance and are kept if
    they occur at most ``chance_occurrences`` times in the corpus. More frequent ones are treated as
    boilerplate: as with longer units, only the first occurrence is kept.

    A word is also removed if it falls in a window of ``passage_words`` words that occurred earlier,
    ignoring line breaks. Duplicate passages of at least that length are therefore removed in full,
    and shorter ones are kept. Set it to None to remove only whole lines or paragraphs.
    """

    paragraphs: bool = False
    min_bytes: int = 20
    passage_words: int | None = 50
    chance_occurrences: int = 6

    def __post_init__(self) -> None:
        if self.passage_words is not None and self.passage_words < 1:
            raise ValueError("A passage needs at least one word.")


def remove_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return every row of ``docs`` with duplicate spans removed from ``text``.

    Adds ``removed``, the ``[start, end)`` spans as code point offsets into the original text, and
    ``removed_chars``, their total length. Existing columns with those names are replaced. Each unit
    is kept at its first occurrence in the lowest ``doc_id``, with null ids last. Rows with the same
    id and text are treated as one document and get the same edits. Null text stays null, and text
    consisting entirely of duplicates becomes empty.
    """
    edited_df = _apply_span_removals(docs, config)
    return unpack_row(
        edited_df,
        removed=col("edit.removed"),
        removed_chars=aggregate(
            "edit.removed",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )


def deduplicate_text(docs: DataFrame, config: DedupConfig = DedupConfig()) -> DataFrame:
    """Like ``remove_duplicate_spans``, but add no columns and update ``n_chars`` if present."""
    edited_df = _apply_span_removals(docs, config)
    if "n_chars" in docs.columns:
        length = F.length("edit.text").cast(docs.schema["n_chars"].dataType)
        edited_df = edited_df.withColumn(
            "row", col("row").withField("n_chars", coalesce(length, "row.n_chars"))
        )
    return unpack_row(edited_df)


def find_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return the duplicate span ``starts`` and ``ends`` for each ``DOCUMENT_KEY`` that has any."""
    keyed_df = with_document_key(docs)
    texts = keyed_df.select(*DOCUMENT_KEY, make_valid_utf8("row.text").alias("text"))
    full_text_df = texts.withColumn("origin", lit(0))
    split_lines = partial(
        text_units.lines, paragraphs=config.paragraphs, min_bytes=config.min_bytes
    )
    find_candidates = partial(
        _find_duplicate_candidates, chance=config.chance_occurrences
    )
    if config.passage_words is None:
        return _merge_overlapping_spans(find_candidates(full_text_df, [split_lines]))

    split_stretches = partial(text_units.stretches, length=config.passage_words)
    split_windows = partial(text_units.windows, length=config.passage_words)
    coarse_df = materialize(
        find_candidates(full_text_df, [split_lines, split_stretches])
    )
    unresolved_df = keyed_df.join(
        materialize(_merge_overlapping_spans(coarse_df.where("not is_repeat"))),
        DOCUMENT_KEY,
    )
    # The lambda prevents column pruning of ``row``, so the join in ``_apply_span_removals`` reuses
    # this join's shuffle.
    text = transform(array("row"), lambda row: make_valid_utf8(row["text"]))[0]
    fine_df = find_candidates(
        unresolved_df.withColumn("text", text).drop("row"),
        [split_windows],
        _extract_span_texts,
    )
    return _merge_overlapping_spans(coarse_df.where("is_repeat").union(fine_df))


def _find_duplicate_candidates(
    texts: DataFrame,
    cutters: Sequence[UnitSplitter],
    read: Callable = iter,
    *,
    chance: int,
) -> DataFrame:
    """Return the units that duplicate an earlier one or whose digest has multiple variants.

    Each batch is deduplicated locally and emits each digest once. This limits skew: a line found in
    a third of all documents adds only one row per batch to its group. Only digests and offsets are
    shuffled.

    A short line is a duplicate only if it occurs more than ``chance`` times. A batch with too few
    occurrences to decide emits them all, and distinct occurrences are counted after the shuffle.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(read(batches), "text", _BATCH_BYTES):
            yield _hash_units(batch, cutters, chance)

    ordered_window = Window.partitionBy("digest").orderBy(*DOCUMENT_KEY, "start")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrence_rank = dense_rank().over(ordered_window)
    matches_first = col("variant") == first("variant").over(full_window)
    has_variants = F.min("variant").over(full_window) != F.max("variant").over(
        full_window
    )
    global_flags = {
        "is_repeat": col("is_repeat") | (occurrence_rank > 1) & matches_first,
        "is_contested": F.max("is_contested").over(full_window) | has_variants,
        "may_be_chance": F.min("may_be_chance").over(full_window)
        & (occurrence_rank <= chance),
    }
    return (
        texts.mapInArrow(hash_batches, _UNITS_SCHEMA)
        .withColumns(global_flags)
        .where("is_repeat or is_contested")
        .withColumn("is_chance", F.min("may_be_chance").over(full_window))
        .where("not is_chance")
        .select(*DOCUMENT_KEY, "start", "end", "is_repeat")
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping spans into sorted ``starts`` and ``ends`` arrays.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous
    end. Grouping by a struct forces a new shuffle for a later join, so Spark can split skewed keys.
    """
    by_start = col("by_start")
    by_end = col("by_end")
    starts = F.filter(
        by_start, lambda start, i: (i == 0) | (start > get(by_end, i - 1))
    )
    ends = F.filter(
        by_end, lambda end, i: coalesce(end < get(by_start, i + 1), lit(True))
    )
    return (
        spans_df.groupBy(struct(*DOCUMENT_KEY).alias("key"))
        .agg(collect_set(struct("start", "end")).alias("spans"))
        .withColumns(
            {"by_start": sort_array("spans.start"), "by_end": sort_array("spans.end")}
        )
        .select("key.*", starts.alias("starts"), ends.alias("ends"))
    )


def _apply_span_removals(docs: DataFrame, config: DedupConfig) -> DataFrame:
    """Return each ``row`` with updated text, plus an ``edit`` whose text is null if unchanged."""
    arrow_type = to_arrow_type(StructType.fromDDL(_EDITED_SCHEMA))

    @arrow_udf(_EDITED_SCHEMA)
    def remove_spans_udf(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans, texts.to_pylist(), starts.to_pylist(), ends.to_pylist()),
            arrow_type,
        )

    joined_df = with_document_key(docs).join(
        find_duplicate_spans(docs, config), DOCUMENT_KEY, "left"
    )
    text_to_edit = when(col("starts").isNotNull(), make_valid_utf8("row.text"))
    return joined_df.withColumn(
        "edit", remove_spans_udf(text_to_edit, "starts", "ends")
    ).withColumn("row", col("row").withField("text", coalesce("edit.text", "row.text")))


def _extract_span_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text into one row per span, with its substring and start offset (``origin``)."""
    for batch in batches:
        docs = zip(*(batch[name].to_pylist() for name in ("text", "starts", "ends")))
        texts = [
            text[start:end]
            for text, starts, ends in docs
            for start, end in zip(starts, ends)
        ]
        yield (
            batch.select(DOCUMENT_KEY)
            .take(pc.list_parent_indices(batch["starts"]))
            .append_column("text", pa.array(texts, pa.large_string()))
            .append_column("origin", batch["starts"].flatten())
        )


def _hash_units(
    batch: pa.RecordBatch, cutters: Sequence[UnitSplitter], chance: int
) -> pa.RecordBatch:
    """Split a batch's distinct texts into hashed units, returned as ``_UNITS_SCHEMA`` rows."""
    key_columns = [batch[name].to_numpy() for name in (*DOCUMENT_KEY, "origin")]
    order = np.lexsort(key_columns[::-1])
    order = order[find_run_starts(row_hashes(key_columns)[order])]
    words = WordBatch.of(batch["text"].take(order))
    hashes, vocab_indices = words.hashed(pc.utf8_lower)
    hashes = hashes[vocab_indices]

    unit_spans = [splitter(words, hashes) for splitter in cutters]
    word_starts, word_stops, digests, variants, is_short = map(
        np.concatenate, zip(*unit_spans)
    )
    text_indices = np.searchsorted(words.bounds, word_starts, side="right") - 1
    ranks, text_hashes, origins = (
        column[order][text_indices] for column in key_columns
    )

    # Only each digest's first unit and short lines that still need a global count keep their
    # digest. The rest are salted with a unique digest, so they can go to any partition.
    is_seen, is_repeat, is_contested, is_rare = _flag_batch_duplicates(
        digests, variants, is_short, chance
    )
    is_resolved = is_seen & ~is_rare
    digests[is_resolved] = row_hashes(
        [column[is_resolved] for column in (digests, ranks, text_hashes, word_starts)]
    )

    continuation_byte_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_byte_offsets, byte_offsets)

    shifts = origins - to_char_offsets(words.offsets)[text_indices]
    return pa.record_batch(
        {
            "rank": ranks,
            "text_hash": text_hashes,
            "digest": digests.view(np.int64),
            "variant": variants.view(np.int64),
            "start": (to_char_offsets(words.starts[word_starts]) + shifts).astype(
                np.int32
            ),
            "end": (to_char_offsets(words.ends[word_stops - 1]) + shifts).astype(
                np.int32
            ),
            "is_repeat": is_repeat,
            "is_contested": is_contested,
            "may_be_chance": is_rare,
        }
    )


def _flag_batch_duplicates(
    digests: np.ndarray, variants: np.ndarray, is_short: np.ndarray, chance: int
) -> tuple[np.ndarray, ...]:
    """Return four per-unit masks: digest already seen, exact duplicate, has other variants, rare.

    A unit is rare if it occurs at most ``chance`` times in the batch and every occurrence is short.
    """
    _, first_indices, group_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    distinct_indices = np.unique(digests + variants, return_index=True)[1]
    is_seen, is_repeat = np.ones((2, len(digests)), bool)
    is_seen[first_indices] = is_repeat[distinct_indices] = False
    is_rare = np.bincount(group_ids) <= chance
    is_rare[group_ids[~is_short]] = False
    return (
        is_seen,
        is_repeat,
        np.bincount(group_ids[distinct_indices])[group_ids] > 1,
        is_rare[group_ids],
    )


def _remove_spans(
    text: str | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    """Remove the spans from ``text`` and return the new text and the spans actually removed.

    Spans separated only by whitespace are merged. Each is extended over the whitespace on the side
    with fewer line breaks, which preserves the line and paragraph structure of the remaining text.
    """
    if text is None:
        return None, []
    spans = []
    for start, end in zip(starts, ends):
        if spans and not text[spans[-1][1] : start].strip():
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([start, end])
    removed = [_extend_over_whitespace(text, start, end) for start, end in spans]
    bounds = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
        removed,
    )


def _extend_over_whitespace(text: str, start: int, end: int) -> tuple[int, int]:
    extended_start, extended_end = start, end
    while extended_start > 0 and text[extended_start - 1].isspace():
        extended_start -= 1
    while extended_end < len(text) and text[extended_end].isspace():
        extended_end += 1
    if extended_start == 0 or extended_end == len(text):
        return extended_start, extended_end
    if text.count("\n", extended_start, start) < text.count("\n", end, extended_end):
        return extended_start, end
    return start, extended_end
