"""Reconstruct conversation threads from emails or posts using only their quoted text.

Each message is parsed into unquoted text and quoted passages at any depth. Both are hashed after
normalising case, whitespace and line wrapping. A quoted passage is joined to the latest earlier
message that contains it unquoted and also matches its nested quotes, falling back to the latest
that contains it unquoted. A message's parent is the one it quotes most at the shallowest depth.
There is no pairwise comparison of messages, so very common passages cost no more than rare ones.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    inline,
    make_valid_utf8,
    max_by,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trackpulse.llm.rows import assign_row_numbers, unpack_row
from trackpulse.operators.timelines import as_of_join
from trackpulse.session import materialize

# Match the ">" prefix of a quoted line and the end of an attribution line ("... wrote:").
QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")
ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|escribió|a écrit|schrieb[^:]{0,80}) ?:\s*$"
)

_PARSED_SCHEMA = "text string, clues array<struct<depth: int, passage: long, length: long, digest: long>>"


def parse(message: str | None) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and the (depth, digest, length) of each distinct passage.

    Passages are both paragraphs, which still match after rewrapping, and individual lines, which
    still match after a quote is trimmed. Depth 0 is unquoted text. Attribution lines are excluded.
    """
    lines = _lines_by_depth(message or "")
    passages = set()
    for (depth, is_blank), run in groupby(
        lines, lambda line: (line[0], not line[1].strip())
    ):
        if not is_blank:
            paragraph = [" ".join(text.casefold().split()) for _, text in run]
            for passage in {*paragraph, " ".join(paragraph)}:
                passages.add((depth, _digest(passage), len(passage)))
    return "\n\n".join(_extract_unquoted_blocks(lines)), sorted(passages)


def reconstruct_conversations(messages: DataFrame) -> DataFrame:
    """Strip quotes from each message's ``text`` and add its position in a conversation.

    Requires ``message_id`` and ``sent`` columns of any sortable type. Adds ``conversation_id`` (the
    root message's id), ``parent_id``, reply ``depth`` and ``turn``, overwriting columns with the
    same names. Turns are consecutive from 0, ordered by depth and then time, so every reply follows
    its parent.

    A message that quotes no earlier message starts a new conversation. This includes messages with
    null or empty text, whose output text is empty. Null timestamps sort first, and ties are broken
    by id. Duplicate rows are treated as separate messages.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_PARSED_SCHEMA))

    @arrow_udf(_PARSED_SCHEMA)
    def parse_messages(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_parse_with_match_keys(text.as_py()) for text in texts),
            arrow_type,
            size=len(texts),
        )

    parsed_df = materialize(
        messages.select(struct("*").alias("row"))
        .withColumn("parts", parse_messages(make_valid_utf8("row.text")))
        .withColumn("text_hash", xxhash64("row.text"))
        .withColumn("row", col("row").withField("text", col("parts.text")))
        .select("row", "text_hash", "parts.clues")
    )
    time_ordered_df, _ = assign_row_numbers(
        parsed_df, [*map(col, ["row.sent", "row.message_id", "text_hash"])]
    )
    numbered_df = time_ordered_df.select("number", "row.row", "row.clues")

    def build_id_lookup(number_column: str, id_column: str) -> DataFrame:
        return numbered_df.select(
            col("number").alias(number_column), col("row.message_id").alias(id_column)
        )

    positions_df = (
        _with_turn_numbers(
            _with_root_and_depth(
                numbered_df.select("number").join(
                    _find_parents(numbered_df), "number", "left"
                )
            )
        )
        .join(build_id_lookup("root", "conversation_id"), "root")
        .join(build_id_lookup("parent", "parent_id"), "parent", "left")
    )
    added_columns = {
        name: col(name) for name in ("conversation_id", "turn", "depth", "parent_id")
    }
    return unpack_row(numbered_df.join(positions_df, "number"), **added_columns)


def build_transcripts(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Collect turns into ``messages`` of ``role`` and ``content``, splitting long chats into parts."""
    message = struct("turn", "role", col("text").alias("content"))
    sorted_messages = transform(
        sort_array(collect_list(message)), lambda m: m.dropFields("turn")
    )
    part = floor(col("turn") / turns_per_part).alias("part")
    return turns.groupBy("conversation_id", part).agg(sorted_messages.alias("messages"))


def _digest(*parts: object) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(map(str, parts)).encode()) - (1 << 63)


def _parse_with_match_keys(
    message: str | None,
) -> tuple[str, list[tuple[int, int, int, int]]]:
    """Like ``parse``, but emit each passage once per join key that can identify its source message.

    The keys hash the passage alone, and combined with the full text of the next quote level. The
    full text at each depth is also a passage, weighted above the sum of its parts and paired with
    every deeper passage. A key therefore still matches if either level is trimmed, and the number
    of pairs is at most twice the number of quote markers.
    """
    text, passages = parse(message)
    words_by_depth = defaultdict(list)
    passages_by_depth = defaultdict(dict)
    for depth, line in _lines_by_depth(message or ""):
        words_by_depth[depth] += line.casefold().split()
    for depth, digest, length in passages:
        passages_by_depth[depth][digest] = length
    level_digests = {
        depth: _digest(" ".join(words_by_depth[depth])) for depth in passages_by_depth
    }

    match_keys = set()
    depths = sorted(passages_by_depth)
    for i, depth in enumerate(depths):
        level_digest, nested_depths = level_digests[depth], depths[i + 1 :]
        parts_length = sum(
            length
            for digest, length in passages_by_depth[depth].items()
            if digest != level_digest
        )
        lengths = {level_digest: parts_length + 1} | passages_by_depth[depth]
        pairs = [
            (digest, nested_depth, level_digests[nested_depth])
            for nested_depth in nested_depths[:1]
            for digest in lengths
        ]
        pairs += [
            (level_digest, nested_depth, digest)
            for nested_depth in nested_depths
            for digest in passages_by_depth[nested_depth]
        ]
        match_keys.update(
            (depth, digest, length, digest) for digest, length in lengths.items()
        )
        match_keys.update(
            (
                depth,
                digest,
                lengths[digest],
                _digest(digest, nested_depth - depth, nested_digest),
            )
            for digest, nested_depth, nested_digest in pairs
        )
    return text, sorted(match_keys)


def _lines_by_depth(message: str) -> list[tuple[int, str]]:
    lines, next_depth = [], 0
    for line in reversed(re.split(r"\r?\n", message)):
        prefix = QUOTE_PREFIX_PATTERN.match(line).group()
        depth = prefix.count(">")
        text = line[len(prefix) :]
        if not (next_depth > depth and ATTRIBUTION_PATTERN.search(text)):
            lines.append((depth, text))
        if text.strip():
            next_depth = depth
    return lines[::-1]


def _extract_unquoted_blocks(lines: list[tuple[int, str]]) -> Iterator[str]:
    for depth, run in groupby(lines, lambda line: line[0]):
        if (
            depth == 0
            and (block := "\n".join(text for _, text in run).strip("\n")).strip()
        ):
            yield block


def _find_parents(numbered_df: DataFrame) -> DataFrame:
    """Find the ``parent`` of each message ``number`` quoting an earlier one; ties go to the latest.

    Each match key resolves to the latest earlier message with that key. The earliest of a passage's
    candidates is its source, because every later candidate lacks the key that matched the earliest.
    """
    match_keys_df = numbered_df.select("number", inline("clues"))
    unquoted_df = match_keys_df.where("depth = 0").selectExpr(
        "digest", "number AS epoch", "number AS value"
    )
    quoted_df = match_keys_df.where("depth > 0").withColumn("epoch", col("number") - 1)
    candidates_df = (
        as_of_join(quoted_df, unquoted_df, "digest")
        .where("reading is not null")
        .repartition("number")
        .groupBy("number", "depth", "passage", "length")
        .agg(F.min("reading.value").alias("parent"))
        .groupBy("number", "depth", "parent")
        .agg(F.sum("length").alias("length"))
    )
    best_parent = max_by("parent", struct(-col("depth"), "length", "parent"))
    return candidates_df.groupBy("number").agg(best_parent.alias("parent"))


def _with_root_and_depth(parents_df: DataFrame) -> DataFrame:
    """Add each message's ``root`` and ``depth`` by pointer jumping, doubling the hops each round."""
    paths_df = materialize(
        parents_df.select(
            "number",
            "parent",
            coalesce("parent", "number").alias("root"),
            col("parent").isNotNull().cast("long").alias("depth"),
            col("parent").isNull().alias("arrived"),
        )
    )
    while not (unresolved_df := paths_df.where("not arrived")).isEmpty():
        ancestors_df = paths_df.select(
            col("number").alias("root"),
            struct("root", "depth", "arrived").alias("above"),
        )
        extended_df = unresolved_df.join(ancestors_df, "root").selectExpr(
            "number", "parent", "above.root", "depth + above.depth", "above.arrived"
        )
        paths_df = materialize(paths_df.where("arrived").union(extended_df))
    return paths_df.drop("arrived")


def _with_turn_numbers(threads_df: DataFrame) -> DataFrame:
    """Derive ``turn`` from global row numbers, so no conversation has to fit in a single task."""
    numbered_df, _ = assign_row_numbers(
        threads_df, [col("root"), col("depth"), col("number")]
    )
    positions_df = unpack_row(numbered_df, place=col("number"))
    root_positions_df = positions_df.where("depth = 0").select(
        "root", col("place").alias("opening")
    )
    return positions_df.join(root_positions_df, "root").withColumn(
        "turn", col("place") - col("opening")
    )
