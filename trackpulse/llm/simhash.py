"""Detect near-duplicate documents using SimHash (Charikar, 2002) and pigeonring filtering.

Texts are scanned once to compute fingerprints, which are deduplicated before comparison.
Near-duplicate groups are the connected components of the resulting similarity graph.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, struct

from trackpulse.llm.pigeonring import (
    FINGERPRINT_BITS,
    PigeonringConfig,
    find_spanning_edges,
)
from trackpulse.llm.rows import DOCUMENT_KEY, with_document_key, unpack_row
from trackpulse.operators.graphs import find_connected_components
from trackpulse.session import materialize

SHINGLE_WORDS = 4
SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted_words)),
        repeat(SHINGLE_SEED),
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (as a long) and ``component_id`` for each row of ``docs``.

    ``component_id`` is the lowest ``doc_id`` in the connected component, or null if all its ids are
    null. Null and empty texts have fingerprint zero, which is matched like any other. Rows are
    matched on text alone, even if they share an id. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, config).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    config: PigeonringConfig = PigeonringConfig(),
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the lowest ``doc_id``, nulls last.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    duplicate_keys_df = materialize(
        _assign_components(docs, shingle_words, config)
        .groupBy(*DOCUMENT_KEY, (struct(*DOCUMENT_KEY) == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    keyed_df = with_document_key(docs)
    deduplicated_df = keyed_df.join(duplicate_keys_df, DOCUMENT_KEY, "left_anti")
    duplicate_leaders_df = duplicate_keys_df.filter("leads")
    if not duplicate_leaders_df.isEmpty():
        tied_df = keyed_df.join(
            materialize(duplicate_leaders_df), DOCUMENT_KEY, "left_semi"
        )
        deduplicated_df = deduplicated_df.union(tied_df.dropDuplicates(DOCUMENT_KEY))
    return unpack_row(deduplicated_df)


def _assign_components(
    docs: DataFrame, shingle_words: int, config: PigeonringConfig
) -> DataFrame:
    """Return each row's key, fingerprint, ``component_id`` and ``leader`` (its group's lowest key).

    Both sides of the joins are materialized, so Spark can split skewed partitions.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                fingerprint(text.as_py() or b"", shingle_words)
                for text in batch["text"]
            )
            signed = np.fromiter(fingerprints, np.uint64, len(batch)).view(np.int64)
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(signed)
            )

    texts = with_document_key(docs).select(
        *DOCUMENT_KEY,
        col("row.doc_id").cast("long").alias("doc_id"),
        col("row.text").cast("binary").alias("text"),
    )
    fingerprints_df = materialize(
        texts.mapInArrow(
            fingerprint_batches,
            "rank long, text_hash long, doc_id long, fingerprint long",
        )
    )
    distinct_df = materialize(fingerprints_df.select("fingerprint").distinct())
    edges_df = materialize(find_spanning_edges(distinct_df, config))
    components_df = materialize(
        find_connected_components(
            edges_df.select(array("low", "high").alias("members"))
        )
    )
    members_df = fingerprints_df.join(
        components_df.toDF("fingerprint", "group_id"), "fingerprint", "left"
    )
    members_df = members_df.withColumn("group_id", coalesce("group_id", "fingerprint"))
    leaders_df = members_df.groupBy("group_id").agg(
        F.min("doc_id").alias("component_id"),
        F.min(struct(*DOCUMENT_KEY)).alias("leader"),
        count("*").alias("size"),
    )
    return members_df.join(
        materialize(leaders_df.filter("size > 1")), "group_id", "left"
    ).withColumns(
        {
            "component_id": coalesce("component_id", "doc_id"),
            "leader": coalesce("leader", struct(*DOCUMENT_KEY)),
        }
    )
