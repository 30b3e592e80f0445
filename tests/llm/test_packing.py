"""Test that packing keeps each token exactly once, respects size classes and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_dicts, fetch_sql_rows
from trackpulse.llm import packing, queries
from trackpulse.llm.packing import HarmonicPackingPolicy
from trackpulse.sources.inputs import create_small_dataframe

EOS_ID = 1


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def make_encoded_df(spark, docs):
    rows = [
        (doc_id, None if ids is None else ids_to_bytes(ids)) for doc_id, ids in docs
    ]
    return create_small_dataframe(spark, rows, "doc_id bigint, ids binary")


def check_contiguous_lengths(pieces, group_key, offset_key):
    """Assert that each group's pieces are contiguous from 0 and return the total length per group."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece[offset_key]):
        assert (
            piece[offset_key] == end_offsets[piece[group_key]] and piece["length"] > 0
        )
        end_offsets[piece[group_key]] += piece["length"]
    return end_offsets


@pytest.mark.parametrize(
    "rule",
    [
        HarmonicPackingPolicy(64, 6),
        HarmonicPackingPolicy(64, 6, 1),
        HarmonicPackingPolicy(1),
        HarmonicPackingPolicy(9, 1),
    ],
)
def test_packs_each_token_once_and_respects_size_classes(spark, rule):
    rng = random.Random(0)
    lengths = [0, 62, 63, 64, 127, 3_000, *(rng.randrange(90) for _ in range(150))]
    docs = [
        (i, rng.choices(range(2**32), k=length)) for i, length in enumerate(lengths)
    ]
    rows = collect_dicts(
        packing.pieces(
            packing.pack(make_encoded_df(spark, docs).repartition(3), EOS_ID, rule)
        )
    )

    assert (
        max(check_contiguous_lengths(rows, "sequence_id", "offset").values())
        <= rule.capacity
    )
    assert check_contiguous_lengths(rows, "doc_id", "start") == {
        row["doc_id"]: row["doc_tokens"] for row in rows
    }
    restored = defaultdict(bytes)
    bins = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["start"]):
        restored[row["doc_id"]] += row["ids"]
        bins[row["sequence_id"], row["size_class"]].append(
            rule.size_class(row["length"])
        )
    assert restored == {doc_id: ids_to_bytes([*ids, EOS_ID]) for doc_id, ids in docs}
    for (_, size_class), piece_classes in bins.items():
        assert size_class is None or set(piece_classes) == {size_class}
        assert size_class in (None, rule.classes, len(piece_classes))


def test_unlimited_slack_splits_only_documents_over_capacity():
    assert list(HarmonicPackingPolicy(max_slack=1).cuts(2048 + 1500)) == [
        (0, 2048),
        (2048, 1500),
    ]
    assert list(HarmonicPackingPolicy().cuts(1500)) == [
        (0, 1024),
        (1024, 409),
        (1433, 67),
    ]


def test_edge_case_rows_are_packed_and_padded(spark):
    docs = make_encoded_df(
        spark, [(None, [5]), (1, None), (2, []), (3, [6]), (3, [6])]
    ).coalesce(1)
    sequences_df = packing.pack(
        with_conflicting_columns(docs, "pieces"), EOS_ID, HarmonicPackingPolicy(10, 2)
    )
    assert sequences_df.select(
        "pieces.doc_id", packing.padded_ids(9, 10)
    ).collect() == [
        (
            [None, 3, 3, 1, 2],
            ids_to_bytes([5, EOS_ID, 6, EOS_ID, 6, EOS_ID, EOS_ID, EOS_ID, 9, 9]),
        )
    ]
    assert packing.pack(make_encoded_df(spark, []), EOS_ID).collect() == []


def test_sample_documents(spark, sample_dir, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    docs = fetch_sql_rows(sample_dir, "FROM documents")
    encodings = tokenizer.encode_batch(
        [row["text"] for row in docs], add_special_tokens=False
    )
    ids_by_doc = {
        row["doc_id"]: [*encoding.ids, EOS_ID] for row, encoding in zip(docs, encodings)
    }

    rows = collect_dicts(queries.pack_documents(spark, sample_dir))
    assert check_contiguous_lengths(rows, "doc_id", "start") == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    for row in rows:
        piece_ids = ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        assert row["ids_crc32"] == zlib.crc32(ids_to_bytes(piece_ids))
    sequence_lengths = check_contiguous_lengths(rows, "sequence_id", "offset")
    assert max(
        sequence_lengths.values()
    ) <= 2048 and sequence_lengths.total() > 0.98 * 2048 * len(sequence_lengths)
