"""Tests for the rank queue and BPE encoder, using tiktoken and tokenizers as references."""

import base64
import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import fetch_sql_rows
from trackpulse.llm import bpe, queries
from trackpulse.llm.batches import regrouped
from trackpulse.llm.rank_queue import RankQueue
from trackpulse.llm.vocabulary import Vocabulary

WHITESPACE_CHARS = " \n\t\u00a0\u2028\u3000\u0085\x1c"
EDGE_CASE_TEXT_STRATEGY = st.text(
    WHITESPACE_CHARS + "'stremvldaA1٣.é€«あ😀\u0301", max_size=30
)


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_to_id_lists(vocabulary, texts):
    encoded = bpe.encode_texts(vocabulary, pa.array(texts, pa.string()))
    return [np.frombuffer(ids, bpe.ID_TYPE).tolist() for ids in encoded.to_pylist()]


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_ranks_file(tokenizer_dir / queries.MULTILINGUAL_RANKS)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(
        bytes.split,
        (tokenizer_dir / queries.MULTILINGUAL_RANKS).read_bytes().splitlines(),
    )
    encoding = make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_rank_queue_pops_lowest_rank_across_all_levels():
    rng = np.random.default_rng(0)
    queue = RankQueue(300_000)
    pending = {}
    for step in range(200):
        ranks = rng.choice(
            [0, 63, 64, 4095, 4096, 299_999, *rng.integers(0, 300_000, 6)], 5
        )
        queue.push(np.append(ranks, 300_000), np.full(6, step))
        for rank in ranks:
            pending.setdefault(rank, []).append(step)
        for _ in range(3 if step < 199 else len(pending)):
            if pending:
                rank, positions = queue.pop()
                assert (rank, sorted(positions)) == (
                    min(pending),
                    pending.pop(min(pending)),
                )
    assert not queue


def test_rebatching_preserves_rows_and_order():
    texts = [None, "a" * 500, *["bc"] * 50, "", "d" * 90]
    source = pa.record_batch({"text": texts})
    batches = list(
        regrouped([source[:0], source[:7], source[7:9], source[9:]], "text", 100)
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert [len(batch) for batch in batches] == [2, 10, 10, 10, 10, 10, 2]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.none(), min_size=1, max_size=6))
def test_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_to_id_lists(vocabulary, texts) == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(12))
def test_encoding_with_random_merge_ranks_matches_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token)
        for length in (2, 3, 4, 5)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(tokens, 45)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=rng.randrange(60))) for _ in range(40)]
    assert encode_to_id_lists(Vocabulary.of(ranks), texts) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_very_long_pre_tokens(vocabulary, expected_ids):
    texts = [
        "a" * 30_001,
        " " * 20_000 + "x",
        "9" * 20_000,
        generate_text(1, 4_000).replace(" ", ""),
    ]
    assert encode_to_id_lists(vocabulary, texts) == list(map(expected_ids, texts))
    large_input = pa.array([texts[-1] * 100])
    assert bpe.decode_ids(
        vocabulary, bpe.encode_texts(vocabulary, large_input)
    ) == large_input.cast(pa.binary())


def test_tokenizer_file_encoding_matches_tokenizers_library(tokenizer_dir):
    path = tokenizer_dir / queries.PACKING_TOKENIZER
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(2, 500, line_words=9),
        bpe.__doc__,
        "=" * 999,
    ]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_to_id_lists(Vocabulary.from_tokenizer_file(path), texts) == [
        encoding.ids for encoding in expected
    ]
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        Vocabulary.from_tokenizer_file(tokenizer_dir / "word_bpe_49k.json")


@pytest.mark.parametrize("ids", [b"\x01\x00\x00", b"\xff\xff\xff\xff"])
def test_decode_rejects_invalid_token_ids(vocabulary, ids):
    with pytest.raises(ValueError):
        bpe.decode_ids(vocabulary, pa.array([ids]))


def test_edge_case_rows_round_trip(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS) - 1), None, 7, 7]
    docs = with_conflicting_columns(documents(spark, texts, doc_ids), "ids", "decoded")
    decoded_df = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).select(
        "doc_id", "decoded"
    )
    assert decoded_df.collect() == [
        (doc_id, (text or "").encode()) for doc_id, text in zip(doc_ids, texts)
    ]
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
    null_ids_df = spark.sql("SELECT 1 AS doc_id, CAST(NULL AS binary) AS ids")
    assert bpe.decode(null_ids_df, vocabulary).collect() == [(1, None, b"")]


def test_sample_documents(spark, sample_dir, expected_ids):
    expected = []
    for row in fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id"):
        ids = np.array(expected_ids(row["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, row["text"].encode())
        ]
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.encode_and_decode(spark, sample_dir).collect()) == expected
