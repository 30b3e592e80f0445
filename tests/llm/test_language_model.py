"""Tests for the language model and its array storage, using a pure-Python Kneser-Ney reference."""

import math
import pickle
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import fetch_sql_rows
from trackpulse.llm import language_model, mapped, queries, tallies
from trackpulse.llm.hash_arrays import ShardedHashTable, hash_to_shard

START, END = " start", " end"


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self.estimate(ngram_counts)
            for length, ngram_counts in self.counts.items()
        }
        self.totals = Counter()
        self.taken = defaultdict(float)
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.taken[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + words_of(text, lower=True) + [END]
        return zip(*(tokens[i:] for i in range(self.order)))

    @staticmethod
    def estimate(counts):
        n = Counter(counts.values())
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, *language_model.FALLBACK_DISCOUNTS]

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.counts[1]) + 1)
        )
        if not self.totals[ngram[:-1]]:
            return lower_order_prob
        count = self.counts[len(ngram)][ngram]
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.taken[ngram[:-1]] * lower_order_prob
        ) / self.totals[ngram[:-1]]

    def score(self, text):
        return sum(math.log10(self.chance(ngram)) for ngram in self.grams(text))


@cache
def chained(seed):
    """Generate synthetic text from a noisy second-order Markov chain."""
    rng, words = random.Random(seed), [0, 1]
    for _ in range(150):
        next_word = (3 * words[-1] + 5 * words[-2] + rng.randrange(2)) % 13
        words.append(next_word if rng.random() < 0.9 else int(rng.paretovariate(0.5)))
    return " ".join(f"w{word}" for word in words)


def score_texts(model, texts):
    return model.scores(pa.array(texts, pa.string()))["score"]


@pytest.mark.parametrize("key_bytes", [4, 8])
def test_sharded_hash_table_round_trip(tmp_path, monkeypatch, key_bytes):
    monkeypatch.setattr(mapped, "_MAPPINGS_KEPT", 2)
    rng = np.random.default_rng(0)
    hashes, missing_hashes = (
        rng.integers(0, limit, 5_000, np.uint64) for limit in (2**63, 2**64)
    )
    counts = rng.integers(1, [[4], [2**40]], (2, 5_000))
    table = ShardedHashTable(
        mapped.ShardFiles(f"{tmp_path}/a b%20"), 3, width=2, key_bytes=key_bytes
    )
    for shard in range(3):
        shard_mask = hash_to_shard(hashes, 3) == shard
        table.write(shard, hashes[shard_mask], counts[:, shard_mask])
    assert np.array_equal(table.look_up(hashes), counts.T)
    assert not table.look_up(missing_hashes).any()
    assert len(pickle.dumps(table)) < 1_000


def test_remote_arrays_are_downloaded_once(tmp_path, monkeypatch):
    store = fs.SubTreeFileSystem(str(tmp_path / "store"), fs.LocalFileSystem())
    monkeypatch.setattr(mapped, "_locate", lambda uri: (store, uri))
    monkeypatch.setattr(mapped.SparkFiles, "getRootDirectory", lambda: str(tmp_path))
    mapped.save_arrays("model/shard", {"keys": np.arange(3)})
    for _ in range(2):
        assert mapped.memory_map_arrays("model/shard")["keys"].to_pylist() == [0, 1, 2]
    assert len([path for path in tmp_path.iterdir() if path.is_file()]) == 1


def test_serialization_preserves_counts_and_pre_aggregates_hot_ngrams():
    rng = np.random.default_rng(1)
    ngrams = rng.choice([0, 1, 127, 128, 16_384, 2**40], (3, 9_000))
    ngrams[:, :3_000] = 5
    kinds = rng.integers(0, 2, 9_000)
    counts = rng.integers(1, 2**30, 9_000)
    expected = Counter()
    for ngram, kind, count in zip(map(tuple, ngrams.T), kinds, counts):
        expected[ngram, kind] += count

    blocks = pa.table(
        tallies.to_blocks(tallies.PartialCounts(ngrams, kinds, counts), 300)
    )
    decoded = tallies.from_blocks(blocks, 3)
    assert len(decoded.amounts) == len(expected)
    assert (
        dict(zip(zip(map(tuple, decoded.grams.T), decoded.kinds), decoded.amounts))
        == expected
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, order):
    texts = [
        *map(chained, range(60)),
        *EDGE_CASE_TEXTS,
        chained(0),
        generate_text(1, 50_000, vocabulary=9_000),
    ]
    model = language_model.train(
        documents(spark, texts).coalesce(3), order, shard_size=5_000
    )
    reference = ReferenceKneserNey(texts, order)
    eval_texts = [*texts, chained(99), "never seen W1 w2"]
    assert score_texts(model, eval_texts) == pytest.approx(
        [reference.score(text) for text in eval_texts]
    )


def test_saved_model_predicts_held_out_text_and_probabilities_sum_to_one(
    spark, tmp_path
):
    texts = list(map(chained, range(200)))
    model_dir = f"{tmp_path}/model"
    language_model.train(documents(spark, texts), folder=model_dir)
    model = language_model.load(spark, model_dir)
    assert (
        language_model.discounts(model.spectra[-1]) != language_model.FALLBACK_DISCOUNTS
    )
    held_out_scores = model.scores(pa.array(map(chained, range(200, 220))))
    assert held_out_scores["score"].sum() > 0.75 * held_out_scores["base_score"].sum()

    reference = ReferenceKneserNey(texts, 3)
    words = [word for (word,) in reference.counts[1]] + ["unknown"]
    for context in (("w0", "w1"), ("unknown", "w1"), (START, START)):
        assert sum(
            reference.chance((*context, word)) for word in words
        ) == pytest.approx(1)
    with pytest.raises(FileExistsError):
        language_model.train(documents(spark, texts), folder=model_dir)


def test_model_trained_on_empty_corpus_scores_edge_case_rows(spark):
    model = language_model.train(documents(spark, []), order=2)
    docs = with_conflicting_columns(
        documents(spark, [None, "a b", "a b"], [None, 1, 1]), "score"
    )
    assert language_model.score(docs, model).collect() == [
        (None, 1, 0, 0, 0, 1),
        (1, 3, 0, 0, 0, 1),
        (1, 3, 0, 0, 0, 1),
    ]
    assert language_model.score(documents(spark, []), model).collect() == []


def test_sample_documents(spark, sample_dir):
    texts = dict(
        map(
            dict.values,
            fetch_sql_rows(sample_dir, "SELECT doc_id, text FROM documents"),
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceKneserNey(
        [texts[doc_id] for doc_id in texts.keys() - held_out_ids], 3
    )
    unigram_counts = Counter(ngram[-1] for ngram in reference.counts[3].elements())
    total = unigram_counts.total()

    rows = queries.score_perplexity(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = [
            unigram_counts[ngram[-1]] for ngram in reference.grams(texts[row.doc_id])
        ]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(unigram_counts) + 1)))
            for c in counts
        )
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            total,
        )
        assert row[5:7] == pytest.approx(
            (base_score, reference.score(texts[row.doc_id]))
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
