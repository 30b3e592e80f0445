"""Perplexity scoring with an interpolated modified Kneser-Ney n-gram model.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). Spark writes the n-gram counts to shared storage as sorted hash arrays. Workers
memory-map the arrays and score their own partitions, so scoring needs no shuffle and each machine
holds one copy of the pages it uses. Scoring is fastest when the model fits in the page cache.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackpulse.llm import ngrams
from trackpulse.llm.batches import mixed, regrouped
from trackpulse.llm.hash_arrays import ShardedHashTable
from trackpulse.llm.mapped import resolve_array_folder
from trackpulse.llm.ngrams import (
    COUNT,
    START_ID,
    CountOfCounts,
    TokenBatch,
    ngram_table,
    word_table,
)
from trackpulse.llm.rows import compute_shard_count
from trackpulse.sources.filesystem import qualify_path, read_json, write_json

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Weights that convert a context's counters into the total count of its successors.
_SUCCESSOR_COUNTS = np.array([0, 1, 2, 3, 1])
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_SCORING_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The storage location and summary statistics of a trained model."""

    folder: str
    word_shards: int
    gram_shards: int
    tokens: int
    spectra: list[CountOfCounts]

    def scores(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the token count and log-probability columns of ``score`` for a batch of texts."""
        tokens = TokenBatch.of(texts, padding=len(self.spectra) - 1)
        ids, occurrences = tokens.identified(self._words)
        baseline_probs = (occurrences + 0.5) / (
            self.tokens + 0.5 * (self.spectra[0].different + 1)
        )
        is_scored = (ids != START_ID)[tokens.stream]
        token_metrics = {
            "n_tokens": 1,
            "n_known": (occurrences > 0).astype(np.int64)[tokens.stream],
            "base_score": np.log10(baseline_probs)[tokens.stream],
            "score": np.log10(self._probabilities(ids, tokens.stream)),
        }
        return {
            name: np.add.reduceat(values * is_scored, tokens.starts)
            for name, values in token_metrics.items()
        }

    def _probabilities(self, ids: np.ndarray, token_indices: np.ndarray) -> np.ndarray:
        """Compute each token's probability given its context, interpolating from unigrams up."""
        unigram_stats = self.spectra[0]
        num_three_plus = (
            unigram_stats.different - unigram_stats.once - unigram_stats.twice
        )
        excess = (
            unigram_stats.total
            - unigram_stats.once
            - 2 * unigram_stats.twice
            - 3 * num_three_plus
        )
        empty_context = np.array(
            [0, unigram_stats.once, unigram_stats.twice, num_three_plus, excess]
        )
        hashes = mixed(ids)
        counters = self._grams[0].look_up(hashes)
        probs = _interpolate_probabilities(
            counters[:, COUNT],
            empty_context,
            unigram_stats,
            1 / (unigram_stats.different + 1),
        )

        ids = ids.astype(np.uint64)[token_indices]
        hashes = hashes[token_indices]
        probs = probs[token_indices]
        counters = counters.take(token_indices, axis=0)
        for table, spectrum in zip(self._grams[1:], self.spectra[1:]):
            hashes = mixed(np.roll(hashes, 1) + ids)
            context_counters = counters[:-1]
            counters = table.look_up(hashes)
            probs[1:] = _interpolate_probabilities(
                counters[1:, COUNT], context_counters, spectrum, probs[1:]
            )
        return probs

    @cached_property
    def _words(self) -> ShardedHashTable:
        return word_table(self.folder, self.word_shards)

    @cached_property
    def _grams(self) -> list[ShardedHashTable]:
        lengths = range(1, len(self.spectra) + 1)
        return [
            ngram_table(self.folder, self.gram_shards, length) for length in lengths
        ]


def train(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_size: int = 750_000,
) -> LanguageModel:
    """Count all n-grams in ``text`` up to ``order`` and write the model to a new ``folder``.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text marker is appended.
    Null or empty text produces only that marker, and duplicate rows are all counted. ``shard_size``
    is the number of tokens whose n-grams a task aggregates at once; it does not affect the model.
    """
    if order < 1:
        raise ValueError("A model needs an order of at least 1.")
    texts = docs.select("text")
    folder = resolve_array_folder(docs.sparkSession, folder, "language-model")
    vocabulary, num_tokens = ngrams.count_words(texts, folder, shard_size)
    num_shards = compute_shard_count(texts, num_tokens, shard_size)
    metadata = {
        "word_shards": vocabulary.shards,
        "gram_shards": num_shards,
        "tokens": num_tokens,
        "spectra": ngrams.count_ngrams(texts, vocabulary, folder, num_shards, order),
    }
    write_json(docs.sparkSession, f"{folder}/model.json", metadata)
    return LanguageModel(folder, **metadata)


def load(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train`` wrote to ``folder``."""
    metadata = read_json(spark, f"{folder}/model.json")
    metadata["spectra"] = [CountOfCounts(*spectrum) for spectrum in metadata["spectra"]]
    return LanguageModel(qualify_path(spark, folder), **metadata)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row of scores per row of ``docs``, reading only ``doc_id`` and ``text``.

    ``score`` is the log10 probability of the whole text, and ``perplexity`` is computed per token.
    ``n_known`` of the ``n_tokens`` were seen in training; the rest map to a single unknown token.
    ``base_score`` is a baseline from a unigram model with add-0.5 smoothing. A model trained on
    an empty corpus contains only the unknown token and scores every text 0.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in regrouped(batches, "text", _SCORING_BATCH_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.scores(batch["text"])}
            )

    scored_df = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, _SCORES_SCHEMA
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def discounts(spectrum: CountOfCounts) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+, which reserve mass for lower orders."""
    count_of_counts = spectrum[:4]
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = spectrum.once / (spectrum.once + 2 * spectrum.twice)
    estimates = tuple(
        n - (n + 1) * ratio * count_of_counts[n] / count_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _interpolate_probabilities(
    counts: np.ndarray,
    context_counters: np.ndarray,
    spectrum: CountOfCounts,
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Discount the counts and redistribute the removed mass according to ``lower_order_probs``."""
    discount_by_count = np.array([0, *discounts(spectrum)])
    total = context_counters @ _SUCCESSOR_COUNTS
    backoff_mass = np.einsum(
        "...k,k", context_counters, np.append(discount_by_count, 0)
    )
    discounted = counts - discount_by_count.take(counts, mode="clip")
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )
