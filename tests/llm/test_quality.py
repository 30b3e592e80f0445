"""Test quality counts against a pure-Python reference, and thresholds per language and source."""

import random
import re
from collections import Counter
from statistics import fmean

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import fetch_sql_rows
from trackpulse.llm import quality, queries
from trackpulse.session import materialize


def counts_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def with_symbols(seed):
    return generate_text(seed, 60).replace(" ", " | ")


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, rng.randrange(40), vocabulary=3, line_words=2)
            for seed in range(80)
        ),
        "a b c d e " * 2 + generate_text(1, 40),
        "a b c d e " * 2 + generate_text(1, 39),
        "x\n \n \nx\nx \n<#>",
        generate_text(2, 100_000, vocabulary=12, line_words=3),
    ]
    evaluated_df = quality.evaluate_quality(documents(spark, texts)).orderBy("doc_id")
    assert evaluated_df.select(*quality.COUNT_COLUMNS, "base_failed").collect() == list(
        map(counts_of, texts)
    )
    assert evaluated_df.filter("base_failed and kept").isEmpty()


def test_same_text_passes_in_one_source_and_fails_in_another(spark):
    baseline_texts = {
        ("en", "tables"): map(with_symbols, range(60)),
        ("en", None): (generate_text(seed, 60) for seed in range(300)),
        (None, "tables"): map(with_symbols, range(60)),
    }
    probe_groups = [("en", "tables"), ("en", None), ("en", "tiny"), (None, "tiny")]
    rows = [(with_symbols(-1), group) for group in probe_groups]
    rows += [(text, group) for group, texts in baseline_texts.items() for text in texts]
    texts, groups = zip(*rows)
    evaluated_df = quality.evaluate_quality(documents(spark, texts, groups=groups))
    rejected = dict(
        evaluated_df.filter("not kept").select("doc_id", "outliers").collect()
    )
    assert rejected == dict.fromkeys([1, 2], ["word_length", "symbol_share"])


def get_rejected_probes(spark, probes, baseline_texts):
    """Evaluate ``probes`` with each source's baseline and map rejected IDs to their outlier metrics."""
    rows = [
        *probes,
        *((source, text) for source, texts in baseline_texts.items() for text in texts),
    ]
    sources, texts = zip(*rows)
    evaluated_df = quality.evaluate_quality(
        documents(spark, texts, groups=[("en", source) for source in sources])
    )
    rejected_df = evaluated_df.filter(f"not kept and doc_id < {len(probes)}")
    return dict(rejected_df.select("doc_id", "outliers").collect())


def test_thresholds_for_near_constant_metrics_adapt_to_tails_but_not_spam(spark):
    # Generate synthetic text with injected symbols and duplicate lines.
    def make_noisy_text(seed, num_symbols=0, num_copies=0):
        lines = (
            generate_text(seed, 400, line_words=10)
            .replace(" ", "# ", num_symbols)
            .split("\n")
        )
        return "\n".join(
            line + "\nkatomire" * (i < num_copies) for i, line in enumerate(lines)
        )

    clean_texts = [make_noisy_text(seed) for seed in range(90)]
    baseline_texts = {
        "plain": clean_texts,
        "mixed": clean_texts + [make_noisy_text(seed, 20, 12) for seed in range(10)],
        "spammed": clean_texts + [make_noisy_text(seed, 200, 40) for seed in range(10)],
    }
    baseline_texts = {source: texts * 3 for source, texts in baseline_texts.items()}
    probes = [(source, make_noisy_text(-1, 16, 10)) for source in baseline_texts] + [
        ("spammed", make_noisy_text(-1, 200, 40))
    ]
    expected_outliers = ["symbol_share", "dup_line_share"]
    assert get_rejected_probes(spark, probes, baseline_texts) == dict.fromkeys(
        [0, 2, 3], expected_outliers
    )


def test_short_texts_get_wider_but_bounded_tolerance(spark):
    # Generate synthetic texts with injected symbols.
    baseline_texts = {
        "web": [
            generate_text(seed, 1_000).replace(" ", "# ", seed % 10)
            for seed in range(60)
        ]
    }
    probes = [
        ("web", generate_text(-1, 20).replace(" ", "# ", num_symbols))
        for num_symbols in (0, 1, 2)
    ]
    assert get_rejected_probes(spark, probes, baseline_texts) == {2: ["symbol_share"]}


def test_heavy_duplication_does_not_make_other_documents_outliers(spark):
    texts = [generate_text(0, 200)] * 500 + [
        generate_text(seed, 10 + 9 * seed) for seed in range(1, 40)
    ]
    assert quality.drop_low_quality(documents(spark, texts)).count() == len(texts)


def test_thresholds_from_merged_batch_sketches_match_full_dataset(spark):
    groups = [("en", "web")] * 70 + [("en", "tiny"), ("fr", "tiny")] * 3
    texts = [generate_text(seed, 10 + seed) for seed in range(len(groups))]
    metrics_df = materialize(
        quality.compute_metrics(documents(spark, texts, groups=groups))
    )
    batch_sketches = [
        quality.build_quantile_sketches(metrics_df.filter(f"n_words % 2 = {parity}"))
        for parity in (0, 1)
    ]
    merged = sorted(
        quality.compute_thresholds(batch_sketches[0].union(batch_sketches[1])).collect()
    )
    assert merged == sorted(
        quality.compute_thresholds(
            quality.build_quantile_sketches(metrics_df)
        ).collect()
    )
    assert [row[1:3] for row in merged] == [
        ("language", 73),
        ("source", 70),
        ("corpus", 76),
    ]
    assert merged[1].quartiles["length"] == pytest.approx([27, 44, 62], rel=0.01)
    assert merged[1].quartiles["symbol_share"] == [0, 0, 0]


def test_filter_preserves_passing_rows_with_conflicting_columns(spark):
    docs = documents(spark, [generate_text(1, 30)] * 3 + [None], ids=[None, 1, 1, 2])
    docs = with_conflicting_columns(docs, "kept", "n_words")
    assert Counter(map(str, quality.drop_low_quality(docs).collect())) == Counter(
        map(str, docs.take(3))
    )
    assert sorted(quality.evaluate_quality(docs).select("kept", "rank").collect()) == [
        (kept, "mine") for kept in (False, True, True, True)
    ]
    assert quality.evaluate_quality(documents(spark, [])).collect() == []


def test_sample_documents(spark, sample_dir):
    results_by_id = {
        row.doc_id: row
        for row in queries.evaluate_document_quality(spark, sample_dir).collect()
    }
    docs = fetch_sql_rows(sample_dir, "FROM documents LEFT JOIN labels USING (doc_id)")
    assert {doc_id: row[1:7] for doc_id, row in results_by_id.items()} == {
        doc["doc_id"]: counts_of(doc["text"]) for doc in docs
    }
    labelled = [
        (results_by_id[doc["doc_id"]], doc["quality"])
        for doc in docs
        if doc["quality"] in (0, 1)
    ]
    assert (
        fmean(row.kept == label for row, label in labelled if not row.base_failed)
        > 0.99
    )
