"""Tests for deduplicating lines, paragraphs and passages while keeping the first occurrence."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import fetch_sql_rows
from trackpulse.llm import queries, repeats
from trackpulse.llm.repeats import DedupConfig

FOOTER = "Ünïcode 😀 footer of every page"


@pytest.fixture(params=["one batch", "a batch per document"])
def batching(request, monkeypatch):
    if request.param != "one batch":
        monkeypatch.setattr(repeats, "_BATCH_BYTES", 1)


def assert_removed_spans_match(original, row):
    offsets = [
        0,
        *(offset for span in row.removed for offset in span),
        len(original or ""),
    ]
    assert offsets == sorted(offsets)
    if original is not None:
        assert (
            "".join(
                original[start:end] for start, end in zip(offsets[::2], offsets[1::2])
            )
            == row.text
        )
        assert row.removed_chars == len(original) - len(row.text)


def deduplicate_texts(spark, texts, config=DedupConfig()):
    ids = list(reversed(range(len(texts))))
    docs_df = documents(spark, texts[::-1], ids).coalesce(2)
    rows = sorted(repeats.remove_duplicate_spans(docs_df, config).collect())
    for text, row in zip(texts, rows, strict=True):
        assert_removed_spans_match(text, row)
    return [row.text for row in rows]


def reference_remaining_words(texts, length=50):
    """Yield each text's words after set-based deduplication of lines and ``length``-word windows."""
    texts, seen_lines, seen_windows = list(texts), set(), set()
    line_counts = Counter(
        " ".join(words_of(line)) for line in "\n".join(texts).lower().split("\n")
    )
    for text in texts:
        words, lower_words, removed_positions, pos = (
            words_of(text),
            words_of(text.lower()),
            set(),
            0,
        )
        for line in map(words_of, text.lower().split("\n")):
            normalized = " ".join(line)
            if normalized in seen_lines and (
                len(normalized.encode()) >= 20 or line_counts[normalized] > 6
            ):
                removed_positions.update(range(pos, pos + len(line)))
            seen_lines.add(normalized)
            pos += len(line)
        for pos, window in enumerate(
            zip(*(lower_words[shift:] for shift in range(length)))
        ):
            if window in seen_windows:
                removed_positions.update(range(pos, pos + length))
            seen_windows.add(window)
        yield [word for pos, word in enumerate(words) if pos not in removed_positions]


def test_line_dedup_ignores_case_and_whitespace(spark, batching):
    texts = [
        f"é first\n{FOOTER}\nYes.\n{FOOTER}",
        f"{FOOTER.upper()}\r\n😀 second\r\nYes.",
        f"third 😀\n\n  {FOOTER.replace(' ', '  ')} \nend",
        f"{FOOTER}\n{FOOTER}\n",
        f"{FOOTER} and more",
    ]
    assert deduplicate_texts(spark, texts) == [
        f"é first\n{FOOTER}\nYes.",
        "😀 second\r\nYes.",
        "third 😀\n\n  end",
        "",
        texts[-1],
    ]


def test_line_dedup_matches_set_based_reference(spark, batching):
    rng, seen = random.Random(5), set()
    lines = [generate_text(seed, 1 + seed % 6) for seed in range(120)]
    docs = [rng.choices(lines, k=rng.randrange(8)) for _ in range(60)]

    def should_keep(line):
        is_new = line not in seen
        seen.add(line)
        return is_new or len(line) < 20

    expected = ["\n".join(filter(should_keep, doc)) for doc in docs]
    assert (
        deduplicate_texts(
            spark, ["\n".join(doc) for doc in docs], DedupConfig(passage_words=None)
        )
        == expected
    )


@pytest.mark.parametrize("passage_words", [None, 5, 50])
def test_short_lines_are_deduplicated_only_when_frequent(
    spark, batching, passage_words
):
    bodies = [generate_text(i, 12) + "\nYes." * (i % 4 == 0) for i in range(24)]
    texts = [
        f"Home\n{body}" + "\nTo the top" * (2 < i < 10) for i, body in enumerate(bodies)
    ]
    texts = [
        text + "\nShare" * (i in (0, 5, 9, 11, 12, 13, 23))
        for i, text in enumerate(texts)
    ]
    expected = [texts[0], *bodies[1:3], f"{bodies[3]}\nTo the top", *bodies[4:]]
    assert (
        deduplicate_texts(spark, texts, DedupConfig(passage_words=passage_words))
        == expected
    )


def test_duplicate_rows_do_not_inflate_short_line_frequency(spark, batching):
    texts = [f"{generate_text(seed, 12)}\nYes." for seed in range(6)] * 4
    docs_df = documents(spark, texts, list(range(6)) * 4).repartition(3)
    assert Counter(
        row.text for row in repeats.deduplicate_text(docs_df).collect()
    ) == Counter(texts)


def test_paragraph_dedup_ignores_line_wrapping(spark):
    texts = [
        f"{generate_text(1, 12)}\n\n{FOOTER}\na",
        f"b\n{FOOTER}\n \n{generate_text(1, 12, line_words=5)}",
    ]
    assert deduplicate_texts(spark, texts, DedupConfig(paragraphs=True)) == [
        texts[0],
        f"b\n{FOOTER}",
    ]


def test_removes_exact_span_of_duplicate_passage_within_line(spark, batching):
    def generate_prefixed_text(seed, num_words, prefix):
        return " ".join(
            prefix + word for word in generate_text(seed, num_words).split()
        )

    passages = [
        generate_prefixed_text(seed, 50 + seed % 3 * 40, "P") for seed in range(30)
    ]
    contexts = [
        (generate_prefixed_text(i, 70, f"a{i}"), generate_prefixed_text(i, 70, f"b{i}"))
        for i in range(60)
    ]
    texts = [
        f"{before} {passage} {after}"
        for (before, after), passage in zip(contexts, passages * 2)
    ]
    result = deduplicate_texts(spark, texts)
    assert result[:30] == texts[:30]
    assert result[30:] == [f"{before} {after}" for before, after in contexts[30:]]


@pytest.mark.parametrize("length", [1, 7, 50])
def test_overlapping_edited_and_periodic_passages_match_brute_force(
    spark, batching, length
):
    rng = random.Random(length)
    word_pool = [
        f"é{word}" for word in generate_text(1, 12 * length, vocabulary=40).split()
    ]

    def generate_fragment():
        start = rng.randrange(len(word_pool))
        size = rng.randrange(1, 4 * length)
        new_words = generate_text(rng.random(), rng.randrange(4)).split()
        return rng.choice(
            [
                word_pool[start : start + size],
                word_pool[start : start + 2] * size,
                new_words,
                ["\n"],
            ]
        )

    texts = [
        " ".join(word for _ in range(8) for word in generate_fragment())
        for _ in range(50)
    ]
    texts += rng.choices(texts, k=10)
    result = deduplicate_texts(spark, texts, DedupConfig(passage_words=length))
    assert list(map(words_of, result)) == list(reference_remaining_words(texts, length))


def test_rejects_zero_passage_words():
    with pytest.raises(ValueError, match="at least one word"):
        DedupConfig(passage_words=0)


def test_preserves_short_overlaps_and_edge_case_texts(spark):
    shared = generate_text(1, 49)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(s, 30)} x{s} {shared} y{s} {generate_text(-s, 30)}"
            for s in (2, 3)
        ),
    ]
    texts.append(generate_text(4, 300_000, line_words=1_000))
    assert deduplicate_texts(spark, [*texts, texts[-1]]) == [*texts, ""]
    assert (
        deduplicate_texts(spark, [None, ""]) == [None, ""]
        and deduplicate_texts(spark, []) == []
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark, batching):
    docs_df = documents(
        spark, [f"a\n{FOOTER}", *[f"b\n{FOOTER}"] * 2, None], [None, 5, 5, 6]
    )
    docs_df = with_conflicting_columns(docs_df.coalesce(1), "removed")
    deduped_df = repeats.deduplicate_text(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(
        deduped_df.select("doc_id", "text", "n_chars", "removed").collect()
    ) == {
        (None, "a", 1, "mine"): 1,
        (5, f"b\n{FOOTER}", len(FOOTER) + 2, "mine"): 2,
        (6, None, None, "mine"): 1,
    }


def test_sample_dedup_removes_only_duplicates_and_leaves_no_shared_passages(
    spark, sample_dir
):
    docs = fetch_sql_rows(sample_dir, "FROM documents ORDER BY doc_id")
    rows = sorted(queries.remove_repeated_text(spark, sample_dir).collect())
    assert [words_of(row.text) for row in rows] == list(
        reference_remaining_words(doc["text"] for doc in docs)
    )
    seen, doc_id_by_passage = set(), {}
    for doc, row in zip(docs, rows, strict=True):
        assert_removed_spans_match(doc["text"], row)
        words = words_of(doc["text"].lower())
        units = [tuple(words_of(line)) for line in doc["text"].lower().split("\n")]
        units += zip(*(words[shift:] for shift in range(50)))
        assert not row.removed or seen & set(units) or len(set(units)) < len(units)
        seen.update(units)
        remaining_words = words_of(row.text)
        for passage in zip(*(remaining_words[shift:] for shift in range(50))):
            assert doc_id_by_passage.setdefault(hash(passage), row.doc_id) == row.doc_id


def test_text_shuffle_is_reused_by_both_joins(spark, tmp_path, as_if_large):
    passage = " ".join(f"word{i}" for i in range(80))
    rows = [(i, f"opening{i} {passage} closing{i}", "web") for i in range(3)]
    path = f"{tmp_path}/docs"
    spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).write.parquet(path)
    deduped_df = repeats.deduplicate_text(spark.read.parquet(path))
    assert sorted(deduped_df.collect())[:2] == [
        rows[0],
        (1, "opening1 closing1", "web"),
    ]
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert any(
        "ReusedExchange" in line and "row#" in line for line in plan.splitlines()
    )
