"""Tests for reconstructing conversations from quoted text alone. All messages are synthetic."""

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import generate_text, with_conflicting_columns
from trackpulse.llm.quotations import (
    reconstruct_conversations,
    parse,
    build_transcripts,
)
from trackpulse.sources.inputs import create_small_dataframe

MESSAGES_SCHEMA = "message_id string, sent int, text string"
THREAD_COLUMNS = ("message_id", "conversation_id", "turn", "depth", "parent_id", "text")


def quote_text(text):
    return textwrap.indent(text, "> ", lambda line: True)


@pytest.mark.parametrize(
    ("message", "own", "depths"),
    [
        (None, "", []),
        ("a > b\n    code", "a > b\n    code", [0, 0, 0]),
        (
            "Ann wrote:\r\n\r\n> Bo writes:\r\n> > old\r\n>\r\n> new\r\nYes.",
            "Yes.",
            [0, 1, 2],
        ),
        (">>> one\nFirst.\n\n > two\n\nSecond.\n", "First.\n\nSecond.", [0, 0, 1, 3]),
        ("This is what I wrote:\nmy own", "This is what I wrote:\nmy own", [0, 0, 0]),
        ("> only a quotation", "", [1]),
    ],
)
def test_parse_extracts_unquoted_text_and_quote_depths(message, own, depths):
    text, passages = parse(message)
    assert (text, [depth for depth, _, _ in passages]) == (own, depths)


def test_links_replies_to_parents_across_quoting_styles(spark):
    question = generate_text(1, 30, line_words=10)
    unrelated_text = generate_text(2, 8)
    first_reply = (
        f"Ann wrote:\n{quote_text(textwrap.fill(question.upper(), 40))}\n\nRewrapped."
    )
    missing_reply = f"{quote_text(first_reply)}\nThis message is not in the table."
    rows = [
        ("q", 1, question),
        ("aside", 2, unrelated_text),
        ("rewrapped", 3, first_reply),
        ("top-posted", 4, f"On top.\n\n{quote_text(first_reply)}"),
        (
            "trimmed",
            5,
            f"> {question.splitlines()[1]}\nPartly.\n{quote_text(unrelated_text)}\nAlso.",
        ),
        ("orphan", 6, f"{quote_text(missing_reply)}\nLate."),
        ("too-early", 0, f"{quote_text(question)}\nPsychic."),
    ]
    turns_df = reconstruct_conversations(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA).withColumn(
            "role", lit("user")
        )
    )
    assert turns_df.orderBy("conversation_id", "turn").select(
        *THREAD_COLUMNS
    ).collect() == [
        ("aside", "aside", 0, 0, None, unrelated_text),
        ("q", "q", 0, 0, None, question),
        ("rewrapped", "q", 1, 1, "q", "Rewrapped."),
        ("trimmed", "q", 2, 1, "q", "Partly.\n\nAlso."),
        ("top-posted", "q", 3, 2, "rewrapped", "On top."),
        ("orphan", "q", 4, 2, "rewrapped", "Late."),
        ("too-early", "too-early", 0, 0, None, "Psychic."),
    ]
    assert build_transcripts(turns_df, 3).filter("part = 1").collect() == [
        ("q", 1, [("user", "On top."), ("user", "Late.")])
    ]


def test_handles_deep_chains_high_fan_out_and_skewed_passages(spark, as_if_large):
    parents = {i: i - 1 for i in range(1, 20)} | dict.fromkeys(range(20, 60), 3)
    parents |= {i + 1: i for i in range(60, 120, 2)}
    bodies = [
        "Hello there" if i >= 60 and i % 2 == 0 else generate_text(i, 9)
        for i in range(120)
    ]
    rows = [
        (
            str(i),
            i,
            f"{quote_text(bodies[parents[i]])}\n{text}" if i in parents else text,
        )
        for i, text in enumerate(bodies)
    ]
    random.Random(0).shuffle(rows)

    def get_ancestry(i):
        return [*get_ancestry(parents[i]), str(i)] if i in parents else [None, str(i)]

    result_df = reconstruct_conversations(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA)
    ).orderBy("sent")
    assert result_df.select(
        "conversation_id", "parent_id", "depth", "text"
    ).collect() == [
        (get_ancestry(i)[1], get_ancestry(i)[-2], len(get_ancestry(i)) - 2, text)
        for i, text in enumerate(bodies)
    ]


def test_nested_quotes_disambiguate_interleaved_threads(spark, as_if_large):
    def make_thread(seed):
        question = generate_text(seed, 20, line_words=10)
        thanks_reply = f"{quote_text(question)}\nThanks\n\nRegards"
        welcome_reply = f"{quote_text(thanks_reply)}\nWelcome"
        trimmed_reply = f"> {question.splitlines()[0]}\nThanks\n\nRegards"
        rewrapped_reply = f"{quote_text(textwrap.fill(question, 30))}\nThanks"
        missing_reply = f"{quote_text(thanks_reply)}\nThis message is not in the table."
        return [
            (None, question),
            (0, thanks_reply),
            (1, welcome_reply),
            (2, f"{quote_text(welcome_reply)}\nOnly the third depth tells."),
            (1, f"{quote_text(trimmed_reply)}\nThe nested quotation is trimmed."),
            (1, f"{quote_text(rewrapped_reply)}\nThe answer is trimmed."),
            (1, f"{quote_text(missing_reply)}\nThe parent is missing."),
        ]

    rows, expected = [], {}
    for seed in range(12):
        for i, (parent, text) in enumerate(make_thread(seed)):
            rows.append((f"{seed}/{i}", 12 * i + seed, text))
            expected[f"{seed}/{i}"] = (
                f"{seed}/0",
                None if parent is None else f"{seed}/{parent}",
            )
    rows.append(
        (
            "edited",
            99,
            "> > [snip]\n> Thanks\nOnly the passage itself is left to go by.",
        )
    )
    expected["edited"] = ("11/0", "11/1")
    actual = reconstruct_conversations(
        create_small_dataframe(spark, rows, MESSAGES_SCHEMA)
    ).collect()
    assert {
        row.message_id: (row.conversation_id, row.parent_id) for row in actual
    } == expected


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 100_000, line_words=12)
    rows = [
        ("long", None, long_text),
        *[("twice", 1, f"{quote_text(long_text)}\nShort.")] * 2,
        (None, 2, None),
        ("empty", 2, ""),
    ]
    result_df = reconstruct_conversations(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, MESSAGES_SCHEMA), "turn"
        )
    )
    assert result_df.orderBy("sent", "turn", "message_id").select(
        *THREAD_COLUMNS, "number"
    ).collect() == [
        ("long", "long", 0, 0, None, long_text, "mine"),
        ("twice", "long", 1, 1, "long", "Short.", "mine"),
        ("twice", "long", 2, 1, "long", "Short.", "mine"),
        (None, None, 0, 0, None, "", "mine"),
        ("empty", "empty", 0, 0, None, "", "mine"),
    ]
    assert (
        reconstruct_conversations(
            create_small_dataframe(spark, [], MESSAGES_SCHEMA)
        ).collect()
        == []
    )
