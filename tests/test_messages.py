"""Tests for message parsing, type coercion and replay.

All payloads are synthetic, including the deliberately corrupted ones.
"""

import json
import random
from datetime import datetime, timezone

import pytest

from tests.support import FailingSink, make_messages_df, collect_dicts, fetch_sql_rows
from trackpulse.functions.times import iso_text
from trackpulse.plans import messages, replay
from trackpulse.queries.ingestion import store_raw_documents
from trackpulse.sources.archives import JsonExport
from trackpulse.sources.schemas import DOCUMENTS
from trackpulse.sources.tables import AppendTable

VALID_PAYLOADS = {
    "{}": (0, 0.0),
    '{"popularity": 55, "query": "pop"}': (55, 0.0),
    '{"popularity": "55", "timestamp": "1.5"}': (55, 1.5),
    '{"popularity": 55.9, "timestamp": 1745458339.2155437}': (55, 1745458339.2155437),
    '{"popularity": -55.9, "timestamp": 1.7e9}': (-55, 1.7e9),
    '{"popularity": true, "timestamp": true}': (1, 1.0),
    '{"Popularity": null, "client": {"popularity": null}}': (0, 0.0),
    '{"popularity": 1, "popularity": 2}': (2, 0.0),
    '\n {\r\n\t"popularity" : 7 }\n': (7, 0.0),
}
INVALID_PAYLOADS = {
    None: ("parse", "empty"),
    b"": ("parse", "empty"),
    b"\xff": ("parse", "bad_utf8"),
    "{bad": ("parse", "bad_json"),
    "{'popularity': 1}": ("parse", "bad_json"),
    "{}{}": ("parse", "bad_json"),
    "{},{}": ("parse", "bad_json"),
    " ": ("parse", "bad_json"),
    '{"track_id":"x"},"y":12': ("parse", "bad_json"),
    '{"track_id":"x"}],"y":[{}': ("parse", "bad_json"),
    '{"track_id":"x"}],"y":[]}} more': ("parse", "bad_json"),
    '{"track_id":"x"}]},"outer":{"y":[{}': ("parse", "bad_json"),
    "null": ("parse", "not_object"),
    '"{}"': ("parse", "not_object"),
    '[{"popularity": 1}]': ("parse", "not_object"),
    '{"popularity": null, "timestamp": null}': ("conform", "bad_popularity"),
    '{"popularity": "55.9"}': ("conform", "bad_popularity"),
    '{"popularity": [1]}': ("conform", "bad_popularity"),
    '{"popularity": 1e30}': ("conform", "bad_popularity"),
    '{"timestamp": null}': ("conform", "bad_timestamp"),
    '{"timestamp": "2024-01-01T00:00:00"}': ("conform", "bad_timestamp"),
    '{"timestamp": "1d"}': ("conform", "bad_timestamp"),
    '{"timestamp": "true"}': ("conform", "bad_timestamp"),
    '{"timestamp": 1e999}': ("conform", "bad_timestamp"),
}


def parse_json_object(payload):
    try:
        document = json.loads(payload.decode())
    except (AttributeError, ValueError):
        return None
    return document if isinstance(document, dict) else None


def test_each_message_is_parsed_or_rejected_with_reason(spark):
    payloads = [*VALID_PAYLOADS, *INVALID_PAYLOADS]
    topic = make_messages_df(spark, payloads)
    valid = (
        messages.typed_events(topic)
        .select("msg_offset", "popularity", "event_epoch")
        .collect()
    )
    rejected = messages.extract_rejections(messages.ingest(topic)).collect()
    assert {payloads[row.msg_offset]: tuple(row[1:]) for row in valid} == VALID_PAYLOADS
    assert {
        payloads[row.msg_offset]: (row.stage, row.reason) for row in rejected
    } == INVALID_PAYLOADS


def test_missing_numeric_fields_can_default_to_null(spark):
    ingested = messages.ingest(make_messages_df(spark, ["{}"]), if_absent=None).filter(
        messages.is_valid_event()
    )
    assert ingested.select("popularity", "event_epoch").collect() == [(None, None)]


def test_parsing_fuzzed_messages_matches_python_json(spark):
    rng = random.Random(3)
    valid_payload = (
        '{"track_id": "ab\\u00e9", "popularity": 55, "tags": [{"a": null}, true, 1.5]}'
    )

    def make_fuzzed_payload():
        text = valid_payload
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *"{}[]\",:\\ x0-\n'"])
                + text[pos + rng.randint(0, 1) :]
            )
        return text.encode()

    payloads = [make_fuzzed_payload() for _ in range(4000)]
    logged_at = datetime(2025, 4, 24, 9, 5, 3, 120000, timezone.utc)
    stored = collect_dicts(
        messages.to_timestamped_documents(
            messages.ingest(make_messages_df(spark, payloads, logged_at))
        )
    )
    assert not any("\n" in row["document"] for row in stored)
    assert {row["msg_offset"]: json.loads(row["document"]) for row in stored} == {
        offset: {
            **parse_json_object(payload),
            "ingestion_timestamp": "2025-04-24T09:05:03.120000",
        }
        for offset, payload in enumerate(payloads)
        if parse_json_object(payload) is not None
    }


def test_pathological_payloads_do_not_fail_the_job(spark):
    payloads = [
        '{"a": ' + "[" * 5000 + "]" * 5000 + "}",
        '{"popularity": ' + "9" * 5000 + "}",
        '{"timestamp": NaN}',
        '{"timestamp": 1e17}',
        '{"timestamp": 1, "timestamp": 2, "a": 1, "a": {"b": 1, "b": 2}}',
        '{"ingestion_timestamp": 1, "timestamp": 2, "a": {"b": 1, "b": 2}}',
        '{"track_id": "\\ud83c", "": "\\u0000", "timestamp": 3}',
    ]
    topic = make_messages_df(spark, payloads)
    assert {
        row["stage"] for row in collect_dicts(messages.find_rejected_messages(topic))
    }
    for documents in (
        messages.to_timestamped_documents(messages.ingest(topic)),
        replay.get_replayable_documents(topic),
    ):
        assert all(
            isinstance(json.loads(row["document"]), dict)
            for row in collect_dicts(documents)
        )


def test_stored_documents_preserve_all_fields(spark, odd_dir):
    messages_sql = (
        "SELECT msg_partition, msg_offset, msg_value, logged_at FROM topic_messages"
    )
    expected = {
        (row["msg_partition"], row["msg_offset"]): {
            **document,
            "ingestion_timestamp": iso_text(row["logged_at"]),
        }
        for row in fetch_sql_rows(odd_dir, messages_sql)
        if (document := parse_json_object(row["msg_value"])) is not None
    }
    stored = collect_dicts(store_raw_documents(spark, odd_dir))
    assert len(stored) == len(expected)
    for row in stored:
        document = expected[row["msg_partition"], row["msg_offset"]]
        assert json.loads(row["document"]) == document
        assert row["key_names"] == sorted(document)
        assert row["ingestion_timestamp"] == document["ingestion_timestamp"]


@pytest.mark.parametrize("value_type", ["binary", "string"])
def test_replay_writes_the_same_documents_to_both_sinks(
    spark, tmp_path, caplog, value_type
):
    payloads = [
        {"timestamp": 1704067200.5, "x": [None]},
        {"timestamp": "1"},
        {},
        {"timestamp": 0},
        {"timestamp": 9},
    ]
    topic = make_messages_df(spark, payloads)
    table_sink = AppendTable(spark, f"{tmp_path}/store", DOCUMENTS)
    file_sink = JsonExport(spark, f"{tmp_path}/files", documents_per_file=1)
    topic = topic.withColumn("msg_value", topic.msg_value.cast(value_type))
    replay.replay(topic, table_sink, file_sink, "first", max_records=4)

    stored = [row.document for row in table_sink.read().orderBy("msg_offset").collect()]
    assert [json.loads(text) for text in stored] == [
        {"timestamp": "2024-01-01T00:00:00.500000", "x": [None]},
        {"timestamp": "1970-01-01T00:00:00"},
    ]
    exported = file_sink.read().collect()
    assert sorted(row.line_text for row in exported) == sorted(stored)
    assert len({row.file_name for row in exported}) == 2
    assert "missing_timestamp" in caplog.text and "bad_timestamp" in caplog.text


def test_replay_raises_on_sink_failure_and_completes_on_retry(spark, tmp_path):
    topic = make_messages_df(spark, [{"timestamp": 1}])
    table_sink = AppendTable(spark, f"{tmp_path}/store", DOCUMENTS)
    file_sink = JsonExport(spark, f"{tmp_path}/files")
    with pytest.raises(OSError, match="unreachable"):
        replay.replay(topic, FailingSink(), file_sink, "first")
    replay.replay(topic, table_sink, file_sink, "first")
    assert (table_sink.read().count(), file_sink.read().count()) == (1, 1)
