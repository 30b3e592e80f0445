"""Tests for keyed document collections and the track activity report built from them."""

import json

import pytest
from pyspark.sql.functions import to_json

from trackpulse.functions.documents import extract_string
from trackpulse.plans.document_reports import summarize_track_activity
from trackpulse.sources.document_store import (
    MESSAGE_KEY,
    PREDICTION_KEY,
    DocumentCollection,
)
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import DOCUMENTS


@pytest.fixture
def events(spark, tmp_path):
    return DocumentCollection(spark, f"{tmp_path}/events", MESSAGE_KEY)


def append_documents(collection, rows, load_id):
    collection.append(
        create_small_dataframe(collection.spark, rows, DOCUMENTS), load_id
    )


def stored(collection):
    rows = collection.read().select(*MESSAGE_KEY, to_json("document")).collect()
    return [
        (partition, offset, json.loads(text))
        for partition, offset, text in sorted(rows)
    ]


def test_unknown_nested_and_null_fields_are_preserved_and_queryable(events):
    document = {
        "track_id": None,
        "Track_ID": 7,
        "device": {"os": "ñ🎵", "tags": [1, None, "a"]},
    }
    append_documents(events, [(0, 0, json.dumps(document)), (0, 1, "{}")], "first")
    assert stored(events) == [(0, 0, document), (0, 1, {})]
    assert events.read().filter(extract_string("device.os") == "ñ🎵").count() == 1


def test_append_deduplicates_by_key_within_and_across_loads(events):
    initial_rows = [(0, 5, '{"n":1}'), (0, 5, '{"n":1}'), (0, -(2**63), '{"n":2}')]
    append_documents(events, initial_rows, "first")
    append_documents(events, [], "nothing")
    append_documents(
        events, [*initial_rows, (0, 5, '{"n":9}'), (1, 5, '{"n":3}')], "overlap"
    )
    assert stored(events) == [
        (0, -(2**63), {"n": 2}),
        (0, 5, {"n": 1}),
        (1, 5, {"n": 3}),
    ]


def test_append_prunes_unrelated_block_partitions(events, tmp_path):
    append_documents(events, [(0, 1, "{}")], "old")
    # This deliberately corrupt Parquet file fails any job that reads it.
    (tmp_path / "events/block=0/part-broken.parquet").write_text("no table")
    for load_id in ("new", "retry"):
        append_documents(events, [(0, 2**20, "{}")], load_id)
    assert events.spark.read.parquet(f"{events.path}/block=1").count() == 1


def test_raw_text_is_preserved_when_variant_parsing_fails(events):
    append_documents(events, [(0, 0, '{"a":1,"a":2}')], "first")
    assert events.read().select("document", "unparsed").collect() == [
        (None, '{"a":1,"a":2}')
    ]


def test_report_ignores_non_strings_and_strips_country_prefix_once(
    spark, events, tmp_path
):
    event_docs = [
        {"track_id": "7", "country": "CO", "user_id": "u", "query": "a"},
        {"track_id": "7", "country": "CO", "user_id": "u", "query": "A"},
        {"track_id": "7", "country": "CO", "user_id": 5, "query": ["b"]},
        {"track_id": 7, "Country": "CO"},
    ]
    append_documents(
        events,
        [(0, i, json.dumps(event)) for i, event in enumerate(event_docs)],
        "events",
    )
    prediction_docs = [
        {"track_id": "7", "features": {"country": "country_CO"}, "prediction": "high"},
        {
            "track_id": "7",
            "features": {"country": "country_country_CO"},
            "prediction": "High",
        },
        {"track_id": None, "features": None, "prediction": None},
    ]
    predictions = DocumentCollection(spark, f"{tmp_path}/predictions", PREDICTION_KEY)
    rows = enumerate(map(json.dumps, prediction_docs))
    predictions.append(
        create_small_dataframe(spark, rows, "prediction_id bigint, document string"),
        "all",
    )
    assert set(
        summarize_track_activity(events.read(), predictions.read()).collect()
    ) == {
        ("7", "CO", 3, 1, 2, 1, 1),
        ("7", "country_CO", 0, 0, 0, 1, 0),
        (None, None, 1, 0, 0, 1, 0),
    }
