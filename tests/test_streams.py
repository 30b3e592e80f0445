"""Tests that streaming results match batch results despite out-of-order rows and job crashes."""

import threading
import time
from datetime import datetime, timezone
from types import SimpleNamespace

import pytest

from tests.feeding import run_stream_with_restarts, publish_messages
from tests.support import FailingSink, assert_matches_sql, collect_dicts, fetch_sql_rows
from trackpulse.functions.times import iso_text
from trackpulse.plans.archive import count_by_arrival_window
from trackpulse.queries import ingestion_sql, live_sql
from trackpulse.queries.ingestion import stream_drop_resent_events
from trackpulse.queries.shared_sql import MESSAGES_CTE, is_valid_epoch
from trackpulse.sources.inputs import create_small_dataframe, stream_table
from trackpulse.sources.schemas import DOCUMENTS, STORED_EVENTS
from trackpulse.sources.tables import AppendTable
from trackpulse.sources.topics import ConsumerGroup, FileTopic
from trackpulse.streaming import ingest
from trackpulse.streaming.breakouts import Breakouts
from trackpulse.streaming.outcomes import PredictionOutcomes
from trackpulse.streaming.panels import MinuteVolumes, PredictionMix
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.sessions import ListenerSessions

KEYED_EVENTS_SQL = f"""WITH {MESSAGES_CTE}
SELECT track_id, event_type, country, event_epoch, popularity, msg_partition, msg_offset
FROM typed WHERE track_id IS NOT NULL AND {is_valid_epoch('event_epoch')}"""


def assert_events_deduplicated(df, data_dir):
    source_rows = {
        tuple(row.values()) for row in fetch_sql_rows(data_dir, KEYED_EVENTS_SQL)
    }
    actual_rows = [tuple(row.values()) for row in collect_dicts(df)]
    assert set(actual_rows) <= source_rows
    assert (
        len(actual_rows)
        == len({row[:4] for row in actual_rows})
        == len({row[:4] for row in source_rows})
    )


@pytest.mark.parametrize(
    ("kind", "tables", "sql"),
    [
        pytest.param(
            MinuteVolumes, ["topic_messages"], live_sql.MINUTE_VOLUMES, id="volumes"
        ),
        pytest.param(
            PredictionMix, ["prediction_log"], live_sql.PREDICTION_MIX, id="mix"
        ),
        pytest.param(
            ListenerSessions,
            ["topic_messages"],
            live_sql.LISTENER_SESSIONS,
            id="sessions",
        ),
        pytest.param(Breakouts, ["track_events"], live_sql.BREAKOUTS, id="breakouts"),
        pytest.param(
            PredictionOutcomes,
            ["prediction_log", "track_events"],
            live_sql.PREDICTION_OUTCOMES,
            id="outcomes",
        ),
    ],
)
def test_live_tables_handle_out_of_order_rows_and_crashes(
    spark, tmp_path, kind, tables, sql
):
    def start_query():
        streams = [stream_table(spark, str(tmp_path), name) for name in tables]
        return kind(spark, f"{tmp_path}/table").follow(
            *streams, Schedule.once(str(tmp_path))
        )

    run_stream_with_restarts(tmp_path, tables, start_query)
    assert_matches_sql(kind(spark, f"{tmp_path}/table").read(), tmp_path, sql)


def test_ingestion_writes_exactly_once_to_all_outputs(spark, tmp_path, caplog):
    topic = FileTopic.in_data_folder(spark, str(tmp_path))
    outputs = ingest.IngestOutputs.in_folder(spark, f"{tmp_path}/out")
    schedule = Schedule.once(str(tmp_path))
    run_stream_with_restarts(
        tmp_path,
        ["topic_messages"],
        lambda: ingest.start_ingestion(topic.stream(), outputs, schedule),
    )

    events_df = outputs.events.read()
    assert_matches_sql(
        events_df.drop("event_id", "day"), tmp_path, ingestion_sql.INGESTED_EVENTS
    )
    assert events_df.select("event_id").distinct().count() == events_df.count()
    document_keys_sql = (
        f"WITH {MESSAGES_CTE} SELECT msg_partition, msg_offset FROM conformed"
    )
    assert_matches_sql(
        outputs.documents.read().drop("document"), tmp_path, document_keys_sql
    )
    assert_matches_sql(
        count_by_arrival_window(outputs.archive.read()),
        tmp_path,
        ingestion_sql.ARCHIVE_WINDOWS,
    )
    rejected_sql = f"FROM ({ingestion_sql.REJECTED_MESSAGES}) WHERE stage != 'replay'"
    assert_matches_sql(outputs.quarantine.read(), tmp_path, rejected_sql)
    assert "dropped at stage parse (bad_utf8)" in caplog.text


def test_document_store_failure_does_not_block_other_outputs(spark, tmp_path, caplog):
    publish_messages(tmp_path, 0, [{"track_id": "a"}])
    event_table = AppendTable(spark, f"{tmp_path}/events", STORED_EVENTS)
    outputs = ingest.IngestOutputs(events=event_table, documents=FailingSink())
    stream = FileTopic.in_data_folder(spark, str(tmp_path)).stream()
    ingest.start_ingestion(
        stream, outputs, Schedule.once(str(tmp_path))
    ).awaitTermination()
    assert event_table.read().count() == 1
    assert "did not reach the document store" in caplog.text


def test_interrupted_document_write_is_retried_on_restart(spark, tmp_path):
    publish_messages(tmp_path, 0, [{"track_id": "a"}])
    topic = FileTopic.in_data_folder(spark, str(tmp_path))
    store = AppendTable(spark, f"{tmp_path}/documents", DOCUMENTS)
    write_started = threading.Event()

    def append_slowly(rows, load):
        write_started.set()
        store.append(
            rows.filter("reflect('java.lang.Thread', 'sleep', 8000L) = 'null'"), load
        )

    slow_outputs = ingest.IngestOutputs(documents=SimpleNamespace(append=append_slowly))
    schedule = Schedule.once(str(tmp_path))
    query = ingest.start_ingestion(topic.stream(), slow_outputs, schedule)
    assert write_started.wait(60)
    time.sleep(2)
    query.stop()

    resumed_outputs = ingest.IngestOutputs(documents=store)
    ingest.start_ingestion(topic.stream(), resumed_outputs, schedule).awaitTermination()
    assert store.read().count() == 1


def test_processing_time_trigger_flushes_only_new_records(spark, tmp_path):
    publish_messages(tmp_path, 0, [{}, {}])
    outputs = ingest.IngestOutputs.in_folder(spark, f"{tmp_path}/out")
    stream = FileTopic.in_data_folder(spark, str(tmp_path)).stream()
    query = ingest.start_ingestion(
        stream, outputs, Schedule(f"{tmp_path}/progress", every="1 second")
    )
    try:
        query.processAllAvailable()
        publish_messages(tmp_path, 2, [{}])
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    line_counts_df = outputs.archive.read().groupBy("file_name").count()
    assert sorted(row["count"] for row in line_counts_df.collect()) == [1, 2]


def test_live_consumer_skips_only_initial_backlog_and_uses_processing_time(
    spark, tmp_path
):
    topic = FileTopic.in_data_folder(spark, str(tmp_path))
    group = ConsumerGroup("live", f"{tmp_path}/group")
    outputs = ingest.IngestOutputs.in_folder(spark, f"{tmp_path}/out")
    started_at = iso_text(datetime.now(timezone.utc))
    for offset, track_id in enumerate(["backlog", "first", "second"]):
        publish_messages(tmp_path, offset, [{"track_id": track_id}])
        ingest.start_live_ingestion(
            topic, group, outputs, until_caught_up=True
        ).awaitTermination()

    events = outputs.events.read().orderBy("msg_offset").collect()
    assert [event.track_id for event in events] == ["first", "second"]
    assert started_at < events[0].ingestion_timestamp < events[1].ingestion_timestamp


def test_deduplication_state_persists_across_restarts(spark, tmp_path):
    topic = FileTopic.in_data_folder(spark, str(tmp_path))
    table = AppendTable(spark, f"{tmp_path}/firsts", ingest.DEDUPLICATED_EVENTS_SCHEMA)
    schedule = Schedule.once(str(tmp_path))
    run_stream_with_restarts(
        tmp_path,
        ["topic_messages"],
        lambda: ingest.start_deduplication(topic.stream(), table, schedule),
    )
    assert_events_deduplicated(table.read(), tmp_path)


def test_sample_topic_events_are_deduplicated(spark, sample_dir):
    assert_events_deduplicated(stream_drop_resent_events(spark, sample_dir), sample_dir)


def test_late_event_merges_two_sessions(spark, tmp_path):
    sessions = ListenerSessions(spark, str(tmp_path))

    def apply_play_events(load_id, *epochs):
        rows = [("u", "play", float(epoch)) for epoch in epochs]
        sessions.apply(
            create_small_dataframe(
                spark, rows, "user_id string, event_type string, event_epoch double"
            ),
            load_id,
        )
        return sorted(tuple(row[1:4]) for row in sessions.read().collect())

    assert apply_play_events("first", 85_000, 88_600) == [
        (85_000, 85_000, 1),
        (88_600, 88_600, 1),
    ]
    assert apply_play_events("late", 86_800) == [(85_000, 88_600, 3)]
