"""Queries that ingest the topic and the raw archive into tables, document stores and files."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_keys, sort_array

from trackpulse.functions.documents import (
    JSON_OBJECT_SCHEMA,
    extract_field,
    with_parsed_document,
)
from trackpulse.model.predictions import to_prediction_documents
from trackpulse.plans import archive, document_reports, maintenance, messages, replay
from trackpulse.plans.events import get_event_table
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.session import run_concurrently, new_work_dir
from trackpulse.sources import schemas
from trackpulse.sources.archives import DailyArchive, JsonExport, RawArchive
from trackpulse.sources.document_store import (
    MESSAGE_KEY,
    PREDICTION_KEY,
    DocumentCollection,
)
from trackpulse.sources.inputs import read_table
from trackpulse.sources.tables import AppendTable
from trackpulse.sources.topics import ConsumerGroup, FileTopic
from trackpulse.streaming.ingest import (
    DEDUPLICATED_EVENTS_SCHEMA,
    IngestOutputs,
    start_deduplication,
    start_ingestion,
    start_live_ingestion,
)
from trackpulse.streaming.runner import Schedule

_topic = FileTopic.in_data_folder


def stream_ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the event table, document store and archive; return the event table."""
    work_dir = new_work_dir(spark, "ingest")
    outputs = IngestOutputs.in_folder(spark, work_dir)
    stream_df = _topic(spark, data_dir).stream()
    start_ingestion(stream_df, outputs, Schedule.once(work_dir)).awaitTermination()
    return outputs.events.read().drop("event_id", "day")


def tail_live_topic(
    spark: SparkSession,
    data_dir: str,
    joined_at: datetime = SNAPSHOT_TIME - timedelta(days=6),
) -> DataFrame:
    """Return the events ingested by a live consumer starting from the offsets at ``joined_at``.

    The ingestion timestamp is wall-clock time, so it is dropped to keep the result deterministic.
    """
    work_dir = new_work_dir(spark, "tail")
    outputs = IngestOutputs.in_folder(spark, work_dir)
    consumer_group = ConsumerGroup("live-ingestion", f"{work_dir}/group", joined_at)
    topic = _topic(spark, data_dir)
    start_live_ingestion(
        topic, consumer_group, outputs, until_caught_up=True
    ).awaitTermination()
    return outputs.events.read().drop("event_id", "ingestion_timestamp", "day")


def stream_drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and deduplicate events, regardless of how late a duplicate arrives."""
    work_dir = new_work_dir(spark, "first-copies")
    table = AppendTable(spark, f"{work_dir}/events", DEDUPLICATED_EVENTS_SCHEMA)
    stream_df = _topic(spark, data_dir).stream()
    start_deduplication(stream_df, table, Schedule.once(work_dir)).awaitTermination()
    return table.read()


def store_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every JSON object from the topic in full and list each stored document's keys."""
    store = AppendTable(spark, new_work_dir(spark, "documents"), schemas.DOCUMENTS)
    store.append(
        messages.to_timestamped_documents(
            messages.ingest(_topic(spark, data_dir).read())
        ),
        "topic",
    )
    return with_parsed_document(
        store.read(), col("document"), JSON_OBJECT_SCHEMA
    ).select(
        "msg_partition",
        "msg_offset",
        extract_field("ingestion_timestamp").alias("ingestion_timestamp"),
        sort_array(map_keys("document")).alias("key_names"),
        col("document_text").alias("document"),
    )


def query_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events and predictions as keyed documents, then summarize track activity from them."""
    work_dir = new_work_dir(spark, "document-store")
    event_store = DocumentCollection(spark, f"{work_dir}/events", MESSAGE_KEY)
    prediction_store = DocumentCollection(
        spark, f"{work_dir}/predictions", PREDICTION_KEY
    )
    batches = {
        event_store: messages.to_timestamped_documents(
            messages.ingest(_topic(spark, data_dir).read())
        ),
        prediction_store: to_prediction_documents(
            read_table(spark, data_dir, "prediction_log")
        ),
    }
    # The retry uses a different batch ID, so only the document keys prevent duplicates.
    for batch_id in ("delivery", "retry"):
        run_concurrently(
            spark,
            [partial(store.append, df, batch_id) for store, df in batches.items()],
        )
    return document_reports.summarize_track_activity(
        event_store.read(), prediction_store.read()
    )


def archive_raw_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the raw archive, and count the archived lines per arrival window."""
    work_dir = new_work_dir(spark, "archive")
    raw_archive = RawArchive(spark, f"{work_dir}/archive")
    stream_df = _topic(spark, data_dir).stream()
    start_ingestion(
        stream_df, IngestOutputs(archive=raw_archive), Schedule.once(work_dir)
    ).awaitTermination()
    return archive.count_by_arrival_window(raw_archive.read())


def quarantine_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages rejected by ingestion or replay, with stage, reason and raw payload."""
    table = AppendTable(
        spark, new_work_dir(spark, "quarantine"), schemas.REJECTED_MESSAGES
    )
    table.append(
        messages.find_rejected_messages(_topic(spark, data_dir).read()), "topic"
    )
    return table.read()


def replay_topic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole topic into the document store and JSON files, and audit what was stored."""
    work_dir = new_work_dir(spark, "replay")
    store = AppendTable(spark, f"{work_dir}/documents", schemas.DOCUMENTS)
    replay.replay(
        _topic(spark, data_dir).read(),
        store,
        JsonExport(spark, f"{work_dir}/files"),
        "replay",
    )
    return replay.audit_documents(store.read())


def json_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the topic as JSON files with ISO timestamps and list the exported events."""
    json_export = JsonExport(spark, new_work_dir(spark, "export"))
    json_export.append(
        replay.get_replayable_documents(_topic(spark, data_dir).read()), "export"
    )
    return replay.audit_documents(
        json_export.read().select(col("line_text").alias("document"))
    )


def backfill_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the event table from the topic and return the inserted events."""
    table = get_event_table(spark, new_work_dir(spark, "backfill"))
    maintenance.import_events(read_table(spark, data_dir, "track_events"), table)
    inserted_df = maintenance.backfill(
        _topic(spark, data_dir).read(), table, "backfill"
    )
    return inserted_df.drop("event_id", "day")


def restore_events_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild typed events from the raw archive's lines."""
    work_dir = new_work_dir(spark, "restore")
    table = AppendTable(spark, f"{work_dir}/events", archive.RESTORED_EVENTS_SCHEMA)
    quarantine = AppendTable(
        spark, f"{work_dir}/quarantine", archive.REJECTED_LINES_SCHEMA
    )
    archive.restore_events(
        read_table(spark, data_dir, "archive_lines"), table, quarantine, "restore"
    )
    return table.read().drop("line_digest")


def compact_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw archive into a few files per day and return line and byte counts."""
    daily_archive = DailyArchive(spark, new_work_dir(spark, "compacted"))
    return archive.compact(read_table(spark, data_dir, "archive_lines"), daily_archive)
