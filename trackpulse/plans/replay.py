"""Replay the topic's history as a bounded batch into the document store and JSON files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from trackpulse.functions.documents import (
    JSON_OBJECT_SCHEMA,
    extract_field,
    with_parsed_document,
)
from trackpulse.plans.messages import (
    log_rejections,
    with_replay_columns,
    parse,
    extract_rejections,
)
from trackpulse.session import computed, run_concurrently
from trackpulse.sources.tables import Sink


def replay(
    messages: DataFrame,
    document_sink: Sink,
    file_sink: Sink,
    load_id: str,
    max_records: int | None = None,
) -> None:
    """Write messages with a numeric event time to both sinks, formatting that time as ISO 8601.

    ``messages`` is the result of a topic's ``read()``. ``max_records`` limits the replay to the
    messages with the lowest offsets. Rejected messages are logged. A failed write fails the
    replay; rerun with the same ``load_id`` to complete it.
    """
    if max_records is not None:
        messages = messages.orderBy("msg_offset", "msg_partition").limit(max_records)
    validated_messages = with_replay_columns(parse(messages)).select(
        "msg_partition",
        "msg_offset",
        "parse_fault",
        "replay_fault",
        "replayed_document",
        when(~_is_replayable(), col("msg_value")).alias("msg_value"),
    )
    with computed(validated_messages):
        documents = _select_replayable_documents(validated_messages)
        run_concurrently(
            messages.sparkSession,
            [
                lambda: document_sink.append(documents, load_id),
                lambda: file_sink.append(documents, load_id),
                lambda: log_rejections(extract_rejections(validated_messages), load_id),
            ],
        )


def get_replayable_documents(messages: DataFrame) -> DataFrame:
    """Return the partition, offset and ``document`` of each replayable message."""
    return _select_replayable_documents(with_replay_columns(parse(messages)))


def audit_documents(documents: DataFrame) -> DataFrame:
    """Extract the event time, track ID, user ID and key count from each replayed document."""
    return with_parsed_document(documents, col("document"), JSON_OBJECT_SCHEMA).select(
        *documents.drop("document").columns,
        extract_field("timestamp").alias("event_time"),
        extract_field("track_id").alias("track_id"),
        extract_field("user_id").alias("user_id"),
        size("document").alias("key_count"),
    )


def _is_replayable() -> Column:
    return col("parse_fault").isNull() & col("replay_fault").isNull()


def _select_replayable_documents(validated_messages: DataFrame) -> DataFrame:
    document = col("replayed_document").alias("document")
    return validated_messages.filter(_is_replayable()).select(
        "msg_partition", "msg_offset", document
    )
