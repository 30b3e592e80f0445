"""Ingest the event topic into the event table, the document store and the raw archive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from trackpulse.plans import messages as rules
from trackpulse.plans.events import (
    EVENT_DEDUP_KEY,
    get_event_table,
    has_valid_dedup_key,
)
from trackpulse.session import run_concurrently
from trackpulse.sources import schemas
from trackpulse.sources.archives import FILES_PER_WINDOW, RawArchive
from trackpulse.sources.tables import AppendTable, BestEffortSink, Sink
from trackpulse.sources.topics import ConsumerGroup, Topic
from trackpulse.streaming.runner import Schedule, first_seen, start

DEDUPLICATED_EVENTS_SCHEMA = (
    "track_id string, event_type string, country string, event_epoch double, popularity bigint, "
    f"{schemas.MESSAGE_POSITION}"
)


@dataclass(frozen=True)
class IngestOutputs:
    """The sinks that ingestion writes to. Omitted outputs are not computed."""

    events: Sink | None = None
    documents: Sink | None = None
    archive: Sink | None = None
    quarantine: Sink | None = None
    warehouse: Sink | None = None

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        output_dir: str,
        files_per_window: int = FILES_PER_WINDOW,
    ) -> IngestOutputs:
        """Create every sink except the warehouse, each in a subdirectory of ``output_dir``."""
        return cls(
            events=get_event_table(spark, f"{output_dir}/events"),
            documents=AppendTable(spark, f"{output_dir}/documents", schemas.DOCUMENTS),
            archive=RawArchive(spark, f"{output_dir}/archive", files_per_window),
            quarantine=AppendTable(
                spark, f"{output_dir}/quarantine", schemas.REJECTED_MESSAGES
            ),
        )


def start_ingestion(
    messages: DataFrame,
    outputs: IngestOutputs,
    schedule: Schedule,
    clock: Column | None = None,
    fill_value: int | None = 0,
) -> StreamingQuery:
    """Start a query that parses each message once and fans it out to ``outputs``.

    Every JSON object is stored and archived in full, even if it fails event validation. Rejected
    messages and document store failures are logged without stopping the query. ``clock`` sets the
    ingestion time, which defaults to the time the message was logged. With ``fill_value=None``,
    a missing popularity or timestamp is stored as null and excluded from training.
    """
    if clock is not None:
        messages = messages.withColumn("logged_at", clock)
    columns = ["msg_partition", "msg_offset", "parse_fault", "conform_fault"]
    if outputs.events or outputs.warehouse:
        columns += schemas.column_names(schemas.STORED_EVENTS)
    if outputs.documents or outputs.archive:
        columns += ["ingestion_timestamp", "stamped_document"]
    rejected_payload = when(~rules.is_valid_event(), col("msg_value")).alias(
        "msg_value"
    )
    ingested = rules.ingest(messages, fill_value).select(
        *dict.fromkeys(columns), rejected_payload
    )
    return start(
        ingested, lambda batch, load_name: _fan_out(batch, outputs, load_name), schedule
    )


def start_live_ingestion(
    topic: Topic,
    group: ConsumerGroup,
    outputs: IngestOutputs,
    until_caught_up: bool = False,
) -> StreamingQuery:
    """Ingest messages published after ``group`` joins, using processing time as ingestion time."""
    schedule = Schedule(f"{group.folder}/checkpoint", until_caught_up=until_caught_up)
    return start_ingestion(
        topic.tail(group), outputs, schedule, clock=current_timestamp()
    )


def start_deduplication(
    messages: DataFrame, sink: Sink, schedule: Schedule
) -> StreamingQuery:
    """Start a query that emits only the first occurrence of each event with a valid dedup key."""
    events = rules.typed_events(messages).filter(has_valid_dedup_key())
    deduplicated = first_seen(
        events.select(*schemas.column_names(DEDUPLICATED_EVENTS_SCHEMA)),
        EVENT_DEDUP_KEY,
    )
    return start(deduplicated, sink.append, schedule, large_state=True)


def _fan_out(batch: DataFrame, outputs: IngestOutputs, load_name: str) -> None:
    rejected = rules.extract_rejections(batch)
    write_tasks = [lambda: rules.log_rejections(rejected, load_name)]
    for sink in filter(None, [outputs.events, outputs.warehouse]):
        events = batch.filter(rules.is_valid_event()).select(
            *schemas.column_names(schemas.STORED_EVENTS)
        )
        write_tasks.append(partial(sink.append, events, load_name))
    if outputs.documents:
        document_sink = BestEffortSink(outputs.documents, "document store")
        write_tasks.append(
            lambda: document_sink.append(
                rules.to_timestamped_documents(batch), load_name
            )
        )
    if outputs.archive:
        write_tasks.append(
            lambda: outputs.archive.append(
                rules.to_timestamped_documents(batch), load_name
            )
        )
    if outputs.quarantine:
        write_tasks.append(lambda: outputs.quarantine.append(rejected, load_name))
    run_concurrently(batch.sparkSession, write_tasks)
