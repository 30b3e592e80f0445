"""Validate topic messages and convert them to documents and typed events, in batch or streaming.

A message goes through up to three stages. *Parse* requires a single UTF-8 JSON object. *Conform*
casts it to the event table schema. *Replay* requires a numeric event time. Each stage records its
rejection reason in ``<stage>_fault``, so accepted and rejected messages come from the same rules.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    pmod,
    shiftleft,
    stack,
    try_validate_utf8,
    when,
    xxhash64,
)

from trackpulse.functions.documents import (
    prevent_inlining,
    extract_field,
    is_json_object,
    json_error_reason,
    json_type,
    to_json_with_field,
    value,
    with_parsed_document,
)
from trackpulse.functions.times import format_iso, from_epoch, is_finite
from trackpulse.operators.sizing import repartition_for_parallelism
from trackpulse.sources.schemas import OFFSET_BITS, PARTITION_BITS

log = logging.getLogger(__name__)

STAGES = ("parse", "conform", "replay")
TEXT_KEYS = ("track_id", "track_name", "artist", "album", "event_type", "country")
STORED_KEYS = (*TEXT_KEYS, "popularity", "timestamp")
EVENT_DOCUMENT_SCHEMA = (
    "struct<track_id:string,track_name:string,artist:string,album:string,event_type:string,"
    "country:string,popularity:variant,timestamp:variant,user_id:variant,"
    "ingestion_timestamp:variant>"
)

# Epoch seconds at the start of year 1 and of year 10000.
_CALENDAR_START_EPOCH = -62_135_596_800
_CALENDAR_END_EPOCH = 253_402_300_800

# Spark's cast alone would also accept strings such as "1d" or "0x1p3" as numbers.
_NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def parse(messages: DataFrame, schema: str = EVENT_DOCUMENT_SCHEMA) -> DataFrame:
    """Parse ``msg_value`` (binary or string), adding ``document`` and ``parse_fault``."""
    payload = col("msg_value").cast("string")
    rejection_reason = (
        when(is_json_object(), None)
        .when(payload.isNull() | (payload == ""), "empty")
        .when(~is_valid_utf8(payload), "bad_utf8")
        .otherwise(json_error_reason())
    )
    parsed = with_parsed_document(
        repartition_for_parallelism(messages), try_validate_utf8(payload), schema
    )
    return parsed.withColumn("parse_fault", rejection_reason)


def conform(documents: DataFrame, if_absent: int | None = 0) -> DataFrame:
    """Add the typed event columns, and ``conform_fault`` for documents that fail to cast.

    A missing popularity or timestamp defaults to ``if_absent``; a null or invalid one is rejected.
    """
    raw_timestamp = extract_field("timestamp")
    numeric_epoch = when(
        raw_timestamp.rlike(_NUMBER_PATTERN), raw_timestamp.try_cast("double")
    )
    boolean_epoch = when(
        raw_timestamp.isin("true", "false"), extract_field("timestamp", "double")
    )
    popularity = col("popularity")
    epoch = col("event_epoch")
    bad_popularity = value("popularity").isNotNull() & popularity.isNull()
    bad_timestamp = value("timestamp").isNotNull() & (
        epoch.isNull() | ~is_finite(epoch)
    )
    rejection_reason = when(bad_popularity, "bad_popularity").when(
        bad_timestamp, "bad_timestamp"
    )
    return (
        documents.withColumn(
            "popularity", prevent_inlining(extract_field("popularity", "bigint"))
        )
        .withColumn(
            "event_epoch", prevent_inlining(coalesce(numeric_epoch, boolean_epoch))
        )
        .withColumns(
            {
                **{key: extract_field(key) for key in TEXT_KEYS},
                "popularity": coalesce(popularity, lit(if_absent)),
                "event_epoch": coalesce(epoch, lit(if_absent)),
                "conform_fault": rejection_reason,
            }
        )
    )


def is_valid_event() -> Column:
    """Check whether a row from ``ingest`` passed the parse and conform stages."""
    return col("parse_fault").isNull() & col("conform_fault").isNull()


def event_id() -> Column:
    """Pack a message's partition and offset into an id, negative to avoid other writers' ids.

    Values too large to pack are hashed into a separate range, so they can neither collide with
    a packed id nor fail the stream.
    """
    partition = col("msg_partition")
    offset = col("msg_offset")
    in_range = partition.between(0, 2**PARTITION_BITS - 1) & offset.between(
        0, 2**OFFSET_BITS - 1
    )
    packed = shiftleft(partition, OFFSET_BITS).bitwiseOR(offset)
    num_packed_ids = 1 << PARTITION_BITS + OFFSET_BITS
    hashed = num_packed_ids + pmod(xxhash64(partition, offset), lit(num_packed_ids))
    return bitwise_not(when(in_range, packed).otherwise(hashed))


def ingest(messages: DataFrame, if_absent: int | None = 0) -> DataFrame:
    """Parse and conform every message, adding an id and an ingestion time taken from ``logged_at``.

    ``stamped_document`` is the full message with its ``ingestion_timestamp`` field set.
    """
    ingestion_ts = format_iso(col("logged_at"))
    return conform(parse(messages), if_absent).withColumns(
        {
            "event_id": event_id(),
            "ingestion_timestamp": ingestion_ts,
            "stamped_document": to_json_with_field("ingestion_timestamp", ingestion_ts),
        }
    )


def typed_events(messages: DataFrame) -> DataFrame:
    """Return the rows from ``ingest`` that are valid for the event table."""
    return ingest(messages).filter(is_valid_event())


def to_timestamped_documents(ingested: DataFrame) -> DataFrame:
    """Project the valid JSON objects from ``ingest`` to the document store and archive schema."""
    return ingested.filter(col("parse_fault").isNull()).select(
        "msg_partition",
        "msg_offset",
        "ingestion_timestamp",
        col("stamped_document").alias("document"),
    )


def with_replay_columns(documents: DataFrame) -> DataFrame:
    """Add ``replayed_document``, whose timestamp is an ISO 8601 string, and ``replay_fault``."""
    epoch = extract_field("timestamp", "double")
    is_valid_time = (
        (json_type(value("timestamp")) == "number")
        & (epoch >= _CALENDAR_START_EPOCH)
        & (epoch < _CALENDAR_END_EPOCH)
    )
    rejection_reason = (
        when(~is_json_object() | col("event_time").isNotNull(), None)
        .when(value("timestamp").isNull(), "missing_timestamp")
        .otherwise("bad_timestamp")
    )
    document = to_json_with_field(
        "timestamp", format_iso(from_epoch(col("event_time")))
    )
    return documents.withColumn(
        "event_time", prevent_inlining(when(is_valid_time, epoch))
    ).withColumns({"replayed_document": document, "replay_fault": rejection_reason})


def extract_rejections(validated: DataFrame) -> DataFrame:
    """Return one row per message and failed stage, with the rejection reason and raw payload."""
    stages = [stage for stage in STAGES if f"{stage}_fault" in validated.columns]
    stack_args = [
        column for stage in stages for column in (lit(stage), col(f"{stage}_fault"))
    ]
    return validated.select(
        "msg_partition",
        "msg_offset",
        stack(lit(len(stages)), *stack_args).alias("stage", "reason"),
        col("msg_value").cast("binary"),
    ).filter(col("reason").isNotNull())


def find_rejected_messages(messages: DataFrame) -> DataFrame:
    """Run all three stages and return their rejections; see ``extract_rejections``."""
    return extract_rejections(with_replay_columns(conform(parse(messages))))


def log_rejections(rejected: DataFrame, load_id: str) -> None:
    """Log the number of rejected messages per stage and reason."""
    for stage, reason, count in rejected.groupBy("stage", "reason").count().collect():
        log.warning(
            "%s: %d messages dropped at stage %s (%s)", load_id, count, stage, reason
        )
