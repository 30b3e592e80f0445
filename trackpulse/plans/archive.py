"""Jobs that count, restore and compact raw archive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    window,
)

from trackpulse.functions.documents import (
    extract_field,
    json_error_reason,
    with_parsed_document,
)
from trackpulse.functions.times import parse_iso, utc_date
from trackpulse.operators.sizing import repartition_for_parallelism
from trackpulse.plans.messages import EVENT_DOCUMENT_SCHEMA, conform
from trackpulse.session import cached, computed, materialize, run_concurrently
from trackpulse.sources.archives import DailyArchive
from trackpulse.sources.schemas import EVENT_FIELDS, column_names
from trackpulse.sources.tables import AppendTable

RESTORED_EVENTS_SCHEMA = f"line_digest binary, {EVENT_FIELDS}"
REJECTED_LINES_SCHEMA = (
    "file_name string, line_number bigint, reason string, line_text string"
)

# Placeholder stored in the event table when a document has no ingestion timestamp.
NO_INGESTION_TIME = "None"

_ARRIVAL_SCHEMA = "struct<ingestion_timestamp:string,track_id:string>"


def count_by_arrival_window(lines: DataFrame) -> DataFrame:
    """Count lines and distinct tracks per 60-second arrival window."""
    arrivals = with_parsed_document(lines, col("line_text"), _ARRIVAL_SCHEMA).select(
        parse_iso(extract_field("ingestion_timestamp")).alias("arrived"),
        extract_field("track_id").alias("track_id"),
    )
    counts = arrivals.groupBy(window("arrived", "60 seconds")).agg(
        count("*").alias("line_count"), count_distinct("track_id").alias("track_count")
    )
    return counts.select(
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        "line_count",
        "track_count",
    )


def restore_events(
    lines: DataFrame, events: AppendTable, quarantine: AppendTable, load_id: str
) -> None:
    """Rebuild typed events from archive lines, preserving their original ingestion timestamps.

    Lines are deduplicated by SHA-256 digest across files and reruns, so the restore is idempotent.
    Invalid lines are written to ``quarantine`` with their file name and line number.
    """
    ingestion_timestamp = coalesce(
        extract_field("ingestion_timestamp"), lit(NO_INGESTION_TIME)
    )
    validated = (
        conform(
            with_parsed_document(
                repartition_for_parallelism(lines),
                col("line_text"),
                EVENT_DOCUMENT_SCHEMA,
            )
        )
        .withColumns(
            {
                "ingestion_timestamp": ingestion_timestamp,
                "reason": coalesce(json_error_reason(), "conform_fault"),
            }
        )
        .select(
            unhex(sha2("line_text", 256)).alias("line_digest"),
            *column_names(EVENT_FIELDS),
            "file_name",
            "line_number",
            "reason",
            when(col("reason").isNotNull(), col("line_text")).alias("line_text"),
        )
    )
    with computed(validated):
        restored = (
            validated.filter("reason is null")
            .select(*column_names(RESTORED_EVENTS_SCHEMA))
            .distinct()
        )
        new_events = restored.join(events.read(), "line_digest", "left_anti")
        rejected = validated.filter("reason is not null")
        new_rejects = rejected.join(
            quarantine.read(), ["file_name", "line_number"], "left_anti"
        )
        run_concurrently(
            lines.sparkSession,
            [
                lambda: events.append(new_events, load_id),
                lambda: quarantine.append(new_rejects, load_id),
            ],
        )


def compact(lines: DataFrame, archive: DailyArchive) -> DataFrame:
    """Rewrite ``lines`` unchanged into ``archive``, overwriting their daily partitions.

    Returns, per day written, the source file count and the line and byte counts read back from
    the archive.
    """
    parsed = with_parsed_document(
        repartition_for_parallelism(lines), col("line_text"), _ARRIVAL_SCHEMA
    )
    ingestion_date = utc_date(parse_iso(extract_field("ingestion_timestamp"))).alias(
        "ingestion_date"
    )
    source_file_count = count_distinct("file_name").alias("source_files")
    with cached(parsed.select("file_name", "line_text", ingestion_date)) as dated_lines:
        archive.replace_days(dated_lines)
        source_stats = materialize(
            dated_lines.groupBy("ingestion_date").agg(source_file_count)
        )

    byte_count = F.sum(octet_length("line_text")).alias("byte_count")
    archive_stats = (
        archive.read()
        .groupBy(col("ingestion_date").alias("day"))
        .agg(count("*").alias("line_count"), byte_count)
    )
    join_condition = col("ingestion_date").eqNullSafe(col("day"))
    return source_stats.join(archive_stats, join_condition, "left").drop("day")
