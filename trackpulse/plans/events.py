"""The event table definition, and the filters and projections shared across jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from trackpulse.functions.levels import label
from trackpulse.functions.times import (
    as_utc,
    is_valid_epoch,
    is_readable,
    parse_iso,
    utc_date,
)
from trackpulse.sources.schemas import STORED_EVENTS
from trackpulse.sources.tables import DatePartitionedTable

# Event types produced by the catalog feeds.
NEW_RELEASE = "new_release"
RECOMMENDATION = "recommendation"
SEARCH_RESULT = "search_result"

# A resent event has a new id and a new offset, but the same values in these columns.
# Event time comes first because it is nearly unique, which makes sorting by this key cheap.
EVENT_DEDUP_KEY = ("event_epoch", "track_id", "event_type", "country")


def get_event_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table that ingestion writes to, partitioned by ingestion date."""
    return DatePartitionedTable(spark, path, STORED_EVENTS, utc_date(ingested_at()))


def read_recent_partitions(table: DatePartitionedTable, since: datetime) -> DataFrame:
    """Read the event table partitions that may contain rows ingested at or after ``since``."""
    return table.read_days(
        lambda day: day >= as_utc(since).date().isoformat(), undated=True
    )


def ingested_at() -> Column:
    """Parse an event's ingestion timestamp, returning null if the stored string is malformed."""
    return parse_iso(col("ingestion_timestamp"))


def has_valid_event_time() -> Column:
    """Check whether an event has a valid event time."""
    return is_valid_epoch(col("event_epoch"))


def has_valid_dedup_key() -> Column:
    """Check whether an event's ``EVENT_DEDUP_KEY`` is complete enough to identify it."""
    return col("track_id").isNotNull() & has_valid_event_time()


def has_reported_popularity() -> Column:
    """Check whether an event's popularity was reported by the catalog rather than defaulted."""
    return (
        col("event_type").isin(RECOMMENDATION, SEARCH_RESULT)
        & col("popularity").isNotNull()
    )


def readings(events: DataFrame) -> DataFrame:
    """Return the events with a track id, a valid event time and a reported popularity."""
    return events.filter(has_valid_dedup_key() & has_reported_popularity())


def build_label_timeline(events: DataFrame) -> DataFrame:
    """Prepare readings for ``as_of_join``; ``value`` holds the event id (tiebreaker) and label."""
    return readings(events).select(
        "track_id",
        col("event_epoch").alias("epoch"),
        struct("event_id", label(col("popularity")).alias("label")).alias("value"),
    )


def prefilter_latest_events(events: DataFrame, limit: int) -> DataFrame:
    """Return a subset of ``events`` guaranteed to contain the ``limit`` most recently ingested.

    A single-column scan finds the cutoff time; predicate pushdown then skips older Parquet files.
    """
    ingestion_ts = col("ingestion_timestamp")
    latest = (
        events.select(ingestion_ts)
        .filter(is_readable(ingestion_ts))
        .orderBy(ingestion_ts.desc())
        .limit(limit)
    )
    row_count, cutoff = latest.agg(count("*"), F.min(ingestion_ts)).first()
    return events.filter(ingestion_ts >= cutoff) if row_count == limit else events


def deduplicate_retries(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``event_id`` and ``columns``, dropping duplicates from retried inserts.

    A retried insert duplicates the whole row, so only the requested columns need to be shuffled.
    """
    return events.select("event_id", *columns).distinct()
