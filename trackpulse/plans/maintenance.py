"""Jobs that backfill and deduplicate the event table and incrementally update derived tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from trackpulse.functions.times import epoch_to_date
from trackpulse.operators.joins import salted_join
from trackpulse.operators.ranking import first_per_key
from trackpulse.operators.timelines import TimeRanges
from trackpulse.plans.events import (
    EVENT_DEDUP_KEY,
    ingested_at,
    has_valid_dedup_key,
    has_valid_event_time,
    has_reported_popularity,
    read_recent_partitions,
    deduplicate_retries,
)
from trackpulse.plans.messages import typed_events
from trackpulse.session import cached, materialize
from trackpulse.sources.schemas import STORED_EVENTS, column_names
from trackpulse.sources.tables import DatePartitionedTable
from trackpulse.sources.upserts import KEY_BUCKETS, UpsertTable, key_bucket

_TRACK_ATTRIBUTE_TYPES = {
    "track_name": "string",
    "artist": "string",
    "album": "string",
    "popularity": "bigint",
}
_ROLLUP_KEY = ("event_date", "country", "event_type")


def import_events(
    events: DataFrame, table: DatePartitionedTable, load_id: str = "history"
) -> None:
    """Append events that bypassed the topic, and so have no offset, to an event table."""
    null_position_cols = dict.fromkeys(
        ["msg_partition", "msg_offset"], lit(None).cast("bigint")
    )
    table.append(events.withColumns(null_position_cols), load_id)


def find_events_missing_from_topic(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ``events`` whose deduplication key matches no valid event in ``messages``."""
    dedup_key = struct(*EVENT_DEDUP_KEY).alias("identity")
    topic_keys = (
        typed_events(messages)
        .select(dedup_key, lit(True).alias("is_coming"))
        .distinct()
    )
    joined = salted_join(
        events.select("*", dedup_key), materialize(topic_keys), ["identity"], "left"
    )
    return joined.filter("is_coming is null").select(*events.columns)


def backfill(
    messages: DataFrame,
    table: DatePartitionedTable,
    load_id: str,
    ingested_since: datetime | None = None,
) -> DataFrame:
    """Append and return the first occurrence of each topic event that is missing from ``table``.

    The topic retains days of data and the table months, so only table rows in the topic's time
    ranges are read. Pass ``ingested_since`` if none of the topic's events can have been stored
    before then, to avoid listing older partitions.
    """
    stored = (
        read_recent_partitions(table, ingested_since)
        if ingested_since
        else table.read()
    )
    incoming = typed_events(messages).select(*column_names(STORED_EVENTS), "logged_at")
    with cached(incoming):
        time_ranges = TimeRanges.covering(incoming, "event_epoch")
        existing_keys = stored.filter(time_ranges.contain(col("event_epoch"))).select(
            *EVENT_DEDUP_KEY
        )
        # Existing events have a null logged_at, so they sort ahead of incoming duplicates.
        deduplicated = first_per_key(
            incoming.unionByName(existing_keys, allowMissingColumns=True),
            EVENT_DEDUP_KEY,
            ["logged_at", "msg_partition", "msg_offset"],
        )
        table.append(deduplicated.filter(col("logged_at").isNotNull()), load_id)
    return table.read(load_id)


def first_arrivals(events: DataFrame) -> DataFrame:
    """Deduplicate retries and resends, keeping the earliest ingested row with a ``copy_count``.

    Rows without a track id or a valid event time cannot be matched when resent, so they are
    deduplicated only against rows with the same ``event_id``.
    """
    fallback_key = when(has_valid_dedup_key(), None).otherwise(col("event_id"))
    ingestion_micros = coalesce(unix_micros(ingested_at()), lit(2**63 - 1))
    deduplicated = first_per_key(
        events.withColumns({"own_id": fallback_key, "arrival": ingestion_micros}),
        [*EVENT_DEDUP_KEY, "own_id"],
        ["arrival", "event_id"],
        count("*").alias("copy_count"),
    )
    return deduplicated.drop("own_id", "arrival")


class TrackCatalog:
    """Current state of each track, built incrementally from loads that may arrive out of order.

    Each attribute is stored with the time and id of its source event, so that a late-arriving
    event cannot overwrite a newer value.
    """

    def __init__(
        self, spark: SparkSession, path: str, num_buckets: int = KEY_BUCKETS
    ) -> None:
        attributes_ddl = ", ".join(
            f"{name} struct<event_epoch:double,event_id:bigint,value:{data_type}>"
            for name, data_type in _TRACK_ATTRIBUTE_TYPES.items()
        )
        stats_ddl = "first_epoch double, last_epoch double, event_count bigint"
        schema = f"track_id string, {attributes_ddl}, {stats_ddl}"
        self.table = UpsertTable(
            spark, path, schema, ["track_id"], key_bucket("track_id", num_buckets)
        )

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Upsert a load, skipping it if already applied. Loads must not share events."""
        updates = self._summarize(events).alias("new")
        existing = self.table.read_around(events).alias("old")
        latest_value_cols = [*_TRACK_ATTRIBUTE_TYPES, "last_epoch"]
        merged = updates.join(existing, "track_id", "left").select(
            "track_id",
            *[
                greatest(f"new.{name}", f"old.{name}").alias(name)
                for name in latest_value_cols
            ],
            least("new.first_epoch", "old.first_epoch").alias("first_epoch"),
            (col("new.event_count") + zeroifnull("old.event_count")).alias(
                "event_count"
            ),
        )
        self.table.upsert(merged, load_id)

    def read(self) -> DataFrame:
        """Return each track's latest attribute values, event time range and event count."""
        return self.table.read().withColumns(
            {name: col(name)["value"] for name in _TRACK_ATTRIBUTE_TYPES}
        )

    @staticmethod
    def _summarize(events: DataFrame) -> DataFrame:
        """Aggregate ``events`` to one row per track in the table's schema."""

        def get_latest_non_null(name: str) -> Column:
            versioned_value = struct(
                "event_epoch", "event_id", col(name).alias("value")
            )
            return F.max(when(col(name).isNotNull(), versioned_value)).alias(name)

        popularity = when(has_reported_popularity(), col("popularity"))
        valid_events = events.filter(has_valid_dedup_key()).withColumn(
            "popularity", popularity
        )
        # Retried inserts affect only the count, so the wide rows need not be deduplicated.
        attributes = valid_events.groupBy("track_id").agg(
            *map(get_latest_non_null, _TRACK_ATTRIBUTE_TYPES)
        )
        event_stats = (
            deduplicate_retries(valid_events, "track_id", "event_epoch")
            .groupBy("track_id")
            .agg(
                F.min("event_epoch").alias("first_epoch"),
                F.max("event_epoch").alias("last_epoch"),
                count("*").alias("event_count"),
            )
        )
        return attributes.join(event_stats, "track_id")


class DailyRollup:
    """Incremental rollup of event counts and mean popularity per day, country and event type.

    Sums are stored rather than means, so a late-arriving event updates its day without a rescan.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "event_date date, country string, event_type string, event_count bigint, "
            "popularity_sum double, popularity_count bigint, load_count bigint, last_load string"
        )
        self.table = UpsertTable(spark, path, schema, _ROLLUP_KEY, col("event_date"))

    def apply(self, events: DataFrame, load_id: str) -> None:
        """Upsert only the rows affected by a load, skipping the load if already applied."""
        updates = (
            events.filter(has_valid_event_time())
            .groupBy(
                epoch_to_date(col("event_epoch")).alias("event_date"),
                "country",
                "event_type",
            )
            .agg(
                count("*").alias("event_count"),
                F.sum(col("popularity").cast("double")).alias("popularity_sum"),
                count("popularity").alias("popularity_count"),
                lit(1).alias("load_count"),
                lit(True).alias("touched"),
            )
        )
        additive_cols = [
            "event_count",
            "popularity_sum",
            "popularity_count",
            "load_count",
        ]
        with cached(updates):
            merged = (
                updates.unionByName(
                    self.table.read_around(updates), allowMissingColumns=True
                )
                .groupBy(*_ROLLUP_KEY)
                .agg(
                    *[F.sum(name).alias(name) for name in additive_cols],
                    F.max("touched").alias("touched"),
                )
            )
            self.table.upsert(
                merged.filter("touched").withColumn("last_load", lit(load_id)), load_id
            )

    def read(self, latest_load: str) -> DataFrame:
        """Return the rollup with the ``merge_action`` that ``latest_load`` applied to each row."""
        action = (
            when(col("last_load") != latest_load, "unchanged")
            .when(col("load_count") == 1, "inserted")
            .otherwise("updated")
        )
        return self.table.read().select(
            *_ROLLUP_KEY,
            "event_count",
            try_divide("popularity_sum", "popularity_count").alias("mean_popularity"),
            action.alias("merge_action"),
        )
