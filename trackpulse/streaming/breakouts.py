"""Detect tracks whose popularity rises to the high level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.levels import HIGH_THRESHOLD
from trackpulse.functions.times import DAY, epoch_to_date, slot
from trackpulse.operators.joins import salted_join
from trackpulse.operators.timelines import TimeRanges
from trackpulse.plans.events import readings
from trackpulse.session import computed, run_concurrently
from trackpulse.sources.tables import DatePartitionedTable
from trackpulse.sources.upserts import KEY_BUCKETS, UpsertTable, key_bucket
from trackpulse.streaming.runner import Schedule, start

_READING_COLUMNS = ("event_epoch", "event_id", "popularity", "country")
_PENDING_SCHEMA = "track_id string, event_epoch double, event_id bigint, popularity bigint, country string"
_READING_TYPE = (
    "struct<event_epoch:double,event_id:bigint,popularity:bigint,country:string>"
)
_TRACK_STATE_SCHEMA = f"track_id string, baseline {_READING_TYPE}, breakout {_READING_TYPE}, waiting_until double"


class Breakouts:
    """Maintains each track's *baseline* and *breakout* readings.

    The baseline is the earliest reading below the high threshold, and the breakout is the earliest
    high reading after it. Late data can only move the baseline earlier, so only the first high
    reading after it is kept. High readings with no earlier baseline go to a pending table in case
    one arrives. A track's ``waiting_until`` is the event time of its latest pending reading, which
    lets batches of in-order readings skip that table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, num_buckets: int = KEY_BUCKETS
    ) -> None:
        bucket = key_bucket("track_id", num_buckets)
        day = epoch_to_date(col("event_epoch"))
        self.tracks = UpsertTable(
            spark, f"{folder}/tracks", _TRACK_STATE_SCHEMA, ["track_id"], bucket
        )
        self.waiting = DatePartitionedTable(
            spark, f"{folder}/waiting", _PENDING_SCHEMA, day
        )

    def follow(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that updates the breakouts from a stream of events."""
        return start(
            readings(events).select("track_id", *_READING_COLUMNS),
            self._apply,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return the tracks that have a breakout as of the latest batch."""
        return (
            self.tracks.read()
            .filter("breakout is not null")
            .select(
                "track_id",
                col("baseline.event_epoch").alias("baseline_epoch"),
                col("baseline.popularity").alias("baseline_popularity"),
                col("breakout.event_epoch").alias("breakout_epoch"),
                col("breakout.popularity").alias("breakout_popularity"),
                col("breakout.country").alias("breakout_country"),
            )
        )

    def _apply(self, batch: DataFrame, load_name: str) -> None:
        is_high = col("popularity") >= HIGH_THRESHOLD
        epoch = col("event_epoch")
        tracks = self._baselines(batch, ~is_high)
        with computed(tracks):
            high_readings = batch.filter(is_high).withColumn("is_new", lit(True))
            high_readings = high_readings.unionByName(
                self._revived(tracks).withColumn("is_new", lit(False))
            )
            baselines = tracks.selectExpr(
                "track_id", "baseline.event_epoch as baseline_epoch"
            )
            candidates = salted_join(high_readings, baselines, ["track_id"])
            is_after_baseline = (epoch > col("baseline_epoch")).eqNullSafe(True)
            track_updates = candidates.groupBy("track_id").agg(
                F.min(when(is_after_baseline, struct(*_READING_COLUMNS))).alias(
                    "climb"
                ),
                F.max(when(~is_after_baseline, epoch)).alias("waits"),
            )
            changed_tracks = (
                tracks.join(track_updates, "track_id", "left")
                .withColumn("breakout", least("stored.breakout", "climb"))
                .withColumn("waiting_until", greatest("stored.waiting_until", "waits"))
                .filter("not struct(baseline, breakout, waiting_until) <=> stored")
            )
            run_concurrently(
                batch.sparkSession,
                [
                    lambda: self.tracks.upsert(changed_tracks, load_name),
                    lambda: self.waiting.append(
                        candidates.filter(col("is_new") & ~is_after_baseline), load_name
                    ),
                ],
            )

    def _baselines(self, batch: DataFrame, is_low: Column) -> DataFrame:
        """Return each track in the batch with its ``stored`` state and updated ``baseline``."""
        earliest_low = F.min(when(is_low, struct(*_READING_COLUMNS))).alias("low")
        stored_state = (
            self.tracks.read_around(batch)
            .join(batch.select("track_id").distinct(), "track_id", "left_semi")
            .selectExpr(
                "track_id", "struct(baseline, breakout, waiting_until) as stored"
            )
        )
        tracks = (
            batch.groupBy("track_id")
            .agg(earliest_low)
            .join(stored_state, "track_id", "left")
        )
        return tracks.withColumn("baseline", least("stored.baseline", "low"))

    def _revived(self, tracks: DataFrame) -> DataFrame:
        """Read the pending readings that now follow their baseline, pruning partitions by date."""
        since = col("since")
        until = col("until")
        epoch = col("event_epoch")
        time_bounds = tracks.select(
            "track_id",
            col("baseline.event_epoch").alias("since"),
            least("stored.baseline.event_epoch", "stored.waiting_until").alias("until"),
            "stored.waiting_until",
        ).filter(col("waiting_until").isNotNull() & (since < until))
        days = (
            time_bounds.select(
                slot(since, DAY).alias("first"), slot(until, DAY).alias("last")
            )
            .distinct()
            .select(explode(sequence("first", "last")).alias("day"))
        )
        time_ranges = TimeRanges.covering(
            days.withColumn("midnight", col("day") * DAY), "midnight"
        )
        candidates = salted_join(
            self.waiting.read_days(time_ranges.reach), time_bounds, ["track_id"]
        )
        return candidates.filter((epoch > since) & (epoch <= until)).select(
            "track_id", *_READING_COLUMNS
        )
