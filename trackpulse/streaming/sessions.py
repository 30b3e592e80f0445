"""Sessionize streaming play and skip events by listener."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.documents import extract_field, json_type, value
from trackpulse.functions.times import MINUTE, epoch_to_date, slot
from trackpulse.operators.timelines import TimeRanges
from trackpulse.plans.events import has_valid_event_time
from trackpulse.plans.messages import typed_events
from trackpulse.session import cached
from trackpulse.sources.upserts import UpsertTable
from trackpulse.streaming.runner import Schedule, start

_SESSION_KEY = ["user_id", "start_epoch", "end_epoch"]
_SESSIONS_SCHEMA = "user_id string, start_epoch double, end_epoch double, play_count bigint, skip_count bigint"


class ListenerSessions:
    """Maintains listener sessions that end after ``gap_seconds`` of inactivity.

    Spark's session windows require a watermark, which would drop a late event that bridges two
    sessions. The table serves as the state instead: each batch is merged with stored sessions
    that are close in time. Sessions are partitioned by start and end date, so they can be found
    regardless of their duration.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: float = 30 * MINUTE
    ) -> None:
        date_range = concat_ws(
            "_", *[epoch_to_date(col(name)).cast("string") for name in _SESSION_KEY[1:]]
        )
        self.table = UpsertTable(
            spark, path, _SESSIONS_SCHEMA, _SESSION_KEY, date_range
        )
        self.gap = gap_seconds

    def follow(self, messages_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that updates the sessions table from a stream of topic messages."""
        events_df = (
            typed_events(messages_df)
            .filter(col("event_type").isin("play", "skip") & has_valid_event_time())
            .filter(json_type(value("user_id")) == "string")
            .select(
                extract_field("user_id").alias("user_id"), "event_type", "event_epoch"
            )
        )
        return start(events_df, self.apply, schedule)

    def apply(self, events_df: DataFrame, load_id: str) -> None:
        """Merge a batch of (``user_id``, ``event_type``, ``event_epoch``) rows into sessions."""
        # Events in the same gap-sized time bucket belong to one session. Pre-aggregating each
        # bucket into a partial session limits even the busiest listener to a few dozen rows a day.
        new_partials_df = (
            events_df.groupBy(
                "user_id", slot(col("event_epoch"), self.gap).alias("slot")
            )
            .agg(
                F.min("event_epoch").alias("start_epoch"),
                F.max("event_epoch").alias("end_epoch"),
                count_if(col("event_type") == "play").alias("play_count"),
                count_if(col("event_type") == "skip").alias("skip_count"),
                lit(True).alias("is_new"),
            )
            .drop("slot")
        )
        lookup_ranges = TimeRanges.covering(events_df, "event_epoch").widened(
            self.gap, self.gap
        )
        existing_df = (
            self.table.read(lookup_ranges.reach)
            .filter(lookup_ranges.overlap(col("start_epoch"), col("end_epoch")))
            .join(events_df.select("user_id").distinct(), "user_id", "left_semi")
            .withColumn("is_new", lit(False))
        )
        partials_df = self._with_session_start(new_partials_df.unionByName(existing_df))
        sessions_df = partials_df.groupBy(
            "user_id", col("session_start").alias("start_epoch")
        ).agg(
            F.max("end_epoch").alias("end_epoch"),
            F.sum("play_count").alias("play_count"),
            F.sum("skip_count").alias("skip_count"),
            F.max("is_new").alias("changed"),
        )
        with cached(partials_df):
            superseded_df = partials_df.filter(~col("is_new")).join(
                sessions_df, _SESSION_KEY, "left_anti"
            )
            self.table.upsert(
                sessions_df.filter("changed"), load_id, retract=superseded_df
            )

    def read(self) -> DataFrame:
        """Return all sessions as of the latest batch, including open sessions."""
        return self.table.read()

    def _with_session_start(self, partials_df: DataFrame) -> DataFrame:
        window = Window.partitionBy("user_id").orderBy("start_epoch", "is_new")
        max_prior_end = F.max("end_epoch").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = coalesce(
            col("start_epoch") - max_prior_end > self.gap, lit(True)
        )
        return partials_df.withColumn(
            "opens_at", when(starts_session, col("start_epoch"))
        ).withColumn("session_start", F.max("opens_at").over(window))
