"""Track lifecycle analysis: post-release discovery and popularity level history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from trackpulse.functions.levels import label, level_name
from trackpulse.functions.times import DAY, HOUR
from trackpulse.operators.joins import salted_join
from trackpulse.operators.timelines import collapse_value_runs
from trackpulse.plans.events import NEW_RELEASE, has_valid_dedup_key, readings


def build_level_periods(events: DataFrame) -> DataFrame:
    """Build each track's popularity level history as numbered event-time validity periods."""
    labelled_readings = readings(events).withColumn("label", label(col("popularity")))
    return collapse_value_runs(
        labelled_readings, "track_id", "event_epoch", "event_id", "label"
    ).select(
        "track_id",
        col("run_number").alias("period_number"),
        level_name(col("label")).alias("popularity_level"),
        "from_epoch",
        "until_epoch",
        col("row_count").alias("reading_count"),
    )


def summarize_post_release_popularity(
    events: DataFrame, peak_days: int = 14
) -> DataFrame:
    """Return each released track's first post-release reading and its peak within ``peak_days``.

    Only min and max aggregates are used, so the input does not need to be deduplicated.
    """
    releases = (
        events.filter(has_valid_dedup_key() & (col("event_type") == NEW_RELEASE))
        .groupBy("track_id")
        .agg(F.min("event_epoch").alias("release_epoch"))
    )
    reading_columns = ["event_epoch", "event_id", "event_type", "country", "popularity"]
    age_seconds = col("event_epoch") - col("release_epoch")
    post_release_stats = (
        salted_join(
            readings(events).select("track_id", *reading_columns),
            releases,
            ["track_id"],
        )
        .filter(age_seconds >= 0)
        .groupBy("track_id")
        .agg(
            F.min(struct(*reading_columns)).alias("first"),
            F.max(when(age_seconds <= peak_days * DAY, col("popularity"))).alias(
                "peak_popularity"
            ),
        )
    )
    return releases.join(post_release_stats, "track_id", "left").select(
        "track_id",
        "release_epoch",
        ((col("first.event_epoch") - col("release_epoch")) / HOUR).alias(
            "hours_to_discovery"
        ),
        col("first.event_type").alias("discovered_by"),
        col("first.country").alias("discovery_country"),
        col("first.popularity").alias("discovery_popularity"),
        "peak_popularity",
    )
