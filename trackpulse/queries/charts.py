"""Analytics queries for tracks, artists and markets."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackpulse.plans import charts, tracks
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.sources.inputs import read_table


def popularity_by_hour_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a popularity cube over hour, country and event type, including all subtotals."""
    return charts.build_popularity_cube(read_table(spark, data_dir, "track_events"))


def weekly_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's weekly top ten tracks with their previous week's rank."""
    return charts.build_weekly_chart(read_table(spark, data_dir, "track_events"))


def trending_tracks(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each country's top 20 tracks by exposure growth over the last week."""
    return charts.find_trending_tracks(read_table(spark, data_dir, "track_events"), now)


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's reach, catalog size and typical popularity."""
    return charts.build_artist_profiles(read_table(spark, data_dir, "track_events"))


def approx_track_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track counts per country, by day and by trailing week."""
    return charts.estimate_distinct_tracks(read_table(spark, data_dir, "track_events"))


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks (1% or more of a country's events), which bias the training data."""
    return charts.find_heavy_hitter_tracks(read_table(spark, data_dir, "track_events"))


def track_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity level history as validity periods."""
    return tracks.build_level_periods(read_table(spark, data_dir, "track_events"))


def release_to_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each new release's time to discovery and early peak popularity."""
    return tracks.summarize_post_release_popularity(
        read_table(spark, data_dir, "track_events")
    )
