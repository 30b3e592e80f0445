"""Queries over the landed catalog responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from trackpulse.functions.levels import level, level_counts
from trackpulse.functions.times import epoch_to_date
from trackpulse.plans import feed_reports, feeds, networks
from trackpulse.plans.events import get_event_table
from trackpulse.session import new_work_dir
from trackpulse.sources.inputs import read_table
from trackpulse.sources.topics import FileTopic
from trackpulse.streaming.ingest import IngestOutputs, start_ingestion
from trackpulse.streaming.runner import Schedule


def flatten_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per recommended track."""
    responses = read_table(spark, data_dir, "feed_responses")
    return feeds.extract_track_list_events(responses, feeds.RECOMMENDATIONS)


def flatten_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per search hit, including its search term."""
    return feeds.extract_track_list_events(
        read_table(spark, data_dir, "feed_responses"), feeds.SEARCH
    )


def flatten_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per track of each new-release album whose lookup succeeded."""
    return feeds.extract_new_release_events(
        *_read_responses_and_lookups(spark, data_dir)
    )


def publish_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish tracks from all three feeds as JSON messages, then read back and decode them."""
    topic = FileTopic(spark, new_work_dir(spark, "topic"))
    feeds.publish_catalog(*_read_responses_and_lookups(spark, data_dir), topic)
    return feeds.decode_messages(topic.read())


def catalog_to_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feeds, ingest the topic, and count the stored events by day, type and country."""
    work_dir = new_work_dir(spark, "catalog")
    topic = FileTopic(spark, f"{work_dir}/topic")
    table = get_event_table(spark, f"{work_dir}/events")
    feeds.publish_catalog(*_read_responses_and_lookups(spark, data_dir), topic)
    outputs = IngestOutputs(events=table)
    start_ingestion(topic.stream(), outputs, Schedule.once(work_dir)).awaitTermination()

    events = table.read()
    published_count = topic.read().count()
    stored_count = events.count()
    if published_count != stored_count:
        raise RuntimeError(
            f"{published_count} messages were published but {stored_count} events were stored."
        )
    event_date = epoch_to_date(col("event_epoch")).alias("event_date")
    return events.groupBy(event_date, "event_type", "country").agg(
        count("*").alias("event_count"), *level_counts(level(col("popularity")))
    )


def feed_response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily success, failure, throttling and item counts per feed."""
    return feed_reports.compute_daily_health(
        *_read_responses_and_lookups(spark, data_dir)
    )


def lost_album_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new-release albums whose track lookup needs to be retried."""
    return feed_reports.find_unfetched_albums(
        *_read_responses_and_lookups(spark, data_dir)
    )


def search_term_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each search term's zero-result count, mean popularity and most frequent top hit."""
    return feed_reports.summarize_search_terms(
        read_table(spark, data_dir, "feed_responses")
    )


def genre_popularity_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres within each market by the mean popularity of their recommended tracks."""
    return feed_reports.rank_genres(read_table(spark, data_dir, "feed_responses"))


def co_recommended_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's five most similar tracks by recommendation list overlap."""
    return networks.find_similar_tracks(read_table(spark, data_dir, "feed_responses"))


def track_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank centrality in the co-recommendation graph."""
    return networks.compute_track_influence(
        read_table(spark, data_dir, "feed_responses")
    )


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components based on shared track credits."""
    return networks.find_artist_groups(*_read_responses_and_lookups(spark, data_dir))


def _read_responses_and_lookups(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "feed_responses"),
        read_table(spark, data_dir, "album_responses"),
    )
