"""Test that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from tests.support import assert_matches_sql
from trackpulse.queries import (
    audits,
    audits_sql,
    catalog,
    catalog_sql,
    charts,
    charts_sql,
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    ingestion,
    ingestion_sql,
    live,
    live_sql,
    warehouse,
    warehouse_sql,
)

REFERENCE_SQL = {
    catalog.flatten_recommendations: catalog_sql.RECOMMENDATION_EVENTS,
    catalog.flatten_search_results: catalog_sql.SEARCH_EVENTS,
    catalog.flatten_new_releases: catalog_sql.NEW_RELEASE_EVENTS,
    catalog.publish_catalog_events: catalog_sql.PUBLISHED_EVENTS,
    catalog.catalog_to_event_table: catalog_sql.STORED_EVENT_COUNTS,
    catalog.feed_response_health: catalog_sql.FEED_HEALTH,
    catalog.lost_album_lookups: catalog_sql.UNFETCHED_ALBUMS,
    catalog.search_term_summary: catalog_sql.SEARCH_TERMS,
    catalog.genre_popularity_by_market: catalog_sql.GENRE_RANKING,
    catalog.co_recommended_tracks: catalog_sql.SIMILAR_TRACKS,
    catalog.track_influence_rank: catalog_sql.TRACK_INFLUENCE,
    catalog.artist_collaboration_groups: catalog_sql.ARTIST_GROUPS,
    ingestion.stream_ingest_events: ingestion_sql.INGESTED_EVENTS,
    ingestion.tail_live_topic: ingestion_sql.EVENTS_SINCE_JOINING,
    ingestion.query_document_store: ingestion_sql.TRACK_ACTIVITY,
    ingestion.archive_raw_windows: ingestion_sql.ARCHIVE_WINDOWS,
    ingestion.quarantine_rejected_messages: ingestion_sql.REJECTED_MESSAGES,
    ingestion.replay_topic_history: ingestion_sql.REPLAYED_DOCUMENTS,
    ingestion.json_file_export: ingestion_sql.EXPORTED_DOCUMENTS,
    ingestion.backfill_event_table: ingestion_sql.MISSED_EVENTS,
    ingestion.restore_events_from_archive: ingestion_sql.RESTORED_EVENTS,
    ingestion.compact_raw_archive: ingestion_sql.ARCHIVE_DAYS,
    warehouse.create_warehouse_tables: warehouse_sql.TABLE_CONTENTS,
    warehouse.event_view: warehouse_sql.FLAT_EVENTS,
    warehouse.prediction_view: warehouse_sql.FLAT_PREDICTIONS,
    warehouse.popularity_distribution: warehouse_sql.LEVEL_TOTALS,
    warehouse.popularity_by_country: warehouse_sql.COUNTRY_LEVEL_TOTALS,
    warehouse.events_per_minute: warehouse_sql.MINUTE_VOLUMES,
    warehouse.latest_events: warehouse_sql.LATEST_EVENTS,
    warehouse.latest_predictions: warehouse_sql.LATEST_PREDICTIONS,
    warehouse.metrics_history: warehouse_sql.LATEST_RUNS,
    warehouse.deduplicate_events: warehouse_sql.DEDUPLICATED_EVENTS,
    warehouse.upsert_track_catalog: warehouse_sql.CURRENT_TRACKS,
    warehouse.incremental_daily_rollup: warehouse_sql.DAILY_ROLLUP,
    warehouse.retire_old_events: warehouse_sql.EVENTS_AFTER_RETENTION,
    audits.event_quality_report: audits_sql.DAILY_QUALITY_ISSUES,
    audits.ingestion_outages: audits_sql.OUTAGES,
    audits.reconcile_topic_with_table: audits_sql.RECONCILIATION,
    audits.payload_schema_profile: audits_sql.KEY_PROFILE,
    audits.topic_offset_audit: audits_sql.OFFSET_AUDIT,
    charts.popularity_by_hour_country_type: charts_sql.POPULARITY_CUBE,
    charts.weekly_top_tracks: charts_sql.WEEKLY_CHART,
    charts.trending_tracks: charts_sql.TRENDING_TRACKS,
    charts.artist_summary: charts_sql.ARTIST_PROFILES,
    charts.track_level_history: charts_sql.LEVEL_PERIODS,
    charts.release_to_discovery: charts_sql.POST_RELEASE_POPULARITY,
    live.stream_events_per_minute: live_sql.MINUTE_VOLUMES,
    live.stream_prediction_mix: live_sql.PREDICTION_MIX,
    live.stream_listener_sessions: live_sql.LISTENER_SESSIONS,
    live.stream_prediction_outcomes: live_sql.PREDICTION_OUTCOMES,
    live.stream_breakout_tracks: live_sql.BREAKOUTS,
    datasets.training_rows: datasets_sql.TRAINING_ROWS,
    datasets.dataset_metadata: datasets_sql.METADATA,
    datasets.newest_training_rows: datasets_sql.LATEST_ROWS,
    datasets.training_extract_funnel: datasets_sql.FILTER_FUNNEL,
    datasets.majority_label_baseline: datasets_sql.MAJORITY_LABELS,
    evaluation.evaluate_holdout_runs: evaluation_sql.RUN_SCORES,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.accuracy_by_segment: evaluation_sql.SEGMENT_ACCURACY,
    evaluation.compare_candidate_runs: evaluation_sql.PAIRWISE_RUN_COMPARISON,
    evaluation.log_scored_events: evaluation_sql.PREDICTION_RECORDS,
    evaluation.promote_models: evaluation_sql.SERVING_PERIODS,
    evaluation.retrain_decisions: evaluation_sql.RETRAIN_DECISIONS,
    evaluation.stale_version_audit: evaluation_sql.VERSION_TRAFFIC,
    evaluation.live_accuracy_by_version: evaluation_sql.LIVE_ACCURACY,
    evaluation.training_serving_skew: evaluation_sql.FEATURE_STABILITY,
    evaluation.weekly_label_drift: evaluation_sql.LEVEL_DRIFT,
}

# Queries that use a different plan for hot keys or join inputs too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    catalog.lost_album_lookups,
    catalog.co_recommended_tracks,
    audits.ingestion_outages,
    charts.weekly_top_tracks,
    charts.track_level_history,
    charts.release_to_discovery,
    live.stream_prediction_outcomes,
    live.stream_breakout_tracks,
    evaluation.retrain_decisions,
    evaluation.stale_version_audit,
    evaluation.live_accuracy_by_version,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_matches_sql_with_large_table_plans(spark, odd_dir, as_if_large, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])


@pytest.mark.parametrize(
    "query", [query for query in REFERENCE_SQL if query != datasets.dataset_metadata]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), empty_dir, REFERENCE_SQL[query])


@pytest.mark.slow
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, REFERENCE_SQL[query])
