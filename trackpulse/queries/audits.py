"""Queries that audit the topic and event table for data loss, ingestion lag and invalid values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.plans import quality
from trackpulse.sources.inputs import read_table


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, out-of-range and late rows per ingestion date."""
    return quality.count_daily_quality_issues(
        read_table(spark, data_dir, "track_events")
    )


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of ingestion lag."""
    return quality.compute_daily_lag_quantiles(
        read_table(spark, data_dir, "track_events")
    )


def ingestion_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than 30 minutes and count the events delayed by each."""
    return quality.detect_outages(read_table(spark, data_dir, "track_events"))


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched events between the topic and the event table per day."""
    messages = read_table(spark, data_dir, "topic_messages")
    return quality.reconcile(messages, read_table(spark, data_dir, "track_events"))


def payload_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types, including when each was first and last seen."""
    return quality.profile_json_keys(read_table(spark, data_dir, "topic_messages"))


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps and out-of-order timestamps per topic partition."""
    return quality.audit_offsets(read_table(spark, data_dir, "topic_messages"))
