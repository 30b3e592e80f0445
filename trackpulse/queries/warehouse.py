"""Queries that build the warehouse tables and feed the dashboards."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackpulse.functions.times import is_readable, iso_text
from trackpulse.model.extract import TRAINING_LOOKBACK
from trackpulse.plans import dashboards, maintenance, retention
from trackpulse.plans.events import get_event_table
from trackpulse.plans.warehouse import (
    TABLE_SCHEMAS,
    Warehouse,
    to_warehouse_events,
    flat_predictions,
)
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.session import run_concurrently, new_work_dir
from trackpulse.sources.inputs import read_table, stream_table
from trackpulse.sources.schemas import INPUT_TABLES
from trackpulse.sources.tables import AppendTable
from trackpulse.sources.topics import FileTopic
from trackpulse.streaming.warehouse_loads import ingest_train_score


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the three warehouse tables in a new database and summarize their contents."""
    warehouse = _create_warehouse(spark)
    warehouse.create()
    sources = zip(TABLE_SCHEMAS, ["track_events", "prediction_log", "model_metrics"])
    run_concurrently(
        spark,
        [
            partial(
                warehouse.append, name, read_table(spark, data_dir, source), "history"
            )
            for name, source in sources
        ],
    )
    # Every deployment reruns table creation; the summary shows that it is idempotent.
    warehouse.create()
    warehouse.expose()
    return warehouse.contents()


def run_dashboard_pipeline(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Ingest, train and score into an empty warehouse, then build the four dashboard panels."""
    warehouse = _create_warehouse(spark)
    messages = FileTopic.in_data_folder(spark, data_dir).stream()
    requests = stream_table(spark, data_dir, "scoring_requests")
    ingest_train_score(
        messages, requests, warehouse, new_work_dir(spark, "warehouse-loads"), now
    )
    return dashboards.Dashboard(warehouse, now).panels()


def event_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored events with typed timestamps, the hour of day and one-hot features."""
    return to_warehouse_events(read_table(spark, data_dir, "track_events"))


def prediction_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten prediction records to the schema the dashboards read."""
    return flat_predictions(read_table(spark, data_dir, "prediction_log"))


def popularity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by popularity level."""
    return dashboards.count_predictions_by_level(
        read_table(spark, data_dir, "prediction_log")
    )


def popularity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by country name and popularity level."""
    return dashboards.count_predictions_by_country_and_level(
        read_table(spark, data_dir, "prediction_log")
    )


def events_per_minute(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count events per minute of event time over the last hour."""
    return dashboards.minute_volumes(read_table(spark, data_dir, "track_events"), now)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recently ingested events."""
    return dashboards.get_latest_events(read_table(spark, data_dir, "track_events"))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent predictions."""
    return dashboards.get_latest_predictions(
        read_table(spark, data_dir, "prediction_log")
    )


def metrics_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics of the 20 most recent training runs."""
    return dashboards.get_latest_runs(read_table(spark, data_dir, "model_metrics"))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table without duplicates from retried inserts and resent events."""
    schema = f"{INPUT_TABLES['track_events']}, copy_count bigint"
    table = AppendTable(spark, new_work_dir(spark, "deduplicated"), schema)
    table.append(
        maintenance.first_arrivals(read_table(spark, data_dir, "track_events")),
        "events",
    )
    return table.read()


def upsert_track_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one row per track from events ingested before, during and after March 2025."""
    catalog = maintenance.TrackCatalog(spark, new_work_dir(spark, "tracks"))
    cutoffs = [datetime(2025, month, 1, tzinfo=timezone.utc) for month in (3, 4)]
    for load_id, events in _split_into_loads(
        read_table(spark, data_dir, "track_events"), cutoffs
    ).items():
        catalog.apply(events, load_id)
    return catalog.read()


def incremental_daily_rollup(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build the daily rollup from older events, then merge in those ingested in the last week."""
    rollup = maintenance.DailyRollup(spark, new_work_dir(spark, "rollup"))
    loads = _split_into_loads(
        read_table(spark, data_dir, "track_events"), [now - timedelta(weeks=1)]
    )
    for load_id, events in loads.items():
        rollup.apply(events, load_id)
    return rollup.read(latest_load=max(loads))


def retire_old_events(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Move days older than the training lookback to a history table; list each event's location."""
    work_dir = new_work_dir(spark, "retention")
    live, history = (
        get_event_table(spark, f"{work_dir}/{name}") for name in ("live", "history")
    )
    maintenance.import_events(read_table(spark, data_dir, "track_events"), live)
    # A scheduler may start the job twice; the result shows that it is idempotent.
    for _ in range(2):
        retention.retire(live, history, now, TRAINING_LOOKBACK)
    return retention.union_live_and_history(live, history).drop(
        "msg_partition", "msg_offset"
    )


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark, f"warehouse_{uuid.uuid4().hex}", new_work_dir(spark, "warehouse")
    )


def _split_into_loads(
    events: DataFrame, cutoffs: list[datetime]
) -> dict[str, DataFrame]:
    """Split ``events`` at ingestion-time ``cutoffs``; invalid timestamps go to the last load."""
    ingested_at = col("ingestion_timestamp")
    loads = []
    for cutoff in cutoffs:
        is_before_cutoff = (
            ingested_at.isNotNull()
            & (ingested_at < iso_text(cutoff))
            & is_readable(ingested_at)
        )
        loads.append(events.filter(is_before_cutoff))
        events = events.filter(~is_before_cutoff)
    return {f"load-{number}": df for number, df in enumerate([*loads, events], 1)}
