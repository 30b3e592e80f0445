"""Run ingestion, training and scoring in sequence, each loading its own warehouse table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from trackpulse.functions.times import format_run_id
from trackpulse.model.registry import Registry
from trackpulse.model.training import Recipe, RunResult, run_training
from trackpulse.plans.events import (
    RECOMMENDATION,
    get_event_table,
    read_recent_partitions,
)
from trackpulse.plans.warehouse import (
    FLAT_PREDICTIONS,
    RUN_METRICS,
    TYPED_EVENTS,
    Warehouse,
)
from trackpulse.streaming.ingest import IngestOutputs, start_ingestion
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.scoring import RequestScorer

log = logging.getLogger(__name__)


def ingest_train_score(
    messages_df: DataFrame,
    requests_df: DataFrame,
    warehouse: Warehouse,
    base_path: str,
    now: datetime,
    config: Recipe = Recipe(),
) -> RunResult:
    """Ingest all available messages, train a model on them, and score pending requests.

    Requests remain pending until a model has been promoted. Non-search requests are scored as
    recommendation events. All progress is stored under ``base_path``, so rerunning with the same
    ``now`` is idempotent: it resumes interrupted work without repeating completed work.
    """
    spark = warehouse.spark
    warehouse.create()

    event_table = get_event_table(spark, f"{base_path}/events")
    outputs = IngestOutputs(events=event_table, warehouse=warehouse.sink(TYPED_EVENTS))
    start_ingestion(
        messages_df, outputs, Schedule.once(f"{base_path}/ingestion")
    ).awaitTermination()

    registry = Registry(
        spark, f"{base_path}/registry", warehouse=warehouse.sink(RUN_METRICS)
    )
    recent_events_df = read_recent_partitions(event_table, now - config.history)
    run = run_training(recent_events_df, registry, format_run_id(now), now, config)

    if registry.serving_version() is None:
        log.warning(
            "Run %s failed the gate and no model is serving; requests wait.", run.run_id
        )
    else:
        scoring_path = f"{base_path}/scoring"
        prediction_sink = warehouse.sink(FLAT_PREDICTIONS)
        scorer = RequestScorer(
            registry, scoring_path, warehouse=prediction_sink, other_type=RECOMMENDATION
        )
        scorer.follow(requests_df, Schedule.once(scoring_path)).awaitTermination()
    return run
