"""Orchestrate ingestion, accuracy checks, retraining, promotion and scoring in one loop."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from trackpulse.functions.times import format_run_id
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.registry import Registry
from trackpulse.model.training import Recipe, decide_historical_retraining, run_training
from trackpulse.plans.events import read_recent_partitions
from trackpulse.plans.maintenance import import_events, find_events_missing_from_topic
from trackpulse.plans.warehouse import (
    FLAT_PREDICTIONS,
    RUN_METRICS,
    TABLE_SCHEMAS,
    TYPED_EVENTS,
    Warehouse,
)
from trackpulse.session import run_concurrently
from trackpulse.sources.archives import FILES_PER_WINDOW
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.tables import AppendTable, Sink
from trackpulse.sources.upserts import UpsertTable
from trackpulse.streaming.ingest import IngestOutputs, start_ingestion
from trackpulse.streaming.runner import Schedule, start
from trackpulse.streaming.scoring import RequestScorer

log = logging.getLogger(__name__)

_DECISIONS_SCHEMA = (
    "call_id bigint, last_accuracy double, threshold double, forced boolean, retrain boolean, "
    "run_id string"
)


class ServingLoop:
    """Keeps the serving model up to date, storing all tables and checkpoints in ``folder``.

    Each step is a stream with its own checkpoint, so cycles are incremental and the next cycle
    resumes an interrupted one. A model that fails the promotion gate is never served; requests stay
    pending until a model passes or is deployed manually. Events, metrics and predictions are also
    written to ``warehouse``, and predictions to ``documents``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        recipe: Recipe = Recipe(),
        documents: Sink | None = None,
        warehouse: Warehouse | None = None,
        state_partitions: int | None = None,
        files_per_window: int = FILES_PER_WINDOW,
    ) -> None:
        sinks = {name: warehouse and warehouse.sink(name) for name in TABLE_SCHEMAS}
        outputs = IngestOutputs.in_folder(
            spark, f"{folder}/ingestion", files_per_window
        )
        self.spark = spark
        self.folder = folder
        self.recipe = replace(recipe, flags=REQUEST_CATEGORIES)
        self.state_partitions = state_partitions
        self.ingested = replace(outputs, warehouse=sinks[TYPED_EVENTS])
        self.events = self.ingested.events
        self.decisions = AppendTable(
            spark, f"{folder}/checks/decisions", _DECISIONS_SCHEMA
        )
        self.asked_for = UpsertTable(
            spark,
            f"{folder}/checks/asked_for",
            "name string, run_id string",
            ["name"],
            lit(0),
        )
        self.registry = Registry(
            spark, f"{folder}/registry", warehouse=sinks[RUN_METRICS]
        )
        self.scorer = RequestScorer(
            self.registry, f"{folder}/scoring", documents, sinks[FLAT_PREDICTIONS]
        )

    def start_from(
        self, events: DataFrame, metrics: DataFrame, messages: DataFrame
    ) -> None:
        """Backfill historical events and metrics, skipping events that are also in ``messages``."""
        import_events(find_events_missing_from_topic(events, messages), self.events)
        self.registry.metrics.append(metrics, "history")

    def run_cycle(
        self,
        messages: DataFrame,
        retrain_calls: DataFrame,
        requests: DataFrame,
        now: datetime | None = None,
    ) -> None:
        """Ingest new messages, evaluate new retraining calls, then score new requests.

        Each call is evaluated against the accuracy known at call time. All calls that trigger
        retraining share one run, timestamped ``now``, so batching does not affect the decisions.
        """
        start_ingestion(
            messages, self.ingested, self._once("ingestion")
        ).awaitTermination()
        now = now or datetime.now(timezone.utc)
        start(
            retrain_calls, partial(self._answer_calls, now), self._once("checks")
        ).awaitTermination()
        try:
            self._train_if_asked(now)
        except Exception:
            log.exception(
                "Retraining failed; the serving model stays, and the next cycle retries."
            )
        if self.registry.serving_version() is None:
            log.warning("No model is serving yet; requests wait for a later cycle.")
        else:
            self.scorer.follow(requests, self._once("scoring")).awaitTermination()

    def status(self) -> DataFrame:
        """Return one row with processing counts, the latest run and the serving model version."""
        count_tasks = {
            "events_ingested": self.events.read()
            .filter("msg_offset is not null")
            .count,
            "calls_answered": self.decisions.read().count,
            "runs_started": self.registry.run_count,
            "requests_scored": self.scorer.predictions.read().count,
            "requests_rejected": self.scorer.rejected.read().count,
        }
        sorted_metrics = self.registry.metrics.read().orderBy(
            desc("run_time"), desc("run_id")
        )
        *counts, latest_run, serving_model = run_concurrently(
            self.spark,
            [
                *count_tasks.values(),
                sorted_metrics.select("run_id", "accuracy", "f1_score").first,
                self.registry.periods()
                .filter("is_current")
                .select("model_version", "promoted_by")
                .first,
            ],
        )
        return create_small_dataframe(
            self.spark,
            [(*counts, *(latest_run or [None] * 3), *(serving_model or [None] * 2))],
            "".join(f"{name} bigint, " for name in count_tasks)
            + "last_run_id string, last_accuracy double, last_macro_f1 double, "
            "serving_version string, promoted_by string",
        )

    def _once(self, step: str) -> Schedule:
        return Schedule.once(f"{self.folder}/{step}", self.state_partitions)

    def _answer_calls(
        self, now: datetime, retrain_calls: DataFrame, load_name: str
    ) -> None:
        """Store decisions and queue any required run, so a training failure cannot block calls."""
        self.decisions.append(
            decide_historical_retraining(retrain_calls, self.registry.metrics.read()),
            load_name,
        )
        if not self.decisions.read(load_name).filter("retrain").isEmpty():
            pending_df = create_small_dataframe(
                self.spark, [("newest", format_run_id(now))], self.asked_for.schema
            )
            self.asked_for.upsert(pending_df, load_name)

    def _train_if_asked(self, now: datetime) -> None:
        pending_df = self.asked_for.read()
        if pending_run := pending_df.first():
            events = read_recent_partitions(self.events, now - self.recipe.history)
            run_training(events, self.registry, pending_run.run_id, now, self.recipe)
            self.asked_for.upsert(
                pending_df.limit(0), f"done-{pending_run.run_id}", retract=pending_df
            )
