"""Score streams of client requests and topic events with saved models."""

from __future__ import annotations

import logging
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.levels import level_name
from trackpulse.model.classifier import SavedModel
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.extract import INPUT_COLUMNS, with_hour_and_label
from trackpulse.model.predictions import (
    can_score_requests,
    to_prediction_records,
    write_prediction_records,
    get_prediction_table,
    request_rejection_reason,
    decode_requests,
)
from trackpulse.model.registry import Registry, build_serving_periods, with_epoch_bounds
from trackpulse.operators.joins import join_periods
from trackpulse.plans.messages import typed_events
from trackpulse.sources.archives import JsonExport
from trackpulse.sources.schemas import INPUT_TABLES, MESSAGE_POSITION
from trackpulse.sources.tables import AppendTable, Sink
from trackpulse.streaming.runner import Schedule, first_seen, start

log = logging.getLogger(__name__)

SCORED_MESSAGES_SCHEMA = (
    f"{MESSAGE_POSITION}, track_id string, hour_of_day int, event_type string, country string, "
    "observed_level string, prediction string"
)
_MODEL_CACHE_SIZE = 4
_REJECTED_REQUESTS_SCHEMA = f"{INPUT_TABLES['scoring_requests']}, reason string"


def start_event_scoring(
    messages_df: DataFrame, model_path: str, sink: Sink, schedule: Schedule
) -> StreamingQuery:
    """Start a query that appends each event's observed and predicted levels to ``sink``."""
    model = SavedModel(messages_df.sparkSession, model_path)
    columns = ["msg_partition", "msg_offset", "track_id", *INPUT_COLUMNS]

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        scored_df = model.score(batch_df).select(
            *columns,
            level_name(col("label")).alias("observed_level"),
            level_name(col("predicted_class")).alias("prediction"),
        )
        sink.append(scored_df, load_id)

    events_df = with_hour_and_label(typed_events(messages_df))
    return start(events_df.select(*columns, "label"), score_batch, schedule)


class RequestScorer:
    """Scores each request once, using the model version that was serving at request time.

    The registry is read for every batch, so a promotion takes effect without a restart. Calling
    ``follow`` pins the registry's features to the request features, so no later run can promote
    an incompatible model. Incompatible versions promoted earlier are skipped, and the preceding
    version keeps serving. Requests that predate the first promotion are routed to the first
    version. Invalid requests are written to ``rejected``.

    If ``other_type`` is set, non-search requests are decoded as events of that type. Any model
    can then score them, so the registry's features are not pinned.
    """

    def __init__(
        self,
        registry: Registry,
        folder: str,
        documents: Sink | None = None,
        warehouse: Sink | None = None,
        other_type: str | None = None,
    ) -> None:
        spark = registry.spark
        self.registry = registry
        self.documents = documents or JsonExport(spark, f"{folder}/documents")
        self.warehouse = warehouse
        self.other_type = other_type
        self.predictions = get_prediction_table(spark, f"{folder}/predictions")
        self.rejected = AppendTable(
            spark, f"{folder}/rejected", _REJECTED_REQUESTS_SCHEMA
        )
        self._model = lru_cache(_MODEL_CACHE_SIZE)(registry.model)
        self._passed_over: set[str] = set()

    def follow(self, requests_df: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that deduplicates, validates and scores a stream of requests."""
        if self.other_type is None:
            self.registry.fix_flags(REQUEST_CATEGORIES)
        checked_df = first_seen(requests_df, ["instance_id"]).withColumn(
            "reason", request_rejection_reason()
        )
        return start(checked_df, self._answer, schedule, large_state=True)

    def _answer(self, batch_df: DataFrame, load_id: str) -> None:
        self.rejected.append(batch_df.filter("reason is not null"), load_id)
        valid_df = decode_requests(batch_df.filter("reason is null"), self.other_type)
        routed_df, versions = self._routed(valid_df)
        scored_dfs = [
            self._model(version).score(
                routed_df.filter(col("model_version") == version)
            )
            for version in versions
        ]
        if scored_dfs:
            records_df = to_prediction_records(
                reduce(DataFrame.unionByName, scored_dfs),
                "instance_id",
                col("requested_epoch"),
            )
            write_prediction_records(
                records_df, self.documents, self.predictions, load_id, self.warehouse
            )

    def _routed(self, requests_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the requests with an assigned ``model_version``, and the distinct versions."""
        while True:
            routed_df = join_periods(
                requests_df, col("requested_epoch"), self._periods(), "left"
            )
            versions = [
                name
                for (name,) in routed_df.select("model_version").distinct().collect()
            ]
            if None in versions:
                raise RuntimeError(
                    f"No model has been deployed in {self.registry.folder} that answers requests."
                )
            incompatible = {
                v
                for v in versions
                if not can_score_requests(self._model(v), self.other_type)
            }
            if not incompatible:
                return routed_df, versions
            log.warning(
                "Passing over %s: requests do not carry the features.",
                sorted(incompatible),
            )
            self._passed_over |= incompatible

    def _periods(self) -> DataFrame:
        is_eligible = ~col("model_version").isin(list(self._passed_over))
        periods_df = with_epoch_bounds(
            build_serving_periods(self.registry.promotions.read().filter(is_eligible))
        )
        previous_end = lag("until_epoch").over(Window.orderBy("serving_from"))
        bounds_df = periods_df.select(
            "model_version", previous_end.alias("from_epoch"), "until_epoch"
        )
        # One row per promotion, collected once and reused by every action in the batch.
        return self.registry.spark.createDataFrame(bounds_df.toArrow())
