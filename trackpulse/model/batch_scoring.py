"""Batch scoring of event and request tables with the registry's serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from trackpulse.functions.levels import level_name
from trackpulse.model.extract import INPUT_COLUMNS, with_hour_and_label
from trackpulse.model.predictions import (
    can_score_requests,
    decode_input_columns,
    request_rejection_reason,
)
from trackpulse.model.registry import Registry

SCORED_ROWS_SCHEMA = (
    "source_table string, row_id bigint, track_id string, is_valid boolean, "
    "model_version string, prediction string"
)


class BatchScorer:
    """Scores rows with the model version serving at construction time; never trains a model.

    The output has one row per id and follows ``SCORED_ROWS_SCHEMA``. Invalid rows have a null
    model version and prediction. Raises ``ValueError`` if no model is serving.
    """

    def __init__(self, registry: Registry) -> None:
        self.version = registry.serving_version()
        self.model = registry.model(self.version)

    def score_events(self, events: DataFrame) -> DataFrame:
        """Predict each event's popularity level. An event is valid if its timestamp is finite."""
        inputs = with_hour_and_label(events).select(
            col("event_id").alias("row_id"),
            "track_id",
            col("hour_of_day").isNotNull().alias("is_valid"),
            *INPUT_COLUMNS,
        )
        return self._score(inputs, "track_events")

    def score_requests(
        self, requests: DataFrame, fallback_event_type: str | None = None
    ) -> DataFrame:
        """Predict each request's popularity level.

        Model inputs are decoded by ``decode_input_columns`` using ``fallback_event_type``.
        """
        if not can_score_requests(self.model, fallback_event_type):
            raise ValueError(
                f"Version {self.version} needs features that requests do not carry."
            )
        inputs = requests.select(
            col("instance_id").alias("row_id"),
            "track_id",
            request_rejection_reason().isNull().alias("is_valid"),
            *decode_input_columns(fallback_event_type),
        )
        return self._score(inputs, "scoring_requests")

    def _score(self, inputs: DataFrame, source_table: str) -> DataFrame:
        is_valid = col("is_valid")
        # Fill null hours with a placeholder to avoid a second scan for those rows.
        scored = self.model.score(inputs.fillna(0, ["hour_of_day"]))
        predictions = scored.select(
            "row_id", "track_id", is_valid, "predicted_class"
        ).distinct()
        return predictions.select(
            lit(source_table).alias("source_table"),
            "row_id",
            "track_id",
            is_valid,
            when(is_valid, self.version).alias("model_version"),
            when(is_valid, level_name(col("predicted_class"))).alias("prediction"),
        )
