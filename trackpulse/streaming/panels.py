"""Streaming aggregations for the live dashboard panels.

Neither uses a watermark, so late data updates its window regardless of age. State is one row per
window, so it grows with elapsed time rather than with event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.levels import LEVELS, dashboard_country, level_counts
from trackpulse.functions.times import MINUTE, is_valid_epoch, minute_start, utc_date
from trackpulse.plans.events import has_valid_event_time
from trackpulse.plans.messages import typed_events
from trackpulse.sources.upserts import UpsertTable
from trackpulse.streaming.runner import Schedule, start


class MinuteVolumes:
    """Total and late-arriving event counts per minute of event time."""

    def __init__(
        self, spark: SparkSession, path: str, late_after: int = 2 * MINUTE
    ) -> None:
        schema = "minute_start timestamp, event_count bigint, late_count bigint"
        self.table = UpsertTable(
            spark, path, schema, ["minute_start"], _month_partition("minute_start")
        )
        self.late_after = late_after

    def follow(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that updates the panel from a stream of topic messages."""
        delay = unix_seconds("logged_at") - unix_seconds("minute_start")
        volumes = (
            typed_events(messages)
            .filter(has_valid_event_time())
            .withColumn("minute_start", minute_start(col("event_epoch")))
            .groupBy("minute_start")
            .agg(
                count("*").alias("event_count"),
                count_if(delay >= self.late_after).alias("late_count"),
            )
        )
        return start(volumes, self.table.upsert, schedule, "update")

    def read(self) -> DataFrame:
        """Return the panel's rows as of the latest batch."""
        return self.table.read()


class PredictionMix:
    """Prediction counts by level and country, over one-hour windows sliding every 15 minutes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "window_start timestamp, country string, low_count bigint, medium_count bigint, "
            "high_count bigint, other_count bigint"
        )
        key_columns = ["window_start", "country"]
        self.table = UpsertTable(
            spark, path, schema, key_columns, _month_partition("window_start")
        )

    def follow(self, predictions: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that updates the panel from a stream of prediction records."""
        prediction = col("prediction")
        distribution = (
            predictions.filter(is_valid_epoch(col("predicted_epoch")))
            .withColumn("second", timestamp_seconds(floor("predicted_epoch")))
            .groupBy(
                window("second", "60 minutes", "15 minutes"),
                dashboard_country(col("features.country")).alias("country"),
            )
            .agg(
                *level_counts(prediction),
                count_if(prediction.isNull() | ~prediction.isin(*LEVELS)).alias(
                    "other_count"
                ),
            )
            .withColumn("window_start", col("window.start"))
        )
        return start(distribution, self.table.upsert, schedule, "update")

    def read(self) -> DataFrame:
        """Return the panel's rows as of the latest batch."""
        return self.table.read()


def _month_partition(timestamp_column: str) -> Column:
    """Return the UTC month to partition by. Panels have too few rows for daily partitions."""
    return trunc(utc_date(col(timestamp_column)), "month")
