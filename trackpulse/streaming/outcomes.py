"""Join the prediction stream with the event stream to determine which predictions were correct."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when
from pyspark.sql.streaming import StreamingQuery

from trackpulse.functions.levels import level_name
from trackpulse.functions.times import DAY, epoch_to_date, is_valid_epoch
from trackpulse.operators.joins import salted_join
from trackpulse.operators.timelines import TimeRanges, as_of_join
from trackpulse.plans.events import build_label_timeline
from trackpulse.session import cached, run_concurrently
from trackpulse.sources.tables import DatePartitionedTable
from trackpulse.sources.upserts import UpsertTable
from trackpulse.streaming.runner import Schedule, start

_PREDICTION_COLUMNS = ("prediction_id", "track_id", "epoch", "prediction")
_VALUE_TYPE = "struct<event_id:bigint,label:int>"
_READINGS_SCHEMA = f"track_id string, epoch double, value {_VALUE_TYPE}"
_OUTCOMES_SCHEMA = (
    "prediction_id bigint, track_id string, epoch double, prediction string, "
    f"outcome struct<epoch:double,value:{_VALUE_TYPE}>"
)


class PredictionOutcomes:
    """Matches each prediction to its track's first reading in the next ``horizon`` seconds.

    A stream-stream join would pair each prediction with a full day of its track's readings and
    drop late rows. Instead, both sides are stored in date-partitioned tables, and each batch is
    joined only with stored rows for the same tracks within one horizon of the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, horizon: float = DAY) -> None:
        day = epoch_to_date(col("epoch"))
        self.outcomes = UpsertTable(
            spark, f"{folder}/outcomes", _OUTCOMES_SCHEMA, ["prediction_id"], day
        )
        self.readings = DatePartitionedTable(
            spark, f"{folder}/readings", _READINGS_SCHEMA, day
        )
        self.horizon = horizon

    def follow(
        self, predictions: DataFrame, events: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that updates the outcomes from the prediction and event streams."""
        valid_predictions = predictions.withColumnRenamed(
            "predicted_epoch", "epoch"
        ).select(*_PREDICTION_COLUMNS)
        valid_predictions = valid_predictions.filter(
            col("track_id").isNotNull() & is_valid_epoch(col("epoch"))
        )
        readings = build_label_timeline(events)
        return start(
            valid_predictions.unionByName(readings, allowMissingColumns=True),
            self._apply,
            schedule,
        )

    def read(self) -> DataFrame:
        """Return each prediction with its outcome, which is null until a reading matches."""
        level = when(col("outcome").isNotNull(), level_name(col("outcome.value.label")))
        return self.outcomes.read().select(
            "prediction_id",
            "prediction",
            col("outcome.value.event_id").alias("outcome_event_id"),
            level.alias("outcome_level"),
            when(level.isNotNull(), level.eqNullSafe(col("prediction"))).alias(
                "came_true"
            ),
        )

    def _apply(self, batch: DataFrame, load_name: str) -> None:
        predictions = batch.filter("prediction_id is not null").select(
            *_PREDICTION_COLUMNS
        )
        readings = batch.filter("value is not null").select(
            "track_id", "epoch", "value"
        )
        time_ranges = TimeRanges.covering(batch, "epoch")
        stored_outcomes = _read_rows_in_time_range(
            self.outcomes.read, batch, time_ranges, before=self.horizon
        )
        stored_readings = _read_rows_in_time_range(
            self.readings.read_days, predictions, time_ranges, after=self.horizon
        )
        candidate_readings = readings.union(stored_readings.drop("day"))
        new_predictions = predictions.distinct().join(
            stored_outcomes, "prediction_id", "left_anti"
        )
        predictions_to_match = new_predictions.withColumn(
            "is_new", lit(True)
        ).unionByName(stored_outcomes, allowMissingColumns=True)

        reading = col("reading")
        reading_within_horizon = when(
            reading["epoch"] - col("epoch") <= self.horizon, reading
        )
        with cached(predictions_to_match), cached(candidate_readings):
            changed_outcomes = (
                as_of_join(
                    predictions_to_match, candidate_readings, "track_id", after=True
                )
                .withColumn("earliest", least("outcome", reading_within_horizon))
                .filter("is_new or not earliest <=> outcome")
                .withColumn("outcome", col("earliest"))
            )
            run_concurrently(
                batch.sparkSession,
                [
                    lambda: self.outcomes.upsert(changed_outcomes, load_name),
                    lambda: self.readings.append(readings, load_name),
                ],
            )


def _read_rows_in_time_range(
    read_fn: Callable,
    batch: DataFrame,
    time_ranges: TimeRanges,
    before: float = 0,
    after: float = 0,
) -> DataFrame:
    """Read stored rows in each track's batch time range, extended by ``before`` and ``after``."""
    epoch = col("epoch")
    time_ranges = time_ranges.widened(before, after)
    stored_df = read_fn(time_ranges.reach)
    time_bounds = batch.groupBy("track_id").agg(
        (F.min(epoch) - before).alias("since"), (F.max(epoch) + after).alias("until")
    )
    joined_df = salted_join(
        stored_df.filter(time_ranges.contain(epoch)), time_bounds, ["track_id"]
    )
    return joined_df.filter(epoch.between(col("since"), col("until"))).select(
        *stored_df.columns
    )
