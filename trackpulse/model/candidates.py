"""Evaluate candidate runs on their holdout predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from trackpulse.functions.times import as_utc, format_run_id
from trackpulse.model import metrics
from trackpulse.model.extract import INPUT_COLUMNS, with_hour_and_label
from trackpulse.model.predictions import to_prediction_records
from trackpulse.model.registry import log_metrics
from trackpulse.session import materialize
from trackpulse.sources.tables import Sink

# Chi-square critical value for one degree of freedom at the 0.05 significance level.
CHI_SQUARE_CRITICAL_VALUE = 3.841


def join_holdout_predictions(
    holdout: DataFrame, events: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per scored event, with ``columns`` and each run's prediction in ``answers``.

    Both sides are deduplicated while being grouped by ``event_id``, so the join key is unique on
    each side and the join needs no extra shuffle.
    """
    predictions = sort_array(collect_set(struct("run_id", "predicted_class")))
    unique_events = (
        with_hour_and_label(events)
        .select("event_id", *columns)
        .dropDuplicates(["event_id"])
    )
    return (
        holdout.groupBy("event_id")
        .agg(predictions.alias("answers"))
        .join(unique_events, "event_id")
    )


def confusion(holdout: DataFrame, events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion matrix counts grouped by ``run_id`` and the event columns ``group_cols``."""
    predictions = _get_labelled_predictions(holdout, events, *group_cols).select(
        "*", inline("answers")
    )
    grouped = predictions.groupBy("run_id", *group_cols, "label", "predicted_class")
    return grouped.agg(count("*").alias("pair_count"))


def evaluate_runs(
    holdout: DataFrame, events: DataFrame, metrics_table: Sink, now: datetime
) -> DataFrame:
    """Compute each run's metrics and apply the quality gate. Metrics are logged, pass or fail."""
    run_scores = materialize(metrics.scores(confusion(holdout, events), "run_id"))
    log_metrics(run_scores, metrics_table, now, load=f"holdout-{format_run_id(now)}")
    return run_scores


def compute_segment_accuracy(holdout: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each run's accuracy by country, event type and hour, plus its overall accuracy."""
    segments = [
        column
        for name in INPUT_COLUMNS
        for column in (lit(name), col(name).cast("string"))
    ]
    correct_count = when(
        col("label") == col("predicted_class"), col("pair_count")
    ).otherwise(0)
    run_window = Window.partitionBy("run_id", "dimension")
    return (
        confusion(holdout, events, *INPUT_COLUMNS)
        .select(
            "*", stack(lit(len(INPUT_COLUMNS)), *segments).alias("dimension", "segment")
        )
        .groupBy("run_id", "dimension", "segment")
        .agg(
            F.sum("pair_count").alias("pair_count"), F.sum(correct_count).alias("hits")
        )
        .withColumn("accuracy", col("hits") / col("pair_count"))
        .withColumn(
            "run_accuracy",
            F.sum("hits").over(run_window) / F.sum("pair_count").over(run_window),
        )
        .drop("hits")
    )


def compare_runs_pairwise(holdout: DataFrame, events: DataFrame) -> DataFrame:
    """Apply McNemar's test to each pair of runs, using the events that both scored.

    Events are pre-aggregated by which runs predicted them correctly, so run pairs are generated
    once per outcome pattern rather than once per event.
    """
    outcomes = transform(
        "answers",
        lambda prediction: struct(
            prediction["run_id"], prediction["predicted_class"] == col("label")
        ),
    )
    pattern_counts = (
        _get_labelled_predictions(holdout, events)
        .select(outcomes.alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    a_correct = col("a_right")
    b_correct = col("b_right")

    def count_events_where(condition):
        return F.sum(when(condition, col("count")).otherwise(0))

    contingency_table = (
        pattern_counts.select("*", inline("verdicts").alias("run_a", "a_right"))
        .select("*", inline("verdicts").alias("run_b", "b_right"))
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            F.sum("count").alias("shared_events"),
            count_events_where(a_correct & b_correct).alias("both_right"),
            count_events_where(a_correct & ~b_correct).alias("only_a_right"),
            count_events_where(b_correct & ~a_correct).alias("only_b_right"),
        )
    )
    correct_diff = (col("only_a_right") - col("only_b_right")).cast("double")
    chi_square = try_divide(
        correct_diff * correct_diff, col("only_a_right") + col("only_b_right")
    )
    better_run = when(correct_diff > 0, col("run_a")).otherwise(col("run_b"))
    return contingency_table.withColumns(
        {
            "chi_square": coalesce(chi_square, lit(0.0)),
            "better_run": when(chi_square > CHI_SQUARE_CRITICAL_VALUE, better_run),
        }
    )


def build_prediction_records(
    holdout: DataFrame, events: DataFrame, now: datetime
) -> DataFrame:
    """Convert raw holdout predictions, valid or not, to prediction records timestamped ``now``."""
    predictions = join_holdout_predictions(
        holdout, events, "track_id", *INPUT_COLUMNS
    ).select("*", inline("answers").alias("model_version", "predicted_class"))
    return to_prediction_records(predictions, "event_id", lit(as_utc(now).timestamp()))


def _get_labelled_predictions(
    holdout: DataFrame, events: DataFrame, *columns: str
) -> DataFrame:
    """Apply ``join_holdout_predictions`` to non-null predictions and labelled events only."""
    return join_holdout_predictions(
        holdout.filter("predicted_class is not null"),
        events.filter("popularity is not null"),
        "label",
        *columns,
    )
