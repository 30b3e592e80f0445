"""Build the training extract: filter events and derive the model's input columns and label."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from trackpulse.functions.levels import LEVELS, label
from trackpulse.functions.times import (
    as_utc,
    hour_of_day,
    is_finite,
    is_readable,
    iso_text,
)
from trackpulse.plans.events import ingested_at, prefilter_latest_events
from trackpulse.sources.inputs import create_small_dataframe

# Lookback window for the extract, based on ingestion time.
TRAINING_LOOKBACK = timedelta(days=90)

# The only event columns used as model inputs.
INPUT_COLUMNS = ("hour_of_day", "event_type", "country")


def build_training_extract(
    events: DataFrame, now: datetime, lookback: timedelta = TRAINING_LOOKBACK
) -> DataFrame:
    """Return events with all required fields that were ingested since ``now - lookback``.

    Adds ``ingested_at``, ``hour_of_day`` and ``label``. If the table is partitioned by ingestion
    ``day``, older partitions are pruned.
    """
    since = as_utc(now) - lookback
    if "day" in events.columns:
        events = events.filter(col("day") >= since.date())
    for condition in _build_filter_conditions(since).values():
        events = events.filter(condition)
    return with_hour_and_label(events.withColumn("ingested_at", ingested_at()))


def with_hour_and_label(events: DataFrame) -> DataFrame:
    """Add ``hour_of_day`` and ``label`` to typed events."""
    return events.withColumns(
        {
            "hour_of_day": hour_of_day(col("event_epoch")),
            "label": label(col("popularity")),
        }
    )


def get_latest_rows(extract: DataFrame, limit: int = 20_000) -> DataFrame:
    """Return the ``limit`` most recently ingested rows of an extract."""
    return (
        prefilter_latest_events(extract, limit)
        .orderBy(desc("ingested_at"), "event_id")
        .limit(limit)
    )


def count_cells(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``row_count`` per *cell*, a distinct combination of input values and label.

    Rows in a cell are identical to the model, and the number of cells stays small regardless of
    data volume, so fitting and evaluation run on these counts.
    """
    return df.groupBy(*group_cols, *INPUT_COLUMNS, "label").agg(
        count("*").alias("row_count")
    )


def merge_cells(cells: DataFrame) -> DataFrame:
    """Sum the row counts per cell, dropping any extra grouping columns."""
    return cells.groupBy(*INPUT_COLUMNS, "label").agg(
        F.sum("row_count").alias("row_count")
    )


def compute_majority_labels(cells: DataFrame) -> DataFrame:
    """Return the majority label per input combination, which is the best possible prediction."""
    count_cols = [f"{level}_count" for level in LEVELS]
    counts = cells.groupBy(*INPUT_COLUMNS).agg(
        *[
            F.sum(when(col("label") == class_id, col("row_count")).otherwise(0)).alias(
                name
            )
            for class_id, name in enumerate(count_cols)
        ]
    )
    max_count = greatest(*count_cols)
    return counts.withColumns(
        {
            "majority_label": (array_position(array(*count_cols), max_count) - 1).cast(
                "int"
            ),
            "majority_share": max_count / sum(col(name) for name in count_cols),
        }
    )


def compute_filter_funnel(
    events: DataFrame, now: datetime, lookback: timedelta = TRAINING_LOOKBACK
) -> DataFrame:
    """Count the events dropped by each extract filter, and those kept with or without defaults."""
    steps = {
        **_build_filter_conditions(as_utc(now) - lookback),
        "kept_with_default": (col("popularity") != 0) & (col("event_epoch") != 0),
        "kept": lit(False),
    }
    failed_steps = [
        when(~condition.eqNullSafe(True), number)
        for number, condition in enumerate(steps.values(), 1)
    ]
    first_failed_step = coalesce(*failed_steps).alias("step_number")
    counts = events.groupBy(first_failed_step).agg(count("*").alias("row_count"))
    outcomes = create_small_dataframe(
        events.sparkSession, enumerate(steps, 1), "step_number int, outcome string"
    )
    share = try_divide("row_count", F.sum("row_count").over(Window.partitionBy()))
    return (
        outcomes.join(counts, "step_number", "left")
        .fillna(0, ["row_count"])
        .select(
            "outcome",
            "step_number",
            "row_count",
            coalesce(share, lit(0.0)).alias("row_share"),
        )
    )


def _build_filter_conditions(since: datetime) -> dict[str, Column]:
    """Return the conditions an extract row must satisfy, keyed by rejection reason."""
    ingestion_timestamp = col("ingestion_timestamp")
    return {
        "unreadable_ingestion": is_readable(ingestion_timestamp),
        # Compare the raw string, not the parsed time, so Parquet pushdown can skip old files.
        "too_old": ingestion_timestamp >= iso_text(since),
        "no_popularity": col("popularity").isNotNull(),
        "no_event_type": col("event_type").isNotNull(),
        "no_country": col("country").isNotNull(),
        "no_epoch": is_finite(col("event_epoch")),
    }
