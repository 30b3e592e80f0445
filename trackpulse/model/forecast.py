"""Forecast each track's popularity level for the coming week from its own readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
)

from trackpulse.functions.levels import LEVELS, label, level_name
from trackpulse.functions.times import WEEK, as_utc, slot
from trackpulse.model.classifier import label_with_class_metadata
from trackpulse.plans.events import readings, deduplicate_retries
from trackpulse.session import materialize

_HIGH_LABEL = LEVELS.index("high")


def forecast_levels(
    events: DataFrame, cutoff: datetime, lookback_weeks: int = 12
) -> DataFrame:
    """Return the current, forecast and actual level of each track seen before ``cutoff``.

    Fits a multinomial logistic regression that maps a track's end-of-week features to its level in
    the next week with readings. Only transitions in the ``lookback_weeks`` weeks before the cutoff
    are used for training. If there are none, the forecast falls back to the current level.
    """
    weekly_features = materialize(
        _build_weekly_features(events, cutoff, lookback_weeks)
    )
    weekly_features = weekly_features.withColumn(
        "features", array_to_vector(col("features"))
    )
    train_df = weekly_features.filter("next_week < 0").select(
        "features", label_with_class_metadata()
    )
    latest_df = weekly_features.filter("next_week is null or next_week = 0")

    if train_df.isEmpty():
        forecast = col("current")
        p_high = (col("current") == _HIGH_LABEL).cast("double")
    else:
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-3, maxIter=30, tol=1e-4
        )
        latest_df = estimator.fit(train_df).transform(latest_df)
        forecast = col("prediction")
        p_high = vector_to_array(col("probability"))[_HIGH_LABEL]

    return latest_df.select(
        "track_id",
        "history_count",
        level_name(col("current")).alias("current_level"),
        when(col("label").isNotNull(), level_name(col("label"))).alias("actual_level"),
        level_name(forecast).alias("forecast_level"),
        p_high.alias("p_high"),
    )


def _build_weekly_features(
    events: DataFrame, cutoff: datetime, lookback_weeks: int
) -> DataFrame:
    """Build features per track and week with readings, labeled with the next such week's level.

    Week 0 starts at the cutoff. Readings before the lookback share one week to cap rows per track.
    """
    cutoff_epoch = as_utc(cutoff).timestamp()
    readings_df = readings(events).filter(col("event_epoch") < cutoff_epoch + WEEK)
    popularity = least(greatest("popularity", lit(0)), lit(100)).alias("popularity")
    week = greatest(
        slot(col("event_epoch") - cutoff_epoch, WEEK), lit(-lookback_weeks - 1)
    )
    weekly_stats = (
        deduplicate_retries(readings_df, "track_id", "event_epoch", popularity)
        .groupBy("track_id", week.alias("week"))
        .agg(
            F.max(struct("event_epoch", "event_id", "popularity"))["popularity"].alias(
                "latest"
            ),
            count("*").alias("readings"),
            F.sum("popularity").alias("total"),
            *[
                count_if(label(col("popularity")) == class_id).alias(name)
                for class_id, name in enumerate(LEVELS)
            ],
        )
        .withColumn("current", label(col("latest")))
    )
    track_window = Window.partitionBy("track_id").orderBy("week")
    history_count = F.sum("readings").over(track_window)
    features = [
        col("latest"),
        *[col("current") == class_id for class_id in range(len(LEVELS))],
        *[col(name) / col("readings") for name in ("total", *LEVELS)],
        *[
            F.sum(name).over(track_window) / history_count
            for name in ("total", *LEVELS)
        ],
    ]
    return weekly_stats.select(
        "track_id",
        "week",
        "current",
        history_count.alias("history_count"),
        array(*[feature.cast("double") for feature in features]).alias("features"),
        lead("week").over(track_window).alias("next_week"),
        lead("current").over(track_window).alias("label"),
    ).filter("week < 0")
