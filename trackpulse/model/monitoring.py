"""Monitor the serving model: live accuracy, feature and label drift, and traffic by version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    log,
    try_divide,
    when,
)

from trackpulse.functions.levels import LEVELS, label, level_name
from trackpulse.functions.times import is_valid_epoch, week_start
from trackpulse.model.predictions import (
    COUNTRY_FLAGS,
    FEATURE_CARDINALITIES,
    SEARCH_FLAG,
    parse_feature_value,
)
from trackpulse.model.registry import with_epoch_bounds
from trackpulse.model.training import RETRAIN_ACCURACY_THRESHOLD
from trackpulse.operators.joins import join_periods
from trackpulse.operators.timelines import as_of_join
from trackpulse.plans.events import (
    SEARCH_RESULT,
    build_label_timeline,
    readings,
    deduplicate_retries,
)
from trackpulse.sources.inputs import create_small_dataframe


def compute_live_accuracy(
    predictions: DataFrame,
    events: DataFrame,
    threshold: float = RETRAIN_ACCURACY_THRESHOLD,
) -> DataFrame:
    """Compute accuracy per model version against each track's level as of prediction time."""
    valid_predictions = _select_timestamped_predictions(
        predictions.filter(col("prediction").isin(*LEVELS)), "track_id", "prediction"
    )
    probe_df = valid_predictions.withColumnRenamed("predicted_epoch", "epoch")
    joined_df = as_of_join(probe_df, build_label_timeline(events), "track_id")
    actual_level = level_name(col("reading.value.label"))
    version_counts = joined_df.groupBy("model_version").agg(
        F.count("*").alias("prediction_count"),
        F.count("reading").alias("matched_count"),
        count_if(col("prediction") == actual_level).alias("correct_count"),
    )
    accuracy = try_divide("correct_count", "matched_count")
    return version_counts.withColumns(
        {"accuracy": accuracy, "needs_retraining": accuracy < threshold}
    )


def compute_feature_psi(extract: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each request feature's population stability index against the training extract."""
    flags = {name: col("country") == code for name, code in COUNTRY_FLAGS.items()}
    flags[SEARCH_FLAG] = col("event_type") == SEARCH_RESULT
    training_df = extract.withColumns(
        {name: condition.cast("int") for name, condition in flags.items()}
    )
    serving_df = requests.select(
        "instance_id",
        *[parse_feature_value(name).alias(name) for name in FEATURE_CARDINALITIES],
    )
    all_bins = create_small_dataframe(
        extract.sparkSession,
        [
            (name, value)
            for name, cardinality in FEATURE_CARDINALITIES.items()
            for value in range(cardinality)
        ],
        "feature string, bin int",
    )
    bin_counts = (
        all_bins.unionByName(
            _count_by_feature_bin(training_df, "trained"), allowMissingColumns=True
        )
        .unionByName(
            _count_by_feature_bin(serving_df.distinct(), "served"),
            allowMissingColumns=True,
        )
        .groupBy("feature", "bin")
        .agg(
            *[
                coalesce(F.sum(count_col), lit(0)).alias(count_col)
                for count_col in ("trained", "served")
            ]
        )
    )

    # Apply add-one smoothing so the logarithm stays finite for empty bins.
    is_valid_bin = col("bin").isNotNull()
    smoothed_counts = {
        count_col: when(is_valid_bin, col(count_col) + 1)
        for count_col in ("trained", "served")
    }
    bin_shares = bin_counts.withColumns(
        {
            f"{count_col}_share": count
            / F.sum(count).over(Window.partitionBy("feature"))
            for count_col, count in smoothed_counts.items()
        }
    )
    serving_share = col("served_share")
    training_share = col("trained_share")
    return bin_shares.groupBy("feature").agg(
        F.sum("trained").alias("training_count"),
        F.sum(when(is_valid_bin, col("served"))).alias("serving_count"),
        F.sum(when(is_valid_bin, 0).otherwise(col("served"))).alias("invalid_count"),
        F.sum(
            (serving_share - training_share) * log(serving_share / training_share)
        ).alias("stability_index"),
    )


def compute_level_drift(events: DataFrame) -> DataFrame:
    """Compute weekly level shares per country and their week-over-week total variation distance."""
    share_cols = [f"{name}_share" for name in LEVELS]
    weekly_shares = (
        deduplicate_retries(
            readings(events).filter(col("country").isNotNull()),
            "country",
            week_start(col("event_epoch")).alias("week_start"),
            label(col("popularity")).alias("label"),
        )
        .groupBy("country", "week_start")
        .agg(
            F.count("*").alias("reading_count"),
            *[
                (count_if(col("label") == class_id) / F.count("*")).alias(name)
                for class_id, name in enumerate(share_cols)
            ],
        )
    )
    country_window = Window.partitionBy("country").orderBy("week_start")
    is_consecutive_week = (
        datediff("week_start", lag("week_start").over(country_window)) == 7
    )
    l1_distance = sum(
        F.abs(col(name) - lag(name).over(country_window)) for name in share_cols
    )
    return weekly_shares.withColumn("drift", when(is_consecutive_week, l1_distance / 2))


def compute_version_traffic(predictions: DataFrame, periods: DataFrame) -> DataFrame:
    """Count predictions per serving period with a current, stale or missing model version."""
    distinct_predictions = (
        _select_timestamped_predictions(predictions)
        .distinct()
        .withColumnRenamed("model_version", "used_version")
    )
    is_stale = col("used_version") != col("model_version")
    count_exprs = {
        "prediction_count": F.count("*"),
        "current_count": count_if(~is_stale),
        "stale_count": count_if(is_stale),
        "unversioned_count": count_if(col("used_version").isNull()),
    }
    traffic = (
        join_periods(
            distinct_predictions, col("predicted_epoch"), with_epoch_bounds(periods)
        )
        .groupBy("serving_from")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(when(is_stale, col("predicted_epoch"))).alias("last_stale_epoch"),
        )
    )
    periods_with_traffic = periods.select("serving_from", "model_version").join(
        traffic, "serving_from", "left"
    )
    return periods_with_traffic.fillna(0, list(count_exprs))


def _select_timestamped_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Select the ID, epoch, model version and ``columns`` of predictions with a valid epoch."""
    valid_predictions = predictions.filter(is_valid_epoch(col("predicted_epoch")))
    return valid_predictions.select(
        "prediction_id", "predicted_epoch", "model_version", *columns
    )


def _count_by_feature_bin(df: DataFrame, count_col: str) -> DataFrame:
    combination_counts = df.groupBy(*FEATURE_CARDINALITIES).agg(
        F.count("*").alias(count_col)
    )
    return combination_counts.unpivot(
        count_col, list(FEATURE_CARDINALITIES), "feature", "bin"
    )
