"""Queries that evaluate candidate runs, promote models and monitor the serving model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackpulse.model import candidates, metrics, monitoring, registry
from trackpulse.model.extract import build_training_extract
from trackpulse.model.predictions import write_prediction_records, get_prediction_table
from trackpulse.model.training import decide_historical_retraining
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.session import new_work_dir
from trackpulse.sources.archives import JsonExport
from trackpulse.sources.inputs import read_table
from trackpulse.sources.schemas import METRICS
from trackpulse.sources.tables import AppendTable


def evaluate_holdout_runs(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score each candidate run, apply the quality gate and log its metrics."""
    table = AppendTable(spark, new_work_dir(spark, "metrics"), METRICS)
    return candidates.evaluate_runs(
        *_read_holdout_and_events(spark, data_dir), table, now
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per candidate run and class, with summary rows."""
    return metrics.build_classification_report(
        _compute_confusion(spark, data_dir), "run_id"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense confusion matrix for each candidate run."""
    return metrics.build_dense_confusion_matrix(
        _compute_confusion(spark, data_dir), "run_id"
    )


def bootstrap_gate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each candidate run's metric confidence intervals and quality gate pass rate."""
    return metrics.compute_bootstrap_intervals(
        _compute_confusion(spark, data_dir), "run_id"
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate run's accuracy by country, by event type and by hour."""
    return candidates.compute_segment_accuracy(
        *_read_holdout_and_events(spark, data_dir)
    )


def compare_candidate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of candidate runs with McNemar's test on the events both scored."""
    return candidates.compare_runs_pairwise(*_read_holdout_and_events(spark, data_dir))


def log_scored_events(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Log the candidates' raw predictions as nested records to a document store and a table."""
    work_dir = new_work_dir(spark, "prediction-log")
    table = get_prediction_table(spark, f"{work_dir}/table")
    records_df = candidates.build_prediction_records(
        *_read_holdout_and_events(spark, data_dir), now
    )
    write_prediction_records(
        records_df, JsonExport(spark, f"{work_dir}/documents"), table, "holdout"
    )
    return (
        table.read()
        .select(*records_df.columns)
        .withColumnRenamed("prediction_id", "event_id")
    )


def promote_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record gated and manual promotions in a registry and return the serving periods."""
    model_registry = registry.Registry(spark, new_work_dir(spark, "registry"))
    model_registry.record(_load_promotions(spark, data_dir))
    return model_registry.periods()


def retrain_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each retraining check triggers a run, using the accuracy as of the call."""
    calls_df = read_table(spark, data_dir, "retrain_calls")
    return decide_historical_retraining(
        calls_df, read_table(spark, data_dir, "model_metrics")
    )


def stale_version_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each promoted version handled all traffic during its serving period."""
    periods_df = registry.build_serving_periods(_load_promotions(spark, data_dir))
    return monitoring.compute_version_traffic(
        read_table(spark, data_dir, "prediction_log"), periods_df
    )


def live_accuracy_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's live accuracy against track popularity as of prediction time."""
    predictions_df = read_table(spark, data_dir, "prediction_log")
    return monitoring.compute_live_accuracy(
        predictions_df, read_table(spark, data_dir, "track_events")
    )


def training_serving_skew(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each feature's population stability index (PSI) between training and serving."""
    training_df = build_training_extract(
        read_table(spark, data_dir, "track_events"), now
    )
    return monitoring.compute_feature_psi(
        training_df, read_table(spark, data_dir, "scoring_requests")
    )


def weekly_label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-over-week drift in the popularity level distribution per country."""
    return monitoring.compute_level_drift(read_table(spark, data_dir, "track_events"))


def _read_holdout_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "holdout_scores"),
        read_table(spark, data_dir, "track_events"),
    )


def _compute_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return candidates.confusion(*_read_holdout_and_events(spark, data_dir))


def _load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = read_table(spark, data_dir, "model_metrics")
    return registry.promotions(
        runs_df, read_table(spark, data_dir, "manual_deployments")
    )
