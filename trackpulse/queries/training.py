"""Queries for model training, evaluation and scoring."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackpulse.functions.times import format_run_id
from trackpulse.model import dayparts, experiments, forecast, predictions, training
from trackpulse.model.batch_scoring import SCORED_ROWS_SCHEMA, BatchScorer
from trackpulse.model.classifier import PopularityModel
from trackpulse.model.dataset import Dataset
from trackpulse.model.encoding import (
    REQUEST_CATEGORIES,
    FeatureEncoding,
    OneHotCategories,
    count_rows_by_hour,
)
from trackpulse.model.extract import build_training_extract
from trackpulse.model.forest import build_majority_classifier
from trackpulse.model.registry import Registry
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.session import run_concurrently, new_work_dir
from trackpulse.sources.inputs import read_table, create_small_dataframe, stream_table
from trackpulse.sources.tables import AppendTable
from trackpulse.sources.topics import FileTopic
from trackpulse.streaming.loop import ServingLoop
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.scoring import (
    SCORED_MESSAGES_SCHEMA,
    RequestScorer,
    start_event_scoring,
)


def train_evaluate_promote(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Train and evaluate a model on the event table, then decide whether to promote it."""
    registry = Registry(spark, new_work_dir(spark, "registry"))
    events = read_table(spark, data_dir, "track_events")
    result = training.run_training(events, registry, format_run_id(now), now)
    return create_small_dataframe(spark, [astuple(result)], training.RUN_RESULT_SCHEMA)


def retrain_if_degraded(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Retrain if the latest logged accuracy is below the threshold."""
    registry = Registry(spark, new_work_dir(spark, "registry"))
    registry.metrics.append(read_table(spark, data_dir, "model_metrics"), "history")
    check = training.check_and_retrain(
        read_table(spark, data_dir, "track_events"), registry, now
    )
    run = check.run
    details = (
        (run.run_id, run.n_train, run.test_accuracy, run.decision)
        if run
        else (None,) * 4
    )
    return create_small_dataframe(
        spark,
        [
            (
                check.last_accuracy,
                run is not None,
                *details,
                registry.metrics.read().count(),
            )
        ],
        "last_accuracy double, retrained boolean, run_id string, n_train bigint, "
        "test_accuracy double, decision string, metrics_rows bigint",
    )


def batch_score_events(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Score all events with a saved and reloaded random forest and write a predictions table."""
    work_dir = new_work_dir(spark, "batch-scoring")
    model = (
        _fit_model(_prepare_dataset(spark, data_dir, now))
        .save(f"{work_dir}/model")
        .reload()
    )
    table = AppendTable(
        spark, f"{work_dir}/predictions", predictions.SCORED_EVENTS_SCHEMA
    )
    table.append(
        predictions.score_events(read_table(spark, data_dir, "track_events"), model),
        "events",
    )
    return table.read()


def deploy_and_batch_score(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Import and manually deploy an external random forest, then score all events and requests.

    A baseline is registered afterwards but not promoted, so the latest model is not the one served.
    """
    work_dir = new_work_dir(spark, "batch-scoring")
    dataset = _prepare_dataset(spark, data_dir, now, REQUEST_CATEGORIES)
    registry = Registry(spark, f"{work_dir}/registry")
    registry.take_in(
        _fit_model(dataset).save(f"{work_dir}/elsewhere").folder, "imported"
    )
    registry.deploy("imported", now)
    baseline = PopularityModel.fit(
        dataset.train_cells, dataset.encoding, build_majority_classifier()
    )
    baseline.save(registry.model_folder("baseline"))

    scorer = BatchScorer(registry)
    scored_events = scorer.score_events(read_table(spark, data_dir, "track_events"))
    scored_requests = scorer.score_requests(
        read_table(spark, data_dir, "scoring_requests")
    )
    table = AppendTable(spark, f"{work_dir}/predictions", SCORED_ROWS_SCHEMA)
    table.append(scored_events.unionByName(scored_requests), "tables")
    return table.read()


def stream_score_topic_events(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the popularity level of each event on the topic with a saved random forest."""
    work_dir = new_work_dir(spark, "event-scoring")
    model = _fit_model(_prepare_dataset(spark, data_dir, now)).save(f"{work_dir}/model")
    table = AppendTable(spark, f"{work_dir}/predictions", SCORED_MESSAGES_SCHEMA)
    messages = FileTopic.in_data_folder(spark, data_dir).stream()
    start_event_scoring(
        messages, model.folder, table, Schedule.once(work_dir)
    ).awaitTermination()
    return table.read()


def stream_score_requests(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Deploy a random forest trained on the six request features and score the request stream."""
    registry = Registry(spark, new_work_dir(spark, "registry"))
    version = format_run_id(now)
    _fit_model(_prepare_dataset(spark, data_dir, now, REQUEST_CATEGORIES)).save(
        registry.model_folder(version)
    )
    registry.deploy(version, now)
    return _score_requests(registry, data_dir).select(
        "instance_id",
        "track_id",
        "predicted_epoch",
        "features.*",
        "prediction",
        "model_version",
    )


def stream_model_rollover(
    spark: SparkSession,
    data_dir: str,
    now: datetime = SNAPSHOT_TIME,
    old_trained_at: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
    new_deployed_at: datetime = datetime(2025, 4, 28, tzinfo=timezone.utc),
) -> DataFrame:
    """Score the request stream across a rollover from model version ``old`` to ``new``."""
    registry = Registry(spark, new_work_dir(spark, "registry"))
    extract = build_training_extract(read_table(spark, data_dir, "track_events"), now)
    extract = extract.withColumn("is_old", col("ingested_at") < old_trained_at)
    cells = Dataset.prepare(extract, REQUEST_CATEGORIES, keep=["is_old"]).train_cells

    def fit_and_save(version: str, train_df: DataFrame) -> None:
        encoding = FeatureEncoding.fit(REQUEST_CATEGORIES, count_rows_by_hour(train_df))
        PopularityModel.fit(train_df, encoding).save(registry.model_folder(version))

    run_concurrently(
        spark,
        [
            partial(fit_and_save, "old", cells.filter("is_old")),
            partial(fit_and_save, "new", cells),
        ],
    )
    registry.deploy("old", old_trained_at)
    registry.deploy("new", new_deployed_at)
    return _score_requests(registry, data_dir).select(
        "instance_id", "model_version", "prediction"
    )


def continuous_retrain_and_serve(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Seed the serving loop with stored events and metrics, run one cycle and return its status."""
    loop = ServingLoop(spark, new_work_dir(spark, "loop"))
    topic = FileTopic.in_data_folder(spark, data_dir)
    loop.start_from(
        read_table(spark, data_dir, "track_events"),
        read_table(spark, data_dir, "model_metrics"),
        topic.read(),
    )
    loop.run_cycle(
        topic.stream(),
        stream_table(spark, data_dir, "retrain_calls"),
        stream_table(spark, data_dir, "scoring_requests"),
        now,
    )
    return loop.status()


def score_feature_grid(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict level probabilities for every combination of hour, event type and country."""
    dataset = _prepare_dataset(spark, data_dir, now)
    return experiments.predict_probability_grid(_fit_model(dataset), dataset)


def model_input_importance(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute the permutation importance of hour, event type and country for the random forest."""
    dataset = _prepare_dataset(spark, data_dir, now)
    return experiments.compute_permutation_importance(_fit_model(dataset), dataset)


def tune_forest(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Tune the tree count and depth with cross-validation and register the best model."""
    best_model_dir = Registry(spark, new_work_dir(spark, "registry")).model_folder(
        format_run_id(now)
    )
    return experiments.cross_validate(
        _prepare_dataset(spark, data_dir, now), best_model_dir
    )


def compare_model_families(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compare the random forest with simpler models and report which qualify for promotion."""
    return experiments.compare_families(_prepare_dataset(spark, data_dir, now))


def backtest_by_month(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest the random forest over the last three months, retraining at the start of each."""
    this_month = now.year * 12 + now.month - 1
    months = [
        date(month // 12, month % 12 + 1, 1)
        for month in range(this_month - 3, this_month)
    ]
    return experiments.backtest(read_table(spark, data_dir, "track_events"), months)


def forecast_track_level(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast each track's level for the last week from earlier data, alongside the actuals."""
    events = read_table(spark, data_dir, "track_events")
    return forecast.forecast_levels(events, cutoff=now - timedelta(weeks=1))


def cluster_tracks_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tracks into four clusters by the time-of-day distribution of their events."""
    return dayparts.cluster_tracks(read_table(spark, data_dir, "track_events"))


def _prepare_dataset(
    spark: SparkSession,
    data_dir: str,
    now: datetime,
    categories: OneHotCategories | None = None,
) -> Dataset:
    return Dataset.prepare(
        build_training_extract(read_table(spark, data_dir, "track_events"), now),
        categories,
    )


def _fit_model(dataset: Dataset) -> PopularityModel:
    return PopularityModel.fit(dataset.train_cells, dataset.encoding)


def _score_requests(registry: Registry, data_dir: str) -> DataFrame:
    work_dir = new_work_dir(registry.spark, "request-scoring")
    scorer = RequestScorer(registry, work_dir)
    requests = stream_table(registry.spark, data_dir, "scoring_requests")
    scorer.follow(requests, Schedule.once(work_dir)).awaitTermination()
    return scorer.predictions.read().withColumnRenamed("prediction_id", "instance_id")
