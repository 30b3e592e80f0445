"""Queries over the popularity model's training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackpulse.functions.times import format_run_id
from trackpulse.model import dataset, extract
from trackpulse.queries import SNAPSHOT_TIME
from trackpulse.session import new_work_dir
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import read_table


def training_rows(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the training extract: complete events from the last 90 days, with hour and label."""
    return extract.build_training_extract(
        read_table(spark, data_dir, "track_events"), now
    )


def prepare_training_data(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the last 90 days of events as labelled, encoded and scaled train and test sets."""
    work_dir = new_work_dir(spark, "dataset")
    dataset.Dataset.prepare(training_rows(spark, data_dir, now)).save(
        work_dir, format_run_id(now)
    )
    return dataset.load_splits(spark, work_dir)


def dataset_metadata(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the sizes, feature names and class names of the training data as a JSON document."""
    path = f"{new_work_dir(spark, 'dataset')}/metadata.json"
    filesystem.write_json(
        spark,
        path,
        dataset.compute_metadata(training_rows(spark, data_dir, now), "manual"),
    )
    return spark.read.json(path, dataset.METADATA_SCHEMA, multiLine=True)


def newest_training_rows(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the 20,000 most recently ingested rows of the training extract."""
    latest_df = extract.get_latest_rows(training_rows(spark, data_dir, now))
    return latest_df.drop("ingestion_timestamp", "hour_of_day", "label")


def training_extract_funnel(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the events each training filter drops and the retained rows that use default values."""
    return extract.compute_filter_funnel(
        read_table(spark, data_dir, "track_events"), now
    )


def majority_label_baseline(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the majority label for each combination of hour, event type and country."""
    return extract.compute_majority_labels(
        extract.count_cells(training_rows(spark, data_dir, now))
    )
