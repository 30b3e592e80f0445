"""Queries that stream all available input into a live table and return its contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackpulse.session import new_work_dir
from trackpulse.sources.inputs import stream_table
from trackpulse.sources.topics import FileTopic
from trackpulse.streaming.breakouts import Breakouts
from trackpulse.streaming.outcomes import PredictionOutcomes
from trackpulse.streaming.panels import MinuteVolumes, PredictionMix
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.sessions import ListenerSessions


def stream_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic's events per minute, updating the counts as late events arrive."""
    return _run_stream_to_table(
        MinuteVolumes, FileTopic.in_data_folder(spark, data_dir).stream()
    )


def stream_prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predicted popularity levels per country over sliding one-hour windows."""
    return _run_stream_to_table(
        PredictionMix, stream_table(spark, data_dir, "prediction_log")
    )


def stream_listener_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listener's play and skip events."""
    return _run_stream_to_table(
        ListenerSessions, FileTopic.in_data_folder(spark, data_dir).stream()
    )


def stream_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction with the track's next observed popularity level within 24 hours."""
    predictions_df = stream_table(spark, data_dir, "prediction_log")
    return _run_stream_to_table(
        PredictionOutcomes,
        predictions_df,
        stream_table(spark, data_dir, "track_events"),
    )


def stream_breakout_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tracks whose popularity level rises from low or medium to high."""
    return _run_stream_to_table(
        Breakouts, stream_table(spark, data_dir, "track_events")
    )


def _run_stream_to_table(table_cls: type, *stream_dfs: DataFrame) -> DataFrame:
    spark = stream_dfs[0].sparkSession
    work_dir = new_work_dir(spark, table_cls.__name__)
    table = table_cls(spark, f"{work_dir}/table")
    table.follow(*stream_dfs, Schedule.once(work_dir)).awaitTermination()
    return table.read()
