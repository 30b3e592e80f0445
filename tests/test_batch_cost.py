"""Tests that micro-batch cost scales with the affected data, not with the table's history."""

import re
from pathlib import Path

import pytest

from tests.support import add_parquet_file
from trackpulse.functions.times import DAY
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe, stream_table
from trackpulse.sources.tables import DatePartitionedTable
from trackpulse.sources.upserts import UpsertTable
from trackpulse.streaming import runner
from trackpulse.streaming.breakouts import Breakouts
from trackpulse.streaming.panels import PredictionMix
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.sessions import ListenerSessions


def capture_return_values(monkeypatch, target, name):
    """Spy on the function ``name`` of ``target`` and return a list that records its results."""
    results, original = [], getattr(target, name)

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def get_partition_dates(files):
    return {
        re.search(r"(?:part|day)=(\d{4}-\d\d-\d\d)", str(file))[1] for file in files
    }


@pytest.mark.slow
def test_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, tmp_path, monkeypatch
):
    sessions = ListenerSessions(spark, str(tmp_path))

    def apply_play_events(load_id, *epochs):
        rows = [("u", "play", float(epoch)) for epoch in epochs]
        schema = "user_id string, event_type string, event_epoch double"
        sessions.apply(create_small_dataframe(spark, rows, schema), load_id)

    apply_play_events("history", 0.5 * DAY, 3.5 * DAY)
    existing_files = set(tmp_path.rglob("part-*"))
    read_dfs = capture_return_values(monkeypatch, UpsertTable, "_read")
    listings = capture_return_values(monkeypatch, filesystem, "subfolders")
    for batch_id in range(36):
        apply_play_events(f"batch-{batch_id}", 9.5 * DAY + batch_id)

    assert get_partition_dates(set(tmp_path.rglob("part-*")) - existing_files) == {
        "1970-01-10"
    }
    assert get_partition_dates(file for df in read_dfs for file in df.inputFiles()) == {
        "1970-01-10"
    }
    assert len(read_dfs[-1].inputFiles()) < 10 and max(map(len, listings)) == 1
    assert sorted(row.play_count for row in sessions.read().collect()) == [1, 1, 36]


def test_late_event_rereads_only_partitions_for_its_track(spark, tmp_path, monkeypatch):
    detector = Breakouts(spark, f"{tmp_path}/table")
    read_dfs = capture_return_values(monkeypatch, DatePartitionedTable, "read_days")

    def process_events(*events):
        columns = ("track_id", "event_epoch", "popularity", "event_id", "event_type")
        rows = [dict(zip(columns, (*event, 1, "recommendation"))) for event in events]
        add_parquet_file(tmp_path, "track_events", rows)
        events_df = stream_table(spark, str(tmp_path), "track_events")
        detector.follow(events_df, Schedule.once(str(tmp_path))).awaitTermination()
        return get_partition_dates(read_dfs[-1].inputFiles())

    high_popularity_events = [("hit", (day + 0.5) * DAY, 90) for day in range(8)]
    process_events(
        *high_popularity_events, ("late", 3.5 * DAY, 80), ("late", 6.5 * DAY, 10)
    )
    assert process_events(("other", 0.1 * DAY, 10), ("hit", 8.5 * DAY, 10)) == set()
    assert process_events(("late", 2.5 * DAY, 10)) == {"1970-01-03", "1970-01-04"}
    assert detector.read().select("track_id", "breakout_epoch").collect() == [
        ("late", 3.5 * DAY)
    ]


@pytest.mark.parametrize(("chosen", "expected"), [(3, 3), (None, 5)])
def test_state_partition_count_is_independent_of_executors(
    spark, tmp_path, monkeypatch, chosen, expected
):
    monkeypatch.setattr(runner, "is_local", lambda spark: False)
    monkeypatch.setattr(runner, "CLUSTER_STATE_PARTITIONS", 5)
    session = spark.newSession()
    if not chosen:
        session.conf.unset("spark.sql.shuffle.partitions")
    add_parquet_file(tmp_path, "prediction_log", [{"predicted_epoch": 1.0}])
    predictions_df = stream_table(session, str(tmp_path), "prediction_log")
    schedule = Schedule.once(str(tmp_path), state_partitions=chosen)
    PredictionMix(session, f"{tmp_path}/table").follow(
        predictions_df, schedule
    ).awaitTermination()
    assert len(list(Path(schedule.checkpoint).glob("state/0/[0-9]*"))) == expected


@pytest.mark.parametrize("mode", ["append", "update"])
def test_state_partitions_are_coalesced_without_losing_state(spark, tmp_path, mode):
    cores = spark.sparkContext.defaultParallelism
    schedule = Schedule.once(str(tmp_path), state_partitions=4 * cores + 1)
    task_counts, batches = [], []

    def capture_batch(batch_df, load_id):
        task_counts.append(batch_df.rdd.getNumPartitions())
        batches.append(sorted(batch_df.collect()))

    for keys in (range(200), range(100, 300)):
        add_parquet_file(
            tmp_path, "scoring_requests", [{"instance_id": key} for key in keys]
        )
        ids_df = stream_table(spark, str(tmp_path), "scoring_requests").select(
            "instance_id"
        )
        if mode == "append":
            deduped_df = runner.first_seen(ids_df, ["instance_id"])
            runner.start(
                deduped_df, capture_batch, schedule, large_state=True
            ).awaitTermination()
        else:
            counts_df = ids_df.groupBy("instance_id").count()
            runner.start(counts_df, capture_batch, schedule, mode).awaitTermination()

    expected = {
        "append": [[(key,) for key in range(200)], [(key,) for key in range(200, 300)]],
        "update": [
            [(key, 1) for key in range(200)],
            [(key, 2 if key < 200 else 1) for key in range(100, 300)],
        ],
    }
    assert batches == expected[mode]
    assert (
        len(list(Path(schedule.checkpoint).glob("state/0/[0-9]*")))
        == schedule.state_partitions
    )
    assert max(task_counts) <= 2 * cores


def test_batch_self_join_updates_state_only_once(spark, tmp_path):
    joined_rows = []

    def self_join_batch(batch_df, load_id):
        joined_rows.extend(batch_df.join(batch_df, "instance_id").collect())

    add_parquet_file(
        tmp_path, "scoring_requests", [{"instance_id": key} for key in (1, 2, 2, 3)]
    )
    ids_df = stream_table(spark, str(tmp_path), "scoring_requests").select(
        "instance_id"
    )
    deduped_df = runner.first_seen(ids_df, ["instance_id"])
    query = runner.start(
        deduped_df, self_join_batch, Schedule.once(str(tmp_path)), large_state=True
    )
    query.awaitTermination()
    assert sorted(joined_rows) == [(1,), (2,), (3,)]
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 3
