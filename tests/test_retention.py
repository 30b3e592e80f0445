"""Test that expired daily event partitions move to the history table without loss or duplicates."""

from datetime import timedelta

import pytest

from tests.support import NOW
from trackpulse.cli import main
from trackpulse.model.extract import TRAINING_LOOKBACK, build_training_extract
from trackpulse.plans.events import get_event_table
from trackpulse.plans.maintenance import import_events
from trackpulse.plans.retention import union_live_and_history, retire
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import INPUT_TABLES

ARRIVALS = [
    (1, "2025-01-01T00:00:00"),
    (1, "2025-01-01T00:00:00"),
    (2, "2025-01-30T23:59:59.999999"),
    (3, "2025-01-31T00:00:00"),
    (4, "2031-01-01T00:00:00"),
    (5, "None"),
    (6, None),
]


def make_events_df(spark, arrivals):
    rows = [
        (event_id, "t", None, None, None, 50, "play", "CO", 1.0, ingested_at)
        for event_id, ingested_at in arrivals
    ]
    return create_small_dataframe(spark, rows, INPUT_TABLES["track_events"])


def ids(df):
    return sorted(row.event_id for row in df.select("event_id").collect())


@pytest.fixture
def live(spark, tmp_path):
    table = get_event_table(spark, f"{tmp_path}/live")
    import_events(make_events_df(spark, ARRIVALS), table, "first")
    return table


@pytest.fixture
def history(spark, tmp_path):
    return get_event_table(spark, f"{tmp_path}/history")


def test_archives_expired_rows_and_preserves_training_extract(spark, live, history):
    training_ids = ids(build_training_extract(live.read(), NOW))
    assert retire(live, history, NOW + timedelta(hours=23), TRAINING_LOOKBACK) == [
        "2025-01-01",
        "2025-01-30",
    ]
    import_events(make_events_df(spark, ARRIVALS), live, "first")
    assert retire(live, history, NOW, TRAINING_LOOKBACK) == []
    assert ids(spark.read.parquet(live.path)) == ids(live.read("first")) == [3, 4, 5, 6]
    assert ids(spark.read.parquet(history.path)) == [1, 1, 2]
    assert ids(build_training_extract(live.read(), NOW)) == training_ids == [3, 4]


def test_archiving_late_rows_resumes_after_crash(spark, live, history, monkeypatch):
    retire(live, history, NOW, TRAINING_LOOKBACK)
    late_arrivals = [(7, "2025-01-01T05:00:00"), (8, "2025-01-30T05:00:00")]
    import_events(make_events_df(spark, late_arrivals), live, "late")

    def move_and_crash(*args, move=filesystem.move):
        move(*args)
        raise RuntimeError("crashed")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="crashed"):
        patch.setattr(filesystem, "move", move_and_crash)
        retire(live, history, NOW, TRAINING_LOOKBACK)
    assert ids(union_live_and_history(live, history)) == [1, 1, 2, 3, 4, 5, 6, 7, 8]
    assert retire(live, history, NOW, TRAINING_LOOKBACK) == ["2025-01-30"]
    assert (ids(live.read()), ids(history.read())) == ([3, 4, 5, 6], [1, 1, 2, 7, 8])


def test_rejects_invalid_tables_and_retention_periods(spark, live, history, odd_dir):
    unpartitioned_table = get_event_table(spark, f"{odd_dir}/track_events.parquet")
    cases = {
        "folder per day": (unpartitioned_table, history, NOW, TRAINING_LOOKBACK),
        "separate folders": (
            live,
            get_event_table(spark, f"{live.path}/old"),
            NOW,
            TRAINING_LOOKBACK,
        ),
        "negative": (live, history, NOW, -TRAINING_LOOKBACK),
    }
    for message, arguments in cases.items():
        with pytest.raises(ValueError, match=message):
            retire(*arguments)
    assert live.read().count() == len(ARRIVALS)


def test_retire_command_applies_now_and_keep_days_options(spark, tmp_path, capsys):
    make_events_df(spark, ARRIVALS).write.parquet(f"{tmp_path}/flat")
    main(f"import --input {tmp_path}/flat --events {tmp_path}/live".split())
    command = (
        f"retire --events {tmp_path}/live --history {tmp_path}/history --now 2025-05-01"
    )
    main(command.split())
    main(f"{command} --keep-days 7".split())
    assert capsys.readouterr().out == "2 days retired\n1 days retired\n"
    assert ids(spark.read.parquet(f"{tmp_path}/live")) == [4, 5, 6]
