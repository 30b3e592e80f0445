"""End-to-end CLI tests, from ingesting raw responses to scoring requests."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from tests.support import assert_matches_sql
from trackpulse.cli import available_queries, main
from trackpulse.functions.times import is_valid_epoch
from trackpulse.model import experiments
from trackpulse.model.registry import Registry
from trackpulse.plans.maintenance import TrackCatalog
from trackpulse.plans.warehouse import TABLE_SCHEMAS
from trackpulse.queries import live_sql, training_sql, warehouse_sql
from trackpulse.sources.archives import DailyArchive, read_lines
from trackpulse.sources.inputs import stream_files
from trackpulse.sources.schemas import INPUT_TABLES
from trackpulse.streaming.breakouts import Breakouts
from trackpulse.streaming.outcomes import PredictionOutcomes
from trackpulse.streaming.runner import Schedule


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(available_queries())
    assert all(len(line.split()) > 3 for line in lines)


def test_unknown_query_is_a_usage_error():
    with pytest.raises(SystemExit):
        main(["query", "--name", "nothing", "--data", "nowhere"])


def test_merge_and_follow_persist_derived_tables_idempotently(spark, odd_dir, tmp_path):
    merge = f"merge --summary tracks --events {odd_dir}/track_events.parquet --load all"
    follow = f"follow --live-table breakouts --data {odd_dir} --progress {tmp_path}/progress --once"
    for _ in range(2):
        main([*merge.split(), "--output", f"{tmp_path}/tracks"])
        main([*follow.split(), "--output", f"{tmp_path}/breakouts"])
    tracks = TrackCatalog(spark, f"{tmp_path}/tracks").read()
    assert_matches_sql(tracks, odd_dir, warehouse_sql.CURRENT_TRACKS)
    breakouts = Breakouts(spark, f"{tmp_path}/breakouts").read()
    assert_matches_sql(breakouts, odd_dir, live_sql.BREAKOUTS)


def test_tuned_model_can_be_deployed_for_batch_scoring(
    spark, odd_dir, tmp_path, monkeypatch
):
    small_grid_cv = partial(
        experiments.cross_validate, tree_counts=[2], depths=[1, 2], folds=2
    )
    monkeypatch.setattr(experiments, "cross_validate", small_grid_cv)
    events_path = f"{odd_dir}/track_events.parquet"
    registry_arg = f"--registry {tmp_path}/models"
    main(
        f"tune --events {events_path} {registry_arg} --version tuned --now 2025-05-01".split()
    )
    main(f"deploy {registry_arg} --version tuned".split())
    main(
        f"score-table {registry_arg} --input {events_path} --output {tmp_path}/levels".split()
    )
    scored = spark.read.parquet(f"{tmp_path}/levels")
    expected_sql = (
        f"FROM ({training_sql.SCORING_ROWS}) WHERE source_table = 'track_events'"
    )
    assert_matches_sql(
        scored.drop("model_version", "prediction", "load"), odd_dir, expected_sql
    )
    scored_ids = scored.filter(
        "model_version = 'tuned' and prediction is not null"
    ).select("row_id")
    expected_ids_sql = (
        f"SELECT event_id AS row_id FROM ({training_sql.EVENTS_TO_SCORE})"
    )
    assert_matches_sql(scored_ids, odd_dir, expected_ids_sql)


@pytest.mark.slow
def test_pipeline_end_to_end(spark, odd_dir, tmp_path, capsys):
    def run(command):
        main(command.format(data=odd_dir, out=tmp_path).split())
        return capsys.readouterr().out

    def count_rows(name):
        return spark.read.parquet(
            f"{tmp_path}/{name}", recursiveFileLookup=True
        ).count()

    warehouse_args = "--warehouse {out}/warehouse --database dashboards "
    run("create-tables --database dashboards --output {out}/warehouse")
    assert len(spark.catalog.listTables("dashboards")) == 3
    run(
        "publish --responses {data}/feed_responses.parquet "
        "--lookups {data}/album_responses.parquet --topic {out}/topic"
    )
    run(
        "ingest --topic {out}/topic --events {out}/events --documents {out}/documents "
        "--archive {out}/raw --quarantine {out}/rejected --progress {out}/ingesting --once "
        "--files-per-window 9 " + warehouse_args
    )
    run(
        "replay --topic {out}/topic --files {out}/files --max-records 5 "
        "--documents connector:parquet --document-option path={out}/replayed"
    )
    run("restore --archive {out}/raw --output {out}/restored --quarantine {out}/cut")
    run("compact --archive {out}/raw --output {out}/daily")
    message_count = count_rows("topic")
    assert count_rows("events") == count_rows("documents") == message_count > 0
    assert count_rows("replayed") == read_lines(spark, f"{tmp_path}/files").count() == 5
    assert (
        0
        < count_rows("restored")
        <= DailyArchive(spark, f"{tmp_path}/daily").read().count()
        == message_count
    )
    assert (
        run("backfill --topic {out}/topic --events {out}/events") == "0 events added\n"
    )

    train_args = "--events {out}/events --registry {out}/models --trees 3 --depth 2 --request-features"
    assert "run_id='first'" in run(
        f"train {train_args} --run-id first {warehouse_args}"
    )
    assert "run=None" in run(f"retrain {train_args} --threshold 0")
    run("deploy --registry {out}/models --version first")
    assert Registry(spark, f"{tmp_path}/models").serving_version() == "first"
    requests_arg = "--requests {data}/scoring_requests.parquet"
    run(
        "score --registry {out}/models --output {out}/scored --progress {out}/scoring --once "
        "--documents connector:json --document-option path={out}/answers "
        + warehouse_args
        + requests_arg
    )
    prediction_count = count_rows("scored/predictions")
    table_counts = [spark.table(f"dashboards.{name}").count() for name in TABLE_SCHEMAS]
    assert table_counts == [message_count, prediction_count, 1]
    predictions = spark.read.json(f"{tmp_path}/answers").filter("_id = prediction_id")
    assert (
        predictions.select("track_id", "features.country").count() == prediction_count
    )

    outcomes = PredictionOutcomes(spark, f"{tmp_path}/outcomes")
    streams = [
        stream_files(spark, f"{tmp_path}/{subdir}", INPUT_TABLES[table])
        for subdir, table in [
            ("scored/predictions", "prediction_log"),
            ("events", "track_events"),
        ]
    ]
    outcomes.follow(*streams, Schedule.once(str(tmp_path))).awaitTermination()
    eligible = predictions.filter("track_id is not null").filter(
        is_valid_epoch(col("predicted_epoch"))
    )
    assert outcomes.read().count() == eligible.count() > 0

    external_model_arg = "--model {out}/models/runs/run=first/model"
    run("deploy --registry {out}/loop/registry --version v1 " + external_model_arg)
    score_command = "score-table --registry {out}/loop/registry --input {data}/"
    run(score_command + "scoring_requests.parquet --kind requests --output {out}/batch")
    run(score_command + "track_events.parquet --output {out}/levels")
    batch_predictions = spark.read.parquet(f"{tmp_path}/batch").filter(
        "model_version = 'v1'"
    )
    assert batch_predictions.count() == prediction_count and count_rows("levels") > 0
    run(
        "serve --topic {out}/topic --calls {data}/retrain_calls.parquet --output {out}/loop "
        "--trees 3 --depth 2 --cycles 2 --pause 0 " + requests_arg
    )
    assert (
        count_rows("scored/predictions") == count_rows("loop/scoring/predictions") > 0
    )

    assert "Estados Unidos" in run("query --name popularity_by_country --data {data}")
