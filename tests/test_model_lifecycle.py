"""Test training, promotion, retraining and serving with small random forests on synthetic data."""

import json
import random
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, from_json

from tests import odd_tables
from tests.feeding import run_stream_with_restarts, publish_messages
from tests.support import (
    NOW,
    FailingSink,
    add_parquet_file,
    assert_matches_sql,
    write_tables,
)
from trackpulse.functions.times import iso_text
from trackpulse.model import classifier, metrics
from trackpulse.model.classifier import PopularityModel, SavedModel
from trackpulse.model.dataset import Dataset, load_splits
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.extract import build_training_extract
from trackpulse.model.forecast import forecast_levels
from trackpulse.model.forest import forest
from trackpulse.model.registry import Registry, promotions
from trackpulse.model.training import Recipe, check_and_retrain, run_training
from trackpulse.queries import datasets, training
from trackpulse.queries.evaluation_sql import RETRAIN_DECISIONS
from trackpulse.queries.training_sql import VALID_REQUESTS
from trackpulse.sources.inputs import read_table, create_small_dataframe, stream_table
from trackpulse.sources.schemas import INPUT_TABLES
from trackpulse.streaming.loop import ServingLoop
from trackpulse.streaming.runner import Schedule
from trackpulse.streaming.scoring import RequestScorer

SMALL_RECIPE = Recipe(tree_count=9, max_depth=4)
REQUEST_RECIPE = replace(SMALL_RECIPE, flags=REQUEST_CATEGORIES)
HOUR = timedelta(hours=1)


def make_events_df(spark, popularity_fn, countries=("CO", "US")):
    """Build events covering every hour and country, with popularity derived from the hour."""
    rows = [
        (
            i,
            "t",
            None,
            None,
            None,
            popularity_fn(i % 24),
            "search_result",
            countries[i // 24 % len(countries)],
            3600.0 * i,
            iso_text(NOW),
        )
        for i in range(480)
    ]
    return create_small_dataframe(spark, rows, INPUT_TABLES["track_events"])


def by_hour(hour):
    return (10, 50, 90)[hour // 8]


def make_request(instance_id, requested_at):
    one_hot_features = dict.fromkeys(
        [
            "event_type_search_result",
            "country_co",
            "country_es",
            "country_mx",
            "country_us",
        ],
        0,
    )
    return {
        "instance_id": instance_id,
        "requested_epoch": requested_at.timestamp(),
        "hour_of_day": 3.0,
        **one_hot_features,
    }


def run_cycle(spark, data_dir, now=NOW):
    loop = ServingLoop(spark, data_dir, SMALL_RECIPE)
    table_names = ("topic_messages", "retrain_calls", "scoring_requests")
    loop.run_cycle(*[stream_table(spark, data_dir, name) for name in table_names], now)
    return loop.status().first()


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, f"{tmp_path}/registry")


def test_macro_f1_is_unweighted(spark):
    cells = [(0, 0, 3), (0, 1, 1), (1, 1, 1), (2, 1, 1)]
    confusion = create_small_dataframe(
        spark, cells, "label int, predicted_class int, pair_count bigint"
    )
    assert metrics.scores(confusion).first() == (
        6,
        pytest.approx(4 / 6),
        pytest.approx(0.452381),
        "no",
    )


def test_automatic_promotion_requires_passing_quality_gate(spark, registry):
    rng = random.Random(0)
    good_run = run_training(
        make_events_df(spark, by_hour), registry, "good", NOW, SMALL_RECIPE
    )
    noise_run = run_training(
        make_events_df(spark, lambda _: rng.randrange(100)),
        registry,
        "noise",
        NOW + HOUR,
        SMALL_RECIPE,
    )
    assert (good_run.outcome, noise_run.outcome) == ("deployed", "not_deployed")
    assert registry.serving_version() == "good"
    assert sorted(registry.metrics.read().select("run_id", "accuracy").collect()) == [
        ("good", good_run.test_accuracy),
        ("noise", noise_run.test_accuracy),
    ]

    registry.deploy("noise", NOW + 2 * HOUR)
    assert registry.serving_version() == "noise"
    with pytest.raises(ValueError, match="no saved model"):
        registry.deploy("missing", NOW)


def test_training_run_persists_artifacts_and_completes_on_retry(
    spark, registry, caplog
):
    events = make_events_df(spark, by_hour)
    metrics_table = registry.metrics
    registry.metrics = FailingSink()
    result = run_training(
        events, registry, "run", NOW, replace(SMALL_RECIPE, max_rows=240)
    )
    assert (
        result.outcome == "deployed"
        and "did not reach the metrics table" in caplog.text
    )

    run_dir = Path(registry.run_folder("run"))
    assert dict(
        load_splits(spark, str(run_dir)).groupBy("split").count().collect()
    ) == {"train": 192, "test": 48}
    metadata = json.loads((run_dir / "metadata.json").read_text())
    assert (metadata["n_samples"], metadata["feature_columns"]) == (
        192,
        ["hour_of_day", "country_US"],
    )
    assert spark.read.json(f"{run_dir}/report").count() == 6

    registry.metrics = metrics_table
    for _ in range(2):
        assert (
            run_training(events.limit(0), registry, "run", NOW + HOUR, SMALL_RECIPE)
            == result
        )
    assert (metrics_table.read().count(), registry.promotions.read().count()) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        datasets.prepare_training_data,
        datasets.dataset_metadata,
        training.train_evaluate_promote,
    ],
)
def test_empty_extract_raises_descriptive_error(spark, empty_dir, query):
    with pytest.raises(ValueError, match="extract is empty"):
        query(spark, empty_dir)


def test_retrains_only_below_accuracy_threshold_or_when_forced(spark, registry):
    events = make_events_df(spark, by_hour)
    skipped = check_and_retrain(events, registry, NOW, force="yes", recipe=SMALL_RECIPE)
    assert (skipped.last_accuracy, skipped.run) == (1.0, None) and not Path(
        registry.folder
    ).exists()

    forced_run = check_and_retrain(
        events, registry, NOW, force="TRUE", recipe=SMALL_RECIPE
    ).run
    assert forced_run.run_id == "20250501_000000"
    accuracy = forced_run.test_accuracy
    assert (
        check_and_retrain(
            events, registry, NOW + HOUR, accuracy, recipe=SMALL_RECIPE
        ).run
        is None
    )
    assert check_and_retrain(
        events, registry, NOW + HOUR, accuracy + 0.001, recipe=SMALL_RECIPE
    ).run
    assert registry.metrics.read().count() == 2


def test_recording_promotions_is_idempotent(spark, odd_dir, registry):
    promotion_records = promotions(
        *[
            read_table(spark, odd_dir, name)
            for name in ("model_metrics", "manual_deployments")
        ]
    )
    for _ in range(2):
        registry.record(promotion_records)
    assert registry.promotions.read().count() == promotion_records.distinct().count()


def test_all_scoring_paths_return_identical_predictions(spark, tmp_path, monkeypatch):
    dataset = Dataset.prepare(
        build_training_extract(make_events_df(spark, by_hour, ("CO", "O'X", "US")), NOW)
    )
    model = PopularityModel.fit(dataset.train_cells, dataset.encoding, forest(9, 4))
    saved_model = model.save(str(tmp_path))
    rows = [
        (hour, event_type, country)
        for hour in (0, 12, 23)
        for event_type in ("skip", None)
        for country in ("CO", "O'X", "?", None)
    ]
    df = create_small_dataframe(
        spark, rows, "hour_of_day int, event_type string, country string"
    )

    expected = model.predict(df).collect()
    assert [row.predicted_class for row in expected] == [hour // 8 for hour, *_ in rows]
    for scorer in (model, saved_model, saved_model.reload()):
        assert scorer.score(df).collect() == expected
    monkeypatch.setattr(classifier, "MAX_BROADCAST_ROWS", 0)
    assert SavedModel(spark, str(tmp_path)).score(df).collect() == expected


def test_predictions_reach_both_sinks_exactly_once_after_crash(
    spark, registry, tmp_path
):
    run_training(
        make_events_df(spark, lambda _: 90), registry, "v1", NOW, REQUEST_RECIPE
    )
    scorer = RequestScorer(registry, f"{tmp_path}/out")

    def start_query():
        return scorer.follow(
            stream_table(spark, str(tmp_path), "scoring_requests"),
            Schedule.once(str(tmp_path)),
        )

    run_stream_with_restarts(tmp_path, ["scoring_requests"], start_query)
    predictions = scorer.predictions.read().drop("day")
    flattened = predictions.select(
        col("prediction_id").alias("instance_id"),
        "track_id",
        "predicted_epoch",
        "features.*",
    )
    assert_matches_sql(flattened, tmp_path, VALID_REQUESTS)
    processed_ids = flattened.select("instance_id").union(
        scorer.rejected.read().select("instance_id")
    )
    assert_matches_sql(
        processed_ids, tmp_path, "SELECT DISTINCT instance_id FROM scoring_requests"
    )
    documents = scorer.documents.read().select(
        from_json("line_text", predictions.schema).alias("record")
    )
    assert sorted(documents.select("record.*").collect()) == sorted(
        predictions.collect()
    )


def test_running_stream_switches_to_newly_promoted_model(spark, registry, tmp_path):
    run_training(
        make_events_df(spark, lambda _: 10), registry, "gloomy", NOW, REQUEST_RECIPE
    )
    add_parquet_file(tmp_path, "scoring_requests", [make_request(1, NOW - HOUR)])
    scorer = RequestScorer(registry, f"{tmp_path}/out")
    requests = stream_table(spark, str(tmp_path), "scoring_requests")
    query = scorer.follow(requests, Schedule(f"{tmp_path}/progress", every="0 seconds"))
    try:
        query.processAllAvailable()
        run_training(
            make_events_df(spark, lambda _: 90),
            registry,
            "sunny",
            NOW + HOUR,
            REQUEST_RECIPE,
        )
        next_batch = [
            make_request(1, NOW - HOUR),
            make_request(2, NOW + HOUR),
            make_request(3, NOW),
        ]
        add_parquet_file(tmp_path, "scoring_requests", next_batch)
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    predictions = scorer.predictions.read().select(
        "prediction_id", "model_version", "prediction"
    )
    assert sorted(predictions.collect()) == [
        (1, "gloomy", "low"),
        (2, "sunny", "high"),
        (3, "gloomy", "low"),
    ]


def score_request(registry, data_dir, instance_id, requested_at):
    """Add a request, run a new scorer to completion, and return all (ID, model version) pairs."""
    add_parquet_file(
        data_dir, "scoring_requests", [make_request(instance_id, requested_at)]
    )
    scorer = RequestScorer(registry, f"{data_dir}/out")
    requests = stream_table(registry.spark, str(data_dir), "scoring_requests")
    scorer.follow(requests, Schedule.once(str(data_dir))).awaitTermination()
    return sorted(
        scorer.predictions.read().select("prediction_id", "model_version").collect()
    )


def test_retraining_with_default_options_does_not_break_scoring(
    spark, registry, tmp_path
):
    events = make_events_df(spark, lambda _: 90)
    run_training(events, registry, "v1", NOW - HOUR, REQUEST_RECIPE)
    assert score_request(registry, tmp_path, 1, NOW - HOUR) == [(1, "v1")]
    retrained = check_and_retrain(
        events, registry, NOW, force="true", recipe=SMALL_RECIPE
    ).run
    assert score_request(registry, tmp_path, 2, NOW) == [
        (1, "v1"),
        (2, retrained.run_id),
    ]


def test_stream_fails_until_compatible_model_is_deployed(spark, registry, tmp_path):
    events = make_events_df(spark, lambda _: 90)
    run_training(events, registry, "unfit", NOW - HOUR, SMALL_RECIPE)
    with pytest.raises(StreamingQueryException, match="No model has been deployed"):
        score_request(registry, tmp_path, 1, NOW)
    with pytest.raises(ValueError, match="serves only models of"):
        registry.deploy("unfit", NOW)

    external_registry = Registry(spark, f"{tmp_path}/elsewhere")
    run_training(events, external_registry, "run", NOW, REQUEST_RECIPE)
    registry.take_in(external_registry.model_folder("run"), "fit")
    registry.deploy("fit", NOW + HOUR)
    assert score_request(registry, tmp_path, 2, NOW + HOUR) == [(1, "fit"), (2, "fit")]


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_corrupted_model_fails_reload_validation(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(classifier, "MAX_BROADCAST_ROWS", broadcast_rows)
    dataset = Dataset.prepare(
        build_training_extract(make_events_df(spark, by_hour), NOW)
    )
    for name, label in (("right", col("label")), ("wrong", 2 - col("label"))):
        train_data = dataset.train_cells.withColumn("label", label)
        PopularityModel.fit(train_data, dataset.encoding, forest(2, 3)).save(
            f"{tmp_path}/{name}"
        )
    shutil.copytree(
        tmp_path / "right",
        tmp_path / "mixed",
        ignore=shutil.ignore_patterns("classifier"),
    )
    shutil.copytree(tmp_path / "wrong/classifier", tmp_path / "mixed/classifier")
    with pytest.raises(RuntimeError, match="do not predict as when fitted"):
        SavedModel(spark, f"{tmp_path}/mixed").reload()


@pytest.mark.slow
def test_training_and_scoring_handle_high_cardinality_country(spark, tmp_path):
    base_event = {
        "popularity": 90,
        "event_type": "play",
        "ingestion_timestamp": iso_text(NOW),
    }
    events = [
        {**base_event, "event_id": i, "country": f"c{i:04d}", "event_epoch": 60.0 * i}
        for i in range(6_000)
    ]
    tables = {"track_events": events, "scoring_requests": [make_request(1, NOW)]}
    data_dir = write_tables(tmp_path, tables)
    assert datasets.dataset_metadata(spark, data_dir).first().n_features == 6_000
    splits = datasets.prepare_training_data(spark, data_dir)
    assert (
        splits.filter(
            "size(flags) = 5999 and array_position(flags, 1) = event_id"
        ).count()
        == 6_000
    )
    assert training.stream_score_requests(spark, data_dir).first().prediction == "high"

    dataset = Dataset.prepare(datasets.training_rows(spark, data_dir))
    vector = (
        dataset.encoding.with_features(dataset.encoding.flags.indexed(dataset.cells))
        .first()
        .features
    )
    assert vector.size == 6_000 and len(vector.indices) <= 2


def test_loop_never_serves_model_that_failed_quality_gate(spark, tmp_path):
    call = {"call_id": 1, "called_at": NOW, "force_arg": "true"}
    tables = {"scoring_requests": [make_request(1, NOW)], "retrain_calls": [call]}
    publish_messages(
        tmp_path,
        0,
        [{"event_type": "play", "country": "US", "popularity": n} for n in range(99)],
    )
    status = run_cycle(spark, write_tables(tmp_path, tables))
    assert (status.runs_started, status.serving_version, status.requests_scored) == (
        1,
        None,
        0,
    )


def test_loop_retrain_decisions_are_independent_of_batch_boundaries(
    spark, odd_dir, tmp_path
):
    calls = sorted(
        odd_tables.generate_tables()["retrain_calls"],
        key=lambda call: call["called_at"],
    )
    loop = ServingLoop(spark, write_tables(tmp_path, {}))
    metrics_table, topic = (
        read_table(spark, odd_dir, name) for name in ("model_metrics", "topic_messages")
    )
    loop.start_from(make_events_df(spark, lambda _: 90), metrics_table, topic)
    for hours, batch in enumerate(
        [calls[: len(calls) // 2], calls[len(calls) // 2 :]], 1
    ):
        add_parquet_file(tmp_path, "retrain_calls", batch)
        run_cycle(spark, str(tmp_path), calls[-1]["called_at"] + hours * HOUR)
    assert_matches_sql(loop.decisions.read(), odd_dir, RETRAIN_DECISIONS)


def test_loop_deduplicates_events_across_table_and_topic(spark, tmp_path):
    event = {"track_id": "t", "event_type": "search_result", "country": "CO"}
    publish_messages(
        write_tables(tmp_path, {}),
        0,
        [{**event, "timestamp": epoch} for epoch in (3600, 3601)],
    )
    loop = ServingLoop(spark, str(tmp_path))
    inputs = (
        read_table(spark, loop.folder, name)
        for name in ("model_metrics", "topic_messages")
    )
    loop.start_from(make_events_df(spark, by_hour), *inputs)
    assert run_cycle(spark, loop.folder).events_ingested == 2
    assert loop.events.read().count() == 481


def test_loop_trains_on_ingested_events_then_scores_pending_requests(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"scoring_requests": [make_request(1, NOW)]})

    publish_messages(
        tmp_path, 0, [{"event_type": "play", "country": "US", "popularity": 90}] * 20
    )
    initial_status = run_cycle(spark, data_dir)
    assert (
        initial_status.events_ingested,
        initial_status.requests_scored,
        initial_status.serving_version,
    ) == (20, 0, None)

    add_parquet_file(
        tmp_path,
        "retrain_calls",
        [
            {"call_id": i, "called_at": NOW - i * HOUR, "force_arg": "true"}
            for i in range(3)
        ],
    )
    final_status = run_cycle(spark, data_dir)
    assert final_status[:5] == (20, 3, 1, 1, 0) and final_status[-2:] == (
        "20250501_000000",
        "gate",
    )
    assert run_cycle(spark, data_dir) == final_status


def test_loop_continues_scoring_after_training_failure(
    spark, registry, tmp_path, caplog
):
    run_training(
        make_events_df(spark, lambda _: 90), registry, "v1", NOW - HOUR, REQUEST_RECIPE
    )
    call = {"call_id": 1, "called_at": NOW, "force_arg": "true"}
    tables = {"scoring_requests": [make_request(1, NOW)], "retrain_calls": [call]}
    status = run_cycle(spark, write_tables(tmp_path, tables))
    assert (status.requests_scored, status.serving_version) == (1, "v1")
    assert "extract is empty" in caplog.text

    publish_messages(
        tmp_path, 0, [{"event_type": "play", "country": "US", "popularity": 10}] * 20
    )
    assert run_cycle(spark, str(tmp_path)).serving_version == "20250501_000000"


def test_forecast_does_not_leak_post_cutoff_data(spark, odd_dir):
    events = read_table(spark, odd_dir, "track_events")
    cutoff = NOW - timedelta(weeks=1)
    forecasts = [
        dict(forecast_levels(df, cutoff).select("track_id", "p_high").collect())
        for df in (events, events.filter(col("event_epoch") < cutoff.timestamp()))
    ]
    assert forecasts[0] == pytest.approx(forecasts[1], abs=1e-6)
