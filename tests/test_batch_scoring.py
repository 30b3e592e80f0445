"""Tests for deploying imported models and batch scoring tables with the serving model."""

from collections import Counter, defaultdict

import pytest

from tests.support import NOW, assert_matches_sql, collect_dicts, fetch_sql_rows
from tests.test_model_lifecycle import (
    REQUEST_RECIPE,
    HOUR,
    SMALL_RECIPE,
    make_events_df,
)
from trackpulse.functions.levels import FLAGGED_COUNTRIES, LEVELS
from trackpulse.model.batch_scoring import BatchScorer
from trackpulse.model.classifier import PopularityModel
from trackpulse.model.dataset import Dataset
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.extract import build_training_extract
from trackpulse.model.forest import build_majority_classifier
from trackpulse.model.registry import Registry
from trackpulse.model.training import run_training
from trackpulse.queries.shared_sql import TRAINING_EXTRACT_CTE
from trackpulse.queries.training import deploy_and_batch_score
from trackpulse.queries.training_sql import (
    EVENTS_TO_SCORE,
    SCORING_ROWS,
    VALID_REQUESTS,
)
from trackpulse.sources.inputs import read_table


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, f"{tmp_path}/registry")


def answers(scored_df):
    return set(scored_df.select("is_valid", "model_version", "prediction").collect())


def test_imported_model_serves_only_when_valid_and_deployed(
    spark, registry, odd_dir, tmp_path
):
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    with pytest.raises(ValueError, match="No model has been deployed"):
        BatchScorer(registry)
    run_training(
        make_events_df(spark, lambda _: 90), registry, "gated", NOW, REQUEST_RECIPE
    )

    events_df = make_events_df(spark, lambda hour: 10 if hour < 11 else 50)
    dataset = Dataset.prepare(
        build_training_extract(events_df, NOW), REQUEST_CATEGORIES
    )
    PopularityModel.fit(
        dataset.train_cells, dataset.encoding, build_majority_classifier()
    ).save(f"{tmp_path}/leaf")
    (tmp_path / "treeless").mkdir()
    (tmp_path / "treeless/encoding.json").write_text(
        (tmp_path / "leaf/encoding.json").read_text()
    )
    for name in ("nowhere", "treeless"):
        with pytest.raises(ValueError, match="no usable model"):
            registry.take_in(f"{tmp_path}/{name}", "leaf")
    with pytest.raises(ValueError, match="already"):
        registry.take_in(f"{tmp_path}/leaf", "gated")
    registry.take_in(f"{tmp_path}/leaf", "leaf")
    scored_df = BatchScorer(registry).score_requests(requests_df)
    assert answers(scored_df) == {(True, "gated", "high"), (False, None, None)}

    registry.deploy("leaf", NOW + HOUR)
    assert registry.periods().filter("is_current").first().promoted_by == "manual"
    scored_df = BatchScorer(registry).score_requests(requests_df)
    assert answers(scored_df) == {(True, "leaf", "medium"), (False, None, None)}


def test_scoring_requires_event_type_when_requests_lack_model_features(
    spark, registry, odd_dir
):
    run_training(make_events_df(spark, lambda _: 90), registry, "v1", NOW, SMALL_RECIPE)
    scorer = BatchScorer(registry)
    requests_df = read_table(spark, odd_dir, "scoring_requests")
    with pytest.raises(ValueError, match="requests do not carry"):
        scorer.score_requests(requests_df)
    assert (True, "v1", "high") in answers(
        scorer.score_requests(requests_df, "recommendation")
    )


def extract_features(event):
    country = (
        f"country_{event['country']}" if event["country"] in FLAGGED_COUNTRIES else None
    )
    return event["hour_of_day"], int(event["event_type"] == "search_result"), country


@pytest.mark.slow
def test_predictions_are_consistent_across_tables_and_match_majority_labels(
    spark, sample_dir
):
    scored_df = deploy_and_batch_score(spark, sample_dir)
    assert_matches_sql(
        scored_df.drop("model_version", "prediction"), sample_dir, SCORING_ROWS
    )
    assert answers(scored_df) == {
        (False, None, None),
        *((True, "imported", level) for level in LEVELS),
    }

    prediction_by_row = {
        (row["source_table"], row["row_id"]): row["prediction"]
        for row in collect_dicts(scored_df)
    }
    predictions_by_features = defaultdict(set)
    for event in fetch_sql_rows(sample_dir, EVENTS_TO_SCORE):
        predictions_by_features[extract_features(event)].add(
            prediction_by_row["track_events", event["event_id"]]
        )
    for row in fetch_sql_rows(sample_dir, VALID_REQUESTS):
        features = row["hour_of_day"], row["event_type_search_result"], row["country"]
        predictions_by_features[features].add(
            prediction_by_row["scoring_requests", row["instance_id"]]
        )
    assert all(
        len(predictions) == 1 for predictions in predictions_by_features.values()
    )

    label_counts = defaultdict(Counter)
    for event in fetch_sql_rows(
        sample_dir, f"WITH {TRAINING_EXTRACT_CTE} FROM training_rows"
    ):
        label_counts[extract_features(event)][LEVELS[event["label"]]] += 1
    majority_matches = [
        predictions_by_features[features] == {max(counts, key=counts.get)}
        for features, counts in label_counts.items()
        if counts.total() >= 30 and 3 * max(counts.values()) > 2 * counts.total()
    ]
    assert majority_matches and sum(majority_matches) >= 0.85 * len(majority_matches)
