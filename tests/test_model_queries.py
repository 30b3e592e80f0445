"""Test full-size random forests on the sample tables against the best achievable accuracy."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from operator import itemgetter
from statistics import fmean, pstdev

import pytest

from tests.support import assert_matches_sql, collect_dicts, fetch_sql_rows
from trackpulse.functions.levels import LEVELS
from trackpulse.model.classifier import PopularityModel, label_with_class_metadata
from trackpulse.model.dataset import Dataset
from trackpulse.model.forest import forest
from trackpulse.model.metrics import scores
from trackpulse.queries import datasets, training
from trackpulse.queries.shared_sql import TRAINING_EXTRACT_CTE, MESSAGES_CTE
from trackpulse.queries.training_sql import (
    EVENTS_TO_SCORE,
    SCORING_MESSAGES,
    VALID_REQUESTS,
)

pytestmark = pytest.mark.slow

FEATURE_COLUMNS = ("hour_of_day", "event_type", "country")


def read_extract(data_dir):
    return fetch_sql_rows(data_dir, f"WITH {TRAINING_EXTRACT_CTE} FROM training_rows")


@pytest.fixture(scope="module")
def extract(sample_dir):
    return read_extract(sample_dir)


@pytest.fixture(scope="module")
def ceiling(extract):
    """Return the accuracy upper bound: predicting each feature combination's majority label."""
    max_correct = sum(max(counts.values()) for counts in label_counts(extract).values())
    return pytest.approx(max_correct / len(extract), abs=0.1)


def inputs_of(row):
    return tuple(row[name] for name in FEATURE_COLUMNS)


def label_counts(rows, key=inputs_of):
    counts = defaultdict(Counter)
    for row in rows:
        counts[key(row)][row["label"]] += 1
    return counts


def get_majority_label(counts):
    return min(range(3), key=lambda label: -counts[label])


def split_sizes(extract):
    n_test = math.ceil(len(extract) / 5)
    return len(extract) - n_test, n_test


def gate(accuracy, macro_f1):
    return "yes" if accuracy >= 0.65 and macro_f1 >= 0.6 else "no"


def get_predictions_by_key(rows, key):
    """Map each ``key`` value to its prediction, asserting that it is consistent and valid."""
    predictions = {key(row): row["prediction"] for row in rows}
    assert all(row["prediction"] == predictions[key(row)] in LEVELS for row in rows)
    return predictions


def assert_accuracy_on_clear_cases(predictions, extract):
    def get_request_key(row):
        flag = (
            f"country_{row['country']}"
            if row["country"] in ("CO", "ES", "MX", "US")
            else None
        )
        return row["hour_of_day"], int(row["event_type"] == "search_result"), flag

    predictions_by_key = get_predictions_by_key(
        predictions,
        lambda row: (
            row["hour_of_day"],
            row["event_type_search_result"],
            row["country"],
        ),
    )
    is_correct = [
        predictions_by_key[key] == LEVELS[get_majority_label(counts)]
        for key, counts in label_counts(extract, get_request_key).items()
        if key in predictions_by_key
        and counts.total() >= 30
        and max(counts.values()) > counts.total() * 2 / 3
    ]
    assert fmean(is_correct) >= 0.85


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_training_data_is_encoded_stratified_and_scaled(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    extract = read_extract(data_dir)
    rows = collect_dicts(datasets.prepare_training_data(spark, data_dir))
    one_hot_categories = [
        (name, value)
        for name in FEATURE_COLUMNS[1:]
        for value in sorted({row[name] for row in extract})[1:]
    ]
    for row in extract:
        row["flags"] = [row[name] == value for name, value in one_hot_categories]
    get_encoded_fields = itemgetter("event_id", "label", "hour_of_day", "flags")
    assert sorted(map(get_encoded_fields, rows)) == sorted(
        map(get_encoded_fields, extract)
    )

    test_counts = Counter(row["label"] for row in rows if row["split"] == "test")
    train_hours = [row["hour_of_day"] for row in rows if row["split"] == "train"]
    assert (len(train_hours), test_counts.total()) == split_sizes(extract)
    for label, size in Counter(row["label"] for row in rows).items():
        assert abs(test_counts[label] - size * test_counts.total() / len(rows)) < 1
    mean = fmean(train_hours)
    stddev = pstdev(train_hours)
    assert all(
        row["hour_scaled"] == pytest.approx((row["hour_of_day"] - mean) / stddev)
        for row in rows
    )


def test_training_run_evaluates_and_deploys_model(spark, sample_dir, extract, ceiling):
    (run,) = training.train_evaluate_promote(spark, sample_dir).collect()
    assert (run.run_id, run.n_train, run.n_test) == (
        "20250501_000000",
        *split_sizes(extract),
    )
    assert (
        run.n_features
        == sum(len({row[name] for row in extract}) for name in FEATURE_COLUMNS[1:]) - 1
    )
    assert run.train_accuracy == ceiling and run.test_accuracy == ceiling
    assert (run.decision, run.outcome) == (
        gate(run.test_accuracy, run.macro_f1),
        "deployed",
    )


def test_degraded_model_is_retrained(spark, sample_dir, extract, ceiling):
    logged_metrics = fetch_sql_rows(
        sample_dir,
        "SELECT accuracy FROM model_metrics ORDER BY run_time DESC NULLS LAST",
    )
    (result,) = training.retrain_if_degraded(spark, sample_dir).collect()
    assert result == (
        logged_metrics[0]["accuracy"],
        True,
        "20250501_000000",
        split_sizes(extract)[0],
        ceiling,
        "yes",
        len(logged_metrics) + 1,
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_batch_scoring(spark, request, folder, extract, ceiling):
    data_dir = request.getfixturevalue(folder)
    scored_df = training.batch_score_events(spark, data_dir)
    assert_matches_sql(
        scored_df.drop("predicted_class", "prediction"), data_dir, EVENTS_TO_SCORE
    )
    rows = collect_dicts(scored_df)
    assert all(row["prediction"] == LEVELS[row["predicted_class"]] for row in rows)
    predictions = get_predictions_by_key(rows, inputs_of)
    if folder == "sample_dir":
        assert (
            fmean(
                predictions[inputs_of(row)] == LEVELS[row["label"]] for row in extract
            )
            == ceiling
        )


def test_topic_scoring(spark, sample_dir, extract):
    scored_df = training.stream_score_topic_events(spark, sample_dir)
    assert_matches_sql(scored_df.drop("prediction"), sample_dir, SCORING_MESSAGES)
    rows = collect_dicts(scored_df)
    counts = label_counts(extract)
    predictions = get_predictions_by_key(rows, inputs_of)
    baseline = fmean(
        LEVELS[get_majority_label(counts[inputs_of(row)])] == row["observed_level"]
        for row in rows
    )
    assert (
        fmean(predictions[inputs_of(row)] == row["observed_level"] for row in rows)
        >= baseline - 0.1
    )


def test_request_scoring(spark, sample_dir, extract):
    log_df = training.stream_score_requests(spark, sample_dir)
    assert_matches_sql(
        log_df.drop("prediction", "model_version"), sample_dir, VALID_REQUESTS
    )
    assert log_df.select("model_version").distinct().collect() == [("20250501_000000",)]
    assert_accuracy_on_clear_cases(collect_dicts(log_df), extract)


def test_rollover_switches_model_version_at_cutover(spark, sample_dir, extract):
    requests_by_id = {
        row["instance_id"]: row for row in fetch_sql_rows(sample_dir, VALID_REQUESTS)
    }
    log_rows = collect_dicts(training.stream_model_rollover(spark, sample_dir))
    assert sorted(row["instance_id"] for row in log_rows) == sorted(requests_by_id)
    log_rows = [{**requests_by_id[row["instance_id"]], **row} for row in log_rows]
    assert all(
        (row["model_version"] == "old") == (row["predicted_epoch"] < 1745798400)
        for row in log_rows
    )
    old_extract = [row for row in extract if row["ingested_at"] < datetime(2025, 4, 1)]
    for version, version_extract in (("old", old_extract), ("new", extract)):
        assert_accuracy_on_clear_cases(
            [row for row in log_rows if row["model_version"] == version],
            version_extract,
        )


def test_serving_loop(spark, sample_dir):
    (status,) = training.continuous_retrain_and_serve(spark, sample_dir).collect()
    assert status.events_ingested == len(
        fetch_sql_rows(sample_dir, f"WITH {MESSAGES_CTE} SELECT 1 FROM typed")
    )
    assert status.calls_answered == len(
        fetch_sql_rows(sample_dir, "SELECT 1 FROM retrain_calls")
    )
    assert status.requests_scored == len(fetch_sql_rows(sample_dir, VALID_REQUESTS))
    assert status.runs_started == 1 and status.serving_version == status.last_run_id


def test_grid_probabilities_approximate_label_frequencies(spark, sample_dir, extract):
    grid = collect_dicts(training.score_feature_grid(spark, sample_dir))
    counts = label_counts(extract)
    expected_size = 24 * math.prod(
        len({row[name] for row in extract}) for name in FEATURE_COLUMNS[1:]
    )
    assert len(grid) == len(set(map(inputs_of, grid))) == expected_size
    total_error = 0
    for row in grid:
        cell_counts, probabilities = counts[inputs_of(row)], [
            row[f"p_{level}"] for level in LEVELS
        ]
        assert row["extract_rows"] == cell_counts.total() and sum(
            probabilities
        ) == pytest.approx(1)
        assert row["prediction"] == LEVELS[probabilities.index(max(probabilities))]
        total_error += sum(
            abs(probabilities[label] * cell_counts.total() - cell_counts[label])
            for label in range(3)
        )
    assert total_error / 3 / len(extract) <= 0.2


def test_permutation_feature_importance(spark, sample_dir, extract, ceiling):
    rows = training.model_input_importance(spark, sample_dir).orderBy("place").collect()
    assert sorted(row.input_name for row in rows) == sorted(FEATURE_COLUMNS)
    assert [row.importance for row in rows] == sorted(
        (row.importance for row in rows), reverse=True
    )
    counts = label_counts(extract)
    for row in rows:
        permuted_values = (
            extract[i * 7919 % len(extract)][row.input_name]
            for i in range(len(extract))
        )
        permuted_events = [
            {**event, row.input_name: value}
            for event, value in zip(extract, permuted_values)
        ]
        baseline = fmean(
            get_majority_label(counts[inputs_of(event)]) == event["label"]
            for event in permuted_events
        )
        assert row.test_accuracy == ceiling and row.shuffled_accuracy == pytest.approx(
            baseline, abs=0.08
        )
        assert row.importance == row.test_accuracy - row.shuffled_accuracy


def test_grid_search_selects_best_macro_f1(spark, sample_dir, extract, ceiling):
    rows = sorted(training.tune_forest(spark, sample_dir).collect())
    n_train = split_sizes(extract)[0]
    assert [row[:3] for row in rows] == [
        (n_trees, depth, n_train) for n_trees in (50, 200) for depth in (5, 10, 15)
    ]
    (best,) = [row for row in rows if row.is_best]
    assert (
        best == max(rows, key=lambda row: row.mean_macro_f1)
        and best.mean_accuracy == ceiling
    )


def test_model_family_comparison(spark, sample_dir, extract, ceiling):
    results = {
        row.model_family: row
        for row in training.compare_model_families(spark, sample_dir).collect()
    }
    majority_share = max(Counter(row["label"] for row in extract).values()) / len(
        extract
    )
    assert results["majority"].accuracy == pytest.approx(majority_share, abs=0.001)
    assert results["logistic"].accuracy > majority_share
    assert results["tree"].accuracy == ceiling and results["forest"].accuracy == ceiling
    for row in results.values():
        assert (row.n_train, row.n_test) == split_sizes(extract)
        assert row.decision == gate(row.accuracy, row.macro_f1)


def test_monthly_backtest(spark, sample_dir):
    events = fetch_sql_rows(
        sample_dir,
        f"WITH {TRAINING_EXTRACT_CTE.replace('2025-01-31', '2024-01-01')} FROM training_rows",
    )
    rows = sorted(training.backtest_by_month(spark, sample_dir).collect())
    assert [row.month_start for row in rows] == [
        date(2025, month, 1) for month in (2, 3, 4)
    ]
    for row in rows:
        start = row.month_start
        train = [
            event
            for event in events
            if start - timedelta(days=90) <= event["ingested_at"].date() < start
        ]
        test = [
            event
            for event in events
            if event["ingested_at"].date().replace(day=1) == start
        ]
        counts = label_counts(train)
        baseline = fmean(
            get_majority_label(counts[inputs_of(event)]) == event["label"]
            for event in test
        )
        assert row[1:4] == (len(train), len(test), pytest.approx(baseline))
        assert row.accuracy == pytest.approx(baseline, abs=0.1)


def test_bagging_aggregated_cells_matches_row_level_accuracy(spark, sample_dir):
    dataset = Dataset.prepare(datasets.training_rows(spark, sample_dir))
    train_df = dataset.encoding.flags.indexed(dataset.rows.filter("split = 'train'"))
    features_df = dataset.encoding.with_features(train_df).select(
        "features", label_with_class_metadata()
    )

    def compute_accuracy(model):
        return scores(model.confusion(dataset.test_cells)).first().accuracy

    # Average over several seeds: on a sample this small, the seed alone shifts accuracy by 0.01.
    accuracy_diffs = [
        compute_accuracy(
            PopularityModel.fit(dataset.train_cells, dataset.encoding, estimator)
        )
        - compute_accuracy(
            PopularityModel(dataset.encoding, estimator.fit(features_df), dataset.cells)
        )
        for estimator in (forest().setSeed(seed) for seed in (42, 1, 2))
    ]
    assert forest().getBootstrap() and abs(fmean(accuracy_diffs)) <= 0.01
