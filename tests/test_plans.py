"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from trackpulse.plans.messages import typed_events
from trackpulse.queries import audits, catalog, charts, datasets, evaluation, warehouse
from trackpulse.sources.inputs import read_table
from trackpulse.sources.schemas import STORED_EVENTS, column_names


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query):
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            datasets.majority_label_baseline,
            "GreaterThanOrEqual(ingestion_timestamp,2025-01-31T",
        ),
        (warehouse.latest_events, "GreaterThanOrEqual(ingestion_timestamp,2025-04-30T"),
        (warehouse.events_per_minute, "GreaterThanOrEqual(event_epoch,1.746054E9)"),
        (charts.trending_tracks, "GreaterThanOrEqual(event_epoch,1.744848E9)"),
        (catalog.flatten_search_results, "EqualTo(http_status,200)"),
    ],
)
def test_filters_are_pushed_down(plan_of, query, pushed):
    assert pushed in re.search(r"PushedFilters: .*", plan_of(query)).group()


def test_unused_columns_are_pruned(plan_of):
    assert "track_name" not in plan_of(evaluation.classification_report)
    assert "msg_value" not in plan_of(audits.topic_offset_audit)


def test_messages_are_parsed_once_without_shuffle(plan_of):
    def parse_messages(spark, data_dir):
        messages_df = read_table(spark, data_dir, "topic_messages")
        return typed_events(messages_df).select(*column_names(STORED_EVENTS))

    plan = plan_of(parse_messages)
    assert plan.count("from_json(") == 1 and count_shuffles(plan) == 0


def test_top_tracks_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 20, Partial", plan_of(charts.trending_tracks))


@pytest.mark.parametrize(
    "query",
    [
        audits.ingestion_outages,
        charts.weekly_top_tracks,
        evaluation.compare_candidate_runs,
        evaluation.live_accuracy_by_version,
        evaluation.retrain_decisions,
        evaluation.stale_version_audit,
    ],
)
def test_range_conditions_avoid_nested_loop_joins(plan_of, query):
    assert not re.search("NestedLoop|Cartesian", plan_of(query))
