"""End-to-end tests from topic messages and scoring requests to warehouse tables and dashboard."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tests.feeding import publish_messages
from tests.support import NOW, assert_matches_sql, fetch_sql_rows, write_tables
from tests.test_model_lifecycle import SMALL_RECIPE, make_request
from trackpulse.cli import main
from trackpulse.plans.dashboards import Dashboard
from trackpulse.plans.warehouse import TABLE_SCHEMAS, Warehouse
from trackpulse.queries.shared_sql import COUNTRY_NAME
from trackpulse.queries.training_sql import SCORING_MESSAGES, VALID_REQUESTS
from trackpulse.queries.warehouse import run_dashboard_pipeline
from trackpulse.queries.warehouse_sql import INGESTED_MINUTE_VOLUMES
from trackpulse.sources.inputs import stream_table
from trackpulse.streaming.warehouse_loads import ingest_train_score

EVENT = {
    "event_type": "recommendation",
    "country": "US",
    "timestamp": NOW.timestamp() - 1,
}


@pytest.fixture
def warehouse(spark, tmp_path):
    write_tables(
        tmp_path, {"scoring_requests": [make_request(key, NOW) for key in (1, 1, 2)]}
    )
    return Warehouse(spark, f"loads_{uuid.uuid4().hex}", f"{tmp_path}/warehouse")


def load(warehouse, data_dir):
    table_names = ("topic_messages", "scoring_requests")
    streams = [
        stream_table(warehouse.spark, str(data_dir), name) for name in table_names
    ]
    return ingest_train_score(
        *streams, warehouse, f"{data_dir}/jobs", NOW, SMALL_RECIPE
    )


def test_crash_after_each_table_load_creates_no_duplicates(
    warehouse, tmp_path, monkeypatch, capsys
):
    publish_messages(
        tmp_path,
        0,
        [{**EVENT, "popularity": 90}, {**EVENT, "event_type": "new_release"}] * 20,
    )
    crashed_tables = set()

    def append_and_crash_once(self, name, rows, load, original_append=Warehouse.append):
        original_append(self, name, rows, load)
        if name not in crashed_tables:
            crashed_tables.add(name)
            raise RuntimeError("crashed")

    monkeypatch.setattr(Warehouse, "append", append_and_crash_once)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="crashed"):
            load(warehouse, tmp_path)
    assert load(warehouse, tmp_path).outcome == "deployed" and crashed_tables == set(
        TABLE_SCHEMAS
    )
    assert [warehouse.table(name).count() for name in TABLE_SCHEMAS] == [40, 2, 1]

    publish_messages(tmp_path, 40, [EVENT])
    load(warehouse, tmp_path)
    dashboard = Dashboard(warehouse, NOW)
    assert dashboard.events_per_minute().first().event_count == 41
    assert dashboard.popularity_by_country().filter("place = 1").first() == (
        "Otros",
        "Alta",
        2,
        1,
    )
    assert (
        dashboard.latest_events(5).count(),
        dashboard.latest_predictions().count(),
    ) == (5, 2)
    main(
        f"dashboard --tables {warehouse.location} --database {warehouse.database}_again".split()
    )
    assert "20250501_000000" in capsys.readouterr().out


def test_popularity_panels_are_zero_when_model_fails_quality_gate(warehouse, tmp_path):
    publish_messages(
        tmp_path, 0, [{**EVENT, "popularity": popularity} for popularity in range(99)]
    )
    assert load(warehouse, tmp_path).outcome == "not_deployed"
    panel_stats_df = (
        Dashboard(warehouse, NOW)
        .panels()
        .groupBy("panel")
        .agg(count("*"), F.sum("total"))
    )
    assert sorted(panel_stats_df.collect()) == [
        ("events_per_minute", 1, None),
        ("metrics_history", 1, None),
        ("popularity_by_country", 15, 0),
        ("popularity_distribution", 3, 0),
    ]


@pytest.mark.slow
def test_panel_totals_reconcile_with_events_and_requests(spark, sample_dir):
    panels_df = run_dashboard_pipeline(spark, sample_dir)
    minutes_df, countries_df, levels_df, runs_df = (
        panels_df.filter(col("panel").endswith(suffix))
        for suffix in ("minute", "country", "distribution", "history")
    )
    volumes_df = minutes_df.select("place", "minute_start", "event_count")
    assert_matches_sql(volumes_df, sample_dir, INGESTED_MINUTE_VOLUMES)

    total_agg = F.sum("total").alias("total")
    request_counts_sql = f"""SELECT {COUNTRY_NAME} AS country, count(*) AS total
        FROM (SELECT struct_pack(country) AS features FROM ({VALID_REQUESTS})) GROUP BY ALL"""
    assert_matches_sql(
        countries_df.groupBy("country").agg(total_agg), sample_dir, request_counts_sql
    )
    level_totals_df = countries_df.groupBy("popularity_level").agg(total_agg)
    assert dict(level_totals_df.collect()) == dict(
        levels_df.select("popularity_level", "total").collect()
    )

    max_accuracy_sql = f"""SELECT sum(list_max(counts)) / sum(list_sum(counts)) AS share FROM (
        SELECT map_values(histogram(observed_level)) AS counts FROM ({SCORING_MESSAGES})
        GROUP BY hour_of_day, event_type, country)"""
    (run,) = runs_df.collect()
    assert run.run_id == run.model_version == "20250501_000000"
    assert run.accuracy == pytest.approx(
        fetch_sql_rows(sample_dir, max_accuracy_sql)[0]["share"], abs=0.12
    )
