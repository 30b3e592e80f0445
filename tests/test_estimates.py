"""Test sketches, bootstrap resampling, clustering and forecasts against reference results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.support import assert_matches_sql, collect_dicts, fetch_sql_rows
from trackpulse.model.dayparts import refine_centroids
from trackpulse.plans.charts import find_heavy_hitter_tracks, build_popularity_cube
from trackpulse.queries import (
    audits,
    charts,
    evaluation,
    evaluation_sql,
    training,
    training_sql,
)
from trackpulse.queries.shared_sql import ARRIVALS_CTE, epoch_to_date, is_valid_epoch
from trackpulse.sources.inputs import create_small_dataframe


@pytest.fixture(params=["odd_dir", "sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_track_reach(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""WITH seen AS (
            SELECT country, {epoch_to_date('event_epoch')} AS day, track_id FROM track_events
            WHERE track_id IS NOT NULL AND country IS NOT NULL AND day IS NOT NULL
        )
        SELECT a.country, a.day, count(*) FILTER (b.day = a.day) AS event_count,
            count(DISTINCT track_id) FILTER (b.day = a.day) AS day_tracks,
            count(DISTINCT track_id) AS week_tracks
        FROM (SELECT DISTINCT country, day FROM seen) a
        JOIN seen b ON a.country = b.country AND b.day BETWEEN a.day - 6 AND a.day
        GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(charts.approx_track_reach(spark, data_dir).collect())
    assert [tuple(row[:3]) for row in estimates] == [
        tuple(row.values())[:3] for row in exact_rows
    ]
    for estimate, expected in zip(estimates, exact_rows):
        for column in ("day_tracks", "week_tracks"):
            assert estimate[column] == pytest.approx(expected[column], rel=0.04)


def test_ingestion_lag(spark, data_dir):
    days = fetch_sql_rows(
        data_dir,
        f"""WITH {ARRIVALS_CTE}
        SELECT ingested_at::DATE AS day,
            list_sort(list(epoch_us(ingested_at) / 1e6 - event_epoch)) AS lags
        FROM arrivals WHERE ingested_at IS NOT NULL AND {is_valid_epoch('event_epoch')}
        GROUP BY day ORDER BY day""",
    )
    estimates = sorted(audits.approx_ingestion_lag(spark, data_dir).collect())
    assert [tuple(row[:2]) for row in estimates] == [
        (day["day"], len(day["lags"])) for day in days
    ]
    for estimate, lags in zip(estimates, (day["lags"] for day in days)):
        for quantile, value in zip((0.5, 0.95, 0.99), estimate[2:]):
            min_rank = max(math.floor((quantile - 0.005) * len(lags)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(lags)) + 1, len(lags))
            assert lags[min_rank - 1] <= value <= lags[max_rank - 1]


def test_heavy_hitter_tracks(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        """SELECT country, track_id, count(*) AS events,
            (sum(count(*)) OVER (PARTITION BY country))::BIGINT AS total
        FROM track_events WHERE track_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2""",
    )
    estimates_by_key = {
        tuple(row[:2]): row
        for row in charts.approx_heavy_tracks(spark, data_dir).collect()
    }
    for expected in exact_rows:
        row = estimates_by_key.pop((expected["country"], expected["track_id"]), None)
        if row is None:
            assert expected["events"] < 0.01 * expected["total"]
        else:
            assert expected["events"] >= 0.005 * expected["total"]
            assert row.country_events == expected["total"]
            assert (
                abs(row.estimated_events - expected["events"])
                <= 0.005 * expected["total"]
            )
    assert not estimates_by_key


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    track = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    events = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "'US' AS country", f"{track} AS track_id"
    )
    (row,) = find_heavy_hitter_tracks(events).collect()
    assert row.track_id == "heavy" and row.estimated_events == pytest.approx(
        4_000, abs=400
    )


def test_bootstrap_matches_row_level_resampling(spark, data_dir):
    pairs = defaultdict(list)
    for cell in fetch_sql_rows(
        data_dir, f"FROM ({evaluation_sql.CONFUSION_CELLS}) ORDER BY ALL"
    ):
        pairs[cell["run_id"]] += [(cell["label"], cell["predicted_class"])] * cell[
            "pair_count"
        ]
    results = sorted(evaluation.bootstrap_gate_confidence(spark, data_dir).collect())
    assert results == sorted(
        evaluation.bootstrap_gate_confidence(spark, data_dir).collect()
    )
    assert [row.run_id for row in results] == sorted(pairs)

    for row in results:
        run_pairs = np.array(pairs[row.run_id])
        assert (row.pair_count, row.accuracy) == (
            len(run_pairs),
            np.mean(run_pairs[:, 0] == run_pairs[:, 1]),
        )
        y_true, y_pred = run_pairs[
            np.random.default_rng(0).integers(
                len(run_pairs), size=(len(run_pairs), 4000)
            )
        ].T
        accuracy = (y_true == y_pred).mean(axis=1)
        per_class_f1 = [
            2
            * ((y_true == c) & (y_pred == c)).sum(1)
            / np.maximum((y_true == c).sum(1) + (y_pred == c).sum(1), 1)
            for c in np.unique(run_pairs)
        ]
        f1 = np.mean(per_class_f1, axis=0)
        assert row.pass_share == pytest.approx(
            np.mean((accuracy >= 0.65) & (f1 >= 0.6)), abs=0.04
        )
        for scores, interval in ((accuracy, row[3:5]), (f1, row[5:7])):
            low, high = np.percentile(scores, [2.5, 97.5])
            assert interval == pytest.approx(
                (low, high), abs=0.1 * (high - low) + 1 / len(run_pairs)
            )


def test_daypart_clusters(spark, data_dir):
    clustered = training.cluster_tracks_by_daypart(spark, data_dir)
    assert_matches_sql(
        clustered.drop("cluster_id"), data_dir, training_sql.DAYPART_PROFILES
    )

    rows = sorted(clustered.collect())
    assert rows == sorted(training.cluster_tracks_by_daypart(spark, data_dir).collect())
    if rows:
        points = np.array([row[2:6] for row in rows])
        clusters = np.array([row.cluster_id for row in rows])
        assert set(clusters) == {0, 1, 2, 3}
        centroids = np.array(
            [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        assert np.mean(nearest == clusters) >= 0.97


def test_forecast_is_no_worse_than_persistence_baseline(spark, data_dir):
    forecast = training.forecast_track_level(spark, data_dir)
    history = forecast.drop("forecast_level", "p_high")
    assert_matches_sql(history, data_dir, training_sql.LEVELS_AROUND_CUTOFF)

    rows = collect_dicts(forecast)
    assert all(
        row["forecast_level"] in ("low", "medium", "high") and 0 <= row["p_high"] <= 1
        for row in rows
    )
    labeled = forecast.where("actual_level is not null").toPandas()
    if len(labeled) >= 200:
        is_high = labeled.actual_level == "high"
        baseline_accuracy = (labeled.current_level == labeled.actual_level).mean()
        assert (
            labeled.forecast_level == labeled.actual_level
        ).mean() >= baseline_accuracy - 0.02
        assert ((labeled.p_high - is_high) ** 2).mean() <= (
            (labeled.current_level == "high") != is_high
        ).mean() + 0.01


def test_empty_clusters_are_reseeded(spark):
    profiles = [(1, 0, 0, 0), (0.9, 0.1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1)]
    schema = "share_00 double, share_06 double, share_12 double, share_18 double"
    points = create_small_dataframe(spark, profiles, schema).selectExpr(
        "*", "1 AS weight"
    )
    initial_centroids = [[0.25] * 4, [9.0] * 4]
    assert sorted(map(tuple, refine_centroids(points, initial_centroids, 4))) == sorted(
        profiles
    )


def test_stddev_is_numerically_stable_for_large_popularity(spark):
    rows = [(i, 10**9 + i % 2, "play", "US", 1.0 + 1_200 * i) for i in range(4)]
    schema = "event_id int, popularity long, event_type string, country string, event_epoch double"
    cube = build_popularity_cube(create_small_dataframe(spark, rows, schema))
    assert dict(
        cube.select("hour_of_day", "stddev_popularity").collect()
    ) == pytest.approx({0: math.sqrt(2) / 3, 1: 0, None: 0.5})
