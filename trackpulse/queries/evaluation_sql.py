"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from trackpulse.queries.shared_sql import (
    TRAINING_EXTRACT_CTE,
    LABEL,
    READINGS_CTE,
    WEEK_START,
    epoch_to_hour,
    to_naive_utc,
    is_valid_epoch,
)

_PAIRS_CTE = f"""answers AS (
    SELECT *, {LABEL} AS label, {epoch_to_hour('event_epoch')} AS hour_of_day
    FROM (SELECT DISTINCT * FROM holdout_scores)
    JOIN (SELECT DISTINCT * FROM track_events) USING (event_id)
), pairs AS MATERIALIZED (
    SELECT *, label = predicted_class AS hit FROM answers
    WHERE label IS NOT NULL AND predicted_class IS NOT NULL
), classes AS (
    SELECT run_id, label AS class_id FROM pairs UNION SELECT run_id, predicted_class FROM pairs
)"""

_CLASS_SCORES_CTE = f"""{_PAIRS_CTE}, tallies AS (
    SELECT run_id, class_id, count(*) FILTER (hit AND label = class_id) AS tp,
        count(*) FILTER (NOT hit AND predicted_class = class_id) AS fp,
        count(*) FILTER (NOT hit AND label = class_id) AS fn
    FROM classes JOIN pairs USING (run_id) GROUP BY ALL
), scored AS (
    SELECT *, tp / greatest(tp + fp, 1) AS p, tp / greatest(tp + fn, 1) AS r,
        2 * tp / (2 * tp + fp + fn) AS f, tp + fn AS n
    FROM tallies
)"""

_PERIODS_CTE = f"""promoted AS (
    SELECT {to_naive_utc('run_time')} AS serving_from, model_version, 'gate' AS promoted_by
    FROM model_metrics
    WHERE run_time IS NOT NULL AND model_version IS NOT NULL
        AND isfinite(accuracy) AND accuracy >= 0.65 AND isfinite(f1_score) AND f1_score >= 0.60
    UNION ALL SELECT {to_naive_utc('deployed_at')}, model_version, 'manual' FROM manual_deployments
), winners AS (
    FROM promoted QUALIFY row_number() OVER (
        PARTITION BY serving_from ORDER BY promoted_by = 'gate', model_version DESC
    ) = 1
), periods AS MATERIALIZED (
    SELECT serving_from, lead(serving_from) OVER (ORDER BY serving_from) AS serving_until,
        model_version, promoted_by, serving_until IS NULL AS is_current
    FROM winners
)"""

RUN_SCORES = f"""WITH {_CLASS_SCORES_CTE}
SELECT run_id, sum(n)::BIGINT AS pair_count, sum(tp) / sum(n) AS accuracy, avg(f) AS macro_f1,
    if(accuracy >= 0.65 AND macro_f1 >= 0.60, 'yes', 'no') AS decision
FROM scored GROUP BY run_id"""

CLASSIFICATION_REPORT = f"""WITH {_CLASS_SCORES_CTE}
SELECT run_id, class_id::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score,
    n AS support_count
FROM scored
UNION ALL
SELECT run_id, 'accuracy', sum(tp) / sum(n), sum(tp) / sum(n), sum(tp) / sum(n), sum(n)::BIGINT
FROM scored GROUP BY run_id
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scored GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n),
    sum(n)::BIGINT
FROM scored GROUP BY run_id"""

CONFUSION_CELLS = f"""WITH {_PAIRS_CTE}, cells AS (
    SELECT run_id, a.class_id AS label, b.class_id AS predicted_class
    FROM classes a JOIN classes b USING (run_id)
)
SELECT run_id, label, predicted_class, count(event_id) AS pair_count,
    count(event_id) / greatest(sum(count(event_id)) OVER (PARTITION BY run_id, label), 1)
        AS label_share
FROM cells LEFT JOIN pairs USING (run_id, label, predicted_class)
GROUP BY run_id, label, predicted_class"""

SEGMENT_ACCURACY = f"""WITH {_PAIRS_CTE}, segments AS (
    SELECT run_id, hit, unnest(['country', 'event_type', 'hour_of_day']) AS dimension,
        unnest([country, event_type, hour_of_day::VARCHAR]) AS segment
    FROM pairs
), runs AS (
    SELECT run_id, avg(hit::INT) AS run_accuracy FROM pairs GROUP BY run_id
)
SELECT run_id, dimension, segment, count(*) AS pair_count, avg(hit::INT) AS accuracy, run_accuracy
FROM segments JOIN runs USING (run_id) GROUP BY ALL"""

PAIRWISE_RUN_COMPARISON = f"""WITH {_PAIRS_CTE}, duels AS (
    SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_events,
        count(*) FILTER (a.hit AND b.hit) AS both_right,
        count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right
    FROM pairs a JOIN pairs b ON a.event_id = b.event_id AND a.run_id < b.run_id GROUP BY ALL
)
SELECT *,
    pow(only_a_right - only_b_right, 2) / greatest(only_a_right + only_b_right, 1) AS chi_square,
    CASE WHEN chi_square > 3.841 THEN if(only_a_right > only_b_right, run_a, run_b)
    END AS better_run
FROM duels"""

PREDICTION_RECORDS = f"""WITH {_PAIRS_CTE}
SELECT event_id, run_id AS model_version, track_id, 1746057600::DOUBLE AS predicted_epoch,
    struct_pack(
        hour_of_day := hour_of_day::BIGINT,
        event_type_search_result := if(event_type = 'search_result', 1, 0)::BIGINT,
        country := 'country_' || country
    ) AS features,
    CASE predicted_class WHEN 0 THEN 'low' WHEN 1 THEN 'medium' WHEN 2 THEN 'high' ELSE 'unknown'
    END AS prediction
FROM answers"""

SERVING_PERIODS = f"WITH {_PERIODS_CTE} FROM periods"

RETRAIN_DECISIONS = f"""WITH informed AS (
    SELECT call_id, called_at, coalesce(accuracy, 1) AS last_accuracy,
        coalesce(threshold, 0.75) AS threshold, (lower(force_arg) = 'true') IS TRUE AS forced
    FROM retrain_calls LEFT JOIN model_metrics ON accuracy IS NOT NULL AND run_time <= called_at
    QUALIFY row_number() OVER (
        PARTITION BY call_id ORDER BY run_time DESC, run_id DESC, accuracy DESC
    ) = 1
)
SELECT * EXCLUDE (called_at),
    forced OR (last_accuracy < threshold AND NOT isnan(threshold)) AS retrain,
    if(retrain, strftime({to_naive_utc('called_at')}, '%Y%m%d_%H%M%S'), NULL) AS run_id
FROM informed"""

VERSION_TRAFFIC = f"""WITH {_PERIODS_CTE}, made AS (
    SELECT DISTINCT * RENAME (model_version AS used) FROM prediction_log
    WHERE {is_valid_epoch('predicted_epoch')}
)
SELECT serving_from, model_version, count(prediction_id) AS prediction_count,
    count(*) FILTER (used = model_version) AS current_count,
    count(*) FILTER (used != model_version) AS stale_count,
    count(prediction_id) - count(used) AS unversioned_count,
    max(predicted_epoch) FILTER (used != model_version) AS last_stale_epoch
FROM periods LEFT JOIN made ON predicted_epoch >= epoch_us(serving_from) / 1e6
    AND predicted_epoch < coalesce(epoch_us(serving_until) / 1e6, 1e10)
GROUP BY ALL"""

LIVE_ACCURACY = f"""WITH {READINGS_CTE}, truths AS (
    FROM readings
    QUALIFY row_number() OVER (PARTITION BY track_id, event_epoch ORDER BY event_id DESC) = 1
), served AS (
    SELECT DISTINCT * FROM prediction_log
    WHERE prediction IN ('low', 'medium', 'high') AND {is_valid_epoch('predicted_epoch')}
)
SELECT model_version, count(*) AS prediction_count, count(level) AS matched_count,
    count(*) FILTER (level = prediction) AS correct_count,
    correct_count / nullif(matched_count, 0) AS accuracy, accuracy < 0.75 AS needs_retraining
FROM served
ASOF LEFT JOIN truths ON truths.track_id = served.track_id AND predicted_epoch >= event_epoch
GROUP BY model_version"""

FEATURE_STABILITY = f"""WITH {TRAINING_EXTRACT_CTE}, observed AS (
    SELECT side, unnest(vector) AS value, unnest([
        'hour_of_day', 'event_type_search_result', 'country_co', 'country_es', 'country_mx',
        'country_us'
    ]) AS feature
    FROM (
        SELECT 'training' AS side, [
            hour_of_day, (event_type = 'search_result')::INT, (country = 'CO')::INT,
            (country = 'ES')::INT, (country = 'MX')::INT, (country = 'US')::INT
        ]::DOUBLE[] AS vector
        FROM training_rows
        UNION ALL
        SELECT 'serving',
            [hour_of_day, event_type_search_result, country_co, country_es, country_mx, country_us]
        FROM (SELECT DISTINCT * FROM scoring_requests)
        UNION ALL
        SELECT 'bin', [i, i % 2, i % 2, i % 2, i % 2, i % 2] FROM range(24) hours (i)
    )
), counts AS (
    SELECT feature, bool_or(side = 'bin') AS is_bin, count(*) FILTER (side = 'training') AS trained,
        count(*) FILTER (side = 'serving') AS served
    FROM observed GROUP BY feature, value
), shares AS (
    SELECT *, (trained + 1) / sum(trained + 1) OVER (PARTITION BY feature, is_bin) AS t,
        (served + 1) / sum(served + 1) OVER (PARTITION BY feature, is_bin) AS s
    FROM counts
)
SELECT feature, sum(trained)::BIGINT AS training_count,
    sum(if(is_bin, served, 0))::BIGINT AS serving_count,
    sum(if(is_bin, 0, served))::BIGINT AS invalid_count,
    sum((s - t) * ln(s / t)) FILTER (is_bin) AS stability_index
FROM shares GROUP BY feature"""

LEVEL_DRIFT = f"""WITH {READINGS_CTE}, weeks AS (
    SELECT country, {WEEK_START} AS week_start, count(*) AS reading_count,
        avg((level = 'low')::INT) AS low_share, avg((level = 'medium')::INT) AS medium_share,
        avg((level = 'high')::INT) AS high_share
    FROM readings WHERE country IS NOT NULL GROUP BY ALL
)
SELECT a.*, (
    abs(a.low_share - b.low_share) + abs(a.medium_share - b.medium_share)
    + abs(a.high_share - b.high_share)
) / 2 AS drift
FROM weeks a LEFT JOIN weeks b ON b.country = a.country AND b.week_start = a.week_start - 7"""
