"""DuckDB SQL equivalents of the queries in ``live``."""

from trackpulse.queries.shared_sql import (
    COUNTRY_NAME,
    MESSAGES_CTE,
    READINGS_CTE,
    is_valid_epoch,
)

MINUTE_VOLUMES = f"""WITH {MESSAGES_CTE}, minutes AS (
    SELECT logged_at, make_timestamp(floor(event_epoch / 60)::BIGINT * 60000000) AS minute_start
    FROM typed WHERE {is_valid_epoch('event_epoch')}
)
SELECT minute_start, count(*) AS event_count,
    count(*) FILTER (logged_at >= minute_start + INTERVAL 120 SECOND) AS late_count
FROM minutes GROUP BY minute_start"""

PREDICTION_MIX = f"""WITH windowed AS (
    SELECT *, floor(predicted_epoch / 900)::BIGINT - unnest([0, 1, 2, 3]) AS quarter
    FROM prediction_log WHERE {is_valid_epoch('predicted_epoch')}
)
SELECT make_timestamp(quarter * 900000000) AS window_start, {COUNTRY_NAME} AS country,
    count(*) FILTER (prediction = 'low') AS low_count,
    count(*) FILTER (prediction = 'medium') AS medium_count,
    count(*) FILTER (prediction = 'high') AS high_count,
    count(*) - low_count - medium_count - high_count AS other_count
FROM windowed GROUP BY 1, 2"""

LISTENER_SESSIONS = f"""WITH {MESSAGES_CTE}, listens AS (
    SELECT doc->>'user_id' AS user_id, event_type, event_epoch FROM typed
    WHERE event_type IN ('play', 'skip') AND {is_valid_epoch('event_epoch')}
        AND json_type(doc, '$.user_id') = 'VARCHAR'
), marked AS (
    SELECT *,
        event_epoch - lag(event_epoch) OVER (PARTITION BY user_id ORDER BY event_epoch) AS pause
    FROM listens
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_epoch) AS nth
    FROM marked
)
SELECT user_id, min(event_epoch) AS start_epoch, max(event_epoch) AS end_epoch,
    count(*) FILTER (event_type = 'play') AS play_count,
    count(*) FILTER (event_type = 'skip') AS skip_count
FROM numbered GROUP BY user_id, nth"""

PREDICTION_OUTCOMES = f"""WITH {READINGS_CTE}
SELECT prediction_id, prediction, event_id AS outcome_event_id, level AS outcome_level,
    if(level IS NULL, NULL, prediction IS NOT DISTINCT FROM level) AS came_true
FROM prediction_log made LEFT JOIN readings ON readings.track_id = made.track_id
    AND event_epoch > predicted_epoch AND event_epoch <= predicted_epoch + 86400
WHERE made.track_id IS NOT NULL AND {is_valid_epoch('predicted_epoch')}
QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY event_epoch, event_id) = 1"""

BREAKOUTS = f"""WITH {READINGS_CTE}, baselines AS (
    SELECT track_id, event_epoch AS baseline_epoch, popularity AS baseline_popularity
    FROM readings WHERE popularity < 70
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY event_epoch, event_id) = 1
)
SELECT baselines.*, event_epoch AS breakout_epoch, popularity AS breakout_popularity,
    country AS breakout_country
FROM baselines JOIN readings USING (track_id)
WHERE popularity >= 70 AND event_epoch > baseline_epoch
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY event_epoch, event_id) = 1"""
