"""DuckDB reference SQL for the model-independent parts of the ``training`` query results."""

from trackpulse.queries.shared_sql import (
    LABEL,
    LEVEL,
    MESSAGES_CTE,
    READINGS_CTE,
    TIMED_EVENTS_CTE,
    epoch_to_hour,
)

VALID_REQUESTS = """SELECT DISTINCT instance_id, track_id, requested_epoch AS predicted_epoch,
    hour_of_day::BIGINT AS hour_of_day, event_type_search_result,
    CASE 1 WHEN country_co THEN 'country_CO' WHEN country_es THEN 'country_ES'
        WHEN country_mx THEN 'country_MX' WHEN country_us THEN 'country_US' END AS country
FROM scoring_requests
WHERE hour_of_day IN (FROM range(24)) AND event_type_search_result IN (0, 1)
    AND least(country_co, country_es, country_mx, country_us) >= 0
    AND country_co + country_es + country_mx + country_us <= 1"""

EVENTS_TO_SCORE = f"""SELECT DISTINCT event_id, {epoch_to_hour('event_epoch')} AS hour_of_day,
    event_type, country, {LABEL} AS label
FROM track_events WHERE isfinite(event_epoch)"""

SCORING_ROWS = f"""SELECT 'track_events' AS source_table, event_id AS row_id, track_id,
    isfinite(event_epoch) IS TRUE AS is_valid
FROM track_events
UNION
SELECT 'scoring_requests', instance_id, track_id,
    instance_id IN (SELECT instance_id FROM ({VALID_REQUESTS}))
FROM scoring_requests"""

SCORING_MESSAGES = f"""WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, track_id, {epoch_to_hour('event_epoch')} AS hour_of_day, event_type,
    country, {LEVEL} AS observed_level
FROM typed"""

LEVELS_AROUND_CUTOFF = f"""WITH {READINGS_CTE}
SELECT track_id, count(*) FILTER (age < 0) AS history_count,
    first(level ORDER BY age DESC, event_id DESC) FILTER (age < 0) AS current_level,
    first(level ORDER BY age DESC, event_id DESC) FILTER (age >= 0) AS actual_level
FROM (SELECT *, event_epoch - epoch(DATE '2025-04-24') AS age FROM readings)
WHERE age < 7 * 86400 GROUP BY track_id HAVING history_count > 0"""

DAYPART_PROFILES = f"""WITH {TIMED_EVENTS_CTE}
SELECT track_id, count(*) AS event_count, avg((part = 0)::INT) AS share_00,
    avg((part = 1)::INT) AS share_06, avg((part = 2)::INT) AS share_12,
    avg((part = 3)::INT) AS share_18
FROM (SELECT *, ({epoch_to_hour('event_epoch')}) // 6 AS part FROM timed)
GROUP BY track_id HAVING count(*) >= 10"""
