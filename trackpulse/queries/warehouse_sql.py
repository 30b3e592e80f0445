"""DuckDB reference SQL for the ``warehouse`` query results."""

from trackpulse.queries.shared_sql import (
    ARRIVALS_CTE,
    COUNTRY_NAME,
    MESSAGES_CTE,
    TIMED_EVENTS_CTE,
    epoch_to_date,
    epoch_to_hour,
    to_naive_utc,
    is_valid_epoch,
    parse_iso_timestamp,
    epoch_to_timestamp,
)

_LEVEL_NAME = """CASE prediction WHEN 'low' THEN 'Baja' WHEN 'medium' THEN 'Media'
    WHEN 'high' THEN 'Alta' ELSE prediction END"""
_LATEST_FIRST = "ORDER BY event_epoch DESC, event_id DESC"

FLAT_EVENTS = f"""SELECT event_id, {epoch_to_timestamp('real_epoch')} AS event_timestamp,
    ({epoch_to_hour('real_epoch')})::BIGINT AS hour_of_day,
    if(event_type = 'search_result', '1', '0') AS event_type_search_result,
    (country = 'CO') IS TRUE AS country_co, (country = 'ES') IS TRUE AS country_es,
    (country = 'MX') IS TRUE AS country_mx, (country = 'US') IS TRUE AS country_us,
    track_id, NULL::VARCHAR AS user_id, {parse_iso_timestamp('ingestion_timestamp')} AS ingestion_timestamp
FROM (
    SELECT *, if({is_valid_epoch('event_epoch')}, event_epoch, NULL) AS real_epoch FROM track_events
)"""

FLAT_PREDICTIONS = f"""SELECT prediction_id, {epoch_to_timestamp('real_epoch')} AS prediction_timestamp,
    features.hour_of_day, features.event_type_search_result::VARCHAR AS event_type_search_result,
    (features.country = 'country_CO') IS TRUE AS country_co,
    (features.country = 'country_ES') IS TRUE AS country_es,
    (features.country = 'country_MX') IS TRUE AS country_mx,
    (features.country = 'country_US') IS TRUE AS country_us,
    track_id, {_LEVEL_NAME} AS popularity_level, model_version
FROM (
    SELECT *, if({is_valid_epoch('predicted_epoch')}, predicted_epoch, NULL) AS real_epoch
    FROM prediction_log
)"""

TABLE_CONTENTS = f"""SELECT 'typed_events' AS table_name, count(*) AS row_count, 11 AS column_count,
    count(event_timestamp) AS timed_rows, min(event_timestamp) AS first_time,
    max(event_timestamp) AS last_time
FROM ({FLAT_EVENTS})
UNION ALL
SELECT 'flat_predictions', count(*), 11, count(prediction_timestamp), min(prediction_timestamp),
    max(prediction_timestamp)
FROM ({FLAT_PREDICTIONS})
UNION ALL
SELECT 'run_metrics', count(*), 5, count(run_time), {to_naive_utc('min(run_time)')},
    {to_naive_utc('max(run_time)')}
FROM model_metrics"""

LEVEL_TOTALS = f"""SELECT *,
    row_number() OVER (ORDER BY total DESC, popularity_level NULLS LAST)::INT AS place
FROM (
    SELECT {_LEVEL_NAME} AS popularity_level, count(*) AS total FROM prediction_log GROUP BY ALL
)"""

COUNTRY_LEVEL_TOTALS = f"""SELECT *,
    row_number() OVER (ORDER BY total DESC, country, popularity_level NULLS LAST)::INT AS place
FROM (
    SELECT {COUNTRY_NAME} AS country, {_LEVEL_NAME} AS popularity_level, count(*) AS total
    FROM prediction_log GROUP BY ALL
)"""

MINUTE_VOLUMES = """SELECT *, row_number() OVER (ORDER BY minute_start DESC)::INT AS place
FROM (
    SELECT make_timestamp(floor(event_epoch / 60)::BIGINT * 60000000) AS minute_start,
        count(*) AS event_count
    FROM track_events WHERE event_epoch >= 1746054000 AND event_epoch < 1e10 GROUP BY ALL
)"""

LATEST_EVENTS = f"""WITH {ARRIVALS_CTE}
SELECT row_number() OVER (ORDER BY ingested_at DESC NULLS LAST, event_id)::INT AS place,
    * EXCLUDE (ingested_at)
FROM arrivals QUALIFY place <= 50"""

LATEST_PREDICTIONS = f"""SELECT
    row_number() OVER (ORDER BY prediction_timestamp DESC NULLS LAST, prediction_id)::INT AS place,
    *
FROM ({FLAT_PREDICTIONS}) QUALIFY place <= 50"""

LATEST_RUNS = f"""SELECT row_number() OVER (
        ORDER BY m.run_time DESC NULLS LAST, run_id DESC, accuracy DESC NULLS LAST,
            f1_score DESC NULLS LAST, model_version DESC NULLS LAST
    )::INT AS place,
    run_id, {to_naive_utc('m.run_time')} AS run_time, accuracy, f1_score, model_version
FROM model_metrics m QUALIFY place <= 20"""

DEDUPLICATED_EVENTS = f"""WITH {ARRIVALS_CTE}, keyed AS (
    SELECT *, if(
        track_id IS NOT NULL AND {is_valid_epoch('event_epoch')},
        json_array(track_id, event_type, country, event_epoch), json_array(event_id)
    ) AS identity
    FROM arrivals
)
SELECT * EXCLUDE (ingested_at, identity), count(*) OVER (PARTITION BY identity) AS copy_count
FROM keyed
QUALIFY row_number() OVER (PARTITION BY identity ORDER BY ingested_at NULLS LAST, event_id) = 1"""

CURRENT_TRACKS = f"""WITH {TIMED_EVENTS_CTE}
SELECT track_id,
    first(track_name {_LATEST_FIRST}) FILTER (track_name IS NOT NULL) AS track_name,
    first(artist {_LATEST_FIRST}) FILTER (artist IS NOT NULL) AS artist,
    first(album {_LATEST_FIRST}) FILTER (album IS NOT NULL) AS album,
    first(popularity {_LATEST_FIRST}) FILTER (
        popularity IS NOT NULL AND event_type IN ('recommendation', 'search_result')
    ) AS popularity,
    min(event_epoch) AS first_epoch, max(event_epoch) AS last_epoch, count(*) AS event_count
FROM timed GROUP BY track_id"""

DAILY_ROLLUP = f"""WITH {ARRIVALS_CTE}
SELECT {epoch_to_date('event_epoch')} AS event_date, country, event_type, count(*) AS event_count,
    avg(popularity) AS mean_popularity,
    CASE count(*) FILTER (ingested_at < TIMESTAMP '2025-04-24')
        WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated'
    END AS merge_action
FROM arrivals WHERE {is_valid_epoch('event_epoch')} GROUP BY ALL"""

EVENTS_AFTER_RETENTION = f"""WITH {ARRIVALS_CTE}
SELECT event_id, track_id, track_name, artist, album, popularity, event_type, country, event_epoch,
    ingestion_timestamp, ingested_at::DATE AS ingestion_date,
    if(ingested_at < TIMESTAMP '2025-01-31', 'history', 'live') AS stored_in
FROM arrivals"""

INGESTED_MINUTE_VOLUMES = f"""WITH {MESSAGES_CTE}
SELECT row_number() OVER (ORDER BY minute_start DESC) AS place, minute_start,
    count(*) AS event_count
FROM (
    SELECT date_trunc('minute', {epoch_to_timestamp('real_epoch')}) AS minute_start
    FROM (SELECT if({is_valid_epoch('event_epoch')}, event_epoch, NULL) AS real_epoch FROM typed)
)
WHERE minute_start >= TIMESTAMP '2025-04-30 23:00:00' GROUP BY minute_start"""
