"""DuckDB SQL equivalents of the queries in ``ingestion``."""

from trackpulse.queries.shared_sql import (
    MESSAGES_CTE,
    TYPED_COLUMNS,
    format_iso_timestamp,
    json_object_or_null,
    parse_iso_timestamp,
    json_string_column,
    epoch_to_timestamp,
)

_EVENT_COLUMNS = (
    "msg_partition, msg_offset, track_id, track_name, artist, album, popularity, event_type, "
    "country, event_epoch"
)
_REPLAYABLE_CONDITION = """(json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND event_epoch >= -62135596800 AND event_epoch < 253402300800)"""

INGESTED_EVENTS = (
    f"WITH {MESSAGES_CTE} SELECT {_EVENT_COLUMNS}, ingestion_timestamp FROM typed"
)

EVENTS_SINCE_JOINING = f"""WITH {MESSAGES_CTE}
SELECT {_EVENT_COLUMNS} FROM typed
WHERE msg_offset > ALL (
    SELECT max(msg_offset) FROM decoded earlier
    WHERE earlier.msg_partition = typed.msg_partition AND earlier.logged_at < TIMESTAMP '2025-04-25'
    GROUP BY earlier.msg_partition
)"""

ARCHIVE_WINDOWS = f"""WITH {MESSAGES_CTE}
SELECT date_trunc('minute', logged_at) AS window_start,
    date_trunc('minute', logged_at) + INTERVAL 60 SECOND AS window_end,
    count(*) AS line_count, count(DISTINCT track_id) AS track_count
FROM conformed GROUP BY ALL"""

REJECTED_MESSAGES = f"""WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, 'parse' AS stage,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN text IS NULL THEN 'bad_utf8'
        WHEN json_valid(text) THEN 'not_object' ELSE 'bad_json'
    END AS reason, msg_value
FROM parsed WHERE doc IS NULL
UNION ALL
SELECT msg_partition, msg_offset, 'conform',
    if(popularity IS NULL, 'bad_popularity', 'bad_timestamp'), msg_value
FROM conformed WHERE popularity IS NULL OR event_epoch IS NULL
UNION ALL
SELECT msg_partition, msg_offset, 'replay',
    if(json_exists(doc, '$.timestamp'), 'bad_timestamp', 'missing_timestamp'), msg_value
FROM conformed WHERE {_REPLAYABLE_CONDITION} IS NOT TRUE"""

REPLAYED_DOCUMENTS = f"""WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset, {format_iso_timestamp(epoch_to_timestamp('event_epoch'))} AS event_time, track_id,
    doc->>'user_id' AS user_id, len(json_keys(doc))::INT AS key_count
FROM conformed WHERE {_REPLAYABLE_CONDITION}"""

EXPORTED_DOCUMENTS = (
    f"SELECT * EXCLUDE (msg_partition, msg_offset) FROM ({REPLAYED_DOCUMENTS})"
)

MISSED_EVENTS = f"""WITH {MESSAGES_CTE}
SELECT {_EVENT_COLUMNS}, ingestion_timestamp FROM typed
WHERE NOT EXISTS (
    FROM track_events known
    WHERE known.track_id IS NOT DISTINCT FROM typed.track_id
        AND known.event_type IS NOT DISTINCT FROM typed.event_type
        AND known.country IS NOT DISTINCT FROM typed.country
        AND known.event_epoch = typed.event_epoch
)
QUALIFY row_number() OVER (
    PARTITION BY track_id, event_type, country, event_epoch
    ORDER BY logged_at, msg_partition, msg_offset
) = 1"""

RESTORED_EVENTS = f"""WITH parsed AS MATERIALIZED (
    SELECT {json_object_or_null('line_text')} AS doc
    FROM (SELECT DISTINCT line_text FROM archive_lines)
)
SELECT {TYPED_COLUMNS}, coalesce(doc->>'ingestion_timestamp', 'None') AS ingestion_timestamp
FROM parsed WHERE doc IS NOT NULL AND popularity IS NOT NULL AND event_epoch IS NOT NULL"""

ARCHIVE_DAYS = f"""WITH stamped AS (
    SELECT *, ({json_object_or_null('line_text')})->>'ingestion_timestamp' AS stamp
    FROM archive_lines
)
SELECT ({parse_iso_timestamp('stamp')})::DATE AS ingestion_date, count(DISTINCT file_name) AS source_files,
    count(*) AS line_count, sum(strlen(line_text))::BIGINT AS byte_count
FROM stamped GROUP BY ALL"""

TRACK_ACTIVITY = f"""WITH {MESSAGES_CTE}
SELECT track_id, country, count(msg_offset) AS event_count,
    count(DISTINCT user_id) AS listener_count, count(DISTINCT query) AS term_count,
    count(prediction_id) AS prediction_count, count(*) FILTER (prediction = 'high') AS high_count
FROM (
    SELECT msg_offset, {json_string_column('track_id')}, {json_string_column('country')}, {json_string_column('user_id')},
        {json_string_column('query')}
    FROM parsed WHERE doc IS NOT NULL
    UNION ALL BY NAME
    SELECT DISTINCT prediction_id, track_id, prediction,
        regexp_replace(features.country, '^country_', '') AS country
    FROM prediction_log
)
GROUP BY track_id, country"""
