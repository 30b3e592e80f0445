"""DuckDB reference SQL for the queries in ``audits``."""

from trackpulse.queries.shared_sql import (
    ARRIVALS_CTE,
    MESSAGES_CTE,
    epoch_to_date,
    is_valid_epoch,
)

DAILY_QUALITY_ISSUES = f"""WITH {ARRIVALS_CTE}
SELECT ingested_at::DATE AS ingestion_date, count(*) AS row_count,
    count(*) - count(DISTINCT event_id) AS repeated_rows,
    count(*) - count(track_id || track_name || artist || album || event_type) AS incomplete_rows,
    count(*) FILTER (popularity IS NULL OR popularity NOT BETWEEN 0 AND 100) AS bad_popularity,
    count(*) FILTER (popularity = 0) AS zero_popularity,
    count(*) - count(*) FILTER (country IN ('AR', 'BR', 'CO', 'ES', 'MX', 'US')) AS unknown_country,
    count(*) FILTER ({is_valid_epoch('event_epoch')} IS NOT TRUE) AS bad_epoch,
    count(*) FILTER (
        {is_valid_epoch('event_epoch')} AND epoch_us(ingested_at) / 1e6 - event_epoch > 3600
    ) AS late_rows
FROM arrivals GROUP BY ALL"""

OUTAGES = f"""WITH {ARRIVALS_CTE}, gaps AS MATERIALIZED (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS gap_start, ingested_at AS gap_end
    FROM (SELECT DISTINCT ingested_at FROM arrivals WHERE ingested_at IS NOT NULL)
    QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 1800000000
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds,
    count(DISTINCT event_id) FILTER (ingested_at >= gap_end) AS delayed_events
FROM gaps LEFT JOIN arrivals
    ON event_epoch > epoch_us(gap_start) / 1e6 AND event_epoch < epoch_us(gap_end) / 1e6 - 60
GROUP BY gap_start, gap_end"""

RECONCILIATION = f"""WITH {MESSAGES_CTE}, sides AS (
    SELECT 'topic' AS side, track_id, event_type, country, event_epoch, popularity FROM typed
    UNION ALL
    SELECT 'table', track_id, event_type, country, event_epoch, popularity FROM track_events
), found AS (
    SELECT event_epoch, if(count(DISTINCT side) = 2, 'both', min(side)) AS seen_in,
        count(DISTINCT coalesce(popularity::VARCHAR, 'none')) AS popularities
    FROM sides WHERE track_id IS NOT NULL AND {is_valid_epoch('event_epoch')}
    GROUP BY track_id, event_type, country, event_epoch
)
SELECT {epoch_to_date('event_epoch')} AS event_date, count(*) FILTER (seen_in = 'both') AS in_both,
    count(*) FILTER (seen_in = 'topic') AS topic_only,
    count(*) FILTER (seen_in = 'table') AS table_only,
    count(*) FILTER (seen_in = 'both' AND popularities > 1) AS popularity_conflicts
FROM found GROUP BY ALL"""

KEY_PROFILE = f"""WITH {MESSAGES_CTE}
SELECT entry.key AS key_name,
    CASE WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(entry.type)
    END AS json_type,
    count(*) AS message_count, count(*) / (SELECT count(*) FROM conformed) AS message_share,
    min(logged_at) AS first_seen, max(logged_at) AS last_seen,
    entry.key IN (
        'track_id', 'track_name', 'artist', 'album', 'popularity', 'event_type', 'country',
        'timestamp'
    ) AS is_stored
FROM conformed, json_each(doc) entry GROUP BY 1, 2"""

OFFSET_AUDIT = """WITH steps AS (
    SELECT msg_partition, msg_offset, msg_offset - lag(msg_offset) OVER log - 1 AS missing,
        logged_at < lag(logged_at) OVER log AS backward
    FROM topic_messages WINDOW log AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(*) AS message_count, count(*) FILTER (missing > 0) AS gap_count,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
    coalesce(max(missing), 0) AS longest_gap, count(*) FILTER (backward) AS backward_steps
FROM steps GROUP BY msg_partition"""
