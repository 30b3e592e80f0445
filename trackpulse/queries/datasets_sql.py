"""DuckDB SQL equivalents of the queries in ``datasets``."""

from trackpulse.queries.shared_sql import (
    ARRIVALS_CTE,
    TRAINING_EXTRACT_CTE,
    LEVEL_COUNTS,
)

TRAINING_ROWS = f"WITH {TRAINING_EXTRACT_CTE} FROM training_rows"

METADATA = f"""WITH {TRAINING_EXTRACT_CTE}, seen AS (
    SELECT count(*) AS n_rows, list_sort(list(DISTINCT event_type)) AS kinds,
        list_sort(list(DISTINCT country)) AS countries
    FROM training_rows
)
SELECT 'manual' AS run_id, n_rows, n_rows - (n_rows + 4) // 5 AS n_samples,
    (len(kinds) + len(countries) - 1)::INT AS n_features,
    ['hour_of_day'] || ['event_type_' || kind FOR kind IN kinds[2:]]
        || ['country_' || code FOR code IN countries[2:]] AS feature_columns,
    kinds[1] AS base_event_type, countries[1] AS base_country,
    ['low', 'medium', 'high'] AS target_classes
FROM seen"""

LATEST_ROWS = f"""WITH {TRAINING_EXTRACT_CTE}
SELECT * EXCLUDE (ingestion_timestamp, hour_of_day, label) FROM training_rows
ORDER BY ingested_at DESC, event_id LIMIT 20000"""

FILTER_FUNNEL = f"""WITH {ARRIVALS_CTE}, judged AS (
    SELECT event_id, CASE WHEN ingested_at IS NULL THEN 1
        WHEN ingested_at < TIMESTAMP '2025-01-31' THEN 2 WHEN popularity IS NULL THEN 3
        WHEN event_type IS NULL THEN 4 WHEN country IS NULL THEN 5
        WHEN isfinite(event_epoch) IS NOT TRUE THEN 6
        WHEN popularity = 0 OR event_epoch = 0 THEN 7 ELSE 8 END AS step_number
    FROM arrivals
), steps (step_number, outcome) AS (
    VALUES (1, 'unreadable_ingestion'), (2, 'too_old'), (3, 'no_popularity'), (4, 'no_event_type'),
        (5, 'no_country'), (6, 'no_epoch'), (7, 'kept_with_default'), (8, 'kept')
)
SELECT outcome, step_number, count(event_id) AS row_count,
    count(event_id) / greatest((SELECT count(*) FROM track_events), 1) AS row_share
FROM steps LEFT JOIN judged USING (step_number) GROUP BY outcome, step_number"""

MAJORITY_LABELS = f"""WITH {TRAINING_EXTRACT_CTE}, counts AS (
    SELECT hour_of_day, event_type, country, {LEVEL_COUNTS} FROM training_rows GROUP BY ALL
)
SELECT *,
    CASE greatest(low_count, medium_count, high_count)
        WHEN low_count THEN 0 WHEN medium_count THEN 1 ELSE 2
    END AS majority_label,
    greatest(low_count, medium_count, high_count) / (low_count + medium_count + high_count)
        AS majority_share
FROM counts"""
