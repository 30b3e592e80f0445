"""DuckDB SQL equivalents of the queries in ``charts``."""

from trackpulse.queries.shared_sql import (
    LEVEL_COUNTS,
    READINGS_CTE,
    TIMED_EVENTS_CTE,
    WEEK_START,
    epoch_to_hour,
    is_valid_epoch,
)

POPULARITY_CUBE = f"""WITH usable AS (
    SELECT DISTINCT *, {epoch_to_hour('event_epoch')} AS hour_of_day FROM track_events
    WHERE popularity IS NOT NULL AND event_type IS NOT NULL AND country IS NOT NULL
        AND {is_valid_epoch('event_epoch')}
)
SELECT hour_of_day, country, event_type, count(*) AS event_count,
    avg(popularity) AS mean_popularity, stddev_pop(popularity) AS stddev_popularity, {LEVEL_COUNTS}
FROM usable GROUP BY CUBE (hour_of_day, country, event_type) HAVING count(*) > 0"""

WEEKLY_CHART = f"""WITH {TIMED_EVENTS_CTE}, counts AS (
    SELECT country, {WEEK_START} AS week_start, track_id, count(*) AS event_count
    FROM timed WHERE country IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY country, week_start ORDER BY event_count DESC, track_id
    )::INT AS place
    FROM counts
)
SELECT this.country, this.week_start, this.place, this.track_id, this.event_count,
    earlier.place AS previous_place
FROM ranked this LEFT JOIN ranked earlier ON earlier.country = this.country
    AND earlier.track_id = this.track_id AND earlier.week_start = this.week_start - 7
WHERE this.place <= 10"""

TRENDING_TRACKS = f"""WITH {READINGS_CTE}, tracks AS (
    SELECT country, track_id, count(*) FILTER (recent) AS recent_count,
        count(*) FILTER (NOT recent) AS earlier_count,
        (recent_count + 1) / (earlier_count + 1) AS growth,
        avg(popularity) FILTER (recent) AS recent_popularity,
        avg(popularity) FILTER (NOT recent) AS earlier_popularity
    FROM (SELECT *, event_epoch >= epoch(DATE '2025-04-24') AS recent FROM readings)
    WHERE country IS NOT NULL
        AND event_epoch >= epoch(DATE '2025-04-17') AND event_epoch < epoch(DATE '2025-05-01')
    GROUP BY country, track_id
)
SELECT country, row_number() OVER (
        PARTITION BY country ORDER BY growth DESC, recent_count DESC, track_id
    )::INT AS place, * EXCLUDE (country)
FROM tracks WHERE growth > 1 QUALIFY place <= 20"""

ARTIST_PROFILES = """WITH credited AS (
    SELECT DISTINCT * FROM track_events WHERE artist IS NOT NULL
), top_tracks AS (
    SELECT artist, track_id AS top_track_id FROM credited
    WHERE track_id IS NOT NULL GROUP BY artist, track_id
    QUALIFY row_number() OVER (PARTITION BY artist ORDER BY count(*) DESC, track_id) = 1
)
SELECT artist, count(*) AS event_count, count(DISTINCT track_id) AS track_count,
    count(DISTINCT album) AS album_count, count(DISTINCT country) AS country_count,
    median(popularity::DOUBLE) FILTER (
        event_type IN ('recommendation', 'search_result')
    ) AS median_popularity,
    top_track_id
FROM credited LEFT JOIN top_tracks USING (artist) GROUP BY ALL"""

LEVEL_PERIODS = f"""WITH {READINGS_CTE}, marked AS (
    SELECT *, level IS DISTINCT FROM lag(level) OVER history AS changed
    FROM readings WINDOW history AS (PARTITION BY track_id ORDER BY event_epoch, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER so_far AS period_number
    FROM marked WINDOW so_far AS (PARTITION BY track_id ORDER BY event_epoch, event_id)
)
SELECT track_id, period_number, level AS popularity_level, min(event_epoch) AS from_epoch,
    lead(min(event_epoch)) OVER (PARTITION BY track_id ORDER BY period_number) AS until_epoch,
    count(*) AS reading_count
FROM numbered GROUP BY track_id, period_number, level"""

POST_RELEASE_POPULARITY = f"""WITH {READINGS_CTE}, releases AS (
    SELECT track_id, min(event_epoch) AS release_epoch FROM timed
    WHERE event_type = 'new_release' GROUP BY track_id
)
SELECT releases.track_id, release_epoch, (event_epoch - release_epoch) / 3600 AS hours_to_discovery,
    event_type AS discovered_by, country AS discovery_country, popularity AS discovery_popularity,
    max(popularity) FILTER (event_epoch - release_epoch <= 14 * 86400)
        OVER (PARTITION BY releases.track_id) AS peak_popularity
FROM releases
LEFT JOIN readings ON readings.track_id = releases.track_id AND event_epoch >= release_epoch
QUALIFY row_number() OVER (PARTITION BY releases.track_id ORDER BY event_epoch, event_id) = 1"""
