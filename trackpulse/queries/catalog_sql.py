"""DuckDB reference SQL for the queries in ``catalog``."""

from trackpulse.queries.shared_sql import (
    LEVEL_COUNTS,
    epoch_to_date,
    elements,
    json_object_or_null,
)

_ITEMS_CTE = f"""responses AS MATERIALIZED (
    SELECT *, {json_object_or_null('body')} AS doc
    FROM (
        FROM feed_responses UNION ALL BY NAME SELECT *, 'album_tracks' AS feed FROM album_responses
    )
), all_items AS (
    SELECT *, {elements('doc', '$.albums.items')} FROM responses WHERE feed = 'new_releases'
    UNION ALL SELECT *, {elements('doc', '$.tracks')} FROM responses WHERE feed = 'recommendations'
    UNION ALL SELECT *, {elements('doc', '$.tracks.items')} FROM responses WHERE feed = 'search'
    UNION ALL SELECT *, {elements('doc', '$.items')} FROM responses WHERE feed = 'album_tracks'
), items AS MATERIALIZED (
    SELECT * EXCLUDE (body, doc), item->>'id' AS id, item->>'name' AS name,
        (item->>'popularity')::BIGINT AS popularity
    FROM all_items WHERE http_status = 200 AND json_type(item) != 'NULL'
)"""

_EVENTS_CTE = f"""{_ITEMS_CTE}, first_lookups AS (
    SELECT request_id, album_id, min(lookup_id) AS lookup_id
    FROM album_responses WHERE http_status = 200 GROUP BY ALL
), published AS (
    SELECT id AS track_id, name AS track_name, item->>'$.artists[0].name' AS artist,
        item->>'$.album.name' AS album, popularity,
        if(feed = 'search', 'search_result', 'recommendation') AS event_type,
        if(feed = 'search', search_term, NULL) AS search_term, country, fetched_epoch AS event_epoch
    FROM items WHERE feed IN ('search', 'recommendations')
    UNION ALL
    SELECT track.id, track.name, track.item->>'$.artists[0].name', entry.name, NULL, 'new_release',
        NULL, entry.country, track.fetched_epoch
    FROM items entry
    JOIN first_lookups chosen ON chosen.request_id = entry.request_id AND chosen.album_id = entry.id
    JOIN items track ON track.lookup_id = chosen.lookup_id
    WHERE entry.feed = 'new_releases'
)"""

_TRACK_EDGES_CTE = f"""{_ITEMS_CTE}, listed AS (
    SELECT DISTINCT request_id, id FROM items WHERE feed = 'recommendations' AND id IS NOT NULL
), links AS MATERIALIZED (
    SELECT a.id AS track_id, b.id AS neighbour_id, count(*) AS shared_lists
    FROM listed a JOIN listed b ON a.request_id = b.request_id AND a.id != b.id GROUP BY ALL
)"""

PUBLISHED_EVENTS = f"WITH {_EVENTS_CTE} FROM published"
RECOMMENDATION_EVENTS = f"{PUBLISHED_EVENTS} WHERE event_type = 'recommendation'"
SEARCH_EVENTS = f"{PUBLISHED_EVENTS} WHERE event_type = 'search_result'"
NEW_RELEASE_EVENTS = f"{PUBLISHED_EVENTS} WHERE event_type = 'new_release'"

STORED_EVENT_COUNTS = f"""WITH {_EVENTS_CTE}
SELECT {epoch_to_date('event_epoch')} AS event_date, event_type, country, count(*) AS event_count,
    {LEVEL_COUNTS}
FROM (SELECT * REPLACE (coalesce(popularity, 0) AS popularity) FROM published) GROUP BY ALL"""

FEED_HEALTH = f"""WITH {_ITEMS_CTE}, sizes AS (
    SELECT request_id, lookup_id, count(*) AS size FROM items GROUP BY ALL
), judged AS (
    SELECT feed, fetched_epoch, size,
        CASE WHEN http_status = 429 THEN 'throttled'
            WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN doc IS NULL THEN 'unreadable' WHEN size IS NULL THEN 'empty' ELSE 'ok'
        END AS outcome
    FROM responses r LEFT JOIN sizes s
        ON r.request_id = s.request_id AND r.lookup_id IS NOT DISTINCT FROM s.lookup_id
)
SELECT feed, {epoch_to_date('fetched_epoch')} AS fetch_date, count(*) AS response_count,
    count(*) FILTER (outcome = 'ok') AS ok_count,
    count(*) FILTER (outcome = 'empty') AS empty_count,
    count(*) FILTER (outcome = 'unreadable') AS unreadable_count,
    count(*) FILTER (outcome = 'throttled') AS throttled_count,
    count(*) FILTER (outcome = 'failed') AS failed_count,
    coalesce(sum(size), 0)::BIGINT AS item_count
FROM judged GROUP BY ALL"""

UNFETCHED_ALBUMS = f"""WITH {_ITEMS_CTE}, entries AS (
    SELECT request_id, id AS album_id, name AS album_name FROM items
    WHERE feed = 'new_releases' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, id ORDER BY position) = 1
)
SELECT request_id, album_id, album_name, count(lookup_id) AS attempt_count,
    first(http_status ORDER BY lookup_id DESC) AS last_status,
    album_id IN (SELECT album_id FROM album_responses WHERE http_status = 200) AS found_elsewhere
FROM entries LEFT JOIN album_responses USING (request_id, album_id)
GROUP BY request_id, album_id, album_name HAVING count(*) FILTER (http_status = 200) = 0"""

SEARCH_TERMS = f"""WITH {_ITEMS_CTE}, searches AS (
    SELECT request_id, lower(trim(search_term, ' ')) AS term FROM feed_responses
    WHERE feed = 'search' AND search_term IS NOT NULL
), hits AS (
    SELECT request_id, id, popularity,
        row_number() OVER (PARTITION BY request_id ORDER BY position) AS nth
    FROM items WHERE feed = 'search' AND id IS NOT NULL
), usual AS (
    SELECT term, id AS usual_first_track_id FROM searches JOIN hits USING (request_id)
    WHERE nth = 1 GROUP BY term, id
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY count(*) DESC, id) = 1
)
SELECT term, count(DISTINCT request_id) AS request_count,
    count(*) FILTER (id IS NULL) AS fruitless_count, count(id) AS hit_count,
    count(DISTINCT id) AS track_count, avg(popularity) AS mean_popularity, usual_first_track_id
FROM searches LEFT JOIN hits USING (request_id) LEFT JOIN usual USING (term) GROUP BY ALL"""

GENRE_RANKING = f"""WITH {_ITEMS_CTE}
SELECT country, genre, count(*) AS listing_count, count(DISTINCT id) AS track_count,
    avg(popularity) AS mean_popularity, avg((popularity >= 70)::INT) AS high_share,
    row_number() OVER (PARTITION BY country ORDER BY avg(popularity) DESC, genre)::INT AS place
FROM items
WHERE feed = 'recommendations' AND genre IS NOT NULL AND country IS NOT NULL
    AND id IS NOT NULL AND popularity IS NOT NULL
GROUP BY country, genre"""

SIMILAR_TRACKS = f"""WITH {_TRACK_EDGES_CTE}, totals AS (
    SELECT id, count(*) AS lists FROM listed GROUP BY id
), scored AS (
    SELECT links.*, shared_lists / (a.lists + b.lists - shared_lists) AS similarity
    FROM links JOIN totals a ON a.id = track_id JOIN totals b ON b.id = neighbour_id
    WHERE shared_lists >= 2
)
SELECT track_id, row_number() OVER (
        PARTITION BY track_id ORDER BY similarity DESC, shared_lists DESC, neighbour_id
    )::INT AS place, neighbour_id, shared_lists, similarity
FROM scored QUALIFY place <= 5"""

TRACK_INFLUENCE = f"""WITH RECURSIVE {_TRACK_EDGES_CTE}, nodes AS MATERIALIZED (
    SELECT track_id, count(*) AS neighbour_count, sum(shared_lists) AS strength,
        count(*) OVER () AS n
    FROM links GROUP BY track_id
), scores AS (
    SELECT track_id, 0 AS step, 1 / n AS influence FROM nodes
    UNION ALL
    SELECT neighbour_id, step + 1,
        0.15::DOUBLE / n + 0.85 * sum(influence * shared_lists / strength)
    FROM scores JOIN nodes USING (track_id) JOIN links USING (track_id)
    WHERE step < 20 GROUP BY neighbour_id, step, n
)
SELECT track_id, neighbour_count, influence
FROM scores JOIN nodes USING (track_id) WHERE step = 20"""

ARTIST_GROUPS = f"""WITH RECURSIVE {_ITEMS_CTE}, credits AS (
    SELECT DISTINCT item->>'artists' AS credit, unnest(item->>'$.artists[*].id') AS artist_id
    FROM items WHERE feed != 'new_releases'
), links AS MATERIALIZED (
    SELECT DISTINCT a.artist_id, b.artist_id AS other FROM credits a JOIN credits b USING (credit)
    WHERE a.artist_id IS NOT NULL AND b.artist_id IS NOT NULL
), reached AS (
    SELECT artist_id, other FROM links
    UNION
    SELECT reached.artist_id, links.other FROM reached JOIN links ON links.artist_id = reached.other
), grouped AS (
    SELECT artist_id, min(other) AS group_id FROM reached GROUP BY artist_id
)
SELECT artist_id, count(*) - 1 AS collaborator_count, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size
FROM links JOIN grouped USING (artist_id) GROUP BY artist_id, group_id"""
