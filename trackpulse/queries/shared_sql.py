"""DuckDB SQL expression builders and CTEs shared across queries."""


def is_valid_epoch(epoch: str) -> str:
    """Return SQL that checks whether an epoch is within the valid range."""
    return f"({epoch} > 0 AND {epoch} < 1e10)"


def epoch_to_date(epoch: str) -> str:
    """Return SQL that converts an epoch to a date, or null if the epoch is invalid."""
    return f"CASE WHEN {is_valid_epoch(epoch)} THEN DATE '1970-01-01' + floor({epoch} / 86400)::INT END"


def epoch_to_hour(epoch: str) -> str:
    """Return SQL that extracts the hour of day from an epoch, or null if it is not finite."""
    return f"CASE WHEN isfinite({epoch}) THEN ((floor({epoch} / 3600) % 24 + 24) % 24)::INT END"


def epoch_to_timestamp(epoch: str) -> str:
    """Return SQL that converts an epoch to a timestamp, rounded to the nearest microsecond."""
    micros = f"round_even(({epoch} - floor({epoch})) * 1e6, 0)::BIGINT"
    return f"make_timestamp(floor({epoch})::BIGINT * 1000000 + {micros})"


def to_naive_utc(timestamp: str) -> str:
    """Return SQL that converts a timezone-aware timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def format_iso_timestamp(timestamp: str) -> str:
    """Return SQL that formats a naive timestamp as ISO 8601, omitting microseconds if zero."""
    return f"replace(strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')"


def parse_iso_timestamp(text: str) -> str:
    """Return SQL that parses an ISO 8601 string as a timestamp, or null if it is malformed."""
    return f"CASE WHEN {text} LIKE '____-__-__T__:__:__%' THEN try_cast({text} AS TIMESTAMP) END"


def json_object_or_null(text: str) -> str:
    """Return SQL that casts a string to JSON, or null if it is not a single JSON object."""
    return f"CASE WHEN try(json_type({text})) = 'OBJECT' THEN {text}::JSON END"


def json_string_column(key: str) -> str:
    """Return SQL that selects a top-level ``doc`` field as ``key``, or null if not a string."""
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc->>'{key}' END AS {key}"


def elements(document: str, path: str) -> str:
    """Return SQL that explodes a JSON array into rows with ``item`` and ``position`` columns."""
    items = f"json_extract({document}, '{path}[*]')"
    return f"unnest({items}) AS item, unnest(range(len({items}))) AS position"


LABEL = """CASE WHEN popularity < 40 THEN 0 WHEN popularity < 70 THEN 1
    WHEN popularity >= 70 THEN 2 END"""
LEVEL = f"['low', 'medium', 'high'][{LABEL} + 1]"
LEVEL_COUNTS = """count(*) FILTER (popularity < 40) AS low_count,
    count(*) FILTER (popularity BETWEEN 40 AND 69) AS medium_count,
    count(*) FILTER (popularity >= 70) AS high_count"""
COUNTRY_NAME = """CASE features.country WHEN 'country_CO' THEN 'Colombia'
    WHEN 'country_ES' THEN 'España' WHEN 'country_MX' THEN 'México'
    WHEN 'country_US' THEN 'Estados Unidos' ELSE 'Otros' END"""
WEEK_START = f"date_trunc('week', {epoch_to_date('event_epoch')})::DATE"

# Typed columns extracted from the JSON object ``doc``.
# popularity and event_epoch are null if their values cannot be cast.
TYPED_COLUMNS = """doc->>'track_id' AS track_id, doc->>'track_name' AS track_name,
    doc->>'artist' AS artist, doc->>'album' AS album,
    CASE coalesce(json_type(doc, '$.popularity'), 'ABSENT')
        WHEN 'ABSENT' THEN 0
        WHEN 'BOOLEAN' THEN (doc->>'popularity')::BOOLEAN::BIGINT
        WHEN 'VARCHAR' THEN try_cast(regexp_extract(doc->>'popularity', '^[+-]?[0-9]+$') AS BIGINT)
        ELSE try_cast(trunc(try_cast(doc->>'popularity' AS DOUBLE)) AS BIGINT)
    END AS popularity,
    doc->>'event_type' AS event_type, doc->>'country' AS country,
    CASE coalesce(json_type(doc, '$.timestamp'), 'ABSENT')
        WHEN 'ABSENT' THEN 0
        WHEN 'BOOLEAN' THEN (doc->>'timestamp')::BOOLEAN::DOUBLE
        ELSE try_cast(doc->>'timestamp' AS DOUBLE)
    END AS event_epoch"""

MESSAGES_CTE = f"""decoded AS (
    SELECT msg_partition, msg_offset, msg_value, {to_naive_utc('logged_at')} AS logged_at,
        try(decode(msg_value)) AS text
    FROM topic_messages
), parsed AS MATERIALIZED (
    SELECT *, {json_object_or_null('text')} AS doc FROM decoded
), conformed AS MATERIALIZED (
    SELECT *, {TYPED_COLUMNS}, {format_iso_timestamp('logged_at')} AS ingestion_timestamp
    FROM parsed WHERE doc IS NOT NULL
), typed AS (
    SELECT * FROM conformed WHERE popularity IS NOT NULL AND event_epoch IS NOT NULL
)"""

ARRIVALS_CTE = f"""arrivals AS (
    SELECT *, {parse_iso_timestamp('ingestion_timestamp')} AS ingested_at FROM track_events
)"""

TIMED_EVENTS_CTE = f"""timed AS (
    SELECT DISTINCT * FROM track_events WHERE track_id IS NOT NULL AND {is_valid_epoch('event_epoch')}
)"""

READINGS_CTE = f"""{TIMED_EVENTS_CTE}, readings AS (
    SELECT *, {LEVEL} AS level FROM timed
    WHERE event_type IN ('recommendation', 'search_result') AND popularity IS NOT NULL
)"""

TRAINING_EXTRACT_CTE = f"""{ARRIVALS_CTE}, training_rows AS (
    SELECT *, {epoch_to_hour('event_epoch')} AS hour_of_day, {LABEL} AS label FROM arrivals
    WHERE popularity IS NOT NULL AND event_type IS NOT NULL AND country IS NOT NULL
        AND isfinite(event_epoch) AND ingested_at >= TIMESTAMP '2025-01-31'
)"""
