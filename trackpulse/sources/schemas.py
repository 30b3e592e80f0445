"""DDL schemas for the input tables and for tables shared across jobs."""

# Message fields retained during ingestion.
EVENT_FIELDS = (
    "track_id string, track_name string, artist string, album string, popularity bigint, "
    "event_type string, country string, event_epoch double, ingestion_timestamp string"
)
MESSAGE_POSITION = "msg_partition bigint, msg_offset bigint"
# Bit widths of the message partition and offset packed into an event id.
PARTITION_BITS = 14
OFFSET_BITS = 48
PREDICTION_FIELDS = (
    "predicted_epoch double, "
    "features struct<hour_of_day:bigint,event_type_search_result:bigint,country:string>, "
    "prediction string, track_id string, model_version string"
)

MESSAGES = f"{MESSAGE_POSITION}, topic string, msg_key binary, msg_value binary, logged_at timestamp"
STORED_EVENTS = f"event_id bigint, {MESSAGE_POSITION}, {EVENT_FIELDS}"
DOCUMENTS = f"{MESSAGE_POSITION}, document string"
# Message fields queryable in a document database. Replayed messages use ISO timestamp strings.
MESSAGE_FIELDS = (
    "track_id string, track_name string, artist string, album string, popularity bigint, "
    "event_type string, country string, query string, user_id string"
)
INGESTED_FIELDS = f"{MESSAGE_FIELDS}, timestamp double, ingestion_timestamp string"
REPLAYED_FIELDS = f"{MESSAGE_FIELDS}, timestamp string"
PREDICTIONS = f"prediction_id bigint, {PREDICTION_FIELDS}"
REJECTED_MESSAGES = f"{MESSAGE_POSITION}, stage string, reason string, msg_value binary"
METRICS = "run_id string, run_time timestamp, accuracy double, f1_score double, model_version string"

INPUT_TABLES = {
    "feed_responses": (
        "request_id bigint, feed string, http_status int, country string, search_term string, "
        "genre string, fetched_epoch double, body string"
    ),
    "album_responses": (
        "lookup_id bigint, request_id bigint, album_id string, http_status int, "
        "fetched_epoch double, body string"
    ),
    "topic_messages": MESSAGES,
    "track_events": f"event_id bigint, {EVENT_FIELDS}",
    "archive_lines": "file_name string, line_number bigint, line_text string",
    "scoring_requests": (
        "instance_id bigint, requested_epoch double, track_id string, hour_of_day double, "
        "event_type_search_result int, country_co int, country_es int, country_mx int, "
        "country_us int"
    ),
    "prediction_log": PREDICTIONS,
    "holdout_scores": "event_id bigint, run_id string, predicted_class int",
    "retrain_calls": "call_id bigint, called_at timestamp, force_arg string, threshold double",
    "model_metrics": METRICS,
    "manual_deployments": "deployment_id bigint, deployed_at timestamp, model_version string",
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema. Assumes a space after top-level commas only."""
    return [column.split()[0] for column in schema.split(", ")]
