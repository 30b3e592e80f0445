"""Transform raw catalog responses into track events and publish them to the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from trackpulse.functions.documents import is_json_object, with_parsed_document
from trackpulse.functions.times import is_finite
from trackpulse.operators.ranking import first_per_key
from trackpulse.operators.sizing import repartition_for_parallelism
from trackpulse.plans.events import NEW_RELEASE, RECOMMENDATION, SEARCH_RESULT
from trackpulse.sources.topics import Topic

HTTP_OK = 200
HTTP_THROTTLED = 429

NEW_RELEASES = "new_releases"
RECOMMENDATIONS = "recommendations"
SEARCH = "search"
ALBUM_TRACKS = "album_tracks"

# JSON path to the item array in each feed's response body.
ITEM_PATHS = {
    NEW_RELEASES: "albums.items",
    RECOMMENDATIONS: "tracks",
    SEARCH: "tracks.items",
    ALBUM_TRACKS: "items",
}

ALBUM_SCHEMA = "struct<id:string,name:string>"
ALBUM_TRACK_SCHEMA = "struct<id:string,name:string,artists:array<struct<name:string>>>"
TRACK_SCHEMA = (
    "struct<id:string,name:string,artists:array<struct<name:string>>,"
    "album:struct<name:string>,popularity:bigint>"
)

# Schema of a published message, and the field-to-column mapping for names that differ in events.
MESSAGE_SCHEMA = (
    "track_id string, track_name string, artist string, album string, popularity bigint, "
    "event_type string, query string, country string, timestamp double"
)
EVENT_COLUMN_MAPPING = {"query": "search_term", "timestamp": "event_epoch"}


def lookups_to_responses(lookups: DataFrame) -> DataFrame:
    """Tag album lookups as responses of the ``album_tracks`` feed."""
    return lookups.withColumn("feed", lit(ALBUM_TRACKS))


def union_responses(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Union feed responses and album lookups."""
    return responses.unionByName(
        lookups_to_responses(lookups), allowMissingColumns=True
    )


def with_items(responses: DataFrame, item_schema: str, *feeds: str) -> DataFrame:
    """Parse the body into an ``items`` array of ``item_schema`` and add an ``is_readable`` flag.

    Only successful responses of ``feeds`` are parsed, each with its own feed's schema.
    """
    df = repartition_for_parallelism(responses).withColumns(
        {"items": lit(None), "is_readable": lit(False)}
    )
    for feed in feeds:
        path = ITEM_PATHS[feed]
        schema = f"array<{item_schema}>"
        for key in reversed(path.split(".")):
            schema = f"struct<{key}:{schema}>"
        body = when(
            (col("feed") == feed) & (col("http_status") == HTTP_OK), col("body")
        )
        df = with_parsed_document(df, body, schema).withColumns(
            {
                "items": coalesce(f"document.{path}", "items"),
                "is_readable": col("is_readable") | is_json_object(),
            }
        )
    return df.drop("document", "document_text")


def parse_item_lists(responses: DataFrame, item_schema: str, *feeds: str) -> DataFrame:
    """Parse the successful responses of ``feeds``, keeping those with a non-null ``items`` array."""
    ok_responses = responses.filter(
        col("feed").isin(*feeds) & (col("http_status") == HTTP_OK)
    )
    return with_items(ok_responses, item_schema, *feeds).filter(
        col("items").isNotNull()
    )


def explode_items(df: DataFrame, output_col: str) -> DataFrame:
    """Explode the non-null elements of ``items`` into ``output_col``, with their ``position``."""
    exploded = df.select("*", posexplode("items").alias("position", output_col))
    return exploded.filter(col(output_col).isNotNull()).drop("items")


def extract_track_list_events(responses: DataFrame, *feeds: str) -> DataFrame:
    """Extract one event per track from responses of ``feeds``: recommendations, search or both."""
    is_search = col("feed") == SEARCH
    return _tracks_to_events(
        explode_items(parse_item_lists(responses, TRACK_SCHEMA, *feeds), "track"),
        album=col("track.album.name"),
        popularity=col("track.popularity"),
        event_type=when(is_search, SEARCH_RESULT).otherwise(RECOMMENDATION),
        search_term=when(is_search, col("search_term")),
    )


def extract_listed_albums(responses: DataFrame) -> DataFrame:
    """Extract one row per album entry with a non-null id from the new-release responses."""
    entries = explode_items(
        parse_item_lists(responses, ALBUM_SCHEMA, NEW_RELEASES), "entry"
    )
    return entries.filter(col("entry.id").isNotNull()).select(
        "request_id",
        "country",
        "position",
        col("entry.id").alias("album_id"),
        col("entry.name").alias("album_name"),
    )


def extract_new_release_events(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Extract one event per track of each listed album, using its first successful lookup.

    The join key includes the request id, so a frequently listed album does not cause skew.
    """
    join_key = ["request_id", "album_id"]
    ok_lookups = lookups_to_responses(lookups).filter(col("http_status") == HTTP_OK)
    track_lists = with_items(ok_lookups, ALBUM_TRACK_SCHEMA, ALBUM_TRACKS).select(
        *join_key, "lookup_id", "fetched_epoch", "items"
    )
    albums = extract_listed_albums(responses).drop("position")
    return _tracks_to_events(
        explode_items(
            albums.join(first_per_key(track_lists, join_key, ["lookup_id"]), join_key),
            "track",
        ),
        album=col("album_name"),
        popularity=lit(None).cast("bigint"),
        event_type=lit(NEW_RELEASE),
        search_term=lit(None).cast("string"),
    )


def extract_catalog_events(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Extract the events of all three feeds, without deduplication."""
    track_list_events = extract_track_list_events(responses, RECOMMENDATIONS, SEARCH)
    return track_list_events.unionByName(extract_new_release_events(responses, lookups))


def encode_messages(events: DataFrame) -> DataFrame:
    """Serialize events as UTF-8 JSON in ``msg_value``.

    Null fields are omitted because ingestion defaults a missing popularity but rejects a null one.
    """
    epoch = col("event_epoch")
    fields = events.withColumn(
        "event_epoch", when(is_finite(epoch), epoch)
    ).withColumnsRenamed({column: key for key, column in EVENT_COLUMN_MAPPING.items()})
    payload = to_json(struct("*"), {"ignoreNullFields": "true"})
    return fields.select(payload.cast("binary").alias("msg_value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Deserialize messages into events; the inverse of ``encode_messages``."""
    event = from_json(col("msg_value").cast("string"), MESSAGE_SCHEMA)
    return (
        messages.select(event.alias("event"))
        .select("event.*")
        .withColumnsRenamed(EVENT_COLUMN_MAPPING)
    )


def publish_catalog(responses: DataFrame, lookups: DataFrame, topic: Topic) -> None:
    """Publish the events of all three feeds to ``topic``."""
    topic.publish(encode_messages(extract_catalog_events(responses, lookups)))


def _tracks_to_events(
    tracks: DataFrame,
    album: Column,
    popularity: Column,
    event_type: Column,
    search_term: Column,
) -> DataFrame:
    return tracks.select(
        col("track.id").alias("track_id"),
        col("track.name").alias("track_name"),
        get("track.artists", 0)["name"].alias("artist"),
        album.alias("album"),
        popularity.alias("popularity"),
        event_type.alias("event_type"),
        search_term.alias("search_term"),
        "country",
        col("fetched_epoch").alias("event_epoch"),
    )
