"""Reports on the catalog feeds: response health, search results and genre rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    lower,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    trim,
    try_divide,
    when,
)

from trackpulse.functions.documents import (
    JSON_OBJECT_SCHEMA,
    is_json_object,
    with_parsed_document,
)
from trackpulse.functions.levels import HIGH_THRESHOLD
from trackpulse.functions.times import epoch_to_date
from trackpulse.operators.joins import salted_join
from trackpulse.operators.ranking import first_per_key, with_rank
from trackpulse.plans import feeds
from trackpulse.session import materialize

_TRACK_POPULARITY_SCHEMA = "struct<id:string,popularity:bigint>"
_OUTCOMES = ("ok", "empty", "unreadable", "throttled", "failed")


def compute_daily_health(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Count responses by outcome, and the items returned, per feed and day."""
    status = col("http_status")
    parsed = feeds.with_items(
        feeds.union_responses(responses, lookups), "string", *feeds.ITEM_PATHS
    )
    unknown_feed_body = when(~col("feed").isin(*feeds.ITEM_PATHS), col("body"))
    parsed = with_parsed_document(parsed, unknown_feed_body, JSON_OBJECT_SCHEMA)
    outcome = (
        when(status == feeds.HTTP_THROTTLED, "throttled")
        .when(~status.eqNullSafe(feeds.HTTP_OK), "failed")
        .when(~col("is_readable") & ~is_json_object(), "unreadable")
        .when(col("items") > 0, "ok")
        .otherwise("empty")
    )
    return (
        parsed.withColumn("items", coalesce(array_size(array_compact("items")), lit(0)))
        .withColumn("outcome", outcome)
        .groupBy("feed", epoch_to_date(col("fetched_epoch")).alias("fetch_date"))
        .agg(
            count("*").alias("response_count"),
            *[
                count_if(col("outcome") == name).alias(f"{name}_count")
                for name in _OUTCOMES
            ],
            F.sum("items").alias("item_count"),
        )
    )


def find_unfetched_albums(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find listed albums with no successful lookup, flagging those fetched by another request."""
    join_key = ["request_id", "album_id"]
    succeeded = col("http_status").eqNullSafe(feeds.HTTP_OK)
    albums = first_per_key(
        feeds.extract_listed_albums(responses).drop("country"), join_key, ["position"]
    )
    attempts = lookups.groupBy(*join_key).agg(
        count("*").alias("attempt_count"),
        max_by("http_status", "lookup_id").alias("last_status"),
        F.max(succeeded).alias("succeeded"),
    )
    unfetched = albums.join(attempts, join_key, "left").filter(
        ~col("succeeded").eqNullSafe(True)
    )
    fetched = (
        lookups.filter(succeeded)
        .select("album_id", lit(True).alias("found"))
        .distinct()
    )
    return salted_join(materialize(unfetched), fetched, ["album_id"], "left").select(
        *join_key,
        "album_name",
        coalesce("attempt_count", lit(0)).alias("attempt_count"),
        "last_status",
        col("found").isNotNull().alias("found_elsewhere"),
    )


def summarize_search_terms(responses: DataFrame) -> DataFrame:
    """Aggregate search results per term, after trimming and lowercasing the terms."""
    searches = responses.filter(
        (col("feed") == feeds.SEARCH) & col("search_term").isNotNull()
    )
    parsed = feeds.with_items(searches, _TRACK_POPULARITY_SCHEMA, feeds.SEARCH)
    items_with_id = F.filter("items", lambda item: item["id"].isNotNull())
    normalized = parsed.withColumn("term", lower(trim("search_term")))
    hits = normalized.select(
        "term", posexplode_outer(items_with_id).alias("position", "hit")
    )
    # A search with no hits produces one row with a null track.
    track_stats = hits.groupBy("term", col("hit.id").alias("track_id")).agg(
        count("hit").alias("hits"),
        count_if(col("hit").isNull()).alias("misses"),
        count_if(col("position") == 0).alias("firsts"),
        F.sum(col("hit.popularity").cast("double")).alias("popularity_sum"),
        count("hit.popularity").alias("popularity_count"),
    )
    top_hit_sort_key = when(col("firsts") > 0, struct(-col("firsts"), "track_id"))
    return track_stats.groupBy("term").agg(
        F.sum(col("firsts") + col("misses")).alias("request_count"),
        F.sum("misses").alias("fruitless_count"),
        F.sum("hits").alias("hit_count"),
        count("track_id").alias("track_count"),
        try_divide(F.sum("popularity_sum"), F.sum("popularity_count")).alias(
            "mean_popularity"
        ),
        min_by("track_id", top_hit_sort_key).alias("usual_first_track_id"),
    )


def rank_genres(responses: DataFrame) -> DataFrame:
    """Rank genres within each country by the mean popularity of their recommended tracks."""
    genre_responses = responses.filter(
        col("genre").isNotNull() & col("country").isNotNull()
    )
    popularity = col("track.popularity")
    genre_stats = (
        feeds.explode_items(
            feeds.parse_item_lists(
                genre_responses, _TRACK_POPULARITY_SCHEMA, feeds.RECOMMENDATIONS
            ),
            "track",
        )
        .filter(col("track.id").isNotNull() & popularity.isNotNull())
        .groupBy("country", "genre")
        .agg(
            count("*").alias("listing_count"),
            count_distinct("track.id").alias("track_count"),
            avg(popularity).alias("mean_popularity"),
            avg((popularity >= HIGH_THRESHOLD).cast("double")).alias("high_share"),
        )
    )
    return with_rank(
        genre_stats, [desc("mean_popularity"), "genre"], within=["country"]
    )
