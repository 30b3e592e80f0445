"""Catalog graph analysis: track co-recommendations and artist collaborations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from trackpulse.operators.cooccurrence import (
    find_most_similar_members,
    deduplicate_lists,
    partner_counts,
)
from trackpulse.operators.graphs import find_connected_components, compute_page_rank
from trackpulse.operators.joins import salted_join
from trackpulse.plans import feeds
from trackpulse.session import materialize


def find_similar_tracks(
    responses: DataFrame, top_n: int = 5, min_shared_lists: int = 2
) -> DataFrame:
    """Return each track's ``top_n`` most similar tracks by recommendation list overlap."""
    similar_tracks = find_most_similar_members(
        _extract_recommendation_lists(responses), top_n, min_shared_lists
    )
    return similar_tracks.toDF(
        "track_id", "place", "neighbour_id", "shared_lists", "similarity"
    )


def compute_track_influence(responses: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each track's degree and PageRank in the co-recommendation graph."""
    track_lists = _extract_recommendation_lists(responses)
    track_scores = partner_counts(track_lists).join(
        compute_page_rank(track_lists, iterations), "member"
    )
    return track_scores.toDF("track_id", "neighbour_count", "influence")


def find_artist_groups(responses: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each artist's degree and connected component in the collaboration graph."""
    track_lists = feeds.parse_item_lists(
        feeds.union_responses(responses, lookups),
        "struct<artists:array<struct<id:string>>>",
        feeds.RECOMMENDATIONS,
        feeds.SEARCH,
        feeds.ALBUM_TRACKS,
    )
    artist_lists = deduplicate_lists(
        feeds.explode_items(track_lists, "track"), col("track.artists.id")
    )
    artists = materialize(
        partner_counts(artist_lists).join(
            find_connected_components(artist_lists), "member"
        )
    )
    group_sizes = artists.groupBy("group_id").agg(count("*").alias("group_size"))
    return salted_join(artists, group_sizes, ["group_id"]).select(
        col("member").alias("artist_id"),
        col("partner_count").alias("collaborator_count"),
        "group_id",
        "group_size",
    )


def _extract_recommendation_lists(responses: DataFrame) -> DataFrame:
    track_lists = feeds.parse_item_lists(
        responses, "struct<id:string>", feeds.RECOMMENDATIONS
    )
    return deduplicate_lists(track_lists, col("items.id"))
