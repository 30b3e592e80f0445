"""Track charts and event aggregations by hour, country, week and artist."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count_if,
    date_add,
    desc,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    percentile,
    sqrt,
    struct,
    unix_date,
    var_pop,
    when,
    xxhash64,
)

from trackpulse.functions.levels import LEVELS, level, level_counts
from trackpulse.functions.times import (
    WEEK,
    as_utc,
    epoch_to_date,
    hour_of_day,
    week_start,
)
from trackpulse.operators.joins import salted_join
from trackpulse.operators.ranking import top_n_per_group
from trackpulse.plans.events import (
    has_valid_dedup_key,
    has_valid_event_time,
    has_reported_popularity,
    readings,
    deduplicate_retries,
)
from trackpulse.session import materialize


def build_popularity_cube(events: DataFrame) -> DataFrame:
    """Build a popularity cube over hour, country and event type; null marks a subtotal.

    Subtotals are rolled up from the finest grain, so each event is aggregated only once.
    """
    dimensions = ["hour_of_day", "country", "event_type"]
    valid_events = events.filter(has_valid_event_time()).filter(
        "popularity is not null and event_type is not null and country is not null"
    )
    hour = hour_of_day(col("event_epoch")).alias("hour_of_day")
    popularity = col("popularity").cast("double")
    base_stats = (
        deduplicate_retries(valid_events, hour, "country", "event_type", "popularity")
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("events"),
            F.sum(popularity).alias("total"),
            var_pop(popularity).alias("variance"),
            *level_counts(level(col("popularity"))),
        )
    )
    for name in dimensions:
        base_stats = base_stats.withColumn(name, explode(array(name, lit(None))))

    # Add within-group and between-group variance; a raw sum of squares is numerically unstable.
    count = col("events")
    window = Window.partitionBy(*dimensions)
    mean_diff = col("total") / count - F.sum("total").over(window) / F.sum(count).over(
        window
    )
    deviations = base_stats.withColumn(
        "scatter", count * (col("variance") + mean_diff**2)
    )
    return deviations.groupBy(*dimensions).agg(
        F.sum(count).alias("event_count"),
        (F.sum("total") / F.sum(count)).alias("mean_popularity"),
        sqrt(F.sum("scatter") / F.sum(count)).alias("stddev_popularity"),
        *[F.sum(f"{name}_count").alias(f"{name}_count") for name in LEVELS],
    )


def build_weekly_chart(events: DataFrame, length: int = 10) -> DataFrame:
    """Return the top tracks by event count per country and week, with their previous week's rank.

    To avoid ranking a full week, the previous rank of a charted track, however low, is computed
    as one plus the number of tracks that were ahead of it.
    """
    week_key = ["country", "week_start"]
    valid_events = events.filter(has_valid_dedup_key() & col("country").isNotNull())
    week_start_col = week_start(col("event_epoch")).alias("week_start")
    counts = materialize(
        deduplicate_retries(valid_events, "country", week_start_col, "track_id")
        .groupBy(*week_key, "track_id")
        .agg(F.count("*").alias("event_count"))
    )
    chart = materialize(
        top_n_per_group(counts, week_key, [desc("event_count"), "track_id"], length)
    )

    prev_counts = counts.withColumn("week_start", date_add("week_start", 7))
    charted_prev_counts = materialize(
        prev_counts.join(chart, [*week_key, "track_id"], "left_semi")
    )
    comparison_counts = prev_counts.toDF(*week_key, "rival_id", "rival_count")
    ranks_at_or_above = (col("rival_count") > col("event_count")) | (
        (col("rival_count") == col("event_count"))
        & (col("rival_id") <= col("track_id"))
    )
    prev_ranks = (
        salted_join(comparison_counts, charted_prev_counts, week_key)
        .filter(ranks_at_or_above)
        .groupBy(*week_key, "track_id")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return chart.join(prev_ranks, [*week_key, "track_id"], "left").select(
        *week_key, "place", "track_id", "event_count", "previous_place"
    )


def find_trending_tracks(
    events: DataFrame, now: datetime, length: int = 20
) -> DataFrame:
    """Return each country's tracks with the highest week-over-week growth in reading count."""
    end_epoch = as_utc(now).timestamp()
    epoch = col("event_epoch")
    is_recent = col("is_recent")
    two_week_readings = readings(events).filter(
        col("country").isNotNull()
        & (epoch >= end_epoch - 2 * WEEK)
        & (epoch < end_epoch)
    )
    recent_count = count_if(is_recent)
    earlier_count = count_if(~is_recent)
    track_stats = (
        deduplicate_retries(
            two_week_readings,
            "country",
            "track_id",
            "popularity",
            (epoch >= end_epoch - WEEK).alias("is_recent"),
        )
        .groupBy("country", "track_id")
        .agg(
            recent_count.alias("recent_count"),
            earlier_count.alias("earlier_count"),
            ((recent_count + 1) / (earlier_count + 1)).alias("growth"),
            avg(when(is_recent, col("popularity"))).alias("recent_popularity"),
            avg(when(~is_recent, col("popularity"))).alias("earlier_popularity"),
        )
    )
    order_by = [desc("growth"), desc("recent_count"), "track_id"]
    top_tracks = top_n_per_group(
        track_stats.filter("growth > 1"), ["country"], order_by, length
    )
    return top_tracks.select("country", "place", *track_stats.columns[1:])


def build_artist_profiles(events: DataFrame) -> DataFrame:
    """Compute each artist's reach, catalog size, exact median popularity and top track.

    Events are pre-aggregated to counts per artist and track, album, country or popularity. All
    metrics derive from those counts, so a hot artist's events never land in a single partition.
    """
    dimensions = ["track_id", "album", "country", "popularity"]
    popularity = when(has_reported_popularity(), col("popularity")).alias("popularity")
    artist_events = events.filter(col("artist").isNotNull())
    counts = (
        deduplicate_retries(
            artist_events, "artist", "track_id", "album", "country", popularity
        )
        .groupingSets(
            [["artist", dimension] for dimension in dimensions], "artist", *dimensions
        )
        .agg(
            F.count("*").alias("events"), (grouping("country") == 0).alias("by_country")
        )
    )
    track_sort_key = when(
        col("track_id").isNotNull(), struct(-col("events"), "track_id")
    )
    return counts.groupBy("artist").agg(
        F.sum(when(col("by_country"), col("events"))).alias("event_count"),
        F.count("track_id").alias("track_count"),
        F.count("album").alias("album_count"),
        F.count("country").alias("country_count"),
        percentile("popularity", 0.5, col("events")).alias("median_popularity"),
        min_by("track_id", track_sort_key).alias("top_track_id"),
    )


def estimate_distinct_tracks(events: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct tracks per country for each day and its trailing seven-day window.

    Daily HyperLogLog sketches are merged over the window. The default sketch size has a
    standard error below 1%.
    """
    valid_events = events.filter(has_valid_dedup_key() & col("country").isNotNull())
    daily_sketches = valid_events.groupBy(
        "country", epoch_to_date(col("event_epoch")).alias("event_date")
    ).agg(
        F.count("*").alias("event_count"),
        hll_sketch_agg(xxhash64("track_id"), sketch_bits).alias("tracks"),
    )
    date_window = Window.partitionBy("country").orderBy(unix_date("event_date"))
    trailing_week = date_window.rangeBetween(-6, 0)
    return daily_sketches.select(
        "country",
        "event_date",
        "event_count",
        hll_sketch_estimate("tracks").alias("day_tracks"),
        hll_sketch_estimate(hll_union_agg("tracks").over(trailing_week)).alias(
            "week_tracks"
        ),
    )


def find_heavy_hitter_tracks(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the tracks with at least ``min_share`` of a country's events.

    The result is approximate, but excludes all tracks below half of ``min_share``. A single pass
    builds a frequent-items sketch per country, with an error below a tenth of ``min_share``,
    which avoids shuffling per-track counts.
    """
    top_k = int(2 / min_share)
    sketch = call_function("approx_top_k", col("track_id"), lit(top_k), lit(20 * top_k))
    country_stats = (
        events.filter("track_id is not null and country is not null")
        .groupBy("country")
        .agg(F.count("*").alias("country_events"), sketch.alias("tracks"))
    )
    tracks = country_stats.select(
        "*", inline("tracks").alias("track_id", "estimated_events")
    )
    return tracks.filter(
        col("estimated_events") >= 0.75 * min_share * col("country_events")
    ).select("country", "track_id", "country_events", "estimated_events")
