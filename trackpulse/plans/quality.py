"""Data quality checks on the topic and event table: missing, malformed, duplicate or late data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    percentile_approx,
    posexplode_outer,
    shiftright,
    unix_micros,
    when,
)

from trackpulse.functions.documents import JSON_OBJECT_SCHEMA, is_json_object, json_type
from trackpulse.functions.times import HOUR, MINUTE, epoch_to_date, to_epoch, utc_date
from trackpulse.operators.joins import join_periods
from trackpulse.operators.timelines import find_time_gaps
from trackpulse.plans.events import (
    EVENT_DEDUP_KEY,
    ingested_at,
    has_valid_dedup_key,
    has_valid_event_time,
)
from trackpulse.plans.messages import STORED_KEYS, parse, typed_events
from trackpulse.session import materialize

# Markets covered by catalog requests.
KNOWN_COUNTRIES = ("AR", "BR", "CO", "ES", "MX", "US")


def count_daily_quality_issues(
    events: DataFrame, late_threshold_seconds: float = HOUR
) -> DataFrame:
    """Count duplicate, incomplete, out-of-range and late rows per ingestion date."""
    is_complete = lit(True)
    for name in ("track_id", "track_name", "artist", "album", "event_type"):
        is_complete &= col(name).isNotNull()
    lag = to_epoch(col("ingested_at")) - col("event_epoch")
    flagged_events = (
        events.withColumn("ingested_at", ingested_at())
        .groupBy(
            "event_id",
            utc_date(col("ingested_at")).alias("ingestion_date"),
            (~is_complete).alias("incomplete_rows"),
            (~col("popularity").between(0, 100).eqNullSafe(True)).alias(
                "bad_popularity"
            ),
            (col("popularity") == 0).alias("zero_popularity"),
            (~col("country").isin(*KNOWN_COUNTRIES).eqNullSafe(True)).alias(
                "unknown_country"
            ),
            (~has_valid_event_time().eqNullSafe(True)).alias("bad_epoch"),
            (has_valid_event_time() & (lag > late_threshold_seconds)).alias(
                "late_rows"
            ),
        )
        .agg(count("*").alias("copies"))
    )
    check_columns = flagged_events.drop("event_id", "ingestion_date", "copies").columns
    return flagged_events.groupBy("ingestion_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        *[
            F.sum(when(col(name), col("copies")).otherwise(0)).alias(name)
            for name in check_columns
        ],
    )


def compute_daily_lag_quantiles(events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate p50, p95 and p99 ingestion lag in seconds per ingestion date.

    Uses mergeable quantile sketches with a relative rank error of at most ``1 / accuracy``.
    """
    valid_events = events.filter(has_valid_event_time()).withColumn(
        "ingested_at", ingested_at()
    )
    lag = to_epoch(col("ingested_at")) - col("event_epoch")
    percentiles = (50, 95, 99)
    daily_lags = valid_events.groupBy(
        utc_date(col("ingested_at")).alias("ingestion_date")
    ).agg(
        count("ingested_at").alias("event_count"),
        percentile_approx(
            lag, [percentile / 100 for percentile in percentiles], accuracy
        ).alias("lags"),
    )
    return daily_lags.filter("event_count > 0").select(
        "ingestion_date",
        "event_count",
        *[
            col("lags")[i].alias(f"p{percentile}_lag")
            for i, percentile in enumerate(percentiles)
        ],
    )


def detect_outages(
    events: DataFrame,
    gap_threshold_seconds: int = 30 * MINUTE,
    expected_lag_seconds: float = MINUTE,
) -> DataFrame:
    """Find ingestion gaps longer than the threshold and count the events delayed by each.

    An event counts as delayed if it occurred during the gap, more than ``expected_lag_seconds``
    before the gap ended, and was ingested at or after the end of the gap.
    """
    event_times = events.select(
        "event_id", "event_epoch", ingested_at().alias("ingested_at")
    )
    gaps = materialize(
        find_time_gaps(event_times, "ingested_at", gap_threshold_seconds)
    )
    periods = gaps.withColumns(
        {
            "from_epoch": to_epoch(col("gap_start")),
            "until_epoch": to_epoch(col("gap_end")),
        }
    )
    epoch = col("event_epoch")
    delayed_counts = (
        join_periods(event_times, epoch, periods)
        .filter(
            (epoch > col("from_epoch"))
            & (epoch < col("until_epoch") - expected_lag_seconds)
        )
        .filter(col("ingested_at") >= col("gap_end"))
        .groupBy("gap_start")
        .agg(count_distinct("event_id").alias("delayed_events"))
    )
    return gaps.join(delayed_counts, "gap_start", "left").select(
        "gap_start",
        "gap_end",
        ((unix_micros("gap_end") - unix_micros("gap_start")) / 1e6).alias(
            "gap_seconds"
        ),
        coalesce("delayed_events", lit(0)).alias("delayed_events"),
    )


def reconcile(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Count matched, topic-only and table-only events and popularity conflicts per event date."""
    columns = [*EVENT_DEDUP_KEY, "popularity"]
    combined_events = (
        typed_events(messages)
        .select(*columns, lit(True).alias("from_topic"))
        .unionByName(events.select(*columns, lit(False).alias("from_topic")))
        .filter(has_valid_dedup_key())
    )
    has_null_mismatch = count("popularity").between(1, count("*") - 1)
    match_flags = combined_events.groupBy(*EVENT_DEDUP_KEY).agg(
        F.max("from_topic").alias("in_topic"),
        F.max(~col("from_topic")).alias("in_table"),
        (has_null_mismatch | (F.min("popularity") != F.max("popularity"))).alias(
            "disagree"
        ),
    )
    in_both = col("in_topic") & col("in_table")
    return match_flags.groupBy(
        epoch_to_date(col("event_epoch")).alias("event_date")
    ).agg(
        count_if(in_both).alias("in_both"),
        count_if(~col("in_table")).alias("topic_only"),
        count_if(~col("in_topic")).alias("table_only"),
        count_if(in_both & col("disagree")).alias("popularity_conflicts"),
    )


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Report the frequency and first and last seen times per top-level key and JSON type."""
    keys = (
        parse(messages, JSON_OBJECT_SCHEMA)
        .filter(is_json_object())
        .select(
            "logged_at",
            posexplode_outer("document").alias("position", "key_name", "value"),
        )
    )
    profile = materialize(
        keys.groupBy("key_name", json_type(col("value")).alias("json_type")).agg(
            count("*").alias("message_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            count_if(coalesce("position", lit(0)) == 0).alias("first_keys"),
        )
    )
    # Each message has one first key (null for an empty object), so the sum is the message count.
    total_messages = profile.agg(F.sum("first_keys")).first()[0] or 1
    return profile.filter(col("key_name").isNotNull()).select(
        "key_name",
        "json_type",
        "message_count",
        (col("message_count") / total_messages).alias("message_share"),
        "first_seen",
        "last_seen",
        col("key_name").isin(*STORED_KEYS).alias("is_stored"),
    )


def audit_offsets(messages: DataFrame, block_bits: int = 14) -> DataFrame:
    """Report offset gaps and out-of-order timestamps per topic partition.

    Consecutive messages are compared within blocks of ``2 ** block_bits`` offsets, then across
    block boundaries, so no task has to sort an entire topic partition.
    """
    offset_ranges = messages.select(
        "msg_partition",
        shiftright("msg_offset", block_bits).alias("block"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        col("logged_at").alias("first_time"),
        col("logged_at").alias("last_time"),
        lit(1).alias("message_count"),
        *[
            lit(0).alias(name)
            for name in (
                "gap_count",
                "missing_offsets",
                "longest_gap",
                "backward_steps",
            )
        ],
    )
    blocks = _merge_offset_ranges(offset_ranges, "msg_partition", "block")
    return _merge_offset_ranges(blocks, "msg_partition").drop("first_time", "last_time")


def _merge_offset_ranges(offset_ranges: DataFrame, *key_columns: str) -> DataFrame:
    """Merge offset ranges per key, counting the gaps and out-of-order timestamps between them."""
    window = Window.partitionBy(*key_columns).orderBy("first_offset")
    gap_size = coalesce(
        col("first_offset") - F.lag("last_offset").over(window) - 1, lit(0)
    )
    is_out_of_order = col("first_time") < F.lag("last_time").over(window)
    return (
        offset_ranges.withColumns({"missing": gap_size, "backward": is_out_of_order})
        .groupBy(*key_columns)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_time", "first_offset").alias("first_time"),
            max_by("last_time", "last_offset").alias("last_time"),
            F.sum("message_count").alias("message_count"),
            (F.sum("gap_count") + count_if(col("missing") > 0)).alias("gap_count"),
            (F.sum("missing_offsets") + F.sum("missing")).alias("missing_offsets"),
            F.max(greatest("longest_gap", "missing")).alias("longest_gap"),
            (F.sum("backward_steps") + count_if("backward")).alias("backward_steps"),
        )
    )
