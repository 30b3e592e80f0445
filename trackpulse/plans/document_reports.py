"""Reports on the document store collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, count_if, lit, regexp_replace

from trackpulse.functions.documents import extract_string
from trackpulse.functions.levels import COUNTRY_PREFIX


def summarize_track_activity(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count events, listeners, search terms and predictions per track and country.

    Missing and non-string fields are treated as null, and null keys form their own groups.
    A hot track's listeners and terms are deduplicated across tasks before they are counted.
    """
    event_rows = events.select(
        *[
            extract_string(name).alias(name)
            for name in ("track_id", "country", "user_id", "query")
        ],
        lit(True).alias("is_event"),
    )
    prediction_rows = predictions.select(
        extract_string("track_id").alias("track_id"),
        regexp_replace(
            extract_string("features.country"), f"^{COUNTRY_PREFIX}", ""
        ).alias("country"),
        extract_string("prediction").alias("prediction"),
        lit(False).alias("is_event"),
    )
    return (
        event_rows.unionByName(prediction_rows, allowMissingColumns=True)
        .groupBy("track_id", "country")
        .agg(
            count_if("is_event").alias("event_count"),
            count_distinct("user_id").alias("listener_count"),
            count_distinct("query").alias("term_count"),
            count_if(~col("is_event")).alias("prediction_count"),
            count_if(col("prediction") == "high").alias("high_count"),
        )
    )
