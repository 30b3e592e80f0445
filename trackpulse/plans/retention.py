"""Keep the event table small by archiving expired date partitions to a history table."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from trackpulse.functions.times import as_utc
from trackpulse.sources.tables import DatePartitionedTable


def retire(
    live: DatePartitionedTable,
    history: DatePartitionedTable,
    now: datetime,
    retention: timedelta,
) -> list[str]:
    """Archive daily partitions that ended at least ``retention`` before ``now``; return their dates.

    Partitions that overlap the retention period are kept in full, as are future-dated and undated
    rows. Late-arriving rows for an archived ingestion date are moved on the next run.
    """
    if retention < timedelta(0):
        raise ValueError("The time for which events are kept cannot be negative.")
    cutoff_date = (as_utc(now) - retention).date().isoformat()
    return live.hand_over(history, lambda day: day < cutoff_date)


def union_live_and_history(
    live: DatePartitionedTable, history: DatePartitionedTable
) -> DataFrame:
    """Union both tables, tagging rows with ``ingestion_date`` and their source (``stored_in``)."""
    live_df = live.read().withColumn("stored_in", lit("live"))
    history_df = history.read().withColumn("stored_in", lit("history"))
    return live_df.unionByName(history_df).withColumnRenamed("day", "ingestion_date")
