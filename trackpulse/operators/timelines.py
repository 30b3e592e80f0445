"""Time-series operators that avoid sorting all of a hot key's rows in one task."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    unix_micros,
    unix_seconds,
    when,
    xxhash64,
)

from trackpulse.functions.times import DAY, EPOCH_LIMIT, slot
from trackpulse.operators.slicing import UNSLICED, SliceBoundaries
from trackpulse.session import materialize

_READING_TIEBREAK = -1


def as_of_join(
    probes: DataFrame, readings: DataFrame, key: str, after: bool = False
) -> DataFrame:
    """Join each probe to its nearest ``reading``, a struct of ``epoch`` and ``value``.

    By default, match the key's latest reading at or before the probe, taking the largest value on
    ties. With ``after``, match the earliest reading strictly after it, taking the smallest value
    on ties. ``reading`` is null if there is no match. Probes are deduplicated.

    Probes and readings are unioned and sorted into one timeline per key instead of being joined
    pairwise. Each slice of a hot key is seeded with the reading carried over from preceding slices.
    """
    nearest_agg, sort_order = (F.min, desc) if after else (F.max, asc)
    valid_readings = readings.filter(col(key).isNotNull())
    raw_timeline = _build_timeline(probes, valid_readings, key)
    boundaries = SliceBoundaries.of(raw_timeline, key)
    deduped_readings = valid_readings.groupBy(key, "epoch").agg(
        nearest_agg("value").alias("value")
    )
    timeline = boundaries.apply(
        _build_timeline(probes.distinct(), deduped_readings, key)
    )
    if boundaries.is_needed:
        preceding_slices = (
            Window.partitionBy(key)
            .orderBy(sort_order("slice"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carryover_readings = (
            boundaries.apply(raw_timeline)
            .filter(col("slice") != UNSLICED)
            .groupBy(key, "slice")
            .agg(nearest_agg("reading").alias("reading"))
            .withColumn(
                "reading", last("reading", ignorenulls=True).over(preceding_slices)
            )
            .select("*", "reading.epoch", lit(_READING_TIEBREAK).alias("tiebreak"))
        )
        timeline = timeline.unionByName(carryover_readings, allowMissingColumns=True)

    fill_window = (
        Window.partitionBy(key, "slice")
        .orderBy(sort_order("epoch"), sort_order("tiebreak"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = timeline.withColumn(
        "reading", last("reading", ignorenulls=True).over(fill_window)
    )
    return matched.filter("probe is not null").select("probe.*", "reading")


def _build_timeline(probes: DataFrame, readings: DataFrame, key: str) -> DataFrame:
    """Union probes and readings. Within an epoch, readings have the lowest ``tiebreak``."""
    probe_rows = probes.select(
        key,
        "epoch",
        shiftrightunsigned(xxhash64(*probes.columns), 1).alias("tiebreak"),
        struct("*").alias("probe"),
    )
    reading = struct("epoch", "value").alias("reading")
    reading_rows = readings.select(
        key, "epoch", lit(_READING_TIEBREAK).alias("tiebreak"), reading
    )
    return reading_rows.unionByName(probe_rows, allowMissingColumns=True)


def collapse_value_runs(
    df: DataFrame, key: str, epoch_col: str, id_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same non-null value into runs.

    Rows are deduplicated and ordered by ``epoch_col`` and ``id_col``. The output columns are
    ``key``, ``run_number``, ``value_col``, ``from_epoch``, ``until_epoch`` (the start of the next
    run) and ``row_count``. For hot keys, runs are found within each time slice and then merged
    across slices using one summary row per slice.
    """
    df = df.select(key, epoch_col, id_col, value_col).toDF(
        key, "epoch", "tiebreak", "value"
    )
    sliced = (
        SliceBoundaries.of(df, key)
        .apply(df.distinct())
        .withColumnRenamed("epoch", "from_epoch")
    )
    partial_runs = materialize(_find_runs_within_slices(sliced, key))
    continuation_length = when(col("until_epoch").isNull(), col("overhang")).otherwise(
        0
    )
    return (
        partial_runs.join(_link_runs_across_slices(partial_runs, key), [key, "slice"])
        .filter((col("piece") > 1) | ~col("continues"))
        .select(
            key,
            (col("piece") + col("number_offset")).alias("run_number"),
            col("value").alias(value_col),
            "from_epoch",
            coalesce("until_epoch", "next_run_epoch").alias("until_epoch"),
            (col("length") + continuation_length).alias("row_count"),
        )
    )


def _find_runs_within_slices(df: DataFrame, key: str) -> DataFrame:
    """Return one row per run and slice, numbered by ``piece``. A slice's last run is open-ended."""
    slice_window = Window.partitionBy(key, "slice").orderBy("from_epoch", "tiebreak")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "position": row_number().over(slice_window),
            "slice_rows": count("*").over(full_window),
            "changed": ~col("value").eqNullSafe(lag("value").over(slice_window)),
        }
    ).filter("changed")
    next_position = coalesce(lead("position").over(slice_window), col("slice_rows") + 1)
    return run_starts.withColumns(
        {
            "piece": row_number().over(slice_window),
            "slice_pieces": count("*").over(full_window),
            "last_value": last("value").over(full_window),
            "until_epoch": lead("from_epoch").over(slice_window),
            "length": next_position - col("position"),
        }
    ).drop("tiebreak", "position", "changed")


def _link_runs_across_slices(partial_runs: DataFrame, key: str) -> DataFrame:
    """Determine whether each slice ``continues`` the previous run, and where its last run ends."""
    key_window = Window.partitionBy(key).orderBy("slice")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = Window.partitionBy(key).orderBy(desc("slice"))
    following_slices = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_run = col("continues")
    slices = partial_runs.filter(col("piece") == 1).withColumns(
        {
            "continues": col("value").eqNullSafe(lag("last_value").over(key_window)),
            "rows_so_far": F.sum("slice_rows").over(cumulative_window),
        }
    )
    cumulative_runs = F.sum(col("slice_pieces") - continues_run.cast("int")).over(
        cumulative_window
    )
    slice_offset = col("rows_so_far") - col("slice_rows")

    # Start of the slice's first new run; null if the slice only continues an earlier run.
    new_run_epoch = when(continues_run, col("until_epoch")).otherwise(col("from_epoch"))
    new_run_offset = when(
        new_run_epoch.isNotNull(),
        slice_offset + col("length") * continues_run.cast("int"),
    )
    last_run_end_offset = coalesce(
        last(new_run_offset, ignorenulls=True).over(following_slices),
        F.max("rows_so_far").over(following_slices),
        col("rows_so_far"),
    )
    return slices.select(
        key,
        "slice",
        "continues",
        (cumulative_runs - col("slice_pieces")).alias("number_offset"),
        last(new_run_epoch, ignorenulls=True)
        .over(following_slices)
        .alias("next_run_epoch"),
        (last_run_end_offset - col("rows_so_far")).alias("overhang"),
    )


def find_time_gaps(df: DataFrame, time_col: str, threshold_seconds: int) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for timestamp gaps longer than ``threshold_seconds``.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps are sorted. The number of buckets depends on the time span, not the row count.
    """
    buckets = (
        df.groupBy(slot(unix_seconds(time_col), threshold_seconds).alias("slot"))
        .agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("last_time"))
        .filter(col("gap_end").isNotNull())
    )
    previous_time = lag("last_time").over(Window.orderBy("slot"))
    gaps = buckets.select(previous_time.alias("gap_start"), "gap_end")
    return gaps.filter(
        unix_micros("gap_end") - unix_micros("gap_start")
        > threshold_seconds * 1_000_000
    )


@dataclass(frozen=True)
class TimeRanges:
    """A small set of epoch ranges covering a batch, used to prune table scans."""

    ranges: Sequence[tuple[float, float]]

    @classmethod
    def covering(
        cls, df: DataFrame, epoch_col: str, max_ranges: int = 16
    ) -> TimeRanges:
        """Build day-aligned ranges covering the epochs in ``df``, split only at the widest gaps.

        Implausible epochs fall into an unbounded range at either end, which limits the number of
        days collected to the driver.
        """
        clamped = least(greatest(col(epoch_col), lit(0.0)), lit(EPOCH_LIMIT))
        days = sorted(
            row[0] for row in df.select(slot(clamped, DAY)).distinct().collect()
        )
        gaps = [
            (prev_day, next_day)
            for prev_day, next_day in zip(days, days[1:])
            if next_day - prev_day > 1
        ]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
        )
        first_days = days[:1] + [next_day for _, next_day in widest_gaps]
        last_days = [prev_day for prev_day, _ in widest_gaps] + days[-1:]
        starts = [day * DAY if day > 0 else -math.inf for day in first_days]
        ends = [
            (day + 1) * DAY if (day + 1) * DAY < EPOCH_LIMIT else math.inf
            for day in last_days
        ]
        return cls(list(zip(starts, ends)))

    def widened(self, before: float = 0, after: float = 0) -> TimeRanges:
        """Return ranges that start ``before`` seconds earlier and end ``after`` seconds later."""
        return TimeRanges([(start - before, end + after) for start, end in self.ranges])

    def overlap(self, from_epoch: Column, to_epoch: Column) -> Column:
        """Return a predicate for intervals overlapping any range, suitable for Parquet pushdown."""
        conditions = [
            (to_epoch >= float(start)) & (from_epoch <= float(end))
            for start, end in self.ranges
        ]
        return reduce(operator.or_, conditions, lit(False))

    def reach(self, date_range: str) -> bool:
        """Return whether any range overlaps an ISO date or an inclusive ``FIRST_LAST`` span."""
        day_starts = [
            datetime.fromisoformat(f"{day}T00:00Z").timestamp()
            for day in date_range.split("_")
        ]
        return any(
            day_starts[0] < end and start < day_starts[-1] + DAY
            for start, end in self.ranges
        )

    def contain(self, epoch: Column) -> Column:
        """Return a predicate that is true when ``epoch`` falls within any range."""
        return self.overlap(epoch, epoch)
