"""Test timestamp and popularity level expressions against Python reference results."""

import math
import random
from datetime import datetime, timedelta, timezone

from pyspark.sql.functions import col

from tests.support import collect_dicts
from trackpulse.functions import levels, times
from trackpulse.sources.inputs import create_small_dataframe

# In the test session's time zone, DST skips 02:30 on March 9 and repeats 01:30 on November 2.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, tzinfo=timezone.utc)
DST_OVERLAP_TIME = datetime(2025, 11, 2, 9, 30, tzinfo=timezone.utc)


def evaluate(spark, column_fn, values, data_type):
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [
        row["result"]
        for row in collect_dicts(df.select(column_fn(col("value")).alias("result")))
    ]


def test_epoch_iso_formatting_matches_python(spark):
    rng = random.Random(1)
    epochs = [
        1704067200.0,
        1704067200.5,
        1704070799.9999998,
        0.0,
        -0.25,
        -62135596800.0,
    ]
    epochs += [
        2**30 + 2**-7,
        2**30 + 3 * 2**-7,
        DST_GAP_TIME.timestamp(),
        DST_OVERLAP_TIME.timestamp(),
    ]
    epochs += [rng.uniform(-1e9, 3e9) for _ in range(3000)]
    formatted = evaluate(
        spark, lambda epoch: times.format_iso(times.from_epoch(epoch)), epochs, "double"
    )
    assert formatted == [
        times.iso_text(datetime.fromtimestamp(epoch, timezone.utc)) for epoch in epochs
    ]


def test_iso_timestamps_are_parsed_as_utc(spark):
    timestamps = [
        DST_GAP_TIME,
        DST_OVERLAP_TIME + timedelta(microseconds=1),
        datetime.min,
        datetime.max,
    ]
    parsed = evaluate(spark, times.parse_iso, map(times.iso_text, timestamps), "string")
    assert parsed == [times.as_utc(timestamp) for timestamp in timestamps]


def test_invalid_or_unsupported_timestamps_parse_to_null(spark):
    values = [
        None,
        "",
        "None",
        "now",
        "2025",
        "2025-02-30T00:00:00",
        "2025-04-24T09:05:03+02:00",
    ]
    assert evaluate(spark, times.parse_iso, values, "string") == [None] * len(values)
    assert not any(evaluate(spark, times.is_readable, values, "string"))


def test_hour_of_day_handles_any_finite_epoch(spark):
    epochs = [0.0, 3599.999, 3600.0, -1e-9, -3601.0, 1745988789003.1794, 1e300, -1e300]
    hours = evaluate(
        spark, times.hour_of_day, [*epochs, math.nan, math.inf, None], "double"
    )
    assert hours == [math.floor(epoch / 3600) % 24 for epoch in epochs] + [None] * 3


def test_run_ids_match_in_spark_and_python(spark):
    timestamp = DST_GAP_TIME + timedelta(seconds=0.999999)
    assert evaluate(spark, times.run_stamp, [timestamp], "timestamp") == [
        "20250309_023000"
    ]
    assert times.format_run_id(timestamp) == "20250309_023000"


def test_level_thresholds_are_40_and_70(spark):
    popularities = [-1, 39, 40, 69, 70, 255, None]
    assert evaluate(spark, levels.label, popularities, "bigint") == [
        0,
        0,
        1,
        1,
        2,
        2,
        None,
    ]


def test_level_name_defaults_to_unknown(spark):
    names = evaluate(spark, levels.level_name, [0, 1, 2, 3, -1, None], "int")
    assert names == ["low", "medium", "high", "unknown", "unknown", "unknown"]
