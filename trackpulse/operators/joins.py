"""Salted joins for skewed keys and range joins for time periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from trackpulse.functions.times import DAY, slot
from trackpulse.operators.sizing import is_broadcastable

ROWS_PER_SALT = 10_000
MAX_SALTS = 4_096
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_ROWS = 500_000


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the most frequent keys, with the number of ``salts`` to use for each.

    The result is capped at ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. Any key beyond the
    cap accounts for less than ``1 / MAX_HOT_KEYS`` of the rows and needs no salting.
    """
    frequent_keys = rows.groupBy(*key).count().filter(col("count") > ROWS_PER_SALT)
    salt_count = least(ceil(col("count") / ROWS_PER_SALT), lit(MAX_SALTS)).cast("int")
    hot_keys = frequent_keys.orderBy(desc("count"), *key).limit(MAX_HOT_KEYS)
    return hot_keys.select(*key, salt_count.alias("salts"))


def with_salt_counts(
    rows: DataFrame, hot_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add each row's number of ``salts`` from ``find_hot_keys``, defaulting to 1 for other keys."""
    join_condition = [col(f"row.{name}").eqNullSafe(col(f"hot.{name}")) for name in key]
    joined = rows.alias("row").join(
        broadcast(hot_keys.alias("hot")), join_condition, "left"
    )
    return joined.select("row.*", coalesce("hot.salts", lit(1)).alias("salts"))


def assign_salt(rows: DataFrame) -> DataFrame:
    """Assign each row one ``salt`` of its key, deterministically across task retries."""
    row_hash = xxhash64(spark_partition_id(), *rows.columns)
    return rows.withColumn("salt", pmod(row_hash, col("salts")).cast("int"))


def explode_salts(rows: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` of its key."""
    return rows.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))


def salted_join(
    facts: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join, salting hot keys in ``facts`` to mitigate skew.

    ``lookup`` may be any size but should have few rows per key. A small lookup is left for Spark
    to broadcast. A large one needs salting because Spark's built-in skew handling does not apply
    when either side comes directly from an aggregation.
    """
    if is_broadcastable(lookup):
        return facts.join(lookup, list(key), how)
    hot_keys = find_hot_keys(facts, key)
    left = assign_salt(with_salt_counts(facts, hot_keys, key)).drop("salts")
    right = explode_salts(with_salt_counts(lookup, hot_keys, key)).drop("salts")
    return left.join(right, [*key, "salt"], how).drop("salt")


def join_periods(
    points: DataFrame, epoch: Column, periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each point to the period with ``from_epoch <= epoch < until_epoch``.

    Periods must not overlap, and a null bound means unbounded. Each period is exploded into one
    row per day, which turns the range join into an equi-join. The exploded periods are broadcast
    if small enough, to avoid shuffling the points. ``periods`` is read twice.
    """
    start = col("from_epoch")
    end = col("until_epoch")
    period_count, min_epoch, max_epoch = periods.agg(
        count("*"), F.min(coalesce(start, end)), F.max(coalesce(end, start))
    ).first()
    min_epoch, max_epoch = min_epoch or 0.0, max_epoch or 0.0

    def to_day_bucket(time: Column) -> Column:
        return slot(least(greatest(time, lit(min_epoch)), lit(max_epoch)), DAY)

    days = sequence(
        to_day_bucket(coalesce(start, lit(min_epoch))),
        to_day_bucket(coalesce(end, lit(max_epoch))),
    )
    periods_by_day = periods.withColumn("period_day", explode(days))
    can_broadcast = period_count + (max_epoch - min_epoch) / DAY <= MAX_BROADCAST_ROWS
    in_period = (start.isNull() | (epoch >= start)) & (end.isNull() | (epoch < end))
    return points.join(
        broadcast(periods_by_day) if can_broadcast else periods_by_day.hint("merge"),
        (to_day_bucket(epoch) == col("period_day")) & epoch.isNotNull() & in_period,
        how,
    ).drop("period_day")
