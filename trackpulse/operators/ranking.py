"""Top-N and first-row operators that reduce their input before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, min_by, row_number, struct

SortOrder = Sequence[Column | str]


def with_rank(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based rank as ``place``. Each group is ranked in one task, so aggregate first."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with ``place`` first. Each task emits only its local top ``n``."""
    return with_rank(df.orderBy(*order_by).limit(n), order_by).select(
        "place", *df.columns
    )


def top_n_per_group(
    df: DataFrame, within: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank as ``place``.

    Spark applies a rank limit of up to 1,000 in each task before the shuffle, so a large group
    costs its reducer no more than a small one.
    """
    return with_rank(df, order_by, within).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: SortOrder, *aggs: Column
) -> DataFrame:
    """Return each key's first row by ascending ``order_by``, plus any ``aggs`` over its rows.

    Null keys are grouped together, and nulls sort first in ``order_by``.
    """
    values = struct(*[name for name in df.columns if name not in key])
    first_rows = df.groupBy(*key).agg(
        min_by(values, struct(*order_by)).alias("first"), *aggs
    )
    agg_names = first_rows.columns[len(key) + 1 :]
    return first_rows.select("*", "first.*").select(*df.columns, *agg_names)
