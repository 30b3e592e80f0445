"""An exact, deterministic stratified split that neither sorts nor shuffles the full dataset."""

from __future__ import annotations

import math
import operator
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

_HASH_BITS = 60
_BITS_PER_PASS = 12
_DUPLICATES_PER_TASK = 100_000


@dataclass(frozen=True)
class _SplitBoundary:
    """The hash range containing a label's split threshold. Rows below it are in the test set."""

    low: int
    width: int
    row_count: int
    test_rows: int


def allocate_test_sizes(
    label_counts: dict[int, int], test_fraction: Fraction
) -> dict[int, int]:
    """Allocate ``ceil(n * test_fraction)`` test rows to labels by the largest remainder method."""
    total = sum(label_counts.values())
    test_size = math.ceil(total * test_fraction)
    quotas = {
        label: count * test_size // total for label, count in label_counts.items()
    }
    by_remainder = sorted(
        label_counts,
        key=lambda label: (-(label_counts[label] * test_size % total), label),
    )
    for label in by_remainder[: test_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    key: str,
    test_fraction: Fraction = Fraction(1, 5),
    seed: int = 42,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), stratified exactly by a low-cardinality label.

    Rows are hashed on ``key``, and each label's lowest hashes form its test set. Successively
    finer histograms locate the hash threshold, after which the split is a simple comparison.
    The result does not depend on row order or partitioning.

    Raises ``ValueError`` if ``df`` is empty or a label has only one row.
    """
    key_hash = shiftrightunsigned(xxhash64(lit(seed), key), 64 - _HASH_BITS)
    hashed_df = df.withColumn("draw", key_hash)
    boundaries = _find_split_boundaries(hashed_df, label_col, test_fraction)
    thresholds = {
        label: boundary.low + (boundary.test_rows > 0)
        for label, boundary in boundaries.items()
    }
    is_test = col("draw") < _lookup_by_label(label_col, thresholds)
    split_df = hashed_df.withColumn("split", when(is_test, "test").otherwise("train"))

    # Duplicate rows share a hash, so ties at the boundary may have to be split between the sets.
    if ties := {
        label: boundary
        for label, boundary in boundaries.items()
        if 0 < boundary.test_rows < boundary.row_count
    }:
        is_tied = _is_within_boundaries(ties, label_col)
        quota = _lookup_by_label(
            label_col, {label: boundary.test_rows for label, boundary in ties.items()}
        )
        split_df = split_df.filter(~is_tied).unionByName(
            _split_by_rank(hashed_df.filter(is_tied), label_col, quota)
        )
    return split_df.drop("draw")


def assign_folds(df: DataFrame, key: str, folds: int, seed: int = 42) -> DataFrame:
    """Add a 0-based ``fold``. Sizes differ by at most one row, even if duplicates span folds."""
    remaining_df = df.withColumn("stratum", lit(0))
    fold_dfs = []
    for fold in range(folds - 1, 0, -1):
        split_df = stratified_split(
            remaining_df, "stratum", key, Fraction(1, fold + 1), seed + fold
        )
        fold_dfs.append(
            split_df.filter("split = 'test'").withColumn("split", lit(fold))
        )
        remaining_df = split_df.filter("split = 'train'").drop("split")
    combined_df = reduce(
        DataFrame.unionByName, fold_dfs, remaining_df.withColumn("split", lit(0))
    )
    return combined_df.select(*df.columns, col("split").alias("fold"))


def _find_split_boundaries(
    hashed_df: DataFrame, label_col: str, test_fraction: Fraction
) -> dict[int, _SplitBoundary]:
    """Narrow each label's boundary down to a single hash value."""
    shift = _HASH_BITS - _BITS_PER_PASS
    histograms = _compute_histograms(hashed_df, label_col, shift)
    label_counts = {label: sum(bins.values()) for label, bins in histograms.items()}
    if not label_counts:
        raise ValueError("There are no rows to split into a train and a test set.")
    if singleton_labels := sorted(
        label for label, count in label_counts.items() if count == 1
    ):
        raise ValueError(
            f"Label {singleton_labels[0]} has only one row; a stratified split needs two."
        )

    quotas = allocate_test_sizes(label_counts, test_fraction)
    while True:
        boundaries = {
            label: _locate(histograms[label], quotas[label], shift)
            for label in label_counts
        }
        if shift == 0:
            return boundaries
        fits_in_one_pass = all(
            boundary.row_count <= 2**_BITS_PER_PASS for boundary in boundaries.values()
        )
        shift = 0 if fits_in_one_pass else shift - _BITS_PER_PASS
        quotas = {label: boundary.test_rows for label, boundary in boundaries.items()}
        histograms = _compute_histograms(
            hashed_df.filter(_is_within_boundaries(boundaries, label_col)),
            label_col,
            shift,
        )


def _compute_histograms(
    hashed_df: DataFrame, label_col: str, shift: int
) -> dict[int, dict[int, int]]:
    """Count rows per label and hash bin. Each pass has at most 4,096 bins per label."""
    counts = hashed_df.groupBy(label_col, shiftright("draw", shift)).count().toArrow()
    histograms = defaultdict(dict)
    for label, bin_number, count in zip(*counts.to_pydict().values()):
        histograms[label][bin_number] = count
    return histograms


def _locate(bins: dict[int, int], test_rows: int, shift: int) -> _SplitBoundary:
    for bin_number, count in sorted(bins.items()):
        if test_rows <= count:
            return _SplitBoundary(bin_number << shift, 1 << shift, count, test_rows)
        test_rows -= count
    raise RuntimeError("The rows changed while they were being split.")


def _is_within_boundaries(
    boundaries: dict[int, _SplitBoundary], label_col: str
) -> Column:
    conditions = [
        (col(label_col) == label)
        & col("draw").between(boundary.low, boundary.low + boundary.width - 1)
        for label, boundary in boundaries.items()
    ]
    return reduce(operator.or_, conditions)


def _lookup_by_label(label_col: str, values: dict[int, int]) -> Column:
    return coalesce(
        *[when(col(label_col) == label, value) for label, value in values.items()]
    )


def _split_by_rank(df: DataFrame, label_col: str, quota: Column) -> DataFrame:
    """Assign each label's first ``quota`` rows to the test set.

    Duplicates are collapsed before ranking and expanded afterwards, as their number is unbounded.
    """
    columns = df.columns
    label_window = Window.partitionBy(label_col).orderBy("draw", *columns)
    num_copies = col("count")
    remaining_quota = quota - (F.sum(num_copies).over(label_window) - num_copies)
    counts = df.groupBy(*columns).count()
    counts = counts.withColumn(
        "test_copies", greatest(least(remaining_quota, num_copies), lit(0))
    )
    chunk_size = lit(_DUPLICATES_PER_TASK).cast("bigint")
    return (
        counts.withColumn(
            "first_copy", explode(sequence(lit(1), num_copies, chunk_size))
        )
        .repartition("draw", "first_copy")
        .withColumn(
            "copy",
            explode(
                sequence(
                    "first_copy", least(col("first_copy") + chunk_size - 1, num_copies)
                )
            ),
        )
        .select(
            *columns,
            when(col("copy") <= col("test_copies"), "test")
            .otherwise("train")
            .alias("split"),
        )
    )
