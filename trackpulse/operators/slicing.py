"""Range-partition hot keys into time slices, so that no task sorts a hot key's entire timeline."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from trackpulse.operators import joins

UNSLICED = -1

_SAMPLED_ROWS_PER_SLICE = 100


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for rows ordered by ``epoch`` and then by a numeric ``tiebreak``.

    Boundaries are quantiles of the hot keys' rows, so slices are similar in size even for bursty
    keys. An epoch with enough rows to fill several slices is split further by ``tiebreak``.
    """

    key: str
    hot: DataFrame
    epoch_cuts: Sequence[float] = ()
    tiebreak_cuts: Sequence[float] = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> SliceBoundaries:
        """Find the hot keys of ``df`` and their slice boundaries; both are bounded in number."""
        hot_keys_arrow = joins.find_hot_keys(df, [key]).toArrow()
        hot_keys = df.sparkSession.createDataFrame(hot_keys_arrow)
        num_slices = min(sum(hot_keys_arrow["salts"].to_pylist()), joins.MAX_SALTS)
        if num_slices == 0:
            return cls(key, hot_keys)
        probabilities = [i / num_slices for i in range(num_slices + 1)]
        # Boundaries do not affect the result, so estimating them from a sample is enough.
        sample = df.sample(
            min(1.0, _SAMPLED_ROWS_PER_SLICE / joins.ROWS_PER_SALT), seed=0
        )
        hot_rows = joins.with_salt_counts(sample, hot_keys, [key]).filter("salts > 1")
        return cls(
            key,
            hot_keys,
            *hot_rows.approxQuantile(
                ["epoch", "tiebreak"], probabilities, 0.25 / num_slices
            ),
        )

    @property
    def is_needed(self) -> bool:
        """Whether any key is hot."""
        return bool(self.epoch_cuts)

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``slice``, which increases over time for hot keys and is ``UNSLICED`` for others."""
        if not self.is_needed:
            return df.withColumn("slice", lit(UNSLICED))
        bucketizer = Bucketizer(
            splitsArray=[
                sorted({-math.inf, *boundaries, math.inf})
                for boundaries in (self.epoch_cuts, self.tiebreak_cuts)
            ],
            inputCols=["epoch", "tiebreak"],
            outputCols=["period", "part"],
        )
        num_parts = len(self.tiebreak_cuts) + 1
        hot_epochs = [
            epoch for epoch, count in Counter(self.epoch_cuts).items() if count > 1
        ]
        # A hot epoch is the lower bound of its period, so its parts sort before the other rows.
        part = when(col("epoch").isin(hot_epochs), col("part")).otherwise(num_parts)
        slice_id = (col("period") * (num_parts + 1) + part).cast("int")
        return bucketizer.transform(
            joins.with_salt_counts(df, self.hot, [self.key])
        ).select(
            *df.columns,
            when(col("salts") > 1, slice_id).otherwise(UNSLICED).alias("slice"),
        )
