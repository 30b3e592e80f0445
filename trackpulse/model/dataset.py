"""Labelled, encoded, stratified and scaled train and test sets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trackpulse.functions.levels import LEVELS
from trackpulse.model.encoding import (
    FeatureEncoding,
    OneHotCategories,
    count_rows_by_hour,
    compute_input_frequencies,
)
from trackpulse.model.extract import INPUT_COLUMNS, count_cells
from trackpulse.operators.splitting import stratified_split
from trackpulse.session import materialize, run_concurrently
from trackpulse.sources import filesystem

# Fraction of the extract held out for testing, and the random seed used throughout training.
TEST_FRACTION = Fraction(1, 5)
SEED = 42

METADATA_SCHEMA = (
    "run_id string, n_rows bigint, n_samples bigint, n_features int, "
    "feature_columns array<string>, base_event_type string, base_country string, "
    "target_classes array<string>"
)
_SPLITS_SCHEMA = (
    "event_id bigint, label int, hour_of_day int, flags array<int>, hour_scaled double, "
    "split string"
)
_EMPTY_EXTRACT_MESSAGE = (
    "The training extract is empty: no complete events were ingested in its period."
)


@dataclass(frozen=True)
class Dataset:
    """A train/test split of an extract, as individual ``rows`` and aggregated counts (``cells``)."""

    rows: DataFrame
    cells: DataFrame
    frequencies: Mapping[str, Mapping]
    encoding: FeatureEncoding
    n_train: int
    n_test: int

    @classmethod
    def prepare(
        cls,
        extract: DataFrame,
        categories: OneHotCategories | None = None,
        keep: Sequence[str] = (),
    ) -> Dataset:
        """Split ``extract`` and fit its encoding, inferring ``categories`` if they are not given.

        ``keep`` lists additional low-cardinality columns to group the cells by.
        Raises ``ValueError`` if the extract is empty or a label has only one row.
        """
        # The split scans its input several times, so materialize a stable copy of the needed columns.
        projected = materialize(
            extract.select("event_id", *INPUT_COLUMNS, "label", *keep)
        )
        if projected.isEmpty():
            raise ValueError(_EMPTY_EXTRACT_MESSAGE)
        rows = stratified_split(projected, "label", "event_id", TEST_FRACTION, SEED)
        cells = materialize(count_cells(rows, "split", *keep))
        frequencies, train_hour_counts = run_concurrently(
            extract.sparkSession,
            [
                lambda: compute_input_frequencies(
                    cells, ["hour_of_day"] if categories else INPUT_COLUMNS
                ),
                lambda: count_rows_by_hour(cells.filter("split = 'train'")),
            ],
        )
        encoding = FeatureEncoding.fit(
            categories or OneHotCategories.for_values(frequencies), train_hour_counts
        )
        n_train = sum(train_hour_counts.values())
        return cls(
            rows,
            cells,
            frequencies,
            encoding,
            n_train,
            _count_rows(frequencies) - n_train,
        )

    @property
    def train_cells(self) -> DataFrame:
        """The cell counts for the training set."""
        return self.cells.filter(col("split") == "train")

    @property
    def test_cells(self) -> DataFrame:
        """The cell counts for the test set."""
        return self.cells.filter(col("split") == "test")

    def save(self, folder: str, run_id: str) -> None:
        """Write both splits and their metadata, including the encoding, to ``folder``."""
        splits = self.encoding.flags.indexed(self.rows).select(
            "event_id",
            "label",
            "hour_of_day",
            self.encoding.flags.values().alias("flags"),
            self.encoding.hour_scaled().alias("hour_scaled"),
            "split",
        )
        splits.write.partitionBy("split").parquet(f"{folder}/sets")
        metadata = _metadata(run_id, self.frequencies, self.encoding.flags)
        filesystem.write_json(
            splits.sparkSession,
            f"{folder}/metadata.json",
            {**metadata, "encoding": asdict(self.encoding)},
        )


def load_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Load the train and test splits written by ``Dataset.save``."""
    splits = spark.read.schema(_SPLITS_SCHEMA).parquet(f"{folder}/sets")
    return splits.select(
        "event_id", "label", "hour_of_day", "flags", "split", "hour_scaled"
    )


def compute_metadata(extract: DataFrame, run_id: str) -> dict:
    """Compute the run metadata for ``extract`` in a single pass, without splitting it."""
    frequencies = compute_input_frequencies(count_cells(extract))
    if not _count_rows(frequencies):
        raise ValueError(_EMPTY_EXTRACT_MESSAGE)
    return _metadata(run_id, frequencies, OneHotCategories.for_values(frequencies))


def _count_rows(frequencies: Mapping[str, Mapping]) -> int:
    return sum(frequencies["hour_of_day"].values())


def _metadata(
    run_id: str, frequencies: Mapping[str, Mapping], categories: OneHotCategories
) -> dict:
    num_rows = _count_rows(frequencies)
    return {
        "run_id": run_id,
        "n_rows": num_rows,
        "n_samples": num_rows - math.ceil(num_rows * TEST_FRACTION),
        "n_features": len(categories.feature_names),
        "feature_columns": categories.feature_names,
        # With predefined categories, all unlisted values together form the reference category.
        "base_event_type": min(frequencies.get("event_type", ()), default=None),
        "base_country": min(frequencies.get("country", ()), default=None),
        "target_classes": list(LEVELS),
    }
