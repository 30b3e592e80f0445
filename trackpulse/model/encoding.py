"""Encode hour, event type and country as the model's feature vector."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_insert,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
)

from trackpulse.functions.levels import COUNTRY_PREFIX, FLAGGED_COUNTRIES
from trackpulse.model.extract import INPUT_COLUMNS
from trackpulse.plans.events import SEARCH_RESULT
from trackpulse.sources.inputs import create_small_dataframe

# The output columns of ``OneHotCategories.indexed`` that determine a row's feature vector.
VECTOR_KEY = ["hour_of_day", "event_type_flag", "country_flag"]


@dataclass(frozen=True)
class OneHotCategories:
    """The event types and countries to one-hot encode. Any other value encodes as all zeros."""

    event_types: Sequence[str]
    countries: Sequence[str]

    @classmethod
    def for_values(cls, frequencies: Mapping[str, Mapping]) -> OneHotCategories:
        """Use the sorted observed values, dropping the first as the reference category."""
        return cls(
            sorted(frequencies["event_type"])[1:], sorted(frequencies["country"])[1:]
        )

    @property
    def feature_names(self) -> list[str]:
        """All feature names in vector order, starting with the hour."""
        return [
            "hour_of_day",
            *[f"event_type_{name}" for name in self.event_types],
            *[COUNTRY_PREFIX + code for code in self.countries],
        ]

    @property
    def vector_count(self) -> int:
        """The number of possible distinct feature vectors."""
        return 24 * (len(self.event_types) + 1) * (len(self.countries) + 1)

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add the category indices ``event_type_flag`` and ``country_flag``.

        Unlisted values get the index one past the last category.
        """
        for name, values in self.by_input().items():
            index_lookup = create_small_dataframe(
                df.sparkSession, enumerate(values), "place int, flagged string"
            )
            df = (
                df.join(index_lookup, col(name) == col("flagged"), "left")
                .withColumn(f"{name}_flag", coalesce("place", lit(len(values))))
                .drop("place", "flagged")
            )
        return df

    def values(self) -> Column:
        """Return the one-hot features of an ``indexed`` row as an array of 0s and 1s."""

        def one_hot(index: Column, size: int) -> Column:
            zeros = array_repeat(lit(0), size)
            return F.slice(array_insert(zeros, index + 1, lit(1)), 1, size)

        sizes = {name: len(values) for name, values in self.by_input().items()}
        return concat(
            *[one_hot(col(f"{name}_flag"), size) for name, size in sizes.items()]
        )

    def by_input(self) -> dict[str, Sequence[str]]:
        """Return the categories keyed by input column name."""
        return {"event_type": self.event_types, "country": self.countries}


# The one-hot categories available in a scoring request.
REQUEST_CATEGORIES = OneHotCategories([SEARCH_RESULT], list(FLAGGED_COUNTRIES))


@dataclass(frozen=True)
class FeatureEncoding:
    """The one-hot categories and hour scaling of a training run.

    Saved with the model to prevent training/serving skew.
    """

    flags: OneHotCategories
    hour_mean: float
    hour_deviation: float

    @classmethod
    def fit(
        cls, categories: OneHotCategories, hour_counts: Mapping[int, int]
    ) -> FeatureEncoding:
        """Fit the hour's mean and population standard deviation from training row counts per hour."""
        num_rows = sum(hour_counts.values())
        if not num_rows:
            raise ValueError("There are no train rows to learn an encoding from.")
        total = sum(hour * count for hour, count in hour_counts.items())
        sum_squares = sum(hour * hour * count for hour, count in hour_counts.items())
        return cls(
            categories,
            total / num_rows,
            math.sqrt(num_rows * sum_squares - total * total) / num_rows or 1.0,
        )

    @classmethod
    def from_dict(cls, data: Mapping) -> FeatureEncoding:
        """Deserialize an encoding from the output of ``dataclasses.asdict``."""
        return cls(
            OneHotCategories(**data["flags"]), data["hour_mean"], data["hour_deviation"]
        )

    def hour_scaled(self) -> Column:
        """Return ``hour_of_day`` standardized to a z-score."""
        return (col("hour_of_day") - self.hour_mean) / self.hour_deviation

    def with_features(self, indexed: DataFrame) -> DataFrame:
        """Add ``features`` from the ``VECTOR_KEY`` columns. Many categories yield sparse vectors."""
        sizes = {
            name: len(values) + 1
            for name, values in self.flags.by_input().items()
            if values
        }
        index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in sizes] for suffix in ("place", "hot")
        )
        df = indexed.withColumn("hour_scaled", self.hour_scaled())
        for index_col, (name, size) in zip(index_cols, sizes.items()):
            # Declaring the cardinality saves MLlib from scanning the data to infer it.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            df = df.select("*", col(f"{name}_flag").alias(index_col, metadata=metadata))
        if sizes:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(df)
                .transform(df)
            )
        num_features = 1 + len(self.flags.event_types) + len(self.flags.countries)
        assembler = VectorAssembler(
            inputCols=["hour_scaled", *one_hot_cols], outputCol="features"
        )
        # Treating one-hot features as numeric, not categorical, gives the same tree splits at lower cost.
        features = col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": num_features}}
        )
        return assembler.transform(df).select(*indexed.columns, features)


def compute_input_frequencies(
    cells: DataFrame, input_cols: Sequence[str] = INPUT_COLUMNS
) -> dict[str, dict]:
    """Return the row count per value for each column in ``input_cols``."""
    counts = cells.groupingSets([[name] for name in input_cols], *input_cols).agg(
        F.sum("row_count")
    )
    rows = counts.collect()
    return {
        name: {row[name]: row[-1] for row in rows if row[name] is not None}
        for name in input_cols
    }


def count_rows_by_hour(cells: DataFrame) -> dict[int, int]:
    """Return the row count for each hour of the day."""
    return compute_input_frequencies(cells, ["hour_of_day"])["hour_of_day"]


def build_input_grid(
    spark: SparkSession, event_types: Sequence[str], countries: Sequence[str]
) -> DataFrame:
    """Build the Cartesian product of the 24 hours, ``event_types`` and ``countries``."""
    schema = "types array<string>, codes array<string>"
    category_arrays = create_small_dataframe(spark, [(event_types, countries)], schema)
    by_type = category_arrays.select(
        explode("types").alias("event_type"), "codes"
    ).hint("rebalance")
    return expand_by_hour(
        by_type.select("event_type", explode("codes").alias("country"))
    )


def expand_by_hour(df: DataFrame) -> DataFrame:
    """Explode each row into 24 rows, one per ``hour_of_day``."""
    return df.withColumn("hour_of_day", explode(sequence(lit(0), lit(23))))
