"""The popularity model: an MLlib classifier bundled with the feature encoding used to train it."""

from __future__ import annotations

import math
from dataclasses import asdict
from functools import cached_property

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, broadcast, col, explode, least, lit

from trackpulse.functions.levels import LEVELS
from trackpulse.model.encoding import VECTOR_KEY, FeatureEncoding, expand_by_hour
from trackpulse.model.forest import get_max_examples_per_cell, forest, load_forest
from trackpulse.operators.joins import MAX_BROADCAST_ROWS, salted_join
from trackpulse.session import cached, run_concurrently
from trackpulse.sources import filesystem

_VECTORS_PER_TASK = 300
_MAX_FITTING_TASKS = 64
_PREDICTION_LOOKUP_SCHEMA = (
    "hour_of_day int, event_type_flag int, country_flag int, predicted_class int, "
    "probabilities array<double>"
)


def label_with_class_metadata() -> Column:
    """Return ``label`` with MLlib metadata listing all three classes, even if the data lacks one."""
    metadata = {"ml_attr": {"type": "nominal", "vals": list(LEVELS)}}
    return col("label").alias("label", metadata=metadata)


class PopularityModel:
    """Predicts a popularity class from ``hour_of_day``, ``event_type`` and ``country``."""

    def __init__(
        self,
        encoding: FeatureEncoding,
        classifier: ProbabilisticClassificationModel,
        cells: DataFrame,
    ) -> None:
        self.encoding = encoding
        self.classifier = classifier
        self._cells = cells

    @staticmethod
    def fit(
        cells: DataFrame,
        encoding: FeatureEncoding,
        estimator: ProbabilisticClassifier | None = None,
    ) -> PopularityModel:
        """Fit ``estimator`` (a random forest by default), weighting each cell by its row count."""
        estimator = estimator or forest()
        # Deterministic partitioning and ordering keep the result reproducible on any cluster.
        num_partitions = min(
            math.ceil(encoding.flags.vector_count / _VECTORS_PER_TASK),
            _MAX_FITTING_TASKS,
        )
        merged_cells = (
            encoding.flags.indexed(cells)
            .repartition(num_partitions, *VECTOR_KEY)
            .groupBy(*VECTOR_KEY, "label")
            .agg(F.sum("row_count").alias("row_count"))
            .sortWithinPartitions(*VECTOR_KEY, "label")
        )
        num_examples = least(
            "row_count", lit(get_max_examples_per_cell(estimator))
        ).cast("int")
        weight = explode(
            array_repeat(col("row_count") / num_examples, num_examples)
        ).alias("weight")
        examples = encoding.with_features(merged_cells).select(
            "features", label_with_class_metadata(), weight
        )
        with cached(examples):
            classifier = estimator.fit(examples, {estimator.weightCol: "weight"})
        return PopularityModel(encoding, classifier, cells)

    def save(self, folder: str) -> SavedModel:
        """Write the classifier, its encoding and a prediction lookup table to a new folder.

        The lookup table covers every hour for each (event type, country) pair seen in training.
        """
        spark = self._cells.sparkSession
        filesystem.write_json(spark, f"{folder}/encoding.json", asdict(self.encoding))
        observed_pairs = (
            self.encoding.flags.indexed(self._cells).select(*VECTOR_KEY[1:]).distinct()
        )
        predictions = self._classified(expand_by_hour(observed_pairs))
        run_concurrently(
            spark,
            [
                lambda: self.classifier.save(f"{folder}/classifier"),
                lambda: predictions.write.parquet(f"{folder}/answers"),
            ],
        )
        return SavedModel(spark, folder)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_class`` and ``probabilities`` by running the classifier on each row."""
        return self._classified(self.encoding.flags.indexed(rows)).drop(*VECTOR_KEY[1:])

    def score(self, rows: DataFrame) -> DataFrame:
        """Return the same result as ``predict``, optimized for large tables.

        Each distinct feature vector is scored once and the predictions are joined back, so
        ``rows`` is scanned more than once.
        """
        indexed = self.encoding.flags.indexed(rows)
        predictions, num_predictions = self._answers(
            indexed.select(*VECTOR_KEY).distinct()
        )
        if num_predictions <= MAX_BROADCAST_ROWS:
            scored = indexed.join(broadcast(predictions), VECTOR_KEY)
        else:
            scored = salted_join(indexed, predictions, VECTOR_KEY)
        return scored.select(*rows.columns, "predicted_class", "probabilities")

    def confusion(self, cells: DataFrame, *group_cols: str) -> DataFrame:
        """Compute confusion matrix counts, weighting each cell by its row count."""
        grouped = self.predict(cells).groupBy(*group_cols, "label", "predicted_class")
        return grouped.agg(F.sum("row_count").alias("pair_count"))

    def _answers(self, vectors: DataFrame) -> tuple[DataFrame, int]:
        return self._classified(vectors), vectors.count()

    def _classified(self, indexed: DataFrame) -> DataFrame:
        predictions = self.classifier.transform(self.encoding.with_features(indexed))
        return predictions.select(
            *indexed.columns,
            col("prediction").cast("int").alias("predicted_class"),
            vector_to_array(col("probability")).alias("probabilities"),
        )


class SavedModel(PopularityModel):
    """A persisted random forest. Trees load only when the saved predictions are insufficient."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.encoding = FeatureEncoding.from_dict(
            filesystem.read_json(spark, f"{folder}/encoding.json")
        )

    @cached_property
    def classifier(self) -> ProbabilisticClassificationModel:
        """The saved random forest, loaded on first access."""
        return load_forest(f"{self.folder}/classifier")

    @cached_property
    def answers(self) -> DataFrame:
        """The prediction lookup table, precomputed when the model was saved."""
        return self.spark.read.schema(_PREDICTION_LOOKUP_SCHEMA).parquet(
            f"{self.folder}/answers"
        )

    def save(self, folder: str) -> SavedModel:
        """Copy the model into a new folder."""
        filesystem.copy(self.spark, self.folder, folder)
        return SavedModel(self.spark, folder)

    def reload(self) -> SavedModel:
        """Load the classifier, verify that it reproduces every saved prediction, and return self."""
        recomputed = self._classified(self.answers.select(*VECTOR_KEY))
        if not recomputed.join(
            self.answers, [*VECTOR_KEY, "predicted_class"], "left_anti"
        ).isEmpty():
            raise RuntimeError(
                f"The trees in {self.folder} do not predict as when fitted."
            )
        return self

    def _answers(self, vectors: DataFrame) -> tuple[DataFrame, int]:
        if "classifier" in vars(self):
            return super()._answers(vectors)
        unmatched_vectors = vectors.join(self.answers, VECTOR_KEY, "left_anti")
        if (
            self._answer_count == self.encoding.flags.vector_count
            or unmatched_vectors.isEmpty()
        ):
            return self.answers, self._answer_count
        return super()._answers(vectors)

    @cached_property
    def _answer_count(self) -> int:
        return self.answers.count()
