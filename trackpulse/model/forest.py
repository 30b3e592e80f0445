"""Random forest classifier used by training runs."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from trackpulse.model.dataset import SEED

# Default forest hyperparameters for training runs.
TREE_COUNT = 200
MAX_DEPTH = 15

_BAGGED_EXAMPLES_PER_CELL = 4


class _LazyForestModel(RandomForestClassificationModel):
    """MLlib random forest model that creates the Python wrappers for its trees lazily.

    PySpark 4.1 creates them on every fit and load, which takes seconds for 200 trees.
    """

    trees = property(RandomForestClassificationModel.trees.func)


class _LazyForestClassifier(RandomForestClassifier):
    def _create_model(self, java_model) -> RandomForestClassificationModel:
        return _LazyForestModel(java_model)


def forest(
    tree_count: int = TREE_COUNT, max_depth: int = MAX_DEPTH
) -> RandomForestClassifier:
    """Build a random forest classifier with bootstrap sampling and feature subsampling."""
    return _LazyForestClassifier(
        numTrees=tree_count,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        seed=SEED,
        cacheNodeIds=True,
        checkpointInterval=-1,
    )


def build_majority_classifier() -> RandomForestClassifier:
    """Build a single-leaf forest that predicts the majority class and saves like any forest."""
    return forest(tree_count=1, max_depth=0).setBootstrap(False)


def get_max_examples_per_cell(estimator: Estimator) -> int:
    """Return the maximum number of weighted examples to split a cell of identical rows into.

    Bootstrapping samples examples, so a single-example cell would be out-of-bag for a third of the
    trees regardless of its weight. Once split, it is left out about as often as its rows would be.
    """
    return _BAGGED_EXAMPLES_PER_CELL if estimator.hasParam("bootstrap") else 1


def load_forest(path: str) -> RandomForestClassificationModel:
    """Load a saved random forest model from ``path``."""
    return _LazyForestModel(RandomForestClassificationModel.read()._jread.load(path))
