"""Model registry: stores training run artifacts and tracks each version's serving periods."""

from __future__ import annotations

import uuid
from dataclasses import asdict
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct

from trackpulse.functions.times import as_utc, to_epoch
from trackpulse.model.classifier import SavedModel
from trackpulse.model.encoding import OneHotCategories
from trackpulse.model.metrics import passes_gate
from trackpulse.session import cached
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import METRICS
from trackpulse.sources.tables import (
    AppendTable,
    BestEffortSink,
    Sink,
    escape_path_segment,
)

PROMOTIONS_SCHEMA = "serving_from timestamp, model_version string, promoted_by string"
PROMOTED_BY_GATE = "gate"
PROMOTED_MANUALLY = "manual"

# Errors raised for missing files, a malformed encoding or trees that return wrong predictions.
_MODEL_LOAD_ERRORS = (
    Py4JJavaError,
    PySparkException,
    KeyError,
    TypeError,
    ValueError,
    RuntimeError,
)


class Registry:
    """File-based registry holding run artifacts, the metrics table and the promotion log.

    A model's version is the ID of the run that trained it. Once the feature set is pinned, all runs
    train on it and models with different features cannot be promoted. Runs also write their metrics
    to ``warehouse``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metrics_path: str | None = None,
        warehouse: Sink | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.metrics = AppendTable(spark, metrics_path or f"{folder}/metrics", METRICS)
        self.promotions = AppendTable(spark, f"{folder}/promotions", PROMOTIONS_SCHEMA)
        self.warehouse = warehouse

    def run_folder(self, run_id: str) -> str:
        """Return the folder containing a run's datasets, model and report."""
        return f"{self.folder}/runs/run={escape_path_segment(run_id)}"

    def model_folder(self, version: str) -> str:
        """Return the folder containing the saved model for ``version``."""
        return f"{self.run_folder(version)}/model"

    def run_count(self) -> int:
        """Return the number of completed runs and imported models."""
        return len(filesystem.subfolders(self.spark, f"{self.folder}/runs"))

    def model(self, version: str | None = None) -> SavedModel:
        """Return the model for ``version``, defaulting to the serving version."""
        version = version or self.serving_version()
        if version is None:
            raise ValueError(f"No model has been deployed in {self.folder}.")
        if not filesystem.exists(self.spark, self.model_folder(version)):
            raise ValueError(
                f"There is no saved model of version {version} in {self.folder}."
            )
        return SavedModel(self.spark, self.model_folder(version))

    def take_in(self, model_folder: str, version: str) -> None:
        """Validate an externally saved model and import it so that it can be deployed.

        Raises ``ValueError`` without modifying the registry if the version already exists, or if
        the model is missing, corrupt or does not match the pinned feature set.
        """
        if filesystem.exists(self.spark, self.model_folder(version)):
            raise ValueError(f"{self.folder} has a version {version} already.")
        try:
            model = SavedModel(self.spark, model_folder).reload()
        except _MODEL_LOAD_ERRORS as error:
            raise ValueError(f"There is no usable model in {model_folder}.") from error
        self._require(model.encoding.flags)
        model.save(self.model_folder(version))

    def fixed_flags(self) -> OneHotCategories | None:
        """Return the pinned feature set required of promoted models, or ``None`` if unset."""
        if not filesystem.exists(self.spark, f"{self.folder}/features"):
            return None
        return OneHotCategories(
            **filesystem.read_json(self.spark, f"{self.folder}/features/flags.json")
        )

    def fix_flags(self, categories: OneHotCategories) -> None:
        """Pin the feature set permanently. Raises ``ValueError`` if a different one is pinned."""
        if self.fixed_flags() is None:
            with filesystem.staged(
                self.spark, f"{self.folder}/features"
            ) as staging_folder:
                filesystem.write_json(
                    self.spark, f"{staging_folder}/flags.json", asdict(categories)
                )
        self._require(categories)

    def record(self, promotions_df: DataFrame) -> None:
        """Append promotions to the log, skipping any that are already recorded."""
        with cached(promotions_df.subtract(self.promotions.read())) as new_promotions:
            if new_promotions.count():
                self.promotions.append(
                    new_promotions.hint("rebalance"), uuid.uuid4().hex
                )

    def deploy(
        self, version: str, serving_from: datetime, promoted_by: str = PROMOTED_MANUALLY
    ) -> None:
        """Route all traffic to ``version`` from ``serving_from``. Checks features, not scores."""
        self._require(self.model(version).encoding.flags)
        self.record(
            create_small_dataframe(
                self.spark,
                [(as_utc(serving_from), version, promoted_by)],
                PROMOTIONS_SCHEMA,
            )
        )

    def periods(self) -> DataFrame:
        """Return the serving periods for the promotion log (see ``build_serving_periods``)."""
        return build_serving_periods(self.promotions.read())

    def serving_version(self) -> str | None:
        """Return the most recently promoted version, if any."""
        current_period = self.periods().filter("is_current").first()
        return current_period.model_version if current_period else None

    def _require(self, categories: OneHotCategories) -> None:
        if (pinned_categories := self.fixed_flags()) not in (None, categories):
            raise ValueError(
                f"{self.folder} serves only models of {pinned_categories.feature_names}."
            )


def promotions(metrics_df: DataFrame, deployments: DataFrame) -> DataFrame:
    """Return the union of runs that passed the quality gate and manual deployments."""
    passing_runs = metrics_df.filter(
        passes_gate(col("accuracy"), col("f1_score"))
    ).filter("run_time is not null and model_version is not null")
    gate_promotions = passing_runs.select(
        "run_time", "model_version", lit(PROMOTED_BY_GATE)
    )
    manual_promotions = deployments.select(
        "deployed_at", "model_version", lit(PROMOTED_MANUALLY)
    )
    return gate_promotions.union(manual_promotions).toDF(
        "serving_from", "model_version", "promoted_by"
    )


def build_serving_periods(promotions_df: DataFrame) -> DataFrame:
    """Build contiguous serving periods, each running from one promotion to the next.

    Timestamp ties go to manual promotions, then to the highest version. Sorting in a single
    partition is safe because there are only a few promotions a day, regardless of event volume.
    """
    priority = struct(
        col("promoted_by") == PROMOTED_MANUALLY, "model_version", "promoted_by"
    )
    serving_until = lead("serving_from").over(Window.orderBy("serving_from"))
    return (
        promotions_df.groupBy("serving_from")
        .agg(F.max(priority).alias("winner"))
        .select(
            "serving_from",
            serving_until.alias("serving_until"),
            "winner.model_version",
            "winner.promoted_by",
        )
        .withColumn("is_current", col("serving_until").isNull())
    )


def with_epoch_bounds(periods: DataFrame) -> DataFrame:
    """Add the ``from_epoch`` and ``until_epoch`` columns required by ``join_periods``."""
    return periods.withColumns(
        {
            "from_epoch": to_epoch(col("serving_from")),
            "until_epoch": to_epoch(col("serving_until")),
        }
    )


def log_metrics(
    run_scores: DataFrame, sink: Sink, run_time: datetime, load: str
) -> None:
    """Append each run's ``accuracy`` and ``macro_f1``. Write failures are logged, not raised."""
    metrics_df = run_scores.select(
        "run_id",
        lit(as_utc(run_time)).alias("run_time"),
        "accuracy",
        col("macro_f1").alias("f1_score"),
        col("run_id").alias("model_version"),
    )
    BestEffortSink(sink, "metrics table").append(metrics_df, load)
