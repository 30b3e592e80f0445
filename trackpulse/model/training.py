"""Training pipeline from events to a promoted model, and the check that triggers retraining."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnan, lead, lit, struct, when

from trackpulse.functions.times import as_utc, run_stamp, to_epoch
from trackpulse.model import metrics
from trackpulse.model.classifier import PopularityModel, SavedModel
from trackpulse.model.dataset import Dataset
from trackpulse.model.encoding import OneHotCategories
from trackpulse.model.extract import (
    TRAINING_LOOKBACK,
    get_latest_rows,
    build_training_extract,
)
from trackpulse.model.forest import MAX_DEPTH, TREE_COUNT, forest
from trackpulse.model.registry import PROMOTED_BY_GATE, Registry, log_metrics
from trackpulse.operators.joins import join_periods
from trackpulse.session import materialize, run_concurrently
from trackpulse.sources import filesystem
from trackpulse.sources.inputs import create_small_dataframe
from trackpulse.sources.schemas import INPUT_TABLES

# Retrain when model accuracy falls below this threshold.
RETRAIN_ACCURACY_THRESHOLD = 0.75

RUN_RESULT_SCHEMA = (
    "run_id string, n_train bigint, n_test bigint, n_features int, train_accuracy double, "
    "test_accuracy double, macro_f1 double, decision string, outcome string"
)


@dataclass(frozen=True)
class Recipe:
    """Data selection settings and forest hyperparameters for a training run.

    ``flags`` pins the feature set for this run and all later runs in the same registry. If unset,
    the run uses the registry's pinned features, or else infers them from the data. ``max_rows``
    limits the extract to its most recent rows.
    """

    history: timedelta = TRAINING_LOOKBACK
    flags: OneHotCategories | None = None
    max_rows: int | None = None
    tree_count: int = TREE_COUNT
    max_depth: int = MAX_DEPTH


@dataclass(frozen=True)
class RunResult:
    """Dataset sizes, metrics and deployment outcome of a training run."""

    run_id: str
    n_train: int
    n_test: int
    n_features: int
    train_accuracy: float
    test_accuracy: float
    macro_f1: float
    decision: str
    outcome: str


@dataclass(frozen=True)
class RetrainCheckResult:
    """The accuracy used by a retraining check and the run it triggered, if any."""

    last_accuracy: float
    run: RunResult | None


def run_training(
    events: DataFrame,
    registry: Registry,
    run_id: str,
    now: datetime,
    recipe: Recipe = Recipe(),
) -> RunResult:
    """Prepare data, fit and evaluate a forest, log metrics, and promote it if it passes the gate.

    The run folder is committed only once complete. Rerunning a committed ``run_id`` skips training
    and only finishes the metrics logging and promotion, in case they were interrupted.
    """
    spark = registry.spark
    folder = registry.run_folder(run_id)
    if not filesystem.exists(spark, folder):
        if recipe.flags:
            registry.fix_flags(recipe.flags)
        recipe = replace(recipe, flags=registry.fixed_flags())
        with filesystem.staged(spark, folder) as staging_folder:
            result = _train_and_save(staging_folder, events, run_id, now, recipe)
            record = {**asdict(result), "run_time": as_utc(now).isoformat()}
            filesystem.write_json(spark, f"{staging_folder}/result.json", record)

    record = filesystem.read_json(spark, f"{folder}/result.json")
    run_time = datetime.fromisoformat(record.pop("run_time"))
    result = RunResult(**record)
    run_scores = create_small_dataframe(
        spark,
        [(run_id, result.test_accuracy, result.macro_f1)],
        "run_id string, accuracy double, macro_f1 double",
    )
    for sink in filter(None, [registry.metrics, registry.warehouse]):
        log_metrics(run_scores, sink, run_time, load=f"run-{run_id}")
    if result.decision == "yes":
        registry.deploy(run_id, run_time, PROMOTED_BY_GATE)
    return result


def _train_and_save(
    folder: str, events: DataFrame, run_id: str, now: datetime, recipe: Recipe
) -> RunResult:
    spark = events.sparkSession
    extract = build_training_extract(events, now, recipe.history)
    if recipe.max_rows is not None:
        extract = get_latest_rows(extract, recipe.max_rows)
    dataset = Dataset.prepare(extract, recipe.flags)

    def fit_and_save() -> None:
        estimator = forest(recipe.tree_count, recipe.max_depth)
        PopularityModel.fit(dataset.train_cells, dataset.encoding, estimator).save(
            f"{folder}/model"
        )

    run_concurrently(spark, [fit_and_save, lambda: dataset.save(folder, run_id)])

    # Evaluate the saved model, since that is the artifact that would be served.
    model = SavedModel(spark, f"{folder}/model")
    confusion = materialize(model.confusion(dataset.cells, "split"))
    report = metrics.build_classification_report(
        confusion.filter("split = 'test'"), "split"
    )
    score_rows, _ = run_concurrently(
        spark,
        [
            metrics.scores(confusion, "split").collect,
            lambda: report.write.json(f"{folder}/report"),
        ],
    )
    scores_by_split = {row["split"]: row for row in score_rows}
    train_scores = scores_by_split["train"]
    test_scores = scores_by_split["test"]
    filesystem.write_json(
        spark, f"{model.folder}/fit.json", {"train_accuracy": train_scores.accuracy}
    )
    return RunResult(
        run_id=run_id,
        n_train=dataset.n_train,
        n_test=dataset.n_test,
        n_features=len(dataset.encoding.flags.feature_names),
        train_accuracy=train_scores.accuracy,
        test_accuracy=test_scores.accuracy,
        macro_f1=test_scores.macro_f1,
        decision=test_scores.decision,
        outcome="deployed" if test_scores.decision == "yes" else "not_deployed",
    )


def get_latest_accuracy(metrics_df: DataFrame, now: datetime) -> float | None:
    """Return the accuracy of the latest scored run as of ``now``, or ``None`` if there is none."""
    return (
        _filter_scored_runs(metrics_df)
        .filter(col("run_time") <= as_utc(now))
        .agg(_latest_accuracy_expr())
        .first()[0]
    )


def decide_retraining(calls: DataFrame, accuracy: Column) -> DataFrame:
    """Decide whether each call to the retraining check triggers a run, and assign the run ID.

    A null ``accuracy`` defaults to 1.0. Only the string ``true`` (case-insensitive) forces a run.
    """
    accuracy = coalesce(accuracy, lit(1.0))
    threshold = coalesce("threshold", lit(RETRAIN_ACCURACY_THRESHOLD))
    is_forced = col("force_arg").rlike(r"(?i)^true\z").eqNullSafe(True)
    should_retrain = is_forced | ((accuracy < threshold) & ~isnan(threshold))
    return calls.select(
        "call_id",
        accuracy.alias("last_accuracy"),
        threshold.alias("threshold"),
        is_forced.alias("forced"),
        should_retrain.alias("retrain"),
        when(should_retrain, run_stamp(col("called_at"))).alias("run_id"),
    )


def decide_historical_retraining(calls: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Apply ``decide_retraining`` to each call using the latest accuracy as of the call time."""
    time_window = Window.orderBy("from_epoch")
    accuracy_periods = (
        _filter_scored_runs(metrics_df)
        .groupBy(to_epoch(col("run_time")).alias("from_epoch"))
        .agg(_latest_accuracy_expr().alias("accuracy"))
        .withColumn("until_epoch", lead("from_epoch").over(time_window))
    )
    calls_with_accuracy = join_periods(
        calls, to_epoch(col("called_at")), accuracy_periods, "left"
    )
    return decide_retraining(calls_with_accuracy, col("accuracy"))


def check_and_retrain(
    events: DataFrame,
    registry: Registry,
    now: datetime,
    threshold: float = RETRAIN_ACCURACY_THRESHOLD,
    force: str | None = None,
    recipe: Recipe = Recipe(),
) -> RetrainCheckResult:
    """Check the registry's latest accuracy and retrain if it is below ``threshold`` or if forced."""
    call_df = create_small_dataframe(
        registry.spark,
        [(0, as_utc(now), force, threshold)],
        INPUT_TABLES["retrain_calls"],
    )
    decision = decide_retraining(
        call_df, lit(get_latest_accuracy(registry.metrics.read(), now))
    ).first()
    run_result = (
        run_training(events, registry, decision.run_id, now, recipe)
        if decision.retrain
        else None
    )
    return RetrainCheckResult(decision.last_accuracy, run_result)


def _filter_scored_runs(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.filter("accuracy is not null and run_time is not null")


def _latest_accuracy_expr() -> Column:
    return F.max(struct("run_time", "run_id", "accuracy"))["accuracy"]
