"""Experiments for interpreting the popularity model and comparing alternative configurations.

Each experiment scans the events only to compute cell counts, which all fitting and scoring use.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    ProbabilisticClassifier,
)
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from trackpulse.functions.levels import LEVELS, level_name
from trackpulse.functions.times import utc_date
from trackpulse.model import metrics
from trackpulse.model.classifier import PopularityModel
from trackpulse.model.dataset import SEED, Dataset
from trackpulse.model.encoding import (
    FeatureEncoding,
    OneHotCategories,
    compute_input_frequencies,
    build_input_grid,
)
from trackpulse.model.extract import (
    TRAINING_LOOKBACK,
    INPUT_COLUMNS,
    count_cells,
    compute_majority_labels,
    merge_cells,
    build_training_extract,
)
from trackpulse.model.forest import MAX_DEPTH, forest
from trackpulse.operators.ranking import with_rank
from trackpulse.operators.splitting import assign_folds
from trackpulse.session import materialize, run_concurrently
from trackpulse.sources.inputs import create_small_dataframe


def predict_probability_grid(model: PopularityModel, data: Dataset) -> DataFrame:
    """Predict class probabilities for every hour and each event type and country in ``data``."""
    observed_counts = data.cells.groupBy(*INPUT_COLUMNS).agg(
        F.sum("row_count").alias("extract_rows")
    )
    grid = (
        _build_dataset_grid(data)
        .join(observed_counts, list(INPUT_COLUMNS), "left")
        .fillna(0, ["extract_rows"])
    )
    return model.score(grid).select(
        *INPUT_COLUMNS,
        "extract_rows",
        *[col("probabilities")[i].alias(f"p_{name}") for i, name in enumerate(LEVELS)],
        level_name(col("predicted_class")).alias("prediction"),
    )


def compute_permutation_importance(model: PopularityModel, data: Dataset) -> DataFrame:
    """Compute the drop in test accuracy when each input column is permuted across the test rows.

    A random permutation assigns each value with probability equal to its relative frequency.
    Weighting predictions by that probability gives the exact mean over all permutations, with no
    sampling noise.
    """
    predictions = model.score(_build_dataset_grid(data)).select(
        *INPUT_COLUMNS, col("predicted_class").alias("label")
    )
    test = data.test_cells
    num_correct = (
        test.join(predictions, [*INPUT_COLUMNS, "label"])
        .agg(F.sum("row_count"))
        .first()[0]
        or 0
    )

    def compute_permuted_accuracy(input_col: str) -> DataFrame:
        join_keys = [name for name in INPUT_COLUMNS if name != input_col] + ["label"]
        value_probs = test.groupBy(input_col).agg(
            (F.sum("row_count") / data.n_test).alias("chance")
        )
        label_probs = (
            predictions.join(value_probs, input_col)
            .groupBy(*join_keys)
            .agg(F.sum("chance").alias("chance"))
        )
        expected_correct = coalesce(F.sum(col("row_count") * col("chance")), lit(0.0))
        return test.join(label_probs, join_keys).agg(
            lit(input_col).alias("input_name"),
            lit(data.n_test).cast("bigint").alias("n_test"),
            lit(num_correct / data.n_test).alias("test_accuracy"),
            (expected_correct / data.n_test).alias("shuffled_accuracy"),
        )

    results = reduce(
        DataFrame.unionByName, map(compute_permuted_accuracy, INPUT_COLUMNS)
    )
    results = results.withColumn(
        "importance", col("test_accuracy") - col("shuffled_accuracy")
    )
    return with_rank(results, [desc("importance"), "input_name"])


def cross_validate(
    data: Dataset,
    model_folder: str,
    tree_counts: Sequence[int] = (50, 200),
    depths: Sequence[int] = (5, 10, 15),
    folds: int = 3,
) -> DataFrame:
    """Cross-validate tree counts and depths on the training set, then refit and save the best."""
    spark = data.rows.sparkSession
    train = materialize(data.rows.filter("split = 'train'").drop("split"))
    cells = materialize(
        count_cells(assign_folds(train, "event_id", folds, SEED), "fold")
    )

    def evaluate_fold(tree_count: int, depth: int, validation_fold: int) -> Row:
        is_validation = col("fold") == validation_fold
        estimator = forest(tree_count, depth)
        return _fit_and_score(
            cells.filter(~is_validation),
            cells.filter(is_validation),
            data.encoding,
            estimator,
        )

    # Start the largest forests first to avoid stragglers.
    trials = sorted(product(tree_counts, depths, range(folds)), reverse=True)
    results = dict(
        zip(
            trials,
            run_concurrently(
                spark, [partial(evaluate_fold, *trial) for trial in trials]
            ),
        )
    )
    mean_scores = {
        params: [
            fmean(results[(*params, fold)][metric] for fold in range(folds))
            for metric in ("accuracy", "macro_f1")
        ]
        for params in product(tree_counts, depths)
    }
    best_params = min(mean_scores, key=lambda params: (-mean_scores[params][1], params))
    PopularityModel.fit(data.train_cells, data.encoding, forest(*best_params)).save(
        model_folder
    )
    return create_small_dataframe(
        spark,
        [
            (*params, data.n_train, *scores, params == best_params)
            for params, scores in mean_scores.items()
        ],
        "tree_count int, max_depth int, n_train bigint, mean_accuracy double, "
        "mean_macro_f1 double, is_best boolean",
    )


def compare_families(data: Dataset) -> DataFrame:
    """Compare test metrics of majority-class, logistic, decision tree and random forest models."""
    evaluate_estimator = partial(
        _fit_and_score, data.train_cells, data.test_cells, data.encoding
    )
    families = {
        "majority": partial(_score_majority_baseline, data),
        "logistic": partial(
            evaluate_estimator,
            LogisticRegression(family="multinomial", regParam=1e-4, tol=1e-4),
        ),
        "tree": partial(
            evaluate_estimator, DecisionTreeClassifier(maxDepth=MAX_DEPTH, seed=SEED)
        ),
        "forest": partial(evaluate_estimator, forest()),
    }
    spark = data.rows.sparkSession
    results = run_concurrently(spark, families.values())
    return create_small_dataframe(
        spark,
        [
            (
                family,
                data.n_train,
                data.n_test,
                result.accuracy,
                result.macro_f1,
                result.decision,
            )
            for family, result in zip(families, results)
        ],
        "model_family string, n_train bigint, n_test bigint, accuracy double, macro_f1 double, "
        "decision string",
    )


def backtest(
    events: DataFrame, months: Sequence[date], history: timedelta = TRAINING_LOOKBACK
) -> DataFrame:
    """For each month, train on events ingested before it and evaluate on those ingested during it.

    Months with no training rows or no test rows are skipped. The baseline predicts the majority
    training label for each input combination.
    """
    spark = events.sparkSession
    extract = build_training_extract(
        events, datetime.combine(min(months), time()), history
    )
    cells = materialize(count_cells(extract, utc_date(col("ingested_at")).alias("day")))

    def get_cells_between(start: date, end: date) -> DataFrame:
        return merge_cells(cells.filter((col("day") >= start) & (col("day") < end)))

    def evaluate_month(month: date) -> tuple | None:
        train = get_cells_between(month - history, month)
        test = get_cells_between(month, (month + timedelta(days=31)).replace(day=1))
        frequencies = compute_input_frequencies(train)
        hour_counts = frequencies["hour_of_day"]
        if not hour_counts or test.isEmpty():
            return None
        encoding = FeatureEncoding.fit(
            OneHotCategories.for_values(frequencies), hour_counts
        )
        result = _fit_and_score(train, test, encoding, forest())
        test_with_majority = test.join(
            compute_majority_labels(train), list(INPUT_COLUMNS), "left"
        )
        baseline = _score_predictions(
            test_with_majority.withColumn(
                "predicted_class", coalesce("majority_label", lit(0))
            )
        )
        return (
            month,
            sum(hour_counts.values()),
            result.pair_count,
            baseline.accuracy,
            result.accuracy,
            result.macro_f1,
        )

    results = run_concurrently(
        spark, [partial(evaluate_month, month) for month in months]
    )
    return create_small_dataframe(
        spark,
        [result for result in results if result],
        "month_start date, n_train bigint, n_test bigint, baseline_accuracy double, "
        "accuracy double, macro_f1 double",
    )


def _build_dataset_grid(data: Dataset) -> DataFrame:
    frequencies = data.frequencies
    return build_input_grid(
        data.rows.sparkSession,
        list(frequencies["event_type"]),
        list(frequencies["country"]),
    )


def _fit_and_score(
    train: DataFrame,
    test: DataFrame,
    encoding: FeatureEncoding,
    estimator: ProbabilisticClassifier,
) -> Row:
    return metrics.scores(
        PopularityModel.fit(train, encoding, estimator).confusion(test)
    ).first()


def _score_majority_baseline(data: Dataset) -> Row:
    label_counts = data.train_cells.groupBy("label").agg(
        F.sum("row_count").alias("rows")
    )
    majority_label = label_counts.orderBy(desc("rows"), "label").first().label
    return _score_predictions(
        data.test_cells.withColumn("predicted_class", lit(majority_label))
    )


def _score_predictions(cells: DataFrame) -> Row:
    return metrics.scores(cells.withColumnRenamed("row_count", "pair_count")).first()
