"""Classification metrics and the quality gate.

Metrics are computed from *confusion counts*: ``label``, ``predicted_class`` and ``pair_count``,
plus the grouping columns that identify each model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from trackpulse.functions.times import is_finite

# Minimum test scores required to promote a model.
MIN_ACCURACY = 0.65
MIN_MACRO_F1 = 0.60

_CONFUSION_KEY = ("label", "predicted_class")
_SCORE_NAMES = ("precision_score", "recall_score", "f1_score")


def passes_gate(accuracy: Column, macro_f1: Column) -> Column:
    """Check that both scores are finite and meet the promotion thresholds."""
    meets_thresholds = (accuracy >= MIN_ACCURACY) & (macro_f1 >= MIN_MACRO_F1)
    return meets_thresholds & is_finite(accuracy) & is_finite(macro_f1)


def scores(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``pair_count``, ``accuracy``, ``macro_f1`` and the gate ``decision`` (yes or no).

    MLlib's ``f1`` weights classes by support, which would mask poor performance on a rare class.
    """
    scores_df = (
        _compute_class_scores(confusion, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("pair_count"),
            (F.sum("hits") / F.sum("support")).alias("accuracy"),
            avg("f1_score").alias("macro_f1"),
        )
    )
    passed = passes_gate(col("accuracy"), col("macro_f1"))
    return scores_df.withColumn("decision", when(passed, "yes").otherwise("no"))


def build_classification_report(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Report per-class precision, recall, F1 and support, plus accuracy and macro/weighted means."""
    support = F.sum("support")

    def build_entry(name: Column, agg_func) -> Column:
        values = [agg_func(column).alias(column) for column in _SCORE_NAMES]
        return struct(name.alias("entry"), *values, support.alias("support_count"))

    summary_entries = array(
        build_entry(lit("accuracy"), lambda _: F.sum("hits") / support),
        build_entry(lit("macro avg"), avg),
        build_entry(
            lit("weighted avg"),
            lambda name: F.sum(col(name) * col("support")) / support,
        ),
    )
    class_entries = array(build_entry(col("class_id").cast("string"), avg))
    return (
        _compute_class_scores(confusion, *group_cols)
        .groupingSets(
            [[*group_cols, "class_id"], [*group_cols]], *group_cols, "class_id"
        )
        .agg(
            when(col("class_id").isNull(), summary_entries)
            .otherwise(class_entries)
            .alias("entries")
        )
        .select(*group_cols, inline("entries"))
    )


def build_dense_confusion_matrix(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Build each model's square, zero-filled confusion matrix with row-normalized shares."""
    observed_cells = collect_list(struct("label", "predicted_class", "pair_count"))
    classes = array_union("counted.label", "counted.predicted_class")

    def add_matching_count(acc: Column, cell: Column) -> Column:
        is_match = struct(cell["label"], cell["predicted_class"]) == struct(
            *_CONFUSION_KEY
        )
        return acc + when(is_match, cell["pair_count"]).otherwise(0)

    cells = (
        confusion.groupBy(*group_cols)
        .agg(observed_cells.alias("counted"))
        .withColumn("label", explode(classes))
        .withColumn("predicted_class", explode(classes))
        .withColumn(
            "pair_count",
            aggregate("counted", lit(0).cast("bigint"), add_matching_count),
        )
        .drop("counted")
    )
    label_total = F.sum("pair_count").over(Window.partitionBy(*group_cols, "label"))
    return cells.withColumn("label_share", _safe_divide(col("pair_count"), label_total))


def compute_bootstrap_intervals(
    confusion: DataFrame, group_col: str, n_resamples: int = 4_000, seed: int = 42
) -> DataFrame:
    """Bootstrap 95% confidence intervals for accuracy and macro F1, plus the gate pass rate.

    Sampling n pairs with replacement equals one multinomial draw over the confusion counts, so
    the cost of a resample does not depend on the number of pairs.
    """

    def bootstrap_group(key, pdf):
        pdf = pdf.sort_values(["label", "predicted_class"])
        counts = pdf["pair_count"].to_numpy()
        classes = np.union1d(pdf["label"], pdf["predicted_class"])
        label_mask = pdf["label"].to_numpy()[:, None] == classes
        prediction_mask = pdf["predicted_class"].to_numpy()[:, None] == classes
        total = counts.sum()

        draws = np.random.default_rng(seed).multinomial(
            total, counts / total, n_resamples
        )
        true_positives = draws @ (label_mask & prediction_mask)
        accuracy = true_positives.sum(axis=1) / total
        macro_f1 = (
            2
            * true_positives
            / np.maximum(draws @ label_mask + draws @ prediction_mask, 1)
        ).mean(axis=1)
        row = [
            *key,
            total,
            (counts @ (label_mask & prediction_mask)).sum() / total,
            *np.percentile(accuracy, [2.5, 97.5]),
            *np.percentile(macro_f1, [2.5, 97.5]),
            np.mean((accuracy >= MIN_ACCURACY) & (macro_f1 >= MIN_MACRO_F1)),
        ]
        return pd.DataFrame([row])

    return confusion.groupBy(group_col).applyInPandas(
        bootstrap_group,
        f"{group_col} string, pair_count bigint, accuracy double, accuracy_low double, "
        "accuracy_high double, f1_low double, f1_high double, pass_share double",
    )


def _compute_class_scores(confusion: DataFrame, *group_cols: str) -> DataFrame:
    """Compute true positives (``hits``), support and scores for each actual or predicted class."""
    matches_label = col("label") == col("class_id")
    matches_prediction = col("predicted_class") == col("class_id")

    def count_pairs(condition: Column) -> Column:
        return F.sum(when(condition, col("pair_count")).otherwise(0))

    true_positives = count_pairs(matches_label & matches_prediction)
    support = count_pairs(matches_label)
    predicted_count = count_pairs(matches_prediction)
    return (
        confusion.withColumn(
            "class_id", explode(array_distinct(array("label", "predicted_class")))
        )
        .groupBy(*group_cols, "class_id")
        .agg(
            true_positives.alias("hits"),
            support.alias("support"),
            _safe_divide(true_positives, predicted_count).alias("precision_score"),
            _safe_divide(true_positives, support).alias("recall_score"),
            _safe_divide(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
