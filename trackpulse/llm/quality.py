"""Document quality filters with adaptive thresholds per language and source.

Metrics are computed once per document. A DDSketch (Masson, Rim and Lee, 2019) summarises each
signal per language and source as counts in logarithmic buckets. Sketches can be summed across
sources, languages or loads, and do not depend on partitioning. A document is rejected if a signal
falls far outside its own group's interquartile range, so code is not penalised for symbols, nor
German for long words. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    map_from_entries,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from trackpulse.llm.rows import unpack_row
from trackpulse.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SCOPES = ["source", "language", "corpus"]
_QUARTILES = (0.25, 0.5, 0.75)
_TAIL_QUANTILES = (0.01, 0.99)
# Maps each denominator column to its signal name in the sketches.
_SIZE_METRICS = {"n_words": "length", "n_lines": "lines"}


@dataclass(frozen=True)
class QualitySignal:
    """A quality metric defined as the ratio of two count columns, ``count`` / ``per``.

    Its spread within a group is the interquartile range (IQR). If the IQR is zero, because most
    documents share a value or are duplicates, half the range from the 1st to the 99th percentile is
    used instead. Low-quality documents would dominate those percentiles, so they exclude values more
    than ``tail_limit`` from the median. Counts are discrete, so the spread is at least
    ``least_count`` divided by the group's median document size.
    """

    name: str
    count: str
    per: str
    least_count: float
    tail_limit: float
    may_be_too_low: bool = False

    def value(self) -> Column:
        """Compute the ratio from a document's metrics; null if the document has no words."""
        return try_divide(self.count, self.per)


SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 1, 1.2, may_be_too_low=True),
    QualitySignal("symbol_share", "n_symbols", "n_words", 1, 0.06),
    QualitySignal("dup_line_share", "n_dup_lines", "n_lines", 0.5, 0.36),
    QualitySignal("repeat_share", "n_repeat_words", "n_words", WINDOW_WORDS, 0.18),
)


@dataclass(frozen=True)
class OutlierConfig:
    """Settings for outlier thresholds.

    A signal may fall up to ``reach`` times its spread beyond either quartile. Ratios are noisier in
    short texts, so below the group's median length the margin is scaled by sqrt(median / length),
    capped at ``max_widening``. A source with fewer than ``min_documents`` falls back to its
    language's statistics, and a language with too few falls back to the corpus. ``accuracy`` is the
    maximum relative error of the quantiles, and the spread is widened to allow for it.
    """

    reach: float = 3.0
    min_documents: int = 50
    accuracy: float = 0.01
    max_widening: float = 3.0


def evaluate_quality(
    docs: DataFrame,
    config: OutlierConfig = OutlierConfig(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``outliers`` (the failing signal names).

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty
    text) or too many words in repeated n-grams. Such texts are excluded when fitting thresholds. A
    null ``lang`` or ``source`` is a regular grouping value, duplicate rows are each counted, and
    thresholds are inclusive. ``carry`` lists the passthrough columns; added columns overwrite any
    with the same name.
    """
    added_columns = [*COUNT_COLUMNS, "base_failed", "kept", "outliers"]
    return unpack_row(
        _fit_and_apply_thresholds(compute_metrics(docs, carry), config),
        **{name: col(name) for name in added_columns},
    )


def drop_low_quality(
    docs: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    return unpack_row(
        _fit_and_apply_thresholds(compute_metrics(docs), config).filter("kept")
    )


def compute_metrics(docs: DataFrame, carry: Sequence[str] = ("*",)) -> DataFrame:
    """Compute each document's ``group``, counts and ``base_failed``; pack ``carry`` into ``row``."""
    text = coalesce("text", lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts_df = docs.select(
        struct(*carry).alias("row"),
        struct("lang", "source").alias("group"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _once(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_counts).alias(
            "words"
        ),
        _once(lines, _line_counts).alias("lines"),
    ).select("row", "group", "n_symbols", "words.*", "lines.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def build_quantile_sketches(
    metrics_df: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Count documents per ``group``, ``signal`` and bucket, keyed by its representative ``value``.

    A sketch has a few hundred buckets regardless of the document count, and can be persisted.
    """
    gamma = (1 + config.accuracy) / (1 - config.accuracy)

    def assign_bucket(name: str, value: Column) -> Column:
        bucket_value = (1 - config.accuracy) * F.pow(gamma, ceil(log(gamma, value)))
        return struct(
            lit(name).alias("signal"), zeroifnull(bucket_value).alias("value")
        )

    buckets = [
        assign_bucket(name, col(size_column))
        for size_column, name in _SIZE_METRICS.items()
    ]
    buckets += [assign_bucket(signal.name, signal.value()) for signal in SIGNALS]
    return (
        metrics_df.filter(~col("base_failed"))
        .select("group", inline(array(*buckets)))
        .groupBy("group", "signal", "value")
        .count()
    )


def compute_thresholds(
    sketches: DataFrame, config: OutlierConfig = OutlierConfig()
) -> DataFrame:
    """Return each ``group``'s reference ``quartiles`` and ``tails``, and the ``scope`` they cover.

    ``sketches`` may be a union of sketches from several loads.
    """
    scoped_df = sketches.select("*", posexplode(lit(_SCOPES)).alias("level", "scope"))
    scoped_df = scoped_df.withColumn(
        "pool",
        struct(
            "level",
            when(col("scope") != "corpus", col("group.lang")).alias("lang"),
            when(col("scope") == "source", col("group.source")).alias("source"),
        ),
    )
    merged_sketches = scoped_df.groupBy("pool", "signal", "value").agg(
        F.sum("count").alias("count")
    )
    scope_stats = struct("scope", "documents", "quartiles", "tails")
    return (
        scoped_df.select("group", "level", "scope", "pool")
        .distinct()
        .join(materialize(_compute_quantiles(merged_sketches)), "pool")
        .filter((col("documents") >= config.min_documents) | (col("scope") == "corpus"))
        .groupBy("group")
        .agg(min_by(scope_stats, "level").alias("narrowest"))
        .select("group", "narrowest.*")
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds_df: DataFrame,
    config: OutlierConfig = OutlierConfig(),
) -> DataFrame:
    """Add ``outliers`` and ``kept``. Only the base rules apply to groups without thresholds.

    The thresholds are materialized first so that Spark knows their size and can either broadcast
    them or split the skewed partitions of a hot source.
    """
    length_ratio = try_divide(col("quartiles.length")[1], "n_words")
    margin_scale = least(
        sqrt(greatest(length_ratio, lit(1.0))), lit(config.max_widening)
    )

    def compute_padded_range(low: Column, high: Column) -> Column:
        return high * (1 + config.accuracy) - low * (1 - config.accuracy)

    def flag_outlier(signal: QualitySignal) -> Column:
        q1, q3 = (col("quartiles")[signal.name][i] for i in (0, 2))
        tails = col("tails")[signal.name]
        spread = when(q3 > q1, compute_padded_range(q1, q3)).otherwise(
            compute_padded_range(tails[0], tails[1]) / 2
        )
        min_spread = try_divide(
            lit(signal.least_count), col("quartiles")[_SIZE_METRICS[signal.per]][1]
        )
        margin = config.reach * margin_scale * greatest(spread, min_spread)
        is_too_low = lit(signal.may_be_too_low) & (signal.value() < q1 - margin)
        return when(is_too_low | (signal.value() > q3 + margin), signal.name)

    return (
        metrics_df.join(
            materialize(thresholds_df.select("group", "quartiles", "tails")),
            "group",
            "left",
        )
        .withColumn("outliers", array_compact(array(*map(flag_outlier, SIGNALS))))
        .withColumn("kept", ~col("base_failed") & (size("outliers") == 0))
        .drop("quartiles", "tails")
    )


def _fit_and_apply_thresholds(
    metrics_df: DataFrame, config: OutlierConfig
) -> DataFrame:
    metrics_df = materialize(metrics_df)
    return apply_thresholds(
        metrics_df,
        compute_thresholds(build_quantile_sketches(metrics_df, config), config),
        config,
    )


def _compute_quantiles(merged_sketches: DataFrame) -> DataFrame:
    """Return each ``pool``'s document count and its ``quartiles`` and ``tails``, keyed by signal."""

    def estimate_quantile(
        buckets_column: str, total_column: str, quantile: float
    ) -> Column:
        def accumulate_to_rank(acc: Column, bucket: Column) -> Column:
            next_acc = bucket.withField("count", acc["count"] + bucket["count"])
            return when(
                acc["count"] < quantile * col(total_column), next_acc
            ).otherwise(acc)

        initial = expr("cast(struct(0, 0) as struct<value: double, count: bigint>)")
        return aggregate(buckets_column, initial, accumulate_to_rank)["value"]

    def build_quantile_map(
        buckets_column: str, total_column: str, quantiles: Sequence[float]
    ) -> Column:
        values = array(
            *(
                estimate_quantile(buckets_column, total_column, quantile)
                for quantile in quantiles
            )
        )
        return map_from_entries(collect_list(struct("signal", values)))

    def is_within_tail_limit(bucket: Column) -> Column:
        tail_limits = [
            when(col("signal") == signal.name, signal.tail_limit) for signal in SIGNALS
        ]
        return F.abs(bucket["value"] - col("median")) <= coalesce(
            *tail_limits, lit(float("inf"))
        )

    buckets = sort_array(collect_list(struct("value", "count"))).alias("buckets")
    n_inliers = aggregate("near.count", lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        merged_sketches.groupBy("pool", "signal")
        .agg(buckets, F.sum("count").alias("documents"))
        .withColumn("median", estimate_quantile("buckets", "documents", 0.5))
        .withColumn("near", F.filter("buckets", is_within_tail_limit))
        .withColumn("n_near", n_inliers)
        .groupBy("pool", "documents")
        .agg(
            build_quantile_map("buckets", "documents", _QUARTILES).alias("quartiles"),
            build_quantile_map("near", "n_near", _TAIL_QUANTILES).alias("tails"),
        )
    )


def _once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(array(value), lambda x: func(x))[0]


def _word_counts(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: xxhash64(F.slice(words, start, WINDOW_WORDS))
    )
    n_repeat_words = when(
        size(words) > WINDOW_WORDS, _once(windows, _count_repeated_words)
    )
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        coalesce(n_repeat_words, lit(0)).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, given the n-gram hashes; null if none repeat."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            prev_window = get(sorted_windows, i - 1)
            next_window = get(sorted_windows, i + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_non_overlapping_words),
            lit(0),
            lambda acc, x: acc + x,
        )

    indexed_windows = transform(
        windows, lambda x, i: struct(x.alias("hash"), i.alias("start"))
    )
    duplicate_starts = _once(sort_array(indexed_windows), find_duplicate_starts)
    return when(
        size(array_distinct(windows)) < size(windows),
        _once(duplicate_starts, count_covered_words),
    )


def _line_counts(lines: Column) -> Column:
    return struct(
        size(lines).cast("long").alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
