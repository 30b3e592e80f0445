"""Dashboard panels and latest-record queries. The ``place`` column holds each row's rank."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, lit, when

from trackpulse.functions.levels import (
    DASHBOARD_LEVELS,
    FLAGGED_COUNTRIES,
    OTHER_COUNTRIES,
    country_flag_column,
    dashboard_country,
    dashboard_level,
)
from trackpulse.functions.times import EPOCH_LIMIT, as_utc, minute_start, to_epoch
from trackpulse.operators.ranking import top_n, with_rank
from trackpulse.plans.events import ingested_at, prefilter_latest_events
from trackpulse.plans.warehouse import (
    FLAT_PREDICTIONS,
    RUN_METRICS,
    TYPED_EVENTS,
    Warehouse,
    flat_predictions,
)
from trackpulse.sources.inputs import create_small_dataframe

PANELS = (
    "events_per_minute",
    "popularity_by_country",
    "popularity_distribution",
    "metrics_history",
)
LISTS = ("latest_events", "latest_predictions")


def count_predictions_by_level(predictions: DataFrame) -> DataFrame:
    """Count predictions per popularity level, ranked by descending count."""
    level = dashboard_level(col("prediction")).alias("popularity_level")
    totals = predictions.groupBy(level).agg(count("*").alias("total"))
    return with_rank(totals, [desc("total"), asc_nulls_last("popularity_level")])


def count_predictions_by_country_and_level(predictions: DataFrame) -> DataFrame:
    """Count predictions per country name and popularity level, ranked by descending count."""
    totals = predictions.groupBy(
        dashboard_country(col("features.country")).alias("country"),
        dashboard_level(col("prediction")).alias("popularity_level"),
    ).agg(count("*").alias("total"))
    return with_rank(
        totals, [desc("total"), "country", asc_nulls_last("popularity_level")]
    )


def minute_volumes(
    events: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Count events per minute of event time since ``now - lookback``, ranked newest first."""
    epoch = col("event_epoch")
    recent_events = events.filter(
        (epoch >= (as_utc(now) - lookback).timestamp()) & (epoch < EPOCH_LIMIT)
    )
    volumes = recent_events.groupBy(minute_start(epoch).alias("minute_start")).agg(
        count("*").alias("event_count")
    )
    return with_rank(volumes, [desc("minute_start")])


def compute_live_minute_volumes(
    typed_events: DataFrame, now: datetime, lookback: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute ``minute_volumes`` from the warehouse event table, pruning older date partitions.

    That table stores timestamps rounded to the nearest microsecond.
    """
    recent_events = typed_events.filter(col("day") >= (as_utc(now) - lookback).date())
    epochs = recent_events.select(to_epoch(col("event_timestamp")).alias("event_epoch"))
    return minute_volumes(epochs, now, lookback)


def get_latest_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recently ingested events; unparseable ingestion timestamps rank last."""
    candidates = prefilter_latest_events(events, limit).withColumn(
        "ingested_at", ingested_at()
    )
    return top_n(candidates, [desc("ingested_at"), "event_id"], limit).drop(
        "ingested_at"
    )


def get_latest_predictions(predictions: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most recent predictions as flattened rows."""
    order_by = [desc("prediction_timestamp"), "prediction_id"]
    return top_n(flat_predictions(predictions), order_by, limit)


def get_latest_runs(metrics: DataFrame, limit: int = 20) -> DataFrame:
    """Return the metrics of the most recent training runs."""
    sort_columns = ["run_time", "run_id", "accuracy", "f1_score", "model_version"]
    return top_n(metrics, [desc(name) for name in sort_columns], limit)


@dataclass(frozen=True)
class Dashboard:
    """Queries for ``PANELS`` and ``LISTS`` as of ``now``, using only the three warehouse tables."""

    warehouse: Warehouse
    now: datetime

    def panels(self) -> DataFrame:
        """Union all four panels, filling the columns that a panel lacks with nulls."""
        panel_dfs = [
            getattr(self, name)().withColumn("panel", lit(name)) for name in PANELS
        ]
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs
        )
        return combined.select(
            "panel", "place", *combined.drop("panel", "place").columns
        )

    def events_per_minute(self) -> DataFrame:
        """Count events per minute over the last hour, ranked newest first."""
        return compute_live_minute_volumes(self.warehouse.table(TYPED_EVENTS), self.now)

    def popularity_distribution(self) -> DataFrame:
        """Count predictions per level, including zero counts, ranked by descending count."""
        totals = (
            self._totals()
            .groupBy("popularity_level")
            .agg(F.sum("total").alias("total"))
        )
        return with_rank(totals, [desc("total"), asc_nulls_last("popularity_level")])

    def popularity_by_country(self) -> DataFrame:
        """Count predictions for every country name and level, ranked by descending count."""
        order_by = [desc("total"), "country", asc_nulls_last("popularity_level")]
        return with_rank(self._totals(), order_by)

    def metrics_history(self) -> DataFrame:
        """Return the metrics of the most recent training runs."""
        return get_latest_runs(self.warehouse.table(RUN_METRICS).drop("day"))

    def latest_events(self, limit: int = 50) -> DataFrame:
        """Return the most recently ingested events."""
        events = self.warehouse.table(TYPED_EVENTS).drop("day")
        return top_n(events, [desc("ingestion_timestamp"), "event_id"], limit)

    def latest_predictions(self, limit: int = 50) -> DataFrame:
        """Return the most recent predictions."""
        predictions = self.warehouse.table(FLAT_PREDICTIONS).drop("day")
        return top_n(
            predictions, [desc("prediction_timestamp"), "prediction_id"], limit
        )

    def _totals(self) -> DataFrame:
        country_exprs = [
            when(col(country_flag_column(code)), name)
            for code, name in FLAGGED_COUNTRIES.items()
        ]
        prediction_rows = self.warehouse.table(FLAT_PREDICTIONS).select(
            coalesce(*country_exprs, lit(OTHER_COUNTRIES)), "popularity_level", lit(1)
        )
        zero_counts = create_small_dataframe(
            self.warehouse.spark,
            product(
                [*FLAGGED_COUNTRIES.values(), OTHER_COUNTRIES],
                DASHBOARD_LEVELS.values(),
                [0],
            ),
            "country string, popularity_level string, total bigint",
        )
        grouped = zero_counts.union(prediction_rows).groupBy(
            "country", "popularity_level"
        )
        return grouped.agg(F.sum("total").alias("total"))
