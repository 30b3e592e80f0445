"""The flat event, prediction and metrics tables that dashboards query by name."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, when

from trackpulse.functions.levels import (
    COUNTRY_PREFIX,
    FLAGGED_COUNTRIES,
    country_flag_column,
    dashboard_level,
)
from trackpulse.functions.times import from_epoch, hour_of_day, is_valid_epoch, utc_date
from trackpulse.plans.events import SEARCH_RESULT, ingested_at, has_valid_event_time
from trackpulse.sources import filesystem
from trackpulse.sources.schemas import METRICS
from trackpulse.sources.tables import NULL_PARTITION, DatePartitionedTable, Sink

TYPED_EVENTS = "typed_events"
FLAT_PREDICTIONS = "flat_predictions"
RUN_METRICS = "run_metrics"

_FEATURE_FIELDS = (
    "hour_of_day bigint, event_type_search_result string, country_co boolean, "
    "country_es boolean, country_mx boolean, country_us boolean"
)
TABLE_SCHEMAS = {
    TYPED_EVENTS: (
        f"event_id bigint, event_timestamp timestamp, {_FEATURE_FIELDS}, track_id string, "
        "user_id string, ingestion_timestamp timestamp"
    ),
    FLAT_PREDICTIONS: (
        f"prediction_id bigint, prediction_timestamp timestamp, {_FEATURE_FIELDS}, track_id string, "
        "popularity_level string, model_version string"
    ),
    RUN_METRICS: METRICS,
}
TIME_COLUMNS = {
    TYPED_EVENTS: "event_timestamp",
    FLAT_PREDICTIONS: "prediction_timestamp",
    RUN_METRICS: "run_time",
}


def to_warehouse_events(events: DataFrame) -> DataFrame:
    """Convert stored events to the warehouse schema: typed timestamps, hour and feature flags."""
    epoch = when(has_valid_event_time(), col("event_epoch"))
    is_search = col("event_type") == SEARCH_RESULT
    return events.select(
        "event_id",
        from_epoch(epoch).alias("event_timestamp"),
        hour_of_day(epoch).cast("bigint").alias("hour_of_day"),
        when(is_search, "1").otherwise("0").alias("event_type_search_result"),
        *_country_flags(col("country")),
        "track_id",
        lit(None).cast("string").alias("user_id"),
        ingested_at().alias("ingestion_timestamp"),
    )


def flat_predictions(predictions: DataFrame) -> DataFrame:
    """Flatten nested features into columns and map predictions to dashboard level names."""
    epoch = col("predicted_epoch")
    return predictions.select(
        "prediction_id",
        from_epoch(when(is_valid_epoch(epoch), epoch)).alias("prediction_timestamp"),
        "features.hour_of_day",
        col("features.event_type_search_result")
        .cast("string")
        .alias("event_type_search_result"),
        *_country_flags(col("features.country"), COUNTRY_PREFIX),
        "track_id",
        dashboard_level(col("prediction")).alias("popularity_level"),
        "model_version",
    )


def _country_flags(country: Column, prefix: str = "") -> list[Column]:
    return [
        country.eqNullSafe(prefix + code).alias(country_flag_column(code))
        for code in FLAGGED_COUNTRIES
    ]


@dataclass(frozen=True)
class Warehouse:
    """Manage the ``TABLE_SCHEMAS`` tables in one database of the session catalog.

    Each table is partitioned by ``day``, the UTC date of its time column. The metrics table is
    small, so its partition date is truncated to the first day of the year.
    """

    spark: SparkSession
    database: str
    location: str

    def create(self) -> None:
        """Create the database and any missing tables, leaving existing ones unchanged.

        New tables recover any partitions already at their location, such as those written by an
        earlier session with a non-persistent catalog.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._quoted()} LOCATION {self._literal()}"
        )
        for name, schema in TABLE_SCHEMAS.items():
            table = self._quoted(name)
            if self.spark.catalog.tableExists(table):
                continue
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet "
                f"PARTITIONED BY (day date) LOCATION {self._literal(name)}"
            )
            if filesystem.subfolders(self.spark, f"{self.location}/{name}"):
                self.spark.catalog.recoverPartitions(table)

    def append(self, name: str, source_df: DataFrame, load_id: str) -> None:
        """Flatten stored events, predictions or metrics and append them idempotently per load."""
        day, output_df = utc_date(col(TIME_COLUMNS[name])), source_df
        if name == RUN_METRICS:
            day = trunc(day, "year")
        else:
            output_df = (
                to_warehouse_events(source_df)
                if name == TYPED_EVENTS
                else flat_predictions(source_df)
            )
        table = DatePartitionedTable(
            self.spark, f"{self.location}/{name}", TABLE_SCHEMAS[name], day
        )
        partition_dates = [
            folder.removeprefix("day=") for folder in table.append(output_df, load_id)
        ]
        date_literals = [
            "null" if day == NULL_PARTITION else f"'{day}'" for day in partition_dates
        ]
        if partition_specs := " ".join(
            f"PARTITION (day = {value})" for value in date_literals
        ):
            self.spark.sql(
                f"ALTER TABLE {self._quoted(name)} ADD IF NOT EXISTS {partition_specs}"
            )

    def sink(self, name: str) -> Sink:
        """Return a sink that appends to the named table."""
        return SimpleNamespace(append=partial(self.append, name))

    def table(self, name: str) -> DataFrame:
        """Read the named table, refreshing it to pick up files written by other sessions."""
        self.spark.catalog.refreshTable(self._quoted(name))
        return self.spark.table(self._quoted(name))

    def expose(self) -> None:
        """Register temp views so this session can query the tables by their unqualified names."""
        for name in TABLE_SCHEMAS:
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {name} AS TABLE {self._quoted(name)}"
            )

    def contents(self) -> DataFrame:
        """Summarize each table's row count, column count (excluding ``day``) and time range."""
        summaries = [
            self.table(name).agg(
                lit(name).alias("table_name"),
                count("*").alias("row_count"),
                lit(len(self.table(name).drop("day").columns)).alias("column_count"),
                count(time_column).alias("timed_rows"),
                F.min(time_column).alias("first_time"),
                F.max(time_column).alias("last_time"),
            )
            for name, time_column in TIME_COLUMNS.items()
        ]
        return reduce(DataFrame.unionByName, summaries)

    def _literal(self, *path_parts: str) -> str:
        location = filesystem.qualify_path(
            self.spark, "/".join([self.location, *path_parts])
        )
        return "'" + location.replace("\\", "\\\\").replace("'", "\\'") + "'"

    def _quoted(self, *names: str) -> str:
        return ".".join(
            "`" + name.replace("`", "``") + "`" for name in (self.database, *names)
        )
