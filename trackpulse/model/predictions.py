"""Score requests and events, and log predictions as nested records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, to_json, when

from trackpulse.functions.levels import (
    FLAGGED_COUNTRIES,
    country_flag_column,
    country_flag_name,
    level_name,
)
from trackpulse.functions.times import epoch_to_date, is_finite
from trackpulse.model.classifier import PopularityModel
from trackpulse.model.encoding import REQUEST_CATEGORIES
from trackpulse.model.extract import INPUT_COLUMNS, with_hour_and_label
from trackpulse.plans.events import SEARCH_RESULT, deduplicate_retries
from trackpulse.sources.schemas import PREDICTIONS
from trackpulse.sources.tables import DatePartitionedTable, Sink

SEARCH_FLAG = "event_type_search_result"
COUNTRY_FLAGS = {country_flag_column(code): code for code in FLAGGED_COUNTRIES}

# Valid values for each request feature are the integers in [0, cardinality).
FEATURE_CARDINALITIES = {
    "hour_of_day": 24,
    SEARCH_FLAG: 2,
    **dict.fromkeys(COUNTRY_FLAGS, 2),
}

SCORED_EVENTS_SCHEMA = (
    "event_id bigint, hour_of_day int, event_type string, country string, label int, "
    "predicted_class int, prediction string"
)


def parse_feature_value(feature: str) -> Column:
    """Cast a request feature to an integer, or return null if its value is not allowed."""
    return when(
        col(feature).isin(*range(FEATURE_CARDINALITIES[feature])),
        col(feature).cast("int"),
    )


def request_rejection_reason() -> Column:
    """Return the reason a request cannot be scored, or null if it is valid."""
    country_flags = [parse_feature_value(name) for name in COUNTRY_FLAGS]
    return (
        when(parse_feature_value("hour_of_day").isNull(), "bad_hour")
        .when(
            (parse_feature_value(SEARCH_FLAG) + sum(country_flags)).isNull(), "bad_flag"
        )
        .when(sum(country_flags) > 1, "several_countries")
    )


def decode_input_columns(default_event_type: str | None = None) -> list[Column]:
    """Decode a valid request's one-hot flags into the model's input columns.

    Non-search requests get ``default_event_type`` as their event type. The country is null if no
    country flag is set.
    """
    country = coalesce(
        *[when(col(name) == 1, code) for name, code in COUNTRY_FLAGS.items()]
    )
    return [
        parse_feature_value("hour_of_day").alias("hour_of_day"),
        when(col(SEARCH_FLAG) == 1, SEARCH_RESULT)
        .otherwise(default_event_type)
        .alias("event_type"),
        country.alias("country"),
    ]


def decode_requests(
    requests: DataFrame, default_event_type: str | None = None
) -> DataFrame:
    """Replace the one-hot flags of valid requests with the output of ``decode_input_columns``."""
    return requests.select(
        "instance_id",
        "track_id",
        "requested_epoch",
        *decode_input_columns(default_event_type),
    )


def can_score_requests(
    model: PopularityModel, default_event_type: str | None = None
) -> bool:
    """Check that ``model`` uses the request one-hot categories or ``default_event_type`` is set."""
    return default_event_type is not None or model.encoding.flags == REQUEST_CATEGORIES


def to_prediction_records(
    scored_df: DataFrame, id_col: str, predicted_epoch: Column
) -> DataFrame:
    """Convert rows with inputs, ``predicted_class`` and ``model_version`` to nested records."""
    features = struct(
        col("hour_of_day").cast("bigint").alias("hour_of_day"),
        col("event_type").eqNullSafe(SEARCH_RESULT).cast("bigint").alias(SEARCH_FLAG),
        country_flag_name(col("country")).alias("country"),
    )
    return scored_df.select(
        col(id_col).alias("prediction_id"),
        "model_version",
        "track_id",
        predicted_epoch.alias("predicted_epoch"),
        features.alias("features"),
        level_name(col("predicted_class")).alias("prediction"),
    )


def to_prediction_documents(records: DataFrame) -> DataFrame:
    """Serialize prediction records to JSON for the document store, keyed by ``prediction_id``."""
    document = to_json(struct("*"), {"ignoreNullFields": "false"})
    return records.select("prediction_id", document.alias("document"))


def get_prediction_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the prediction log table, partitioned by prediction date."""
    return DatePartitionedTable(
        spark, path, PREDICTIONS, epoch_to_date(col("predicted_epoch"))
    )


def write_prediction_records(
    records: DataFrame,
    document_store: Sink,
    table: DatePartitionedTable,
    load: str,
    warehouse: Sink | None = None,
) -> None:
    """Append prediction records to the prediction table, document store and optional warehouse.

    The other sinks receive rows read back from the table, so all stay consistent after a retry.
    """
    table.append(records, load)
    written_records = table.read(load).drop("day")
    document_store.append(to_prediction_documents(written_records), load)
    if warehouse:
        warehouse.append(written_records, load)


def score_events(events: DataFrame, model: PopularityModel) -> DataFrame:
    """Return the prediction and true label for each deduplicated event with a finite epoch."""
    labeled_df = with_hour_and_label(events.filter(is_finite(col("event_epoch"))))
    scored_df = model.score(
        deduplicate_retries(labeled_df, *INPUT_COLUMNS, "label")
    ).drop("probabilities")
    return scored_df.withColumn("prediction", level_name(col("predicted_class")))
