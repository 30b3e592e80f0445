"""Popularity levels, and the level and market names used in records and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, count_if, get, lit, when

# Inclusive lower bounds of the medium and high popularity levels.
MEDIUM_THRESHOLD = 40
HIGH_THRESHOLD = 70

# Level names ordered by class id, and their dashboard display names.
LEVELS = ("low", "medium", "high")
DASHBOARD_LEVELS = {"low": "Baja", "medium": "Media", "high": "Alta"}

# Markets with a flag in requests and predictions, and their dashboard display names.
FLAGGED_COUNTRIES = {
    "CO": "Colombia",
    "ES": "España",
    "MX": "México",
    "US": "Estados Unidos",
}
OTHER_COUNTRIES = "Otros"
COUNTRY_PREFIX = "country_"


def label(popularity: Column) -> Column:
    """Bucket a popularity score into class 0, 1 or 2, preserving nulls."""
    return (popularity >= MEDIUM_THRESHOLD).cast("int") + (
        popularity >= HIGH_THRESHOLD
    ).cast("int")


def level_name(class_id: Column) -> Column:
    """Map a class id to ``low``, ``medium`` or ``high``, defaulting to ``unknown``."""
    return _map_values(class_id, dict(enumerate(LEVELS)), lit("unknown"))


def level(popularity: Column) -> Column:
    """Return the level name for a popularity score, preserving nulls."""
    return get(lit(list(LEVELS)), label(popularity))


def level_counts(level_col: Column) -> list[Column]:
    """Build the ``low_count``, ``medium_count`` and ``high_count`` aggregates over level names."""
    return [count_if(level_col == name).alias(f"{name}_count") for name in LEVELS]


def dashboard_level(level_col: Column) -> Column:
    """Map a level name to its dashboard display name, leaving other values unchanged."""
    return _map_values(level_col, DASHBOARD_LEVELS, level_col)


def country_flag_name(country: Column) -> Column:
    """Return the market name used in prediction records, e.g. ``country_CO`` for ``CO``."""
    return concat(lit(COUNTRY_PREFIX), country)


def country_flag_column(country_code: str) -> str:
    """Return a market's flag column name in flat tables, e.g. ``country_co`` for ``CO``."""
    return COUNTRY_PREFIX + country_code.lower()


def dashboard_country(flag_name: Column) -> Column:
    """Map the market in a prediction record to its dashboard display name."""
    display_names = {
        COUNTRY_PREFIX + code: name for code, name in FLAGGED_COUNTRIES.items()
    }
    return _map_values(flag_name, display_names, lit(OTHER_COUNTRIES))


def _map_values(column: Column, mapping: Mapping, default: Column) -> Column:
    cases = [when(column == key, value) for key, value in mapping.items()]
    return coalesce(*cases, default)
